"""Test quality rule statistics against brute force, and the isolation forest against held-out labels."""

import numpy as np
from pyspark.sql import functions as F

from reeltally.llm import quality
from reeltally.llm.isolation_forest import IsolationForest
from reeltally.llm.queries import quality_verdicts, read_table
from tests.builders import collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_stored_rows,
    table,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_brute_force(spark):
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \n\nx",
        "#*$%&|<>@ a b c\na b c",
        make_prose(0, 200_000),
    ]
    texts += map(
        " ".join,
        (
            unique_words[:49],
            unique_words[:50],
            unique_words[:75] + unique_words[:25],
            unique_words[:74] + unique_words[:25],
        ),
    )
    actual = collect_rows(
        quality.add_rule_statistics(make_documents(spark, texts)),
        "doc_id",
        *BASE_COLUMNS,
    )
    assert [row[1:] for row in actual] == [
        brute_force.base_statistics(text) for text in texts
    ]
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


def test_anomaly_score_increases_with_distance_from_training_data():
    forest = IsolationForest.fit(
        np.random.default_rng(0).normal(size=(2000, 2)), 100, 256, seed=0
    )
    scores = forest.scores(np.array([[0, 0], [2, 0], [4, 0], [50, 0], [50, 50]], float))
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 and scores[-1] == 1


def test_predictions_match_held_out_labels(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    statistics = quality.add_rule_statistics(read_table(spark, medium_dir, "documents"))
    model = quality.fit_quality_model(statistics, labels.filter("doc_id % 2 = 0"))
    assert (
        quality.fit_quality_model(
            statistics, labels, max_training_rows=20
        ).forest.sample_size
        == 20
    )
    predictions_df = quality.apply_quality_model(statistics, model).filter(
        "NOT base_failed"
    )
    predictions_df = predictions_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    [(_, bad_keep_rate), (_, good_keep_rate)] = collect_rows(
        predictions_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    )
    assert good_keep_rate >= 0.98 and bad_keep_rate <= 0.05


def test_filter_handles_nulls_duplicates_and_conflicting_or_missing_labels(spark):
    # Synthetic low-quality text: uppercase and symbol-heavy.
    low_quality_texts = [
        " ".join(f"{word.upper()}$$$" for word in make_prose(-n, 80).split())
        for n in range(1, 4)
    ]
    texts = [*(make_prose(n, 80 + n) for n in range(40)), *low_quality_texts, None, ""]
    records = [
        (doc_id, text, "own")
        for doc_id, text in [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    ]
    docs = table(spark, records, "doc_id long, text string, kept string")
    labels = [
        *((n, 1) for n in range(35)),
        (40, 0),
        (40, 1),
        (41, 0),
        (42, None),
        (None, 0),
        (999, 1),
    ]
    filtered_df = quality.drop_low_quality(
        docs, table(spark, labels, "doc_id long, quality int")
    )
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "own") for doc_id in [0, *range(40), None]
    ]
    no_labels_df = quality.drop_low_quality(
        docs, table(spark, [], "doc_id long, quality int")
    )
    assert no_labels_df.count() == len(records) - 2


def test_query_matches_brute_force(spark, small_dir):
    actual = collect_rows(
        quality_verdicts(spark, small_dir), "doc_id", *BASE_COLUMNS, "kept"
    )
    docs = sorted(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    assert [row[:-1] for row in actual] == [
        (doc_id, *brute_force.base_statistics(text)) for doc_id, text in docs
    ]
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in actual)
