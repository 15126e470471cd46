"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from reeltally.llm import near_duplicates, queries
from reeltally.llm.components import find_connected_components
from reeltally.llm.minhash import SimilarityRule
from reeltally.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from reeltally.sources.workspace import staging
from tests.builders import collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    replace_random_words,
    make_prose,
    table,
)


def make_near_duplicate_texts():
    chain_words = make_prose("chain", 200).split()
    boundary_words = make_prose("limit", 104).split()
    template = make_prose("template", 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[" ".join(chain_words[start : start + 80]) for start in range(0, 90, 9)],
        # Similarity threshold boundary: 100 shingles, a subset of 75, and a different subset of 74.
        *[
            " ".join(words)
            for words in (boundary_words, boundary_words[:79], boundary_words[-78:])
        ],
        *[replace_random_words(make_prose("crowd", 100), n, n % 5) for n in range(80)],
        *[f"{template} {make_prose(n, 5 + n)}" for n in range(30)],
        *[
            make_prose("long", 9000),
            replace_random_words(make_prose("long", 9000), 0, 150),
        ],
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 1000])
def test_groups_match_brute_force(spark, block_shingles):
    texts = make_near_duplicate_texts()
    groups = enumerate(brute_force.near_duplicate_groups(texts))
    expected = [
        (doc_id, size, first_id, doc_id == first_id)
        for doc_id, (size, first_id) in groups
    ]
    assert (
        collect_rows(
            find_near_duplicates(
                make_documents(spark, texts), block_shingles=block_shingles
            )
        )
        == expected
    )


def test_near_copies_and_templated_pages_avoid_full_self_join(spark, monkeypatch):
    texts = [replace_random_words(make_prose("crowd", 200), n, 1) for n in range(300)]
    texts += [
        f"{make_prose('template', 84)} own{n} {make_prose(n, 19)}" for n in range(300)
    ]
    original_join = near_duplicates._join_tiles
    join_input_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_join_tiles",
        lambda *args: join_input_counts.append(args[0].count()) or original_join(*args),
    )
    groups_df = find_near_duplicates(make_documents(spark, texts), block_shingles=3000)
    assert collect_rows(groups_df, "component_id") == [(0,)] * 300 + [
        (n,) for n in range(300, 600)
    ]
    assert len(join_input_counts) == 1 and join_input_counts[0] < 5 * len(texts)


def test_pairs_at_similarity_threshold_have_enough_signature_matches():
    rule, match_counts = SimilarityRule(), []
    for seed in range(1000):
        words = [f"{seed}.{n}".encode() for n in range(104)]
        full_signature, prefix_signature = (
            rule.signature(rule.shingles(b" ".join(doc_words)))
            for doc_words in (words, words[:79])
        )
        match_counts.append(np.count_nonzero(full_signature == prefix_signature))
    assert min(match_counts) >= rule.matches
    assert np.mean(match_counts) == pytest.approx(0.75 * rule.coordinates, rel=0.01)
    assert np.var(match_counts) == pytest.approx(
        0.75 * 0.25 * rule.coordinates, rel=0.15
    )


def test_long_chain_forms_one_connected_component(spark):
    path = random.Random(3).sample(range(-5, 25), 30)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(101, 100)] * 2
    with staging(spark) as store:
        actual = collect_rows(
            find_connected_components(
                table(spark, edges, "node long, root long"), store
            )
        )
    assert actual == [(node, -5) for node in range(-4, 25)] + [(101, 100)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_prose(1, 40)
    records = [
        (5, text, "a"),
        (5, text, "a"),
        (9, text.title().replace("É", "é"), "b"),
        (None, text, "c"),
    ]
    docs = table(
        spark,
        [*records, (2, None, "d"), (3, None, "e")],
        "doc_id long, text string, place string",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "place") == [
        (2, "d"),
        (3, "e"),
        (5, "a"),
        (None, "c"),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    result = queries.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_GROUPS_SQL, documents=docs)
