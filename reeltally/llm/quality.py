"""Document quality filtering using fixed base rules, followed by an isolation forest on the rule statistics."""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.batches import (
    add_computed_columns,
    unique_column_name,
    to_utf8_bytes,
)
from reeltally.llm.isolation_forest import IsolationForest
from reeltally.llm.words import WHITE_SPACE, split_words
from reeltally.sources.workspace import staging

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Byte values counted by each statistic. Non-ASCII code points are counted by their UTF-8 leading byte.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, WHITE_SPACE
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte_class in _COUNTED_BYTES.values()]
        for byte in range(256)
    ],
    np.int64,
)
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

_SHORT_WORD_BYTES = 3
_SCORE_STEPS = 1000


class QualityModel(NamedTuple):
    """A fitted isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float


def add_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add ``STATISTICS`` for each full ``text``, and a ``base_failed`` flag for too few words or too much repetition.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts words covered by a trigram that occurs more than
    once. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one. A null or empty
    text gets 0 for every statistic, so it fails the base rules.
    """
    docs_with_stats = add_computed_columns(
        docs,
        [to_utf8_bytes("text")],
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    return docs_with_stats.withColumn(
        "base_failed", _fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    num_trees: int = 100,
    rows_per_tree: int = 256,
    false_reject_cost: float = 2.0,
) -> QualityModel | None:
    """Fit a quality model using ``labels`` (``doc_id``, and ``quality`` of 1 for good or 0 for bad).

    The forest is trained on at most ``max_training_rows`` good documents, sampled by hash. The threshold minimizes
    misclassification cost over all labelled documents that pass the base rules; rejecting a good document costs
    ``false_reject_cost`` times as much as keeping a bad one. Null labels are ignored, and a document with multiple
    labels takes the lowest. Returns ``None`` if the sample has fewer than two good documents.
    """
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    passing_docs = statistics.filter(~F.col("base_failed")).select(
        "doc_id", *STATISTICS
    )
    with staging(statistics.sparkSession) as store:
        labelled_docs = store(passing_docs.join(doc_labels, "doc_id"))
        sample = (
            _sample_by_hash(labelled_docs.filter("good"), max_training_rows)
            .select(*STATISTICS)
            .collect()
        )
        if len(sample) < 2:
            return None
        forest = IsolationForest.fit(
            _build_features(sample), num_trees, rows_per_tree, seed=0
        )
        score_bin = F.ceil(F.col("anomaly_score") * _SCORE_STEPS)
        histogram = (
            _with_anomaly_scores(labelled_docs, forest)
            .groupBy(score_bin, "good")
            .count()
            .collect()
        )

    # Compute the cost of each threshold relative to rejecting every document.
    cost_deltas = np.zeros(_SCORE_STEPS + 1)
    for score_bin, is_good, count in histogram:
        cost_deltas[score_bin] += -false_reject_cost * count if is_good else count
    costs = np.cumsum(cost_deltas)
    min_cost_bins = np.flatnonzero(costs == costs.min())
    return QualityModel(
        forest, int(min_cost_bins[len(min_cost_bins) // 2]) / _SCORE_STEPS
    )


def apply_quality_model(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``anomaly_score`` and ``kept``. If ``model`` is ``None``, the score is null and only the base rules apply."""
    if model is None:
        return statistics.withColumns(
            {"anomaly_score": F.lit(None).cast("double"), "kept": ~F.col("base_failed")}
        )
    is_inlier = F.col("anomaly_score") <= model.threshold
    return _with_anomaly_scores(statistics, model.forest).withColumn(
        "kept", ~F.col("base_failed") & is_inlier
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop low-quality rows, preserving the input schema. Texts are read twice to avoid shuffling them."""
    model = fit_quality_model(add_rule_statistics(docs), labels)
    keep_col = unique_column_name(docs, "kept")
    return (
        add_computed_columns(
            docs,
            [to_utf8_bytes("text")],
            partial(_check_quality, model=model),
            f"{keep_col} boolean",
        )
        .filter(keep_col)
        .drop(keep_col)
    )


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hashes, prefiltering so each task need not send that many."""
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = df.filter(normalized_hash * df.count() <= 2 * sample_size + 100)
    return candidates.orderBy(normalized_hash, *STATISTICS).limit(sample_size)


def _fails_base_rules(
    n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray
) -> Column | np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _build_features(statistics: Sequence[Sequence[int]]) -> np.ndarray:
    """Build features from ratios and means only, so length alone never makes a document an outlier."""
    counts = dict(zip(STATISTICS, np.array(statistics, float).T))
    counts["n_non_letters"] = counts["n_digits"] + counts["n_punctuation"]
    ratios = {
        "n_words": ("word_chars", "n_short_words", "n_repeat_words"),
        "word_chars": ("n_symbols", "n_punctuation", "n_capitals", "n_non_letters"),
        "n_lines": ("n_dup_lines",),
    }
    return np.column_stack(
        [
            counts[num] / np.maximum(counts[denom], 1)
            for denom in ratios
            for num in ratios[denom]
        ]
    )


def _with_anomaly_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(rows: list[list[int]]) -> Iterator[tuple[float]]:
        return zip(forest.scores(_build_features(rows)).tolist())

    return add_computed_columns(
        statistics, [F.array(*STATISTICS)], score_batch, "anomaly_score double"
    )


def _check_quality(
    texts: Sequence[bytes], model: QualityModel | None
) -> Iterator[tuple[bool]]:
    """Compute statistics and flag passing texts in one step, so each task uses one Python worker instead of two."""
    statistics = np.array(list(_compute_text_statistics(texts)))
    counts = dict(zip(STATISTICS, statistics.T))
    keep_mask = ~_fails_base_rules(counts["n_words"], counts["n_repeat_words"])
    if model:
        keep_mask &= model.forest.scores(_build_features(statistics)) <= model.threshold
    return zip(keep_mask.tolist())


def _compute_text_statistics(texts: Sequence[bytes]) -> Iterator[tuple[int, ...]]:
    words = split_words(texts)
    is_short = (np.fromiter(map(len, words.vocabulary), np.int64) <= _SHORT_WORD_BYTES)[
        words.ids
    ]
    for text, (start, end) in zip(texts, words.ranges()):
        class_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASSES
        )
        n_repeated = _count_repeated_trigram_words(
            words.ids[start:end].astype(np.int64), len(words.vocabulary)
        )
        lines = list(filter(bytes.strip, text.split(b"\n")))
        n_short = int(np.count_nonzero(is_short[start:end]))
        yield end - start, *class_counts.tolist(), n_short, n_repeated, len(lines), len(
            lines
        ) - len(set(lines))


def _count_repeated_trigram_words(word_ids: np.ndarray, vocabulary_size: int) -> int:
    bigrams = word_ids[:-2] * vocabulary_size + word_ids[1:-1]
    if vocabulary_size**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocabulary_size + word_ids[2:]
    order = np.argsort(trigrams)
    sorted_trigrams = trigrams[order]
    duplicate_indices = np.flatnonzero(sorted_trigrams[1:] == sorted_trigrams[:-1])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])[
            :, None
        ]
        + np.arange(3)
    ] = True
    return int(np.count_nonzero(is_repeated))
