"""Detect and remove benchmark passages in training documents.

The benchmark is compiled into a suffix automaton and broadcast, so the corpus is scanned without a shuffle. A large
benchmark is split into several automata, which are built on executors and written to the shared folder. The corpus is
scanned once per automaton, and only hits are materialized between passes.
"""

import pickle
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import repeat
from urllib.parse import unquote

import numpy as np
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.automaton import WindowAutomaton
from reeltally.llm.batches import (
    add_computed_columns,
    map_rows,
    unique_column_name,
    to_utf8_bytes,
)
from reeltally.llm.lookups import broadcast_if_small
from reeltally.llm.spans import SPANS_TYPE, Span, merge_spans, fragments_outside_spans
from reeltally.llm.words import split_words, find_true_runs, find_word_offsets
from reeltally.operators.ranking import rank_globally
from reeltally.sources import files
from reeltally.sources.workspace import materialize, new_folder

# Lowercase A-Z and replace non-alphanumeric ASCII with spaces, preserving byte offsets.
_SEPARATORS = bytes(range(0x80)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
_NORMALISED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()

_FINDINGS = f"""n_words long, n_hit long, longest_match long, hit_spans {SPANS_TYPE}, item_ids array<string>,
    contaminated boolean, clean_text string"""
_CARRIED = ("longest_match", "hit_spans", "item_ids")


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Match each document's full ``text`` against the ``item_id, text`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII code points, with A-Z lowercased. A word is a *hit* if it is
    part of a match of ``window`` consecutive words of an item, or of an entire shorter item. Adds:

    - ``n_words``, ``n_hit`` and ``hit_spans``, the maximal runs of hit words as word offsets;
    - ``item_ids``, sorted as strings, and ``longest_match``, the most consecutive words of one item that end in a hit;
    - ``contaminated``: whether there are hits and they cover at least ``coverage_percent`` of the words;
    - ``clean_text``: empty if contaminated, otherwise the text with all runs of ``window`` or more hit words removed.

    Null texts have zero words and stay null. Items are deduplicated, and items with a null id match but are omitted
    from ``item_ids``. A benchmark larger than ``automaton_bytes`` is matched in multiple passes with the same result.
    Each pass re-reads ``docs_df``, which must then be deterministic.
    """
    automata = _build_automata(benchmark, window, automaton_bytes)
    hit_dfs = []
    digest = F.unhex(F.sha2(to_utf8_bytes("text"), 256))
    defaults = [F.lit(0), F.array().cast(SPANS_TYPE), F.array().cast("array<string>")]

    def add_matches(
        df: DataFrame, shared: Broadcast | _FileBackedAutomaton, earlier: list
    ) -> DataFrame:
        match_batch = partial(
            _match_texts,
            shared=shared,
            span_words=window,
            coverage_percent=coverage_percent,
        )
        return add_computed_columns(
            df, [to_utf8_bytes("text"), *earlier], match_batch, _FINDINGS
        )

    final_automaton = next(automata)
    for shared in automata:
        matched_df = add_matches(docs_df.select("text"), shared, defaults).filter(
            F.col("n_hit") > 0
        )
        hit_dfs.append(
            materialize(matched_df.select(digest.alias("digest"), *_CARRIED))
        )
    prior_hits_col, earlier = unique_column_name(docs_df, "earlier"), defaults
    if hit_dfs:
        prior_hits_df = _merge_hits(hit_dfs).select(
            F.struct("digest", *_CARRIED).alias(prior_hits_col)
        )
        docs_df = docs_df.join(
            prior_hits_df, digest == F.col(prior_hits_col)["digest"], "left"
        )
        earlier = [
            F.coalesce(F.col(prior_hits_col)[name], default)
            for name, default in zip(_CARRIED, defaults)
        ]
    return (
        add_matches(docs_df, final_automaton, earlier)
        .drop(prior_hits_col)
        .withColumn("clean_text", F.coalesce("clean_text", "text"))
    )


@dataclass
class _FileBackedAutomaton:
    """A substitute for a broadcast variable that lazily loads the automaton from a file, once per task."""

    uri: str

    @cached_property
    def value(self) -> WindowAutomaton:
        return pickle.loads(
            pq.read_table(self.uri, columns=["automaton"])[0][0].as_py()
        )


def _build_automata(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[Broadcast | _FileBackedAutomaton]:
    """Shard the distinct benchmark items and yield an automaton per shard (always at least one).

    A shard exceeds ``shard_bytes`` by at most one item.
    """
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("data")
    ).distinct()
    items_df = items_df.withColumn(
        "size", F.length("data") + F.octet_length(to_utf8_bytes("item_id")) + 1
    )
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield spark.sparkContext.broadcast(_build_automaton(items_df.collect(), window))
        return

    def build_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (shard_id, pickle.dumps(_build_automaton(items, window)))
            for shard_id, items in shards
        )

    sharded_df = rank_globally(items_df, ["item_id", "data"], filled="size")
    sharded_df = sharded_df.withColumn(
        "part", F.floor((F.col("filled") - 1) / shard_bytes)
    )
    by_shard = sharded_df.repartition(total_bytes // shard_bytes + 1, "part").groupBy(
        "part"
    )
    automata_df = map_rows(
        by_shard.agg(F.collect_list(F.struct("item_id", "data"))),
        build_shards,
        "part long, automaton binary",
    )
    folder = new_folder(spark, "automata")
    automata_df.write.partitionBy("part").parquet(folder)
    for uri in spark.read.parquet(folder).inputFiles():
        if files.is_local(spark, folder):
            yield _FileBackedAutomaton(uri)
        else:
            # Python workers cannot read every filesystem that Spark supports, so broadcast the built automaton.
            yield spark.sparkContext.broadcast(
                pickle.loads(spark.read.parquet(unquote(uri)).first()["automaton"])
            )


def _build_automaton(items: Sequence, window: int) -> WindowAutomaton:
    tokenized_items = (
        (item["item_id"], bytes(item["data"]).translate(_NORMALISED).split())
        for item in items
    )
    return WindowAutomaton(tokenized_items, window)


def _merge_hits(hit_dfs: Sequence[DataFrame]) -> DataFrame:
    """The hits of several passes, in one row per ``digest`` of a text. Ids would not do, as they may repeat."""
    by_digest = reduce(DataFrame.union, hit_dfs).distinct().groupBy("digest")
    array_aggs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_spans", "item_ids")
    ]
    merged_df = materialize(
        by_digest.agg(F.max("longest_match").alias("longest_match"), *array_aggs)
    )
    return broadcast_if_small(
        merged_df, 2 * F.octet_length(F.to_json(F.struct(*_CARRIED)))
    )


def _match_texts(
    texts: Sequence[bytes],
    *earlier: list,
    shared: Broadcast | _FileBackedAutomaton,
    span_words: int,
    coverage_percent: int,
) -> Iterator[tuple]:
    """Merge this automaton's matches with those of earlier passes. ``clean_text`` is ``None`` for unchanged texts."""
    automaton: WindowAutomaton = shared.value
    words = split_words([text.translate(_NORMALISED) for text in texts])
    batch_word_ids = np.fromiter(
        map(automaton.word_ids.get, words.vocabulary, repeat(-1)), np.int64
    )[words.ids]
    for text, (doc_start, doc_end), longest_match, prior_spans, prior_item_ids in zip(
        texts, words.ranges(), *earlier
    ):
        word_ids, spans, windows = (
            batch_word_ids[doc_start:doc_end],
            [(span["start"], span["end"]) for span in prior_spans],
            set(),
        )
        # Out-of-vocabulary words reset the automaton to its root, so runs shorter than any window cannot match.
        runs = find_true_runs(word_ids >= 0)
        for run_start, run_end in runs[
            runs[:, 1] - runs[:, 0] >= automaton.shortest_window
        ].tolist():
            for start, end, window, length in automaton.windows(
                word_ids[run_start:run_end].tolist()
            ):
                spans.append((run_start + start, run_start + end))
                windows.add(window)
                longest_match = max(longest_match, length)
        spans = merge_spans(spans)
        item_ids = set(prior_item_ids).union(
            *(automaton.items_of[window] for window in windows)
        ) - {None}
        n_hit = sum(end - start for start, end in spans)
        contaminated = n_hit > 0 and 100 * n_hit >= coverage_percent * len(word_ids)
        long_spans = [(start, end) for start, end in spans if end - start >= span_words]
        clean_text = (
            ""
            if contaminated
            else _remove_word_spans(text, long_spans) if long_spans else None
        )
        yield len(word_ids), n_hit, longest_match, spans, sorted(
            item_ids
        ), contaminated, clean_text


def _remove_word_spans(text: bytes, spans: list[Span]) -> str:
    starts, ends = find_word_offsets(text.translate(_NORMALISED))
    return b"".join(
        fragments_outside_spans(
            text, [(starts[start], ends[end - 1]) for start, end in spans]
        )
    ).decode(errors="replace")
