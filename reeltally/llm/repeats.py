"""Exact substring deduplication: remove long repeated passages from a corpus using sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a text. Identical windows are always routed to the same shard:

1. Select an *anchor* (minimizer) for each window: a substring chosen by content alone. Adjacent windows usually
   share an anchor, so each text emits one small row per run of windows.
2. Drop windows whose anchor occurs only once, since they cannot repeat. Assign every other anchor an *owner*, one of
   the texts containing it, as its partition key, and extract adjacent runs with the same owner as a *piece*.
   Identical pieces are deduplicated and shuffled once, with their count.
3. Group the pieces into shards by owner. In a shard's suffix array, identical windows are adjacent entries with a
   long common prefix.
4. Recursively process the pieces of skewed owners with longer anchors, for example when a passage appears in a third
   of all texts. At the last level the anchor is the whole window, so an owner receives only its own substrings.

Anchors only determine partitioning. Window equality is always decided on the actual bytes.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import spill
from reeltally.llm.batches import (
    add_computed_columns,
    chunked,
    map_rows,
    map_to_columns,
    unique_column_name,
    to_utf8_bytes,
)
from reeltally.llm.induced_sort import sorted_suffixes, with_previous
from reeltally.llm.lookups import broadcast_if_small
from reeltally.llm.spans import SPANS_TYPE, merge_spans, fragments_outside_spans
from reeltally.llm.words import find_true_runs
from reeltally.operators.joins import null_safe_join
from reeltally.sources.workspace import Store, materialize, staging

# Texts and pieces both use 128-bit keys, so pieces can be processed recursively as texts.
_TEXT = ["text_high", "text_low"]
_PIECE = ["piece_high", "piece_low"]

_EDGE_BYTES = 8
_PIECE_WINDOWS = 8192
_SCAN_BYTES = 1 << 16
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


@dataclass(frozen=True)
class ShardLimits:
    """Size limits that control partitioning and memory use. They do not affect the result."""

    shard_bytes: int = 4 << 20
    """Target shard size. Complete owner groups are added until it is reached."""
    owner_bytes: int = 8 << 20
    """Skew threshold. An owner whose distinct pieces exceed this size is split using longer anchors."""
    memory_bytes: int = 256 << 20
    """Memory budget for sorting a shard, regardless of its size."""


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, limits: ShardLimits = ShardLimits()
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Adds ``n_bytes``; ``removed_spans``, the merged removed ranges as UTF-8 offsets; ``kept_bytes``; and
    ``kept_text``, which also drops any character split by a span boundary. Null text is treated as empty. Every row
    counts regardless of its ``doc_id``, so duplicate rows are treated as repeats too.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = to_utf8_bytes("text")
    key_exprs = [F.xxhash64("doc_id").alias(_TEXT[0]), F.xxhash64(data).alias(_TEXT[1])]
    anchor_lengths = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 12, min_bytes}
    )
    key_col = unique_column_name(docs, "text_key")
    edges_col = unique_column_name(docs, "edges")
    with staging(docs.sparkSession) as store:
        spans = _find_repeated_spans(
            docs.select(*key_exprs, data.alias("data")),
            min_bytes,
            anchor_lengths,
            limits,
            store,
        )
        spans_per_text = spans.groupBy(*_TEXT).agg(
            F.flatten(F.collect_set(F.array("start", "end"))).alias(edges_col)
        )
        span_lookup = materialize(
            spans_per_text.select(F.struct(*_TEXT).alias(key_col), edges_col)
        )

    span_lookup = broadcast_if_small(
        span_lookup, _EDGE_BYTES * F.size(edges_col).cast("long")
    )
    docs_with_spans = docs.withColumn(key_col, F.struct(*key_exprs)).join(
        span_lookup, key_col, "left"
    )
    matched_data = F.when(F.col(edges_col).isNotNull(), data).otherwise(F.lit(b""))
    output_schema = f"removed_spans {SPANS_TYPE}, kept_bytes binary, kept_text string"
    cleaned_docs = add_computed_columns(
        docs_with_spans,
        [matched_data, F.col(edges_col)],
        partial(map, _remove_spans),
        output_schema,
    )
    defaults = {"kept_bytes": data, "kept_text": data.cast("string")}
    output_exprs = {
        name: F.when(F.col(edges_col).isNull(), value).otherwise(F.col(name))
        for name, value in defaults.items()
    }
    return cleaned_docs.withColumns(
        {"n_bytes": F.length(data).cast("long"), **output_exprs}
    ).drop(key_col, edges_col)


def _remove_spans(data: bytes, edges: list[int] | None) -> tuple[list, bytes, str]:
    spans = merge_spans(zip(edges[::2], edges[1::2])) if edges else []
    fragments = fragments_outside_spans(data, spans)
    return (
        spans,
        b"".join(fragments),
        "".join(fragment.decode(errors="ignore") for fragment in fragments),
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    limits: ShardLimits,
    store: Store,
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows of each text."""
    pieces = store(_shared_pieces(texts, window, anchor_lengths[0], store))
    distinct_pieces = pieces.groupBy("owner", *_PIECE, "data").agg(
        F.count("*").alias("copies")
    )
    skewed_span_dfs = []
    if len(anchor_lengths) > 1:
        owner_sizes = (
            pieces.select("owner", *_PIECE, "size")
            .distinct()
            .groupBy("owner")
            .agg(F.sum("size").alias("load"))
        )
        skewed_owners = store(
            owner_sizes.filter(F.col("load") > limits.owner_bytes).select("owner")
        )
        if not skewed_owners.isEmpty():
            distinct_pieces = store(distinct_pieces)
            skewed_pieces = store(
                null_safe_join(
                    distinct_pieces, skewed_owners, ["owner"], "left_semi"
                ).repartition(*_PIECE)
            )
            distinct_pieces = null_safe_join(
                distinct_pieces, skewed_owners, ["owner"], "left_anti"
            )
            piece_texts = skewed_pieces.select(*_PIECE, "data").toDF(*_TEXT, "data")
            skewed_span_dfs.append(
                _find_repeated_spans(
                    piece_texts, window, anchor_lengths[1:], limits, store
                )
            )
            skewed_span_dfs.append(
                skewed_pieces.filter(F.col("copies") > 1).select(
                    *_PIECE, F.lit(0), F.length("data")
                )
            )

    shards = distinct_pieces.repartition("owner").sortWithinPartitions("owner")
    search_partition = partial(_search_shards, window=window, limits=limits)
    spans = map_rows(
        shards,
        search_partition,
        "piece_high long, piece_low long, start long, end long",
    )
    for skewed_spans in skewed_span_dfs:
        spans = spans.union(skewed_spans)
    spans_with_offsets = null_safe_join(
        pieces.select(*_TEXT, *_PIECE, "offset"), spans, _PIECE
    )
    return spans_with_offsets.select(
        *_TEXT,
        *[(F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")],
    )


def _shared_pieces(
    texts: DataFrame, window: int, anchor_length: int, store: Store
) -> DataFrame:
    """Extract the pieces of each text whose windows have an anchor that occurs more than once."""
    find_runs = partial(_find_anchor_runs, window=window, anchor_length=anchor_length)
    runs = store(
        map_to_columns(
            texts,
            find_runs,
            "text_high long, text_low long, anchor long, start int, end int, n int",
        )
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("n").alias("places"), F.min(F.xxhash64(*_TEXT)).alias("owner")
    )
    shared_runs = null_safe_join(
        runs.drop("n"), anchors.filter(F.col("places") > 1).drop("places"), ["anchor"]
    )
    flattened_runs = F.flatten(
        F.sort_array(F.collect_set(F.array("start", "end", "owner")))
    )
    return map_rows(
        texts.join(shared_runs.groupBy(*_TEXT).agg(flattened_runs), _TEXT),
        partial(
            _split_into_pieces, window=window, peel=window / 2 < anchor_length < window
        ),
        "text_high long, text_low long, offset long, "
        "owner long, piece_high long, piece_low long, size int, data binary",
    )


def _find_anchor_runs(
    texts: Iterable[tuple], window: int, anchor_length: int
) -> Iterator[list[np.ndarray]]:
    """Yield runs of windows that share an anchor, with the number of anchor positions ``n`` in each run."""
    segments = (
        (key_high, key_low, offset, data[offset : offset + _SCAN_BYTES + window - 1])
        for key_high, key_low, data in texts
        for offset in range(0, len(data) - window + 1, _SCAN_BYTES)
    )
    scans = (
        _scan(batch, window, anchor_length)
        for batch in chunked(segments, lambda segment: len(segment[3]), _SCAN_BYTES)
    )
    for results in chunked(
        scans, lambda columns: sum(column.nbytes for column in columns)
    ):
        yield [np.concatenate(column) for column in zip(*results)]


def _scan(segments: list[tuple], window: int, anchor_length: int) -> list[np.ndarray]:
    key_high, key_low, offsets, texts = zip(*segments)
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    minimizers = _compute_minimizers(data, window, anchor_length)
    starts = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, bounds[:-1]
    )
    segment_ids = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)), bounds[segment_ids + 1] - window + 1
    )
    starts, ends, segment_ids = (
        column[starts < ends] for column in (starts, ends, segment_ids)
    )
    anchor_positions = minimizers[starts].astype(np.uint32).tolist()
    anchor_hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(data[pos : pos + anchor_length])
            for pos in anchor_positions
        ],
        np.uint64,
    )

    run_indices = np.flatnonzero(
        np.append(
            True,
            (anchor_hashes[1:] != anchor_hashes[:-1])
            | (segment_ids[1:] != segment_ids[:-1]),
        )
    )
    counts, segment_ids = (
        np.diff(run_indices, append=len(anchor_hashes)),
        segment_ids[run_indices],
    )
    shift = (np.array(offsets) - bounds[:-1])[segment_ids]
    run_columns = [
        starts[run_indices] + shift,
        ends[run_indices + counts - 1] + shift,
        counts,
    ]
    key_columns = [
        np.array(key_high)[segment_ids],
        np.array(key_low)[segment_ids],
        anchor_hashes[run_indices].view(np.int64),
    ]
    return key_columns + [column.astype(np.int32) for column in run_columns]


def _compute_minimizers(data: bytes, window: int, anchor_length: int) -> np.ndarray:
    """Return each window's anchor with the lowest prefix hash, leftmost on ties. The low 32 bits hold its offset."""
    n_anchors = len(data) - anchor_length + 1
    anchors_per_window = window - anchor_length + 1
    prefixes = np.ndarray(n_anchors, "<u8", data + bytes(7), strides=(1,))
    # Shift the multiplier to discard bytes past the end of an anchor shorter than 8 bytes.
    minimizers = prefixes * (_MIXER << np.uint64(8 * max(0, 8 - anchor_length)))
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(n_anchors, dtype=np.uint64)
    width = 1
    while width < anchors_per_window:
        step = min(width, anchors_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    return minimizers


def _split_into_pieces(
    texts: Iterable[tuple], window: int, peel: bool
) -> Iterator[tuple]:
    """Split each text's runs into pieces. Pieces may overlap, but each window is fully contained in exactly one."""
    for key_high, key_low, data, runs in texts:
        for owner, owner_runs in groupby(
            zip(runs[::3], runs[1::3], runs[2::3]), itemgetter(2)
        ):
            for start, end in _merge_adjacent_runs(
                {start: end for start, end, _ in owner_runs}, peel
            ):
                for offset in range(start, end, _PIECE_WINDOWS):
                    piece = data[
                        offset : min(offset + _PIECE_WINDOWS, end) + window - 1
                    ]
                    digest = struct.unpack_from("<qq", hashlib.sha256(piece).digest())
                    yield key_high, key_low, offset, owner, *digest, len(piece), piece


def _merge_adjacent_runs(
    end_by_start: dict[int, int], peel: bool
) -> Iterator[tuple[int, int]]:
    """Merge adjacent runs. If ``peel`` is set, keep the first and last run of each merged span separate.

    Only those runs overlap the text surrounding a shared passage, so the interior is identical in every occurrence.
    """
    start_by_end = {end: start for start, end in end_by_start.items()}
    for start, end in merge_spans(end_by_start.items()):
        yield from pairwise(
            sorted(
                {start, end_by_start[start], start_by_end[end], end}
                if peel
                else (start, end)
            )
        )


def _search_shards(
    pieces: Iterable[tuple], window: int, limits: ShardLimits
) -> Iterator[tuple]:
    """Write pieces to successive shards and yield each piece's repeated spans. Input must be sorted by owner."""
    owner_groups = (group for _, group in groupby(pieces, itemgetter(0)))
    for first_group in owner_groups:
        shard_pieces, shard_size = [], 0
        with spill.open_spill_file() as file:
            for group in chain([first_group], owner_groups):
                for _, key_high, key_low, data, n_copies in group:
                    symbols = np.full(len(data) + 1, _SEPARATOR, np.int16)
                    np.add(
                        np.frombuffer(data, np.uint8),
                        np.int16(_FIRST_BYTE),
                        out=symbols[:-1],
                    )
                    file.write(symbols)
                    shard_pieces.append(
                        (
                            key_high,
                            key_low,
                            shard_size,
                            len(data) - window + 1,
                            n_copies,
                        )
                    )
                    shard_size += len(symbols)
                if shard_size >= limits.shard_bytes:
                    break
            file.write(np.array([_END], np.int16))
            file.flush()
            is_repeated = _flag_repeated_windows(
                np.asarray(np.memmap(file, np.int16, "r")), window, limits.memory_bytes
            )
        for key_high, key_low, offset, n_windows, n_copies in shard_pieces:
            for start, end in find_true_runs(
                is_repeated[offset : offset + n_windows] | (n_copies > 1)
            ).tolist():
                yield key_high, key_low, start, end + window - 1


def _flag_repeated_windows(
    symbols: np.ndarray, window: int, memory_bytes: int
) -> np.ndarray:
    """Flag suffixes that share a prefix of at least ``window`` symbols with an adjacent suffix array entry."""
    is_repeated = spill.allocate_zeros(len(symbols), bool, memory_bytes)
    for prev_positions, positions, lcp in with_previous(
        sorted_suffixes(symbols, _FIRST_BYTE + 256, memory_bytes)
    ):
        match_indices = np.flatnonzero(lcp >= window)
        is_repeated[prev_positions[match_indices]] = is_repeated[
            positions[match_indices]
        ] = True
    return is_repeated
