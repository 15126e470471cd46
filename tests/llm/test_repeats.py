"""Test suffix sorting against a naive sort, and repeated substring removal against brute-force window counts."""

import hashlib
import os
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import repeats, spill
from reeltally.llm.induced_sort import sorted_suffixes
from reeltally.llm.lookups import BROADCAST_BYTES_CONF_KEY
from reeltally.llm.queries import repeated_passages
from reeltally.llm.repeats import ShardLimits, remove_repeats
from reeltally.session import overridden
from tests.builders import collect_rows
from tests.compare import physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_prose,
    read_stored_rows,
    table,
)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=12), st.integers(1, 6)),
        max_size=6,
    ),
    st.sampled_from([10_000, 80_000, 1 << 24]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(motifs, memory_bytes):
    text = [
        symbol for motif, repeat_count in motifs for symbol in motif * repeat_count
    ] + [0]
    positions, lcps = map(
        np.concatenate, zip(*sorted_suffixes(np.array(text, np.int16), 4, memory_bytes))
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    assert positions.tolist() == expected
    assert lcps.tolist()[1:] == [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]


def test_suffix_sort_stays_within_memory_budget():
    text = np.append(np.random.default_rng(0).integers(1, 5, 400_000), 0).astype(
        np.int16
    )
    data = text.astype(np.uint8).tobytes()
    previous = b"\xff"
    count = 0
    list(sorted_suffixes(text[-50:], 5, 1 << 20))
    tracemalloc.start()
    for positions, _ in sorted_suffixes(text, 5, memory_bytes=4_000_000):
        first, last = (data[start : start + 64] for start in positions[[0, -1]])
        assert previous > first >= last
        previous, count = last, count + len(positions)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 4_000_000 < 24 * len(text) / 2


def test_queue_preserves_order_when_spilling_to_disk():
    tuples = np.stack([np.random.default_rng(1).integers(0, 10, 500), np.arange(500)])
    queue = spill.SpillQueue(np.array([0, 4, 5, 10]), block=16, memory_bytes=256)
    for start in range(250, 500, 10):
        queue.push(tuples[:, start : start + 10])
        queue.push(tuples[:, 490 - start : 500 - start], front=True)
    popped = np.concatenate([block for block, _ in queue.drain()], axis=1)
    assert popped.T.tolist() == sorted(tuples.T.tolist())


def make_overlapping_texts():
    passage = make_prose("passage", 14)
    base = make_prose("base", 90)
    return [
        *EDGE_CASE_TEXTS[:-1],
        *[
            f"{make_prose(n, n % 9)} {passage} {make_prose(-n, n % 7)}"
            for n in range(1, 40)
        ],
        *[replace_random_words(base, n, 3) for n in range(6)],
        *[make_prose("copy", 30)] * 3,
        f"{make_prose('twice', 12)}|{make_prose('between', 20)}|{make_prose('twice', 12)}",
        *["q" * 40, "z" * 41, "ab" * 300, "y" * 39, "y" * 39],
        make_prose("long", 12_000) + make_prose("long", 1500),
    ]


@pytest.mark.parametrize(
    "limits", [ShardLimits(), ShardLimits(2000, 300, 1 << 20)], ids=["roomy", "crowded"]
)
def test_repeat_removal_matches_brute_force(spark, limits, monkeypatch):
    texts = make_overlapping_texts()
    anchor_lengths = []
    original_shared_pieces = repeats._shared_pieces
    monkeypatch.setattr(
        repeats,
        "_shared_pieces",
        lambda *args: anchor_lengths.append(args[2]) or original_shared_pieces(*args),
    )
    rows = collect_rows(
        remove_repeats(make_documents(spark, texts), 40, limits),
        "doc_id",
        "kept_bytes",
        "removed_spans",
    )
    actual = [
        (sum(s["end"] - s["start"] for s in spans), len(spans), kept_bytes)
        for _, kept_bytes, spans in rows
    ]
    assert actual == brute_force.without_repeats(texts, 40)
    assert anchor_lengths == ([10] if limits == ShardLimits() else [10, 37, 40])


@pytest.mark.parametrize(
    ("allowed_bytes", "is_broadcast"), [(1000, True), (100, False)]
)
def test_spans_are_broadcast_only_within_size_threshold(
    spark, allowed_bytes, is_broadcast
):
    spark_conf = {
        BROADCAST_BYTES_CONF_KEY: str(allowed_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, spark_conf):
        deduplicated_df = remove_repeats(
            make_documents(spark, ["1 twice over 2", "3 twice over 4", "once"]), 8
        )
        assert ("BroadcastHashJoin" in physical_plan(deduplicated_df)) == is_broadcast
        assert collect_rows(deduplicated_df, "doc_id", "kept_text") == [
            (0, "12"),
            (1, "34"),
            (2, "once"),
        ]


def test_handles_nulls_duplicate_rows_and_split_utf8_characters(spark):
    records = [
        (1, "é-same-ä", 7),
        (2, "©-same-ö", 8),
        (3, "twice over", 9),
        (3, "twice over", 9),
    ]
    records += [(None, "ab", 1), (None, "cd", 2), (4, "abcd", 3), (4, None, 4)]
    deduplicated_df = remove_repeats(
        table(spark, records, "doc_id long, text string, edges int"), 4
    )
    assert collect_rows(
        deduplicated_df, "edges", "n_bytes", "kept_bytes", "kept_text"
    ) == [
        (1, 2, b"ab", "ab"),
        (2, 2, b"cd", "cd"),
        (3, 4, b"abcd", "abcd"),
        (4, 0, b"", ""),
        (7, 10, b"\xc3\xa4", ""),
        (8, 10, b"\xc2\xb6", ""),
        (9, 10, b"", ""),
        (9, 10, b"", ""),
    ]


def test_query_matches_brute_force(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed_bytes,
            n_removed_bytes,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_removed_bytes, n_spans, kept_bytes) in zip(
            doc_ids, brute_force.without_repeats(texts, 400)
        )
    ]
    assert collect_rows(repeated_passages(spark, small_dir)) == expected
