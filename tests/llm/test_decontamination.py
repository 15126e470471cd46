"""Tests for benchmark decontamination, checked against a brute-force lookup of every window."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import decontamination
from reeltally.llm.automaton import WindowAutomaton
from reeltally.llm.decontamination import decontaminate
from reeltally.llm.queries import benchmark_overlap
from reeltally.sources import files
from reeltally.sources.workspace import materialize
from tests.builders import collect_rows
from tests.compare import physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_stored_rows,
    table,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd", max_size=30))
def test_automaton_finds_longest_matches_and_all_windows(items, text):
    automaton = WindowAutomaton(enumerate(items), window=4)
    word_ids = [automaton.word_ids.get(word, -1) for word in text]
    ends = range(1, len(text) + 1)
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in i for i in items)
        )
        for end in ends
    ]
    assert [
        length for _, length in automaton.longest_matches(word_ids)
    ] == expected_lengths
    actual = {
        (start, end, item)
        for start, end, key, _ in automaton.windows(word_ids)
        for item in automaton.items_of[key]
    }
    spans = [
        (end - min(4, len(item)), end, item_id)
        for item_id, item in enumerate(items)
        if item
        for end in ends
    ]
    assert actual == {
        (start, end, n)
        for start, end, n in spans
        if start >= 0 and text[start:end] in items[n]
    }


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 250], ids=["one pass", "several passes"]
)
def test_results_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)
    question = make_prose("question", 30)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "One"),
        (None, "b, c!"),
        (3, None),
        (4, "?!"),
    ]
    items += [(20 + n, " ".join(rng.choices("ab", k=40))) for n in range(2)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b-C_d",
        " ".join(rng.choices("ab", k=3000)),
        " ".join(question.split()[:12]),
    ]
    texts += [
        f"{make_prose(word_count, word_count)} {'; '.join(question.split()[5:18])}"
        for word_count in (247, 248, 100_000)
    ]
    benchmark = table(spark, items, "item_id long, text string")
    result = decontaminate(
        make_documents(spark, texts), benchmark, automaton_bytes=automaton_bytes
    )
    actual = [
        row[1:]
        for row in collect_rows(
            result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
    ]
    assert actual == brute_force.benchmark_hits(texts, items)
    assert actual[-3:-1] == [
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_large_benchmark_is_indexed_on_executors_without_materializing_text(
    spark, monkeypatch, mounted
):
    items = [make_prose(seed, 30) for seed in range(3)]
    benchmark = table(spark, enumerate(items), "item_id long, text string")
    texts = [None, items[0], items[0], f"{make_prose('long', 2000)} {' '.join(items)}"]
    docs = table(spark, [(None, text) for text in texts], "doc_id long, text string")
    expected = sorted(map(repr, decontaminate(docs, benchmark).collect()))
    materialized_columns = set()
    monkeypatch.setattr(files, "is_local", lambda *_: mounted)
    monkeypatch.setattr(
        WindowAutomaton, "__init__", lambda *_: pytest.fail("built outside a task")
    )
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or materialize(df),
    )
    assert (
        sorted(map(repr, decontaminate(docs, benchmark, automaton_bytes=200).collect()))
        == expected
    )
    assert materialized_columns == {"digest", "longest_match", "hit_spans", "item_ids"}


def test_removes_long_spans_and_empties_contaminated_texts(spark):
    benchmark = table(
        spark, [(1, "Which gâteau is best"), (2, "yes")], "item_id long, text string"
    )
    texts = [
        "é a b c d (which GâTEAU, is) e yes f",
        "which gâteau is",
        "a yes b c",
        None,
    ]
    records = [(None, n, text, "own") for n, text in enumerate(texts)] * 2
    docs = table(spark, records, "doc_id long, n int, text string, n_hit string")
    result = decontaminate(docs, benchmark, window=3, coverage_percent=50)
    assert "Exchange" not in physical_plan(result)
    expected = [
        (0, 4, 3, "é a b c d () e yes f"),
        (1, 3, 3, ""),
        (2, 1, 1, "a yes b c"),
        (3, 0, 0, None),
    ]
    assert collect_rows(result, "n", "n_hit", "longest_match", "clean_text") == [
        row for row in expected for _ in range(2)
    ]


def test_query_matches_brute_force(spark, medium_dir):
    ids, texts = zip(
        *sorted(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    )
    hits = brute_force.benchmark_hits(
        texts, read_stored_rows(medium_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            word_count,
            hit_count,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (word_count, hit_count, item_ids, contaminated) in zip(ids, hits)
    ]
    assert (
        collect_rows(benchmark_overlap(spark, medium_dir).drop("longest_match"))
        == expected
    )
    assert any(row[-1] for row in expected)
