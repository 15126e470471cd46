"""Test the balance and stability of the shard lookup table, and the sharded writes that use it."""

import re
from collections import Counter

import pytest

from reeltally.llm.queries import SHARDS, sharded_documents
from reeltally.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.builders import collect_rows
from tests.compare import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, table


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    preferences = {0: [3, 0, 4, 1, 2], 1: [0, 2, 4, 1, 3], 2: [3, 4, 0, 1, 2]}
    monkeypatch.setattr(
        "reeltally.llm.sharding._preferences", lambda shard, _: iter(preferences[shard])
    )
    assert build_lookup_table([2, 0, 1, 1], 5) == [1, 0, 1, 0, 2]


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert set(Counter(before).values()) == {len(before) // 50, len(before) // 50 + 1}
    assert sum(
        old != new and old != 17 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(("shards", "slots"), [(3, 9), (3, 1), (0, 7), (8, 7)])
def test_lookup_table_size_must_be_prime_and_large_enough(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_every_row_is_written_to_the_shard_for_its_key(spark, tmp_path):
    records = [
        (key, text, "own", "own")
        for key, text in zip([None, None, *range(9)], EDGE_CASE_TEXTS)
    ] * 2
    docs = table(spark, records, "doc_id long, text string, shard string, slot string")
    assert not re.search(
        "Exchange hash|Python|Arrow",
        physical_plan(assign_shards(docs, [4, 5, 9], slots=101)),
    )
    sharded_df = write_shards(docs, str(tmp_path / "shards"), [4, 5, 9], slots=101)
    assert collect_rows(sharded_df, "doc_id", "text") == collect_rows(
        docs, "doc_id", "text"
    )
    assignments = set(collect_rows(sharded_df, "doc_id", "slot", "shard"))
    assert len(assignments) == 7 and all(
        build_lookup_table([4, 5, 9], 101)[slot] == shard
        for _, slot, shard in assignments
    )


def test_query_returns_every_document_with_its_assigned_shard(spark, small_dir):
    actual = collect_rows(sharded_documents(spark, small_dir))
    lookup_table = build_lookup_table(range(SHARDS))
    docs = sorted(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    assert [(doc_id, size) for doc_id, _, _, size in actual] == [
        (doc_id, len(text.encode())) for doc_id, text in docs
    ]
    assert all(lookup_table[slot] == shard for _, slot, shard, _ in actual)
