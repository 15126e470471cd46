"""Assign documents to shards with Maglev consistent hashing.

Uses the lookup table from Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard has its own permutation of a prime number of slots, and shards claim their first free slot in round-robin order.
Slot counts therefore differ by at most one, and adding or removing a shard moves few documents between the others.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.sources import files

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_003


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard that owns each slot. With at least 100 slots per shard, the imbalance is under 1%."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    owners: list[int | None] = [None] * slots
    round_robin = cycle([(shard, _preferences(shard, slots)) for shard in shards])
    for shard, preferred_slots in islice(round_robin, slots):
        owners[next(slot for slot in preferred_slots if owners[slot] is None)] = shard
    return owners


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column hashed from ``key`` and the ``shard`` that owns the slot, without a shuffle.

    Rows with the same key, including duplicate rows, go to the same shard. Null is treated as a regular key.
    """
    owners = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, slots)))), ","
    ).cast("array<int>")
    lookup_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "shard")
    )
    docs_with_slot = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    ).drop("shard")
    # Safe to broadcast: the lookup table has one row per slot regardless of the data size.
    return docs_with_slot.join(F.broadcast(lookup_df), "slot").select(
        docs_with_slot["*"], "shard"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the rows as Parquet partitioned by ``shard`` and return a DataFrame that reads the output.

    A large shard is split across several tasks and files. Fails if ``path`` already exists.
    """
    spark = docs.sparkSession
    sharded_docs = assign_shards(docs, shards, key, slots)
    writer = sharded_docs.hint("rebalance", "shard").write.options(
        **files.write_options(spark, path)
    )
    writer.parquet(path, partitionBy="shard")
    return spark.read.schema(sharded_docs.schema).parquet(path)


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. The slot count is prime, so any step gives a full permutation."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    start = digest % slots
    step = (digest >> 128) % (slots - 1) + 1
    return (position % slots for position in count(start, step))
