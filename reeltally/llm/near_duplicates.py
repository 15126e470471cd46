"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Index each representative by every (coordinate, value) of its signature and apply prefix filtering: with posting
   lists sorted by ascending length, two signatures that reach the match threshold share a list in both *prefixes*.
   Dropping the other postings and all singleton lists leaves few false positives.
3. Choose the most representative member of each remaining list as its *pivot*. Lists with the same pivot form a
   candidate *bucket*, whose texts are shuffled to the same task. The task counts signature collisions and verifies
   matches on the full shingle sets. It emits only the edges needed to span each component, never all pairs.
4. Split oversized buckets into blocks and replicate the pivot to each, which connects a large cluster of
   near-duplicates in linear time. Only members still outside the bucket's largest component are compared with other
   blocks. If there are many of them, an exact similarity bound first prunes those that cannot match.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.batches import (
    add_computed_columns,
    map_rows,
    unique_column_name,
    to_utf8_bytes,
)
from reeltally.llm.components import find_connected_components
from reeltally.llm.lookups import broadcast_if_small
from reeltally.llm.minhash import SignatureIndex, SimilarityRule
from reeltally.operators.joins import null_safe_join
from reeltally.sources.workspace import Store, materialize, staging

BLOCK_SHINGLES = 100_000

_FEWEST_PER_BLOCK = 4
# With at most this many blocks outside the largest component, joining directly is cheaper than pruning first.
_UNSCREENED_BLOCKS = 4
_TILE = ["pivot", "probing_block", "probed_block"]


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component. Words are split on ASCII whitespace,
    with A-Z lowercased. A text that is null or has no words never matches. Neither does a row with a null id, which
    is kept with a null component. Rows that share an integer ``doc_id`` count as one document. ``block_shingles``
    controls how much data a task joins at once and does not affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    with staging(docs.sparkSession) as store:
        sketch_batch = partial(map, partial(_compute_sketch, rule=rule))
        sketch_schema = "n_shingles long, digest binary, signature array<long>"
        sketches = store(
            add_computed_columns(
                texts, [F.col("data")], sketch_batch, sketch_schema
            ).drop("data")
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sketches = store(
            valid_sketches.groupBy("digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        roots = _find_component_roots(
            texts, distinct_sketches, rule, block_shingles, store
        )

        representatives = distinct_sketches.select(
            "digest", F.col("doc_id").alias("node")
        ).join(roots, "node", "left")
        duplicates = null_safe_join(
            valid_sketches.select("digest", "doc_id"), representatives, ["digest"]
        ).filter("doc_id != node")
        roots = find_connected_components(
            roots.union(duplicates.select("doc_id", F.coalesce("root", "node"))), store
        )
        labelled_docs = _with_component_id(
            sketches.select("doc_id", "n_shingles"), roots
        )
        return materialize(
            labelled_docs.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, breaking ties by smallest text."""
    doc_counts = (
        find_near_duplicates(docs, rule)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(doc_counts.filter("NOT kept OR count > 1"))
    unique_docs = null_safe_join(
        docs,
        broadcast_if_small(duplicate_ids.select("doc_id")),
        ["doc_id"],
        "left_anti",
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    tied_docs = null_safe_join(
        docs, duplicate_ids.filter("kept"), ["doc_id"], "left_semi"
    )
    rank_col = unique_column_name(docs, "place")
    ranked_docs = tied_docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return unique_docs.union(ranked_docs.filter(F.col(rank_col) == 1).drop(rank_col))


def _compute_sketch(text: bytes, rule: SimilarityRule) -> tuple:
    shingles = rule.shingles(text)
    return (
        len(shingles),
        hashlib.sha256(shingles).digest()[:16],
        rule.signature(shingles) if len(shingles) else None,
    )


def _with_component_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    rows_with_roots = rows.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return rows_with_roots.withColumn(
        "component_id", F.coalesce("root", "doc_id")
    ).drop("root")


def _find_component_roots(
    texts: DataFrame,
    distinct_sketches: DataFrame,
    rule: SimilarityRule,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Find connected components among the representatives of the distinct shingle sets."""
    buckets = store(_build_candidate_buckets(distinct_sketches, rule, store))
    members = store(broadcast_if_small(buckets).join(texts, "doc_id"))
    num_blocks = _block_count(F.sum("weight"), F.max("weight"), block_shingles)
    bucket_sizes = store(buckets.groupBy("pivot").agg(num_blocks.alias("blocks")))

    pivot_blocks = F.when(F.col("doc_id") == F.col("pivot"), _range(0, F.col("blocks")))
    block = F.explode(
        pivot_blocks.otherwise(F.array(_assign_block(F.col("blocks"))))
    ).alias("block")
    block_members = null_safe_join(members, bucket_sizes, ["pivot"]).select(
        "pivot", block, "doc_id", "data"
    )
    roots = find_connected_components(
        _join_tiles(
            block_members.select("pivot", *["block"] * 3, "doc_id", "data"), rule
        ),
        store,
    )

    candidates = _with_component_id(
        null_safe_join(
            members, bucket_sizes.filter("blocks > 1"), ["pivot"], "left_semi"
        ),
        roots,
    )
    unresolved_buckets = store(
        _find_multi_component_buckets(candidates, block_shingles)
    )
    if not unresolved_buckets.filter(F.col("outer") > _UNSCREENED_BLOCKS).isEmpty():
        candidates = _prune_candidates(
            null_safe_join(candidates, unresolved_buckets, ["pivot"], "left_semi"),
            rule,
            store,
        )
        unresolved_buckets = store(
            _find_multi_component_buckets(candidates, block_shingles)
        )
    if unresolved_buckets.isEmpty():
        return roots
    cross_block_edges = _join_tiles(
        _build_block_pairs(null_safe_join(candidates, unresolved_buckets, ["pivot"])),
        rule,
    )
    return find_connected_components(roots.union(cross_block_edges), store)


def _build_candidate_buckets(
    sketches: DataFrame, rule: SimilarityRule, store: Store
) -> DataFrame:
    """Map each ``doc_id`` to the ``pivot`` of every posting list in its prefix, with a ``weight`` for block sizing."""
    coordinates = sketches.select(
        "doc_id", "n_shingles", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "doc_id", "n_shingles", F.xxhash64("coordinate", "value").alias("list")
    )
    shared_lists = (
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct("length", "list")))[
        "list"
    ].alias("lists")
    per_doc = null_safe_join(postings, shared_lists, ["list"]).groupBy(
        "doc_id", "n_shingles"
    )
    per_doc = per_doc.agg(sorted_lists, F.sum("length").alias("company")).filter(
        F.size("lists") >= rule.matches
    )

    # Singleton lists always sort first, so the rest of the prefix is all but the last ``matches - 1`` shared lists.
    prefix = F.explode(F.slice("lists", 1, F.size("lists") - rule.matches + 1)).alias(
        "list"
    )
    weight = (F.col("n_shingles") + rule.coordinates).alias("weight")
    prefixes = store(per_doc.select("doc_id", "company", weight, prefix))
    pivots = prefixes.groupBy("list").agg(
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot"), F.count("*")
    )
    pivots = pivots.toDF("list", "pivot", "length").filter("length > 1")
    return (
        null_safe_join(prefixes, pivots, ["list"])
        .select("pivot", "doc_id", "weight")
        .distinct()
    )


def _find_multi_component_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return multi-component buckets with their largest (``main``) component and block counts outside and inside it."""
    by_component = members.groupBy("pivot", "component_id")
    return (
        by_component.agg(
            F.sum("weight").alias("weight"), F.max("weight").alias("heaviest")
        )
        .groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "component_id"))["component_id"].alias("main"),
            _block_count(
                F.sum("weight") - F.max("weight"), F.max("heaviest"), block_shingles
            ).alias("outer"),
            _block_count(F.max("weight"), F.max("heaviest"), block_shingles).alias(
                "inner"
            ),
        )
        .filter(F.col("outer") > 0)
    )


def _prune_candidates(
    members: DataFrame, rule: SimilarityRule, store: Store
) -> DataFrame:
    """Drop members that cannot match another component, such as pages that only share a template.

    Uses an upper bound on Jaccard similarity. For a cross-component pair, the intersection contains only shingles
    found in multiple components. The union contains all of the member's shingles, plus those of the other document
    that are exclusive to its component.
    """
    members = members.withColumn("text", F.xxhash64("data"))
    join_keys = ["doc_id", "text"]
    texts = members.select(*join_keys, "component_id", "data").distinct()
    shingle_sets = add_computed_columns(
        texts,
        [F.col("data")],
        lambda batch: zip(map(rule.shingles, batch)),
        "shingles array<long>",
    )
    doc_shingles = store(
        shingle_sets.select(
            *join_keys, "component_id", F.explode("shingles").alias("shingle")
        )
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_spread")
    )
    per_doc = null_safe_join(doc_shingles, shingle_flags, ["shingle"]).groupBy(
        *join_keys
    )
    member_stats = store(
        members.join(
            per_doc.agg(
                F.count_if("is_spread").alias("spread"), F.count("*").alias("n")
            ),
            join_keys,
        )
    )
    min_exclusive_counts = member_stats.groupBy("pivot").agg(
        F.min(F.col("n") - F.col("spread")).alias("least_own")
    )
    can_match = 100 * F.col("spread") >= rule.percent * (
        F.col("n") + F.col("least_own")
    )
    return null_safe_join(member_stats, min_exclusive_counts, ["pivot"]).filter(
        can_match
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block outside the main component with itself and all later blocks. Main component blocks come last."""
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block = F.col("block")
    block_id = F.when(
        F.col("component_id") == F.col("main"), n_outer + _assign_block(n_inner)
    ).otherwise(_assign_block(n_outer))
    paired_block_id = F.explode(
        _range(0, F.when(block < n_outer, n_outer + n_inner).otherwise(n_outer))
    )
    block_pairs = members.withColumn("block", block_id).withColumn(
        "partner", paired_block_id
    )
    tile_key = ["pivot", F.least(block, "partner"), F.greatest(block, "partner")]
    return block_pairs.select(*tile_key, block, "component_id", "data")


def _join_tiles(rows: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return spanning edges between labels within each tile, given rows of tile key, block, label and text."""
    tiles = (
        rows.toDF(*_TILE, "block", "label", "data")
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "block")
    )
    return map_rows(
        tiles, partial(_find_spanning_edges, rule=rule), "node long, root long"
    )


def _find_spanning_edges(
    rows: Iterable[tuple], rule: SimilarityRule
) -> Iterator[tuple[int, int]]:
    for (pivot, probing_block, _), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
        # Probe with the pivot first: it matches the most members, so more of the later probes can be skipped.
        members = sorted(
            (row[3:] for row in tile_rows if row[5].strip()),
            key=lambda row: (row[0], row[1] != pivot),
        )
        blocks, labels, texts = zip(*members)
        roots = SignatureIndex(texts, rule).join(
            np.array(labels), blocks.count(probing_block)
        )
        yield from {
            (label, root)
            for label, root in zip(labels, roots.tolist())
            if label != root
        }


def _block_count(
    total_weight: Column, max_weight: Column, block_shingles: int
) -> Column:
    """Return the number of blocks needed, sizing each to fit several texts regardless of their length."""
    return F.ceil(
        total_weight / F.greatest(F.lit(block_shingles), _FEWEST_PER_BLOCK * max_weight)
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _range(start: int, end: Column) -> Column:
    return F.sequence(F.lit(start).cast("long"), end - 1)
