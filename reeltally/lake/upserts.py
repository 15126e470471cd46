"""Tables maintained by upserts. ``change_kind`` records how each row was written; ``kept`` marks the initial load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.analytics.ratings import latest_ratings
from reeltally.functions.predicates import is_action
from reeltally.operators.joins import null_safe_join
from reeltally.schema import (
    CELL,
    CELL_KEY,
    TIMESTAMP,
    INT,
    TEXT,
    VIEWING_KEY,
    extend,
    make_schema,
)
from reeltally.sources.corrected import MergeOnReadTable
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.workspace import cached

# Default bucket count for tables partitioned by user. A table's count is fixed when it is created.
USER_BUCKETS = 16

_LATEST_RATING_SCHEMA = make_schema(
    user_id=TEXT,
    movie_id=TEXT,
    rating=INT,
    rated_at=TIMESTAMP,
    change_kind=TEXT,
    user_bucket=INT,
)


def user_bucket(table: MergeOnReadTable, buckets: int = USER_BUCKETS) -> Column:
    """Return the user's hash bucket in ``table``. ``buckets`` applies only if the table is new."""
    return F.pmod(
        F.xxhash64("user_id"), F.lit(int(table.base.setting("buckets", str(buckets))))
    ).cast("int")


def merged_cells_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a cells table partitioned by day only, so an empty country or device stays distinct from null."""
    return PartitionedTable(
        spark, path, extend(CELL, change_kind=TEXT), ("event_date",)
    )


def load_cells(cells: DataFrame, table: PartitionedTable) -> None:
    """Run the table's initial load from existing cells."""
    table.append(cells.withColumn("change_kind", F.lit("kept")))


def merge_cells(cells: DataFrame, table: PartitionedTable) -> None:
    """Upsert cells, replacing all existing rows with the same key."""

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        existing_keys = (
            existing.select(*CELL_KEY)
            .distinct()
            .withColumn("change_kind", F.lit("updated"))
        )
        changes = null_safe_join(incoming, existing_keys, CELL_KEY, "left").fillna(
            {"change_kind": "inserted"}
        )
        return null_safe_join(
            existing, incoming.select(*CELL_KEY), CELL_KEY, "anti"
        ).unionByName(changes)

    table.merge(cells, upsert)


def ratings_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of the latest rating per user and movie, hash-partitioned by user."""
    return MergeOnReadTable(
        PartitionedTable(spark, path, _LATEST_RATING_SCHEMA, ("user_bucket",)),
        VIEWING_KEY,
    )


def load_ratings(
    ratings: DataFrame, table: MergeOnReadTable, buckets: int = USER_BUCKETS
) -> None:
    """Run the table's initial load, keeping the latest rating per user and movie."""
    metadata_columns = {
        "user_bucket": user_bucket(table, buckets),
        "change_kind": F.lit("kept"),
    }
    table.base.append(latest_ratings(ratings).withColumns(metadata_columns))


def merge_ratings(events: DataFrame, table: MergeOnReadTable) -> None:
    """Upsert ``rate`` events, writing only changes. Prefer the later rating, then the higher, then the existing one."""
    table.base.recover()
    precedence = F.struct("rated_at", "rating")
    with cached(
        latest_ratings(events.filter(is_action("rate"))).withColumn(
            "user_bucket", user_bucket(table)
        )
    ) as incoming:
        existing = table.read(table.base.slices_of(incoming)).select(
            *VIEWING_KEY, precedence.alias("held")
        )
        joined = incoming.join(
            existing.join(incoming, list(VIEWING_KEY), "semi"),
            list(VIEWING_KEY),
            "left",
        )
        change_kind = F.when(F.col("held").isNull(), "inserted").when(
            precedence > F.col("held"), "updated"
        )
        table.correct(
            joined.withColumn("change_kind", change_kind).filter(
                change_kind.isNotNull()
            )
        )
