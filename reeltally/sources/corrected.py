"""A merge-on-read table for data that is too large to rewrite whenever a few rows change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from reeltally.operators.joins import null_safe_join
from reeltally.schema import LONG, extend
from reeltally.sources import files
from reeltally.sources.partitioned import PartitionedTable, PartitionValues

REVISIONS_PER_COMPACTION = 24


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``base`` table, unique on ``keys``, merged at read time with a log of uncompacted changes.

    The change log is stored under ``_corrections``, partitioned by the base table's first partition column and by
    revision number. The latest revision takes precedence, so writes are idempotent and their cost depends only on
    the changed rows. A plain Parquet reader sees only the base table.
    """

    base: PartitionedTable
    keys: tuple[str, ...]
    settle_after: int = REVISIONS_PER_COMPACTION

    @property
    def corrections(self) -> PartitionedTable:
        """The change log of new row versions and tombstones (flagged by ``removed``)."""
        base = self.base
        log_schema = extend(self.base.schema, removed=BooleanType(), revision=LONG)
        return PartitionedTable(
            base.spark,
            f"{base.path}/_corrections",
            log_schema,
            (base.partition_by[0], "revision"),
        )

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``. Unchanged partitions skip the merge."""
        changed = set(self.corrections.slices())
        requested = (
            changed.union(self.base.slices()) if partitions is None else set(partitions)
        )
        changed &= requested
        base_only_df = self.base.read(requested - changed)
        if not changed:
            return base_only_df
        changes_df = self.corrections.read(changed)
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*changes_df.columns), "revision").alias("row")
        )
        unchanged_df = null_safe_join(
            self.base.read(changed), changes_df.select(*self.keys), self.keys, "anti"
        )
        return base_only_df.union(unchanged_df).union(
            latest_df.select("row.*")
            .filter(~F.col("removed"))
            .select(base_only_df.columns)
        )

    def correct(self, changes_df: DataFrame, tombstone_col: str | None = None) -> None:
        """Upsert ``changes_df`` by key, treating rows where ``tombstone_col`` is true as deletes.
        A partition is compacted once it has accumulated ``settle_after`` revisions."""
        revision = 1 + max(
            (max(revisions) for revisions in self._revisions().values() if revisions),
            default=0,
        )
        metadata_cols = {
            "removed": F.col(tombstone_col) if tombstone_col else F.lit(False),
            "revision": F.lit(revision),
        }
        self.corrections.append(changes_df.withColumns(metadata_cols))
        self.settle(
            [
                value
                for value, revisions in self._revisions().items()
                if len(revisions) >= self.settle_after
            ]
        )

    def settle(self, partitions: PartitionValues | None = None) -> None:
        """Compact the change log into the base table, optionally limited to ``partitions``."""
        self.base.recover()
        partitions = (
            self.corrections.slices() if partitions is None else list(partitions)
        )
        if partitions:
            self.base.replace(self.read(partitions), partitions)
            self.corrections.detach(partitions, self.base.retirement_folder())

    def _revisions(self) -> dict[str | None, list[int]]:
        log = self.corrections
        by_partition = {
            value: files.list_partition_values(
                log.spark, log.slice_path(value), "revision"
            )
            for value in log.slices()
        }
        return {
            value: list(map(int, revisions))
            for value, revisions in by_partition.items()
        }
