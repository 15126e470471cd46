"""A Snappy-compressed Parquet table with Hive-style partitioning, updated one whole partition at a time."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from reeltally.operators.joins import null_safe_join
from reeltally.operators.skew import key_hash_in
from reeltally.schema import TIMESTAMP, LONG, TEXT, make_schema
from reeltally.session import get_shuffle_partitions, with_settings
from reeltally.sources import files, tables
from reeltally.sources.workspace import cached

# Optional column that assigns each row to an output file within its partition.
FILE_NUMBER = "file_number"

_SPREAD_LEVELS = 2
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE = make_schema(
    path=TEXT, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)
# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Each task reads a single file, and so a single partition. With a spare concurrent writer, Spark skips the sort.
_COPY_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

PartitionValues = Iterable[str | None]


class IncompleteCommitError(RuntimeError):
    """Raised when a table has a pending commit, so a read could miss rows."""


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer partitioned table with an explicit schema.

    A *slice* is a top-level partition, identified by the string value of the first partition column (a date or a
    number). The ``partitions`` arguments take these values. Jobs list and read only the partitions they touch.

    Each commit is written once, in its final layout, under ``_staged``, and its directories are then renamed into
    place. Replaced directories are archived under ``_retired``, which readers ignore. Tables holding personal data
    have one partition column and set ``keeps_retired`` to false, so Spark overwrites their partitions from staging.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    keeps_retired: bool = True

    def slices(self) -> list[str | None]:
        """List the top-level partition values that have a directory."""
        return self._slices_in(self.path)

    def slice_path(self, value: str | None) -> str:
        """Return the directory of a top-level partition."""
        return f"{self.path}/{self._folder(value)}"

    def slices_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct top-level partition values in ``df``: at most one per calendar day or bucket."""
        return [
            row[0]
            for row in df.select(F.col(self.partition_by[0]).cast("string"))
            .distinct()
            .collect()
        ]

    def read(
        self, partitions: PartitionValues | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions``. A missing table reads as empty; other errors raise.

        ``with_file`` adds a ``file_path`` column with each row's source file.
        """
        df = self._scan(
            "parquet",
            self.schema,
            partitions,
            make_schema(_metadata=make_schema(file_path=TEXT)),
        )
        return df.select(
            *self.schema.names, *(["_metadata.file_path"] if with_file else [])
        )

    def data_files(self, partitions: PartitionValues | None = None) -> DataFrame:
        """List the partition values, ``path`` and ``length`` of each data file without opening it."""
        listing_schema = StructType(
            _FILE.fields + [self.schema[name] for name in self.partition_by]
        )
        return self._scan(
            "binaryFile", listing_schema, partitions, make_schema()
        ).select(*self.partition_by, "path", "length")

    def row_count(self, partitions: PartitionValues) -> int:
        """Count the rows in ``partitions`` using only the Parquet footers."""
        if not (existing := set(partitions) & set(self.slices())):
            return 0
        spark = with_settings(self.spark.range(0), _FOOTER_COUNT_SETTINGS).sparkSession
        return (
            PartitionedTable(spark, self.path, self.schema, self.partition_by)
            .read(existing)
            .count()
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Normalize to null any partition values that are stored in the null partition, such as empty strings."""
        string_cols = [
            name for name in self.partition_by if self.schema[name].dataType == TEXT
        ]
        return df.withColumns(
            {
                name: F.when(~F.col(name).isin("", _NULL_PARTITION), F.col(name))
                for name in string_cols
            }
        )

    def setting(self, name: str, initial: str | None = None) -> str | None:
        """Return a table property, persisting ``initial`` as its value if it is unset."""
        return files.setting(self.spark, f"{self.path}/_settings", name, initial)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self.recover()
        self._write(df, self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows whose ``keys`` do not yet exist in their top-level partition."""
        self.recover()
        if self.slices():
            df = null_safe_join(
                df, self.read(self.slices_of(df)).select(*keys), keys, "anti"
            )
        self._write(df, self.path)

    def replace(self, df: DataFrame, partitions: PartitionValues = ()) -> None:
        """Overwrite the partitions present in ``df``, and clear any other data in ``partitions``.

        ``df`` may be read from this table. If the job fails mid-commit, :meth:`recover` completes the commit from
        staging, so no rows are lost.
        """
        self.recover()
        staging_dir = files.ScratchFolder(self.spark, f"{self.path}/_staged")
        self._write(df, f"{staging_dir.path}/rows")
        for value in set(partitions) & set(self.slices()):
            files.make_folder(
                self.spark, f"{staging_dir.path}/to_clear/{self._folder(value)}"
            )
        files.make_folder(self.spark, f"{staging_dir.path}/pending")
        self._publish(staging_dir.path)
        staging_dir.discard()

    def detach(
        self, partitions: PartitionValues, target_dir: str | None = None
    ) -> None:
        """Move ``partitions`` out of the table, one at a time, into ``target_dir`` (by default under ``_retired``)."""
        target_dir = target_dir or self.retirement_folder()
        for dir_name in map(self._folder, set(partitions) & set(self.slices())):
            files.move(
                self.spark, f"{self.path}/{dir_name}", f"{target_dir}/{dir_name}"
            )

    def retirement_folder(self) -> str:
        """Return a unique path for archiving obsolete files."""
        return f"{self.path}/_retired/{uuid.uuid4().hex}"

    def recover(self) -> None:
        """Complete any interrupted commit. Every write to the table calls this first."""
        if self._is_stream_sink():
            raise ValueError(
                f"{self.path} belongs to a stream's file sink, whose readers ignore other files"
            )
        for staging_path in self._pending_stages():
            self._publish(staging_path)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        shrinks: bool = False,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``merge_fn(existing_df, changes_df)``.

        Set ``shrinks`` if ``merge_fn`` may leave a partition empty. Entire top-level partitions are then rewritten.
        """
        self.recover()
        changes_df = self.as_stored(changes_df)
        if not self.slices():
            self.replace(
                merge_fn(tables.empty_dataframe(self.spark, self.schema), changes_df)
            )
            return
        with cached(changes_df):
            affected_partitions = self._partitions_of(changes_df)
            if not affected_partitions:
                return
            existing_df = self.read(affected_partitions.values())
            if not shrinks:
                # Unlike a join, a filter on the partition columns prunes all other partitions from the scan.
                existing_df = existing_df.filter(
                    key_hash_in(self.partition_by, affected_partitions)
                )
            self.replace(
                merge_fn(existing_df, changes_df),
                affected_partitions.values() if shrinks else (),
            )

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        tombstone_col: str | None = None,
    ) -> None:
        """Replace existing rows that match ``changes_df`` on ``keys``, and insert the remaining changes.

        A key must always map to the same partition. Rows where ``tombstone_col`` is true are treated as deletes.
        The operation is idempotent.
        """

        def apply_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            upserts_df = (
                incoming_df.filter(~F.col(tombstone_col))
                if tombstone_col
                else incoming_df
            )
            return null_safe_join(
                existing_df, incoming_df.select(*keys), keys, "anti"
            ).unionByName(upserts_df.select(existing_df.columns))

        self.merge(changes_df, apply_changes, shrinks=tombstone_col is not None)

    def _partitions_of(self, df: DataFrame) -> dict[int, str | None]:
        """Map the hash of each leaf partition in ``df`` to its top-level value: one entry per directory to commit."""
        partition_cols = [
            F.col(name).cast(self.schema[name].dataType) for name in self.partition_by
        ]
        return dict(
            df.select(F.xxhash64(*partition_cols), partition_cols[0].cast("string"))
            .distinct()
            .collect()
        )

    def _folder(self, value: str | None) -> str:
        return f"{self.partition_by[0]}={value or _NULL_PARTITION}"

    def _slices_in(self, path: str) -> list[str | None]:
        values = files.list_partition_values(self.spark, path, self.partition_by[0])
        return [None if value == _NULL_PARTITION else value for value in values]

    def _is_stream_sink(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def _pending_stages(self) -> list[str]:
        staging_paths = (
            f"{self.path}/_staged/{name}"
            for name in files.list_children(self.spark, f"{self.path}/_staged")
        )
        return [
            path
            for path in staging_paths
            if files.exists(self.spark, f"{path}/pending")
        ]

    def _scan(
        self,
        file_format: str,
        schema: StructType,
        partitions: PartitionValues | None,
        metadata_schema: StructType,
    ) -> DataFrame:
        if self._pending_stages():
            raise IncompleteCommitError(
                f"{self.path} is being changed; if that job has died, the next one will finish it"
            )
        reader = self.spark.read.format(file_format).schema(schema)
        existing = None if partitions is None else set(partitions) & set(self.slices())
        if existing == set() or not files.exists(self.spark, self.path):
            return tables.empty_dataframe(
                self.spark, StructType(schema.fields + metadata_schema.fields)
            )
        if existing is None:
            return reader.load(self.path)
        if self._is_stream_sink():
            # Load from the table root, since only the sink's metadata log there records which files were committed.
            partition_value = F.coalesce(
                F.col(self.partition_by[0]).cast("string"), F.lit(_NULL_PARTITION)
            )
            return reader.load(self.path).filter(
                partition_value.isin([value or _NULL_PARTITION for value in existing])
            )
        return reader.option("basePath", self.path).load(
            sorted(map(self.slice_path, existing))
        )

    def _publish(self, staging_path: str) -> None:
        """Commit a staged write. Safe to retry, because each step leaves only the remaining work in staging."""
        to_clear = self._slices_in(f"{staging_path}/to_clear")
        if self.keeps_retired:
            if to_clear:
                self.detach(to_clear)
                files.move(
                    self.spark, f"{staging_path}/to_clear", f"{staging_path}/cleared"
                )
            files.swap_in(
                self.spark,
                f"{staging_path}/rows",
                self.path,
                len(self.partition_by),
                self.retirement_folder(),
            )
        else:
            self._overwrite_from(
                f"{staging_path}/rows",
                set(to_clear) - set(self._slices_in(f"{staging_path}/rows")),
            )
        files.move(self.spark, f"{staging_path}/pending", f"{staging_path}/published")

    def _overwrite_from(
        self, staged_path: str, emptied_partitions: set[str | None]
    ) -> None:
        """Overwrite partitions in place from staged data.

        Dynamic overwrite skips partitions with no new rows, so each emptied partition is overwritten with a
        placeholder row, and only that row is archived.
        """
        partition_field = self.schema[self.partition_by[0]]
        values = F.lit(list(emptied_partitions)).cast(
            ArrayType(partition_field.dataType)
        )
        placeholders_df = self.spark.range(1).select(
            F.explode(values).alias(partition_field.name)
        )
        reader = with_settings(placeholders_df, _COPY_SETTINGS).sparkSession.read
        df = (
            reader.schema(self.schema)
            .parquet(staged_path)
            .unionByName(placeholders_df, allowMissingColumns=True)
        )
        self._write(
            df,
            self.path,
            mode="overwrite",
            laid_out=True,
            partitionOverwriteMode="dynamic",
        )
        self.detach(emptied_partitions)

    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "append",
        laid_out: bool = False,
        **options: str,
    ) -> None:
        df = self.as_stored(df)
        if FILE_NUMBER in df.columns:
            df = df.repartition(
                get_shuffle_partitions(self.spark), *self.partition_by, FILE_NUMBER
            )
        elif not laid_out:
            # Rebalance so that a small partition gets one task and one file, while a large one is split. Deeper levels
            # are left out of the key, so their parent directory is written by one task and committed in one rename.
            df = df.hint(
                "rebalance",
                get_shuffle_partitions(self.spark),
                *self.partition_by[:_SPREAD_LEVELS],
            )
        # Write cost depends on file count as well as size, so AQE must not coalesce small shuffle partitions.
        df = with_settings(
            df.select(self.schema.names),
            {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        )
        writer = df.write.partitionBy(*self.partition_by).options(
            **options, **files.write_options(self.spark, path)
        )
        writer.parquet(path, mode=mode, compression="snappy")
