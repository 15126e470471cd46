"""Time-ordered running aggregates and lags per key, without sorting a hot key in a single task.

Sampling finds the hot keys and the time boundaries that split their rows into equal slices. Each slice is
windowed independently, seeded with a *carry-over* row that summarizes all earlier slices. A *hot timestamp*,
one that fills a slice by itself (e.g. a burst of duplicates), is split further. Rows are shuffled once either
way, and the sample affects only load balancing, never the result.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.operators.skew import find_hot_keys, key_hash_in, sample_for_skew
from reeltally.session import get_shuffle_partitions

_SAMPLED_ROWS_PER_SLICE = 5
_SLICES_PER_TASK = 8
_MAX_SLICES = 20_000

# Epoch microseconds are clamped to this bound so that doubles represent them exactly. Null timestamps sort first.
_MAX_EPOCH_MICROS = 2**52

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Timelines:
    """Skew-aware window operations over rows partitioned by ``keys`` and ordered by ``timestamp``.

    ``busy`` holds the hot key hashes and ``cuts`` the timestamp quantiles of their rows.
    """

    keys: tuple[str, ...]
    busy: tuple[int, ...] = ()
    cuts: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Timelines":
        """Sample ``df`` to find its hot keys and their slice boundaries."""
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(tuple(keys))
        supported_slices = math.ceil(sum(hot_keys.values()) / _SAMPLED_ROWS_PER_SLICE)
        num_slices = min(
            supported_slices,
            _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            _MAX_SLICES,
        )
        sampled_times = (
            sample_for_skew(df)
            .filter(key_hash_in(keys, hot_keys))
            .select(_clamped_epoch_micros().alias("time"))
        )
        boundaries = sampled_times.approxQuantile(
            "time", [i / num_slices for i in range(num_slices + 1)], 0.25 / num_slices
        )
        return cls(tuple(keys), tuple(hot_keys), tuple(map(int, boundaries)))

    def running(
        self, df: DataFrame, output_col: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add ``output_col``, the running sum, minimum or maximum of ``value`` per key in timestamp order.

        Rows with equal timestamps are all included and get the same result. Null timestamps sort first.
        """
        if not self.busy:
            running_window = Window.partitionBy(*self.keys).orderBy("timestamp")
            return df.withColumn(output_col, aggregate(value).over(running_window))

        sliced = self._sliced(df).withColumns(
            {output_col: value, "_flood": self._is_flood()}
        )
        slices = sliced.filter(self._is_busy()).groupBy(*self.keys, "_slice", "_flood")
        # Salt hot timestamps by input partition ID. Each shard receives the aggregate for the whole timestamp.
        is_hot_timestamp = F.col("_flood")
        num_partitions = get_shuffle_partitions(df.sparkSession)
        inclusive_agg = aggregate(output_col).over(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        carry_over = (
            slices.agg(aggregate(output_col).alias(output_col))
            .withColumn(
                output_col,
                F.when(is_hot_timestamp, inclusive_agg).otherwise(
                    aggregate(output_col).over(_preceding_slices_window(self.keys))
                ),
            )
            .withColumn(
                "_part",
                F.explode_outer(
                    F.when(
                        is_hot_timestamp,
                        F.sequence(F.lit(0), F.lit(num_partitions - 1)),
                    )
                ),
            )
        )
        data_cols = {
            output_col: F.when(~is_hot_timestamp, F.col(output_col)),
            "_part": F.when(is_hot_timestamp, F.spark_partition_id() % num_partitions),
        }
        running_window = Window.partitionBy(*self.keys, "_slice", "_part").orderBy(
            "_own", "timestamp"
        )
        seeded = _union_carried_rows(sliced.withColumns(data_cols), carry_over)
        return (
            seeded.withColumn(output_col, aggregate(output_col).over(running_window))
            .filter("_own")
            .select(*df.columns, output_col)
        )

    def steps(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return each key's distinct ``timestamp, value_col`` pairs, with the preceding pair as ``previous``."""
        order_by = ("timestamp", value_col)
        df = df.select(*self.keys, *order_by)
        if self._floods():
            df = df.filter(~self._is_flood()).union(
                df.filter(self._is_flood()).distinct()
            )
        if self.busy:
            lagged = with_previous(
                self._sliced(df), self.keys, order_by, self._is_busy()
            ).drop("_slice")
        else:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            lagged = df.withColumn("previous", F.lag(F.struct(*order_by)).over(window))
        # Remaining duplicates are adjacent after sorting, so they can be dropped without another shuffle.
        return lagged.filter(~F.struct(*order_by).eqNullSafe(F.col("previous")))

    def _is_busy(self) -> Column:
        return key_hash_in(self.keys, self.busy)

    def _floods(self) -> list[int]:
        """Return the timestamps that span multiple quantiles, except clamped values, which may cover many times."""
        return [
            time
            for time, count in Counter(self.cuts).items()
            if count > 1 and abs(time) != _MAX_EPOCH_MICROS
        ]

    def _is_flood(self) -> Column:
        return self._is_busy() & _clamped_epoch_micros().isin(self._floods())

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, a time-ordered index for hot keys and null otherwise. Hot timestamps get their own slices."""
        splits = sorted(
            {
                -math.inf,
                -_MAX_EPOCH_MICROS,
                *self.cuts,
                *(time + 1 for time in self._floods()),
                math.inf,
            }
        )
        bucketizer = Bucketizer(splits=splits, inputCol="_time", outputCol="_slice")
        return bucketizer.transform(
            df.withColumn("_time", F.when(self._is_busy(), _clamped_epoch_micros()))
        ).drop("_time")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_sliced: Column | None = None,
) -> DataFrame:
    """Add ``previous``, the ``order_by`` columns of the key's preceding row, sorting each ``_slice`` separately.

    ``_slice`` must be non-decreasing along ``order_by``. ``is_sliced`` optionally selects the keys with several slices.
    """
    struct_df = df.withColumn("_row", F.struct(*order_by))
    slices = (struct_df if is_sliced is None else struct_df.filter(is_sliced)).groupBy(
        *keys, "_slice"
    )
    carry_over = slices.agg(F.max("_row").alias("_row")).withColumn(
        "_row", F.max("_row").over(_preceding_slices_window(keys))
    )
    previous = F.lag("_row").over(
        Window.partitionBy(*keys, "_slice").orderBy("_own", *order_by)
    )
    return (
        _union_carried_rows(struct_df, carry_over)
        .withColumn("previous", previous)
        .filter("_own")
        .select(*df.columns, "previous")
    )


def _clamped_epoch_micros() -> Column:
    micros = F.unix_micros("timestamp")
    clamped = F.greatest(
        F.least(micros, F.lit(_MAX_EPOCH_MICROS)), F.lit(-_MAX_EPOCH_MICROS)
    )
    return F.when(micros.isNull(), -_MAX_EPOCH_MICROS - 1).otherwise(clamped)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _union_carried_rows(df: DataFrame, carry_over: DataFrame) -> DataFrame:
    """Union data rows with carry-over rows. Ordering by ``_own`` puts the carry-over row first in its slice."""
    data_rows = df.withColumn("_own", F.lit(True))
    return data_rows.unionByName(
        carry_over.withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
