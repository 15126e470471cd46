"""Hot key detection. Operators spread hot keys across tasks, which affects load balancing but never results."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.reeltally.busyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 25_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a sample of ``df`` just large enough to detect its hot keys."""
    return df.sample(
        min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(df)), seed=0
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its sampled row count, keeping at most the ``_MAX_HOT_KEYS`` most frequent."""
    min_count = min(_SAMPLED_ROWS_PER_HOT_KEY, _get_hot_key_threshold(df))
    counts = (
        sample_for_skew(df)
        .groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") >= min_count)
    )
    return dict(counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS))


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Test whether the hash of ``keys`` is in ``hashes``. Uses a SQL string so a long list takes one JVM call."""
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
