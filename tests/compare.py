"""Helpers to compare Spark and DuckDB results as multisets of rows, and to inspect Spark plans and stage metrics."""

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "user_events",
    "event_messages",
    "stored_metrics",
    "movie_ratings",
    "user_accounts",
    "movie_catalog",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalise_types(table: pa.Table) -> pa.Table:
    """Cast timestamps to microseconds and strings to one Arrow type, so comparisons ignore the representation."""

    def normalise_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return (
            pa.string()
            if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
            else dtype
        )

    return table.cast(
        pa.schema([(field.name, normalise_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalise_types(actual)
    expected = _normalise_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row}, expected {expected_row}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_tables(actual.toArrow(), pa.table(connect(data_dir).sql(sql)))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read`` and ``shuffled`` by the block's stages. It is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    counts = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    empty_list = spark._jvm.java.util.ArrayList()
    stages_desc = store.stageList(
        empty_list, False, False, getattr(store, "stageList$default$4")(), empty_list
    ).iterator()
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() >= first_stage_id
    ):
        counts.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
