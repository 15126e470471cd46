"""Generators that explode each row into a small, bounded number of rows, so one pass can feed several groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Emit one row per mapping of column names to values."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def explode_symmetric_pair(
    left: Column, right: Column, names: tuple[str, str]
) -> Column:
    """Emit both ``(left, right)`` and ``(right, left)``, using ``names`` as the column names."""
    return explode_rows(
        dict(zip(names, (left, right))), dict(zip(names, (right, left)))
    )


def explode_with_total(name: str) -> Column:
    """Emit the column's value if it is not null, plus a null that represents the rollup total."""
    return F.explode(F.array_distinct(F.array(name, F.lit(None))))
