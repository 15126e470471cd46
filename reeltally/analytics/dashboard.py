"""Queries for the dashboard panels. Each function operates on cells (rows) of the metrics table."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.generators import explode_rows
from reeltally.functions.measures import (
    cell_rating,
    round_for_display,
    headline_figures,
    mean_rating,
    total,
)
from reeltally.functions.predicates import all_not_null
from reeltally.operators.ranking import top_n
from reeltally.schema import CELL, RATING_RANGE

# The option that disables a filter, the default top-N size and the number of rating histogram bins.
ALL_OPTION = "All"
DEFAULT_TOP_N = 10
RATING_BINS = 5

FILTER_COLUMNS = ("country", "device")


def has_data(cells: DataFrame) -> bool:
    """Return whether ``cells`` contains any rows."""
    return not cells.isEmpty()


def latest_event_date(cells: DataFrame) -> Column:
    """Return the latest ``event_date`` in ``cells`` as a scalar subquery."""
    return cells.agg(F.max("event_date")).scalar()


def filter_latest_day(cells: DataFrame) -> DataFrame:
    """Filter cells to the latest date."""
    return cells.filter(F.col("event_date") == latest_event_date(cells))


def filter_cells(
    cells: DataFrame, country: str | None = ALL_OPTION, device: str | None = ALL_OPTION
) -> DataFrame:
    """Filter cells by country and device. ``'All'`` or ``None`` disables a filter."""
    for name, value in zip(FILTER_COLUMNS, (country, device)):
        if value not in (ALL_OPTION, None):
            cells = cells.filter(F.col(name) == value)
    return cells


def filter_options(cells: DataFrame) -> DataFrame:
    """Return the country and device filter options, each numbered in ascending order with nulls last."""
    options = cells.unpivot(
        [], list(FILTER_COLUMNS), "filter_name", "option_value"
    ).distinct()
    filter_window = Window.partitionBy("filter_name").orderBy(
        F.asc_nulls_last("option_value")
    )
    return options.select(
        "filter_name", F.row_number().over(filter_window).alias("place"), "option_value"
    )


def headline_kpis(cells: DataFrame, weighted: bool = False) -> DataFrame:
    """Return one row with views, hours watched, average rating and watchlist adds, rounded to two decimals."""
    kpis = cells.agg(*headline_figures(weighted))
    return kpis.withColumns(
        {name: round_for_display(name) for name in ("total_hours", "avg_rating")}
    )


def daily_kpis(cells: DataFrame) -> DataFrame:
    """Compute unrounded headline KPIs per day and flag the latest day."""
    kpis = (
        cells.filter(all_not_null("event_date"))
        .groupBy("event_date")
        .agg(*_kpi_aggregations())
    )
    return kpis.withColumn(
        "is_latest",
        F.col("event_date") == F.max("event_date").over(Window.partitionBy()),
    )


def kpi_cube(cells: DataFrame) -> DataFrame:
    """Compute unrounded headline KPIs per day and filter combination. A null dimension means no filter."""
    grouping_sets = [
        ["event_date", *dims]
        for dims in (FILTER_COLUMNS, FILTER_COLUMNS[:1], FILTER_COLUMNS[1:], ())
    ]
    selectable = [
        F.col(name).isNotNull() | (F.grouping(name) == 1) for name in FILTER_COLUMNS
    ]
    return (
        cells.filter(all_not_null("event_date"))
        .groupingSets(grouping_sets, "event_date", *FILTER_COLUMNS)
        .agg(*_kpi_aggregations(), F.least(*selectable).alias("selectable"))
        .filter("selectable")
        .drop("selectable")
    )


def views_by(cells: DataFrame, column: str) -> DataFrame:
    """Sum views by ``column`` (country or device), excluding null keys."""
    return cells.filter(all_not_null(column)).groupBy(column).agg(total("total_views"))


def device_share(cells: DataFrame) -> DataFrame:
    """Return views per device and each device's share of the total."""
    device_views = views_by(cells, "device")
    return device_views.withColumn(
        "view_share", F.try_divide("total_views", _total_views_subquery(device_views))
    )


def top_cells(cells: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` cells by views, breaking ties on the other columns. A movie may appear more than once."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in CELL.names if name != "total_views"
    ]
    return top_n(cells.select(CELL.names), n, [F.desc("total_views"), *tiebreakers])


def top_movies(cells: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` movies by total views, with average rating and watchlist adds."""
    movies = cells.filter(all_not_null("movie_id")).groupBy("movie_id")
    movies = movies.agg(total("total_views"), mean_rating(), total("watchlist_count"))
    return top_n(movies, n, [F.desc("total_views"), "movie_id"])


def rating_bin(
    bins: int = RATING_BINS, rating_range: tuple[int, int] = RATING_RANGE
) -> Column:
    """Assign a cell's rating to one of ``bins`` equal-width bins: 0 if below the range, the last bin if above it."""
    low, high = rating_range
    # Exact fractions ensure that a rating on a bin edge, such as 3.4, falls in the bin that starts there.
    lower_edges = [float(low + Fraction(high - low, bins) * i) for i in range(bins)]
    return sum((cell_rating() >= edge).cast("int") for edge in lower_edges)


def rating_histogram(
    cells: DataFrame,
    bins: int = RATING_BINS,
    rating_range: tuple[int, int] = RATING_RANGE,
) -> DataFrame:
    """Count the rated cells in each rating bin."""
    rated_cells = cells.filter(all_not_null("avg_rating") & ~F.isnan("avg_rating"))
    return rated_cells.groupBy(rating_bin(bins, rating_range).alias("rating_bin")).agg(
        F.count("*").alias("cells")
    )


def watchlist_vs_rating(cells: DataFrame) -> DataFrame:
    """Return one point per cell for the scatter plot of watchlist adds against rating."""
    return cells.select("avg_rating", "watchlist_count", "total_views", "country")


def country_engagement(cells: DataFrame, weighted: bool = False) -> DataFrame:
    """Aggregate views, seconds watched, average rating and watchlist adds by country."""
    aggregations = [
        total("total_views"),
        total("total_duration"),
        mean_rating(weighted),
        total("watchlist_count"),
    ]
    return cells.filter(all_not_null("country")).groupBy("country").agg(*aggregations)


def panels(cells: DataFrame) -> DataFrame:
    """Build one day's summary panels as a single table: total, country, device, rating bin and top ten cells."""
    cells = cells.withColumn("avg_rating", cell_rating())
    labels = {
        "total": F.lit(ALL_OPTION),
        "country": F.col("country"),
        "device": F.col("device"),
        "rating": rating_bin().cast("string"),
    }
    panel_labels = explode_rows(
        *[{"panel": F.lit(panel), "label": label} for panel, label in labels.items()]
    )
    panel_rows = (
        cells.withColumn("movie_id", F.lit(None))
        .select("*", panel_labels)
        .filter(all_not_null("label"))
    )
    top_rows = top_cells(cells).withColumns(
        {"panel": F.lit("top"), "label": F.col("place").cast("string")}
    )
    kpis = (
        panel_rows.unionByName(top_rows, allowMissingColumns=True)
        .groupBy("panel", "label", "event_date", "movie_id")
        .agg(*_kpi_aggregations())
    )
    display_columns = {
        name: F.when(F.col("panel") == "total", round_for_display(name)).otherwise(
            F.col(name)
        )
        for name in ("total_hours", "avg_rating")
    }
    return kpis.withColumns(
        {
            **display_columns,
            "view_share": F.try_divide("total_views", _total_views_subquery(cells)),
        }
    )


def _kpi_aggregations() -> list[Column]:
    return [F.count("*").alias("cells"), *headline_figures()]


def _total_views_subquery(df: DataFrame) -> Column:
    return df.agg(F.sum("total_views")).scalar()
