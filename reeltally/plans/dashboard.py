"""Dashboard queries over the stored metrics, one per panel."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import dashboard, rollup
from reeltally.plans.sql_parts import (
    KPI_AGGREGATES,
    MEAN_RATING,
    total,
    round_two_decimals,
)
from reeltally.sources import tables
from reeltally.sources.workspace import new_folder

NEWEST_CELLS = "(SELECT * FROM stored_metrics WHERE event_date = (SELECT max(event_date) FROM stored_metrics))"
CELL_PLACE = """row_number() OVER (
    ORDER BY total_views DESC, event_date, movie_id, country, device, total_duration, avg_rating, watchlist_count
)::INTEGER"""
RATING_BIN = """CASE WHEN isnan(avg_rating) THEN NULL WHEN avg_rating >= 4.2 THEN 5 WHEN avg_rating >= 3.4 THEN 4
    WHEN avg_rating >= 2.6 THEN 3 WHEN avg_rating >= 1.8 THEN 2 WHEN avg_rating >= 1 THEN 1
    WHEN avg_rating < 1 THEN 0 END"""

LATEST_FILTERED_METRICS_SQL = (
    f"SELECT * FROM {NEWEST_CELLS} WHERE country = 'US' AND device = 'web'"
)


def latest_filtered_metrics(
    spark: SparkSession, data_dir: str, country: str = "US", device: str = "web"
) -> DataFrame:
    """Return the latest day's metrics for one country and device; ``'All'`` disables a filter."""
    return dashboard.filter_cells(
        dashboard.filter_latest_day(tables.cells(spark, data_dir)), country, device
    )


FILTER_OPTIONS_SQL = f"""
    SELECT filter_name, row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INTEGER AS place,
        option_value
    FROM (
        SELECT 'country' AS filter_name, country AS option_value FROM {NEWEST_CELLS}
        UNION SELECT 'device', device FROM {NEWEST_CELLS}
    )
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country and device filter options for the latest day."""
    return dashboard.filter_options(
        dashboard.filter_latest_day(tables.cells(spark, data_dir))
    )


HEADLINE_KPIS_SQL = f"""
    SELECT total_views, {round_two_decimals("total_hours")} AS total_hours,
        {round_two_decimals("avg_rating")} AS avg_rating, watchlist_adds
    FROM (SELECT {KPI_AGGREGATES} FROM stored_metrics)
"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, hours watched, average rating and watchlist adds over the whole table."""
    return dashboard.headline_kpis(tables.cells(spark, data_dir))


WEIGHTED_HEADLINE_KPIS_SQL = f"""
    SELECT count(user_id) AS total_views, {round_two_decimals(total("duration_seconds") + " / 3600")} AS total_hours,
        {round_two_decimals("avg(rating)")} AS avg_rating, count(*) FILTER (watchlist_added) AS watchlist_adds
    FROM user_events
"""


def weighted_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs from archived events, weighting each cell's average rating by its rating count."""
    cells = rollup.daily_metrics(tables.events(spark, data_dir), with_weights=True)
    return dashboard.headline_kpis(cells, weighted=True)


VIEWS_BY_COUNTRY_SQL = f"""
    SELECT country, {total("total_views")} AS total_views FROM stored_metrics WHERE country IS NOT NULL GROUP BY 1
"""


def views_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views per country for the bar chart."""
    return dashboard.views_by(tables.cells(spark, data_dir), "country")


DEVICE_SHARE_SQL = f"""
    SELECT *, total_views / nullif(sum(total_views) OVER (), 0) AS view_share
    FROM (
        SELECT device, {total("total_views")} AS total_views
        FROM stored_metrics WHERE device IS NOT NULL GROUP BY 1
    )
"""


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's view count and share of views for the pie chart."""
    return dashboard.device_share(tables.cells(spark, data_dir))


TOP_CELLS_SQL = (
    f"SELECT {CELL_PLACE} AS place, * FROM stored_metrics QUALIFY place <= 10"
)


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (date, movie, country, device) cells by views; a movie can appear more than once."""
    return dashboard.top_cells(tables.cells(spark, data_dir))


TOP_MOVIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_views DESC, movie_id)::INTEGER AS place, *
    FROM (
        SELECT movie_id, {total("total_views")} AS total_views, {MEAN_RATING} AS avg_rating,
            {total("watchlist_count")} AS watchlist_count
        FROM stored_metrics WHERE movie_id IS NOT NULL GROUP BY 1
    )
    QUALIFY place <= 10
"""


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by views, one row per movie."""
    return dashboard.top_movies(tables.cells(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""
    SELECT {RATING_BIN} AS rating_bin, count(*) AS cells FROM stored_metrics WHERE NOT isnan(avg_rating) GROUP BY 1
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-bin histogram of per-cell average ratings."""
    return dashboard.rating_histogram(tables.cells(spark, data_dir))


WATCHLIST_VS_RATING_SQL = (
    "SELECT avg_rating, watchlist_count, total_views, country FROM stored_metrics"
)


def watchlist_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the scatter plot of watchlist adds against rating."""
    return dashboard.watchlist_vs_rating(tables.cells(spark, data_dir))


COUNTRY_ENGAGEMENT_SQL = f"""
    SELECT country, {total("total_views")} AS total_views, {total("total_duration")} AS total_duration,
        {MEAN_RATING} AS avg_rating, {total("watchlist_count")} AS watchlist_count
    FROM stored_metrics WHERE country IS NOT NULL GROUP BY 1
"""


def country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, watch time, average rating and watchlist adds by country."""
    return dashboard.country_engagement(tables.cells(spark, data_dir))


KPIS_FOR_EVERY_FILTER_SQL = f"""
    SELECT event_date, country, device, {KPI_AGGREGATES} FROM stored_metrics WHERE event_date IS NOT NULL
    GROUP BY event_date, CUBE (country, device)
    HAVING (country IS NOT NULL OR grouping(country) = 1) AND (device IS NOT NULL OR grouping(device) = 1)
"""


def kpis_for_every_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize KPIs for every day and filter combination so the dashboard only needs a lookup."""
    return tables.save(
        dashboard.kpi_cube(tables.cells(spark, data_dir)), new_folder(spark, "kpis")
    )
