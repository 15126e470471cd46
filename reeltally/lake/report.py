"""The report job, which writes all dashboard data for the latest day in the metrics table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from reeltally.analytics import dashboard
from reeltally.analytics.dashboard import ALL_OPTION
from reeltally.lake.metrics import read_latest_day
from reeltally.sources import tables
from reeltally.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """The four tables of a report, each read back from the directory of the same name."""

    options: DataFrame
    cells: DataFrame
    points: DataFrame
    panels: DataFrame


def write_report(
    table: PartitionedTable,
    path: str,
    country: str = ALL_OPTION,
    device: str = ALL_OPTION,
) -> Report:
    """Write the latest day's report to a new directory at ``path``.

    The filter options cover the whole day; the other tables are filtered by country and device. A missing or empty
    table produces an empty report and logs a warning.
    """
    latest_cells = read_latest_day(table)
    if not dashboard.has_data(latest_cells):
        log.warning(
            "%s holds no dated metrics; check that events are published and processed",
            table.path,
        )
    cells = tables.save(
        dashboard.filter_cells(latest_cells, country, device), f"{path}/cells"
    )
    return Report(
        options=tables.save(dashboard.filter_options(latest_cells), f"{path}/options"),
        cells=cells,
        points=tables.save(dashboard.watchlist_vs_rating(cells), f"{path}/points"),
        panels=tables.save(dashboard.panels(cells), f"{path}/panels"),
    )
