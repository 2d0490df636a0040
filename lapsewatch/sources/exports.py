"""Export tables of lines to the directory layout that the text jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.dates import DayWindow, day_text
from lapsewatch.sources.location import Location


def export_lines(table: DataFrame, target: Location) -> None:
    """Write the ``line`` column, unchanged, to a new text directory."""
    table.select("line").write.text(str(target))


def export_log(
    table: DataFrame, target: Location, window: DayWindow | None = None
) -> None:
    """Write ``line`` partitioned by delivery day (``dt``), optionally filtered to ``window``."""
    if window is not None:
        table = table.where(
            col("dt").between(day_text(window.first), day_text(window.end))
        )
    table.select("dt", "line").write.partitionBy("dt").text(str(target))
