"""Grid aggregations for the case map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from epitally.functions.sphere import has_valid_coordinates
from epitally.sources.feeds import read_series


def map_grid_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly new cases per grid cell at three zoom levels."""
    return aggregate_weekly_grid(read_series(spark, data_dir, "confirmed"))


def aggregate_weekly_grid(
    series: DataFrame, cell_sizes_degrees: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Sum new cases and count reporting locations by week and grid cell.

    Series without valid coordinates are excluded. Each series is first reduced to one row per week,
    so a plain count gives distinct locations.
    """
    daily_increases = [
        f"get(totals, monday + {day}) - get(totals, monday + {day - 1})"
        for day in range(7)
    ]
    weekly_cases = (
        series.filter(has_valid_coordinates())
        .selectExpr(
            "*",
            "explode(sequence(-weekday(first_date), size(totals) - 1, 7)) AS monday",
        )
        .filter(f"coalesce({', '.join(daily_increases)}) IS NOT NULL")
        .selectExpr(
            "latitude",
            "longitude",
            "date_add(first_date, monday) AS week_start",
            " + ".join(f"nvl({increase}, 0)" for increase in daily_increases)
            + " AS new_cases",
        )
    )
    return (
        weekly_cases.withColumn(
            "square_degrees", explode(lit(list(cell_sizes_degrees)))
        )
        .groupBy(
            "square_degrees",
            expr("int(floor(latitude / square_degrees)) AS grid_row"),
            expr("int(floor(longitude / square_degrees)) AS grid_col"),
            "week_start",
        )
        .agg(expr("sum(new_cases) AS new_cases"), expr("count(*) AS locations"))
    )
