"""Per-location rates, growth metrics, rankings and milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_max, desc, expr, row_number

from epitally.functions.places import PLACE_COLUMNS, clean_places
from epitally.functions.series import increase_over_days, last_known, latest_increase
from epitally.operators.balance import rebalance_before_explode
from epitally.operators.joins import hint_sort_merge_join, null_safe_join
from epitally.operators.ordering import with_rank
from epitally.session import materialize
from epitally.sources.feeds import (
    Feed,
    common_calendar,
    days,
    read_feeds,
    read_lines,
    read_series,
    rename_place_columns,
)
from epitally.sources.tables import read_table

MILESTONES = {"first_case_date": 1, "date_100": 100, "date_1000": 1000}


def active_cases_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active cases, fatality rate and recovery rate per location and day."""
    return combine_measures(*read_feeds(spark, data_dir))


def with_outcomes(confirmed: Feed, deaths: Feed, recovered: Feed) -> DataFrame:
    """Join ``died`` and ``healed`` to the confirmed series, using each place's first feed lines."""
    calendar = common_calendar(confirmed)
    outcomes = (
        clean_places(deaths.daily(calendar).union(recovered.daily(calendar)))
        .groupBy(*PLACE_COLUMNS)
        .agg(
            expr(
                f"min_by(totals, line_id) FILTER (WHERE feed = '{deaths.name}') AS died"
            ),
            expr(
                f"min_by(totals, line_id) FILTER (WHERE feed = '{recovered.name}') AS healed"
            ),
        )
    )
    confirmed_series = clean_places(confirmed.daily())
    return null_safe_join(
        confirmed_series, hint_sort_merge_join(outcomes), PLACE_COLUMNS, "left"
    )


def combine_measures(confirmed: Feed, deaths: Feed, recovered: Feed) -> DataFrame:
    """Derive daily metrics from confirmed totals and each place's first deaths/recovered lines."""
    daily = days(
        rebalance_before_explode(with_outcomes(confirmed, deaths, recovered), "line_id")
    )
    return daily.selectExpr(
        "line_id",
        "report_date",
        "total AS confirmed",
        "get(died, day_no) AS deaths",
        "get(healed, day_no) AS recovered",
    ).selectExpr(
        "*",
        "confirmed - deaths - recovered AS active_cases",
        "IF(confirmed > 0, deaths / confirmed, NULL) AS fatality_rate",
        "IF(confirmed > 0, recovered / confirmed, NULL) AS recovery_rate",
        "nvl(confirmed < nvl(deaths, 0) + nvl(recovered, 0), false) AS is_impossible",
    )


def rolling_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day average, week-over-week growth and doubling time per location and day."""
    return compute_growth_metrics(read_series(spark, data_dir, "confirmed"))


def compute_growth_metrics(series: DataFrame) -> DataFrame:
    """Compute growth metrics per series and day, using only data up to and including that day."""
    weekly_metrics = {
        "week_cases": increase_over_days(7),
        "week_before": increase_over_days(7, "day_no - 7"),
        "earlier": expr("get(totals, day_no - 7)"),
    }
    return (
        days(series)
        .withColumns(weekly_metrics)
        .selectExpr(
            "line_id",
            "report_date",
            "week_cases",
            "week_cases / 7 AS daily_average",
            "IF(week_before > 0, week_cases / week_before, NULL) AS growth_factor",
            """IF(total > earlier AND earlier > 0,
                  try_divide(7 * ln(2), ln(total / earlier)), NULL) AS doubling_days""",
        )
    )


def top_places_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the most new cases per country and day."""
    return rank_places(read_series(spark, data_dir, "confirmed"))


def rank_places(series: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` positive increases per country and day, with their share of the total.

    The total includes only positive increases. Spark applies the rank limit in each task before
    the shuffle, so a large country shuffles no more rows than a small one.
    """
    keys = ("report_date", "country")
    increases = (
        days(clean_places(series))
        .withColumn("new_cases", increase_over_days(1))
        .filter("new_cases > 0")
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("new_cases"), "line_id")
    top_places = increases.select(
        *keys,
        "line_id",
        "province_state",
        "new_cases",
        row_number().over(rank_window).alias("place_rank"),
    ).filter(f"place_rank <= {top_n}")
    country_totals = increases.groupBy(*keys).agg(
        expr("sum(new_cases) AS country_cases")
    )
    return null_safe_join(
        top_places, hint_sort_merge_join(country_totals), keys
    ).selectExpr(
        "country",
        "report_date",
        "place_rank",
        "line_id",
        "province_state",
        "new_cases",
        "new_cases / country_cases AS country_share",
    )


def incidence_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14-day incidence per 100,000 people and each location's daily global rank."""
    registry = rename_place_columns(read_table(spark, data_dir, "place_register"))
    return rank_incidence(read_lines(spark, data_dir, "confirmed"), registry)


def get_latest_populations(registry: DataFrame) -> DataFrame:
    """Return the latest positive population for each normalized place."""
    return (
        clean_places(registry.filter("population > 0"))
        .groupBy(*PLACE_COLUMNS)
        .agg(expr("max_by(population, place_id) AS population"))
    )


def rank_incidence(series: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute 14-day incidence per 100,000 people and rank all places by it for each day."""
    with_population = null_safe_join(
        clean_places(series), get_latest_populations(registry), PLACE_COLUMNS, "left"
    )
    incidences = (
        days(
            materialize(
                rebalance_before_explode(
                    with_population.drop(*PLACE_COLUMNS), "line_id"
                )
            )
        )
        .filter("day_no >= 14")
        .select(
            "line_id",
            "report_date",
            "population",
            increase_over_days(14).alias("cases_14d"),
        )
        .withColumn("incidence", expr("cases_14d * 100000 / population"))
    )
    return with_rank(
        incidences, "world_rank", "incidence", ["report_date"], ["line_id"]
    )


def outbreak_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates when each location's outbreak began, reached 100 and 1,000 cases and peaked."""
    return find_milestones(read_series(spark, data_dir, "confirmed"))


def find_milestones(series: DataFrame) -> DataFrame:
    """Return one row per series with its milestone dates, peak week and latest metrics."""

    def first_match_date(values: str, target: str) -> str:
        return f"date_add(first_date, int(nullif(array_position({values}, {target}), 0)) - 1)"

    metrics = {
        "weekly": expr("transform(totals, (total, i) -> total - get(totals, i - 7))"),
        "last_week": latest_increase(7),
        "last_total": last_known(),
    }
    return (
        series.withColumns(metrics)
        .withColumn("peak_week_cases", array_max("weekly"))
        .selectExpr(
            "line_id",
            *[
                f"{first_match_date(f'transform(totals, total -> total >= {threshold})', 'true')} AS {name}"
                for name, threshold in MILESTONES.items()
            ],
            f"{first_match_date('weekly', 'peak_week_cases')} AS peak_date",
            "peak_week_cases",
            "last_total",
            "IF(peak_week_cases > 0, last_week / peak_week_cases, NULL) AS share_of_peak",
        )
    )
