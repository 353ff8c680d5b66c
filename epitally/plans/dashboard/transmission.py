"""Effective reproduction number (Rt) per country and day.

Uses the method of Cori et al., "A New Framework and Software to Estimate Time-Varying
Reproduction Numbers During Epidemics" (2013): weekly cases divided by the total infectiousness of
earlier cases during that week.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.reshape import computed_once, unpack
from epitally.plans.dashboard.countries import build_country_series
from epitally.plans.repair.totals import clean_series
from epitally.sources.feeds import read_series

# Gamma prior parameters for the reproduction number, and the maximum serial interval.
PRIOR_SHAPE = 1.0
PRIOR_RATE = 0.2
MAX_INTERVAL_DAYS = 14


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily Rt per country; values above 1 indicate growth and below 1 decline."""
    return estimate_reproduction(read_series(spark, data_dir, "confirmed"))


def estimate_reproduction(
    series: DataFrame,
    interval_mean: float = 5.0,
    interval_sd: float = 2.5,
    min_cases: float = 12,
) -> DataFrame:
    """Estimate the posterior mean and standard deviation of Rt for the week ending on each date.

    The serial interval is modeled as a gamma distribution. Data entry errors and recounts are
    removed from each series first. A week is omitted if it has insufficient history, or if its
    cases or the weighted cases of the preceding weeks fall short of ``min_cases``.
    """
    shape = (interval_mean / interval_sd) ** 2
    scale = interval_sd**2 / interval_mean
    density = {
        lag: lag ** (shape - 1) * math.exp(-lag / scale)
        for lag in range(1, MAX_INTERVAL_DAYS + 1)
    }
    infectiousness = " + ".join(
        f"{weight / sum(density.values())!r}D * get(weekly, day_no - {lag})"
        for lag, weight in density.items()
    )
    weekly_expr = (
        "transform(totals, (total, i) -> IF(i < 7, NULL, total - totals[i - 7]))"
    )
    return (
        computed_once(build_country_series(clean_series(series)), "weekly", weekly_expr)
        .transform(unpack, "weekly", value="week_cases")
        .selectExpr("*", f"{PRIOR_RATE}D + {infectiousness} AS rate")
        .filter(f"week_cases >= {min_cases} AND {infectiousness} > {min_cases} - 1e-9")
        .selectExpr(
            "country",
            "date_add(first_date, day_no) AS report_date",
            "week_cases",
            f"({PRIOR_SHAPE}D + week_cases) / rate AS reproduction_number",
            f"sqrt({PRIOR_SHAPE}D + week_cases) / rate AS standard_deviation",
        )
    )
