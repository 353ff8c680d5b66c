"""Estimates of missing totals: nowcasts for late reports and imputation of unreported recoveries."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from epitally.functions.constants import typed_literal
from epitally.functions.places import PLACE_COLUMNS, clean_places
from epitally.functions.series import carried_forward
from epitally.operators.balance import rebalance_before_explode
from epitally.operators.joins import hint_sort_merge_join, null_safe_join
from epitally.session import materialize
from epitally.sources.feeds import (
    Feed,
    common_calendar,
    days,
    deduplicate_places,
    read_feeds,
)
from epitally.sources.reports import read_reports, filter_valid_reports

# Lags, in days, of the confirmed totals used to predict the recovered total.
RECOVERY_LAGS = (6, 10, 14, 18, 24)
FOLDS = 5

_RATE_WINDOW_DAYS = 7


def nowcast_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each place's latest confirmed totals from the reports available a week ago."""
    return nowcast(read_reports(spark, data_dir))


def nowcast(
    reports: DataFrame, cutoff_days_ago: int = 7, nowcast_days: int = 3
) -> DataFrame:
    """Return estimated and final totals for the ``nowcast_days`` before a cutoff date.

    Estimates use only reports published before the cutoff. Each place's last known total is
    extrapolated at its recent daily rate, scaled by an adjustment factor learned across all places
    per weekday and gap length. If a later total is already known, the estimate is linearly
    interpolated instead.
    """
    histories = materialize(
        _build_place_histories(reports, cutoff_days_ago, nowcast_days)
    )
    nowcast_dates = histories.selectExpr(
        "*",
        f"explode(sequence(date_sub(cutoff_date, {nowcast_days}), cutoff_date - 1)) AS report_date",
    ).selectExpr("*", "size(filter(known, k -> k.day <= report_date)) AS passed")
    with_anchors = nowcast_dates.selectExpr(
        "*", "get(known, passed - 1) AS anchor", "get(known, passed) AS later"
    ).selectExpr(
        "*",
        "weekday(anchor.day) AS weekday",
        "datediff(report_date, anchor.day) AS gap",
    )
    interpolated_rate_sql = (
        "(later.total - anchor.total) / datediff(later.day, anchor.day)"
    )
    rate_sql = f"coalesce({interpolated_rate_sql}, anchor.rate * nvl(pace, 1), 0)"
    return with_anchors.join(
        broadcast(_compute_adjustment_factors(histories)), ["weekday", "gap"], "left"
    ).selectExpr(
        *PLACE_COLUMNS,
        "report_date",
        "cutoff_date",
        "nvl(anchor.total, 0) AS carried_total",
        "finals[report_date] AS final_total",
        f"nvl(anchor.total + gap * {rate_sql}, later.total) AS estimated_total",
    )


def estimate_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recoveries from confirmed case history to fill gaps in the recovered feed."""
    return estimate_recoveries(*read_feeds(spark, data_dir, ["confirmed", "recovered"]))


def estimate_recoveries(confirmed: Feed, recovered: Feed) -> DataFrame:
    """Estimate each recovered total as a weighted sum of lagged confirmed totals.

    Places are hashed into folds, and each fold uses weights fitted on the others, so a place's own
    recoveries never leak into its estimates. The normal equations for all folds are computed in a
    single pass.
    """
    reported = deduplicate_places(recovered.daily(common_calendar(confirmed)))
    reported = hint_sort_merge_join(
        reported.selectExpr(*PLACE_COLUMNS, "totals AS reported")
    )
    series = null_safe_join(
        clean_places(confirmed.daily()), reported, PLACE_COLUMNS, "left"
    )
    fold = pmod(xxhash64(*PLACE_COLUMNS), lit(FOLDS)).alias("fold")
    series = series.select("line_id", "first_date", "totals", "reported", fold)
    series = materialize(rebalance_before_explode(series, "line_id"))
    lag_features = [
        f"least(nvl(get(carried, day_no - {lag}), 0), total)" for lag in RECOVERY_LAGS
    ]
    daily_features = (
        days(series.withColumn("carried", carried_forward()))
        .filter("total IS NOT NULL")
        .selectExpr(
            "line_id",
            "report_date",
            "total AS confirmed",
            "get(reported, day_no) AS reported_recovered",
            "fold",
            *(f"{feature} AS x{i}" for i, feature in enumerate(lag_features)),
        )
    )
    equations_by_fold = _build_normal_equations(daily_features)
    weights = [_solve_excluding_fold(fold, equations_by_fold) for fold in range(FOLDS)]
    estimate_sql = " + ".join(
        f"weights[fold][{i}] * x{i}" for i in range(len(lag_features))
    )
    return daily_features.withColumn(
        "weights", typed_literal(weights, "array<array<double>>")
    ).selectExpr(
        "line_id",
        "report_date",
        "confirmed",
        "reported_recovered",
        f"greatest(least({estimate_sql}, confirmed), 0) AS estimated_recovered",
    )


def _build_place_histories(
    reports: DataFrame, cutoff_days_ago: int, nowcast_days: int
) -> DataFrame:
    """Return one row per place with its report history.

    ``known`` holds the totals available before the cutoff, sorted by date, with their daily rates.
    ``finals`` maps each nowcast date to its latest published total.
    """
    cutoff = reports.selectExpr(
        f"date_sub(CAST(max(published_at) AS DATE), {cutoff_days_ago})"
    ).scalar()
    latest_total_sql = "max_by(total, struct(published_at, report_id))"
    daily_totals = (
        filter_valid_reports(reports.filter("feed = 'confirmed'"))
        .withColumn("cutoff_date", cutoff)
        .groupBy(*PLACE_COLUMNS, "cutoff_date", expr("report_date AS day"))
        .agg(
            expr(
                f"{latest_total_sql} FILTER (WHERE CAST(published_at AS DATE) < cutoff_date) AS total"
            ),
            expr(f"{latest_total_sql} AS final"),
        )
    )
    is_nowcast_day_sql = f"datediff(cutoff_date, day) BETWEEN 1 AND {nowcast_days}"
    histories = daily_totals.groupBy(*PLACE_COLUMNS, "cutoff_date").agg(
        expr(
            "sort_array(collect_list(struct(day, total)) FILTER (WHERE total IS NOT NULL)) known"
        ),
        expr(
            f"map_from_entries(collect_list(struct(day, final)) FILTER (WHERE {is_nowcast_day_sql})) finals"
        ),
    )
    rate_sql = f"""
        get(transform(
            filter(slice(known, greatest(i - {_RATE_WINDOW_DAYS}, 0) + 1, {_RATE_WINDOW_DAYS}),
                   e -> datediff(k.day, e.day) BETWEEN 1 AND {_RATE_WINDOW_DAYS}),
            e -> greatest(k.total - e.total, 0) / datediff(k.day, e.day)), 0)
    """
    entry_sql = f"named_struct('day', k.day, 'total', k.total, 'rate', {rate_sql})"
    with_rates_sql = f"transform(known, (k, i) -> {entry_sql})"
    return histories.filter("size(known) > 0").withColumn("known", expr(with_rates_sql))


def _compute_adjustment_factors(histories: DataFrame) -> DataFrame:
    """Return the median actual-to-expected increase ratio per weekday and gap (at most 49 rows)."""
    report_pairs = (
        histories.selectExpr("known", "posexplode(known) AS (i, anchor)")
        .filter("anchor.rate > 0")
        .selectExpr(
            "anchor", f"explode(slice(known, i + 2, {_RATE_WINDOW_DAYS})) AS later"
        )
        .selectExpr(
            "*",
            "weekday(anchor.day) AS weekday",
            "datediff(later.day, anchor.day) AS gap",
        )
        .filter(f"gap <= {_RATE_WINDOW_DAYS}")
    )
    # Round to whole percentages and clip to keep cardinality low enough for an exact median.
    percent_sql = "rint(100 * (later.total - anchor.total) / (anchor.rate * gap))"
    return report_pairs.groupBy("weekday", "gap").agg(
        expr(f"median(least(greatest({percent_sql}, 0), 1000)) / 100 AS pace")
    )


def _build_normal_equations(daily_features: DataFrame) -> dict[int, np.ndarray]:
    """Return each fold's ``[X'X | X'y]`` for regressing recoveries on lagged confirmed totals."""
    feature_columns = [f"x{i}" for i in range(len(RECOVERY_LAGS))]
    # Normalize by the confirmed total so that large places do not outweigh mid-sized ones.
    scaled_columns = [
        f"{name} / (confirmed + 100) AS {name}"
        for name in (*feature_columns, "reported_recovered")
    ]
    product_sums = [
        f"sum({a} * {b})"
        for a in feature_columns
        for b in (*feature_columns, "reported_recovered")
    ]
    fold_sums = (
        daily_features.filter(
            "reported_recovered > 0 AND reported_recovered <= confirmed"
        )
        .selectExpr("fold", *scaled_columns)
        .groupBy("fold")
        .agg(expr(f"array({', '.join(product_sums)})"))
    )
    return {
        fold: np.reshape(values, (len(feature_columns), -1))
        for fold, values in fold_sums.collect()
    }


def _solve_excluding_fold(
    held_out_fold: int, equations_by_fold: Mapping[int, np.ndarray]
) -> list[float]:
    num_features = len(RECOVERY_LAGS)
    training_equations = [
        equations_by_fold[fold]
        for fold in sorted(equations_by_fold)
        if fold != held_out_fold
    ]
    system = sum(training_equations, np.zeros((num_features, num_features + 1)))
    return np.linalg.lstsq(system[:, :-1], system[:, -1])[0].tolist()
