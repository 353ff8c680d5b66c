"""Test that trained models beat their baselines on held-out data without data leakage."""

from __future__ import annotations

import random
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform, when

from epitally.catalog import jobs
from epitally.plans.forecast import features
from epitally.plans.forecast.baselines import smooth_and_forecast
from epitally.plans.forecast.estimates import estimate_recoveries, nowcast
from epitally.plans.forecast.features import build_origin_features
from epitally.plans.forecast.growth import fit_growth_models
from epitally.plans.forecast.learned import (
    forecast_country_totals,
    forecast_series,
    warn_of_surges,
)
from epitally.plans.forecast.reconciliation import (
    LEVELS,
    forecast_hierarchy,
    publish_reconciled,
    reconcile,
)
from epitally.sources.feeds import Feed, read_feeds, read_series
from epitally.sources.reports import clean_reports, read_reports
from epitally.sources.stored import read_published
from epitally.statements import load_statement
from tests.support import (
    assert_same_rows,
    connect,
    day,
    make_input_table,
    make_feed,
    make_series,
    timestamp_at,
    get_physical_plan,
    collect_sorted,
)


def perturb_last_days(series, days):
    perturb_expr = (
        f"transform(totals, (x, i) -> IF(i < size(totals) - {days}, x, 3 * x + i))"
    )
    return series.withColumn("totals", expr(perturb_expr))


def test_exponential_smoothing_matches_reference_recurrence(spark):
    rng = random.Random(2)
    totals = [
        None if rng.random() < 0.1 else i * i + rng.randint(0, 40) for i in range(40)
    ]
    level, trend, seasonal = 0.0, 0.0, [0.0] * 7
    for i, (previous, total) in enumerate(zip([None, *totals], totals, strict=False)):
        is_observed = previous is not None and total is not None
        error = (
            total - previous - (level + 0.9 * trend + seasonal[i % 7])
            if is_observed
            else 0
        )
        level, trend = level + 0.9 * trend + 0.2 * error, 0.9 * trend + 0.02 * error
        seasonal[i % 7] += 0.15 * error
    expected = [
        max(
            level
            + trend * sum(0.9**k for k in range(1, h + 1))
            + seasonal[(39 + h) % 7],
            0,
        )
        for h in range(1, 15)
    ]
    rows = collect_sorted(smooth_and_forecast(make_series(spark, totals, [None] * 40)))
    assert [row[2] for row in rows[:14]] == [day(39 + h) for h in range(1, 15)]
    assert [row[3] for row in rows] == pytest.approx(expected + [0] * 14)


def test_place_forecasts_beat_baseline(spark, sample_dir, target):
    forecasts = forecast_series(read_series(spark, sample_dir, "confirmed"), target)
    assert forecasts.where("NOT forecast_total >= origin_total").isEmpty()
    metrics = read_published(spark, f"{target}/quality").first()
    assert metrics.mean_abs_error < 0.9 * metrics.baseline_mean_abs_error
    weights = spark.read.parquet(metrics.model_path).where("weight != 0")
    assert collect_sorted(weights.select("held_out_days").distinct()) == [(0,), (14,)]
    expected_sql = f"""
        WITH cells AS (SELECT * FROM ({load_statement("wide_cells")}) WHERE feed = 'confirmed')
        SELECT o.report_date AS origin_date, o.line_id, horizon::INT AS horizon,
               o.report_date + horizon::INT AS forecast_date,
               o.total AS origin_total, later.total AS actual_total
        FROM (SELECT *, unnest(range(1, 15)) AS horizon FROM cells) o
        LEFT JOIN cells later
               ON later.line_id = o.line_id AND later.column_no = o.column_no + horizon
        WHERE o.total IS NOT NULL AND (SELECT max(column_no) FROM cells) - o.column_no IN (0, 14)
    """
    assert_same_rows(
        forecasts.drop("forecast_total"), connect(sample_dir).sql(expected_sql)
    )


def test_country_forecasts_beat_baseline_with_calibrated_intervals(
    spark, sample_dir, target
):
    series = read_series(spark, sample_dir, "confirmed", "deaths")
    forecasts = forecast_country_totals(series, target)
    assert forecasts.where(
        "forecast_total NOT BETWEEN lower_total AND upper_total"
    ).isEmpty()
    metrics = read_published(spark, f"{target}/quality").first()
    assert metrics.mean_abs_error < 0.9 * metrics.baseline_mean_abs_error
    assert 0.7 < metrics.coverage < 0.9
    holdout_df = forecasts.dropna(subset="actual_total").selectExpr(
        "feed",
        "country",
        "origin_date + horizon AS report_date",
        "actual_total AS total",
    )
    totals = connect(sample_dir).sql(load_statement("country_totals"))
    last_weeks = totals.query(
        "totals",
        "FROM totals WHERE feed != 'recovered' QUALIFY report_date > max(report_date) OVER () - 14",
    )
    assert_same_rows(holdout_df, last_weeks)


def test_surge_warnings_rank_surges_first(spark, sample_dir, target):
    warnings = warn_of_surges(read_series(spark, sample_dir, "confirmed"), target)
    pos_scores, neg_scores = (
        np.array(collect_sorted(warnings.where(condition), "surge_probability"))
        for condition in ("surged", "NOT surged")
    )
    roc_auc = (pos_scores > neg_scores.T).mean() + (
        pos_scores == neg_scores.T
    ).mean() / 2
    metrics = read_published(spark, f"{target}/quality").first()
    assert roc_auc > 0.75
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.005)
    assert LogisticRegressionModel.load(metrics.model_path).numClasses == 2


@pytest.mark.parametrize(
    ("job", "held_out_days", "outcome"),
    [
        (forecast_series, 14, "actual_total"),
        (forecast_country_totals, 14, "actual_total"),
        (warn_of_surges, 7, "surged"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, sample_dir, target, job, held_out_days, outcome
):
    series = read_series(spark, sample_dir, "confirmed")
    original = job(series, target)
    perturbed = job(perturb_last_days(series, held_out_days), target)
    is_test = col("origin_date") == original.select(F.min("origin_date")).first()[0]
    assert_same_rows(
        perturbed.where(is_test).drop(outcome), original.where(is_test).drop(outcome)
    )


def test_last_day_affects_live_model_but_not_holdout_model(spark, sample_dir):
    series = read_series(spark, sample_dir, "confirmed")
    (holdout, live), (perturbed_holdout, perturbed_live) = (
        fit_growth_models(build_origin_features(df), [14, 0])
        for df in (series, perturb_last_days(series, 1))
    )
    assert perturbed_holdout.weights == pytest.approx(holdout.weights)
    assert perturbed_live.weights != pytest.approx(live.weights, abs=1e-3)


def test_reconciled_forecasts_match_weighted_least_squares_solution(spark, target):
    slopes = [
        ("A", 3),
        ("A", -2),
        ("a", 9),
        ("B", 5),
        ("B", -7),
        (None, 4),
        ("C", 1),
        ("C", 0),
    ]
    lines = [
        (("P", name, 1, 1), [slope * i + i % 3 for i in range(30)])
        for name, slope in slopes
    ]
    names = [
        ("A", "A", "North"),
        ("a", "A", "North"),
        ("B", "B", "North"),
        ("C", "C", "South"),
    ]
    base_forecasts = forecast_hierarchy(
        make_feed(spark, "confirmed", lines).daily(),
        spark.createDataFrame(make_input_table("country_names", names)),
    )
    nodes = (
        publish_reconciled(reconcile(base_forecasts), target)
        .where("horizon = 3")
        .collect()
    )
    paths = [node[1 : 1 + LEVELS.index(node.node_level)] for node in nodes]
    assert len(set(paths)) == len(nodes) == 1 + 3 + 4 + 8

    base = np.array([node.base_forecast for node in nodes])
    children = np.array(
        [[path[:-1] == parent != path for path in paths] for parent in paths]
    )
    constraints = (np.eye(len(paths)) - children)[children.any(axis=1)]
    expected = base - base * (
        constraints.T
        @ np.linalg.lstsq(constraints * base @ constraints.T, constraints @ base)[0]
    )
    assert [node.forecast for node in nodes] == pytest.approx(expected, abs=1e-9)
    assert 0 in base and not np.allclose(expected, base)
    with pytest.raises(ValueError, match="not the sum"):
        publish_reconciled(
            base_forecasts.withColumn("forecast", col("base_forecast")), target
        )


def test_nowcast_beats_forward_fill_without_using_future_reports(spark, sample_dir):
    reports = read_reports(spark, sample_dir)
    estimates = nowcast(reports)
    pdf = estimates.where("carried_total > 0 AND final_total > 0").toPandas()
    errors = (
        pdf[["estimated_total", "carried_total"]]
        .div(pdf.final_total, axis=0)
        .sub(1)
        .abs()
    )
    assert errors.estimated_total.mean() < 0.7 * errors.carried_total.mean()
    perturbed_total = expr(
        f"IF(published_at >= '{pdf.cutoff_date[0]}', 2 * total, total)"
    )
    perturbed = nowcast(reports.withColumn("total", perturbed_total))
    assert_same_rows(perturbed.drop("final_total"), estimates.drop("final_total"))


def test_nowcast_includes_forward_filled_and_final_totals(spark):
    entries = [(8, 8, 20), (9, 8, 21), (10, 8, 22), (12, 9, 30), (17, 16, None)]
    rows = [
        (
            i,
            timestamp_at(24 * publish_day),
            "confirmed",
            None,
            None,
            None,
            None,
            str(day(report_day)),
            total,
        )
        for i, (publish_day, report_day, total) in enumerate(entries)
    ]
    estimates = nowcast(
        clean_reports(spark.createDataFrame(make_input_table("case_reports", rows)))
    )
    assert collect_sorted(
        estimates, "report_date", "cutoff_date", "carried_total", "final_total"
    ) == [
        (day(10) - timedelta(lag_days), day(10), carried, final)
        for lag_days, carried, final in [(3, 0, None), (2, 21, 22), (1, 21, 30)]
    ]


def test_recovery_estimates_are_accurate_without_target_leakage(spark, sample_dir):
    confirmed, recovered = read_feeds(spark, sample_dir, ["confirmed", "recovered"])
    estimates = estimate_recoveries(confirmed, recovered)
    pdf = estimates.where("reported_recovered >= 100").toPandas()
    assert (pdf.estimated_recovered / pdf.reported_recovered - 1).abs().median() < 0.1

    is_test_place = col("line_id") == int(pdf.line_id.mode()[0])
    same_latitude = col("latitude").eqNullSafe(
        confirmed.lines.where(is_test_place).first().latitude
    )
    halved = when(same_latitude, transform("totals", lambda x: x / 2)).otherwise(
        col("totals")
    )
    perturbed_feed = Feed(
        "recovered", recovered.lines.withColumn("totals", halved), recovered.labels
    )
    perturbed = estimate_recoveries(confirmed, perturbed_feed).where(is_test_place)
    assert collect_sorted(perturbed) != collect_sorted(estimates.where(is_test_place))
    assert_same_rows(
        *(
            df.drop("reported_recovered")
            for df in (perturbed, estimates.where(is_test_place))
        )
    )


@pytest.mark.parametrize(
    ("name", "is_sound"),
    [
        ("forecast_places", "forecast_total BETWEEN origin_total AND 1e9"),
        (
            "forecast_countries",
            "forecast_total BETWEEN lower_total AND least(upper_total, 1e9)",
        ),
        ("surge_warning", "surge_probability BETWEEN 0 AND 1"),
        ("nowcast_late_reports", "abs(estimated_total) < 1e12"),
        (
            "estimate_recovered",
            "estimated_recovered BETWEEN 0 AND greatest(confirmed, 0)",
        ),
    ],
)
def test_estimates_stay_within_bounds_on_edge_case_tables(
    spark, awkward_dir, name, is_sound
):
    checks_df = jobs()[name](spark, awkward_dir).selectExpr(is_sound).distinct()
    assert checks_df.collect() == [(True,)]


def test_insufficient_history_falls_back_to_linear_extrapolation(spark, target):
    forecasts = forecast_series(make_series(spark, range(0, 100, 10)), target)
    expected = [90 + 10 * horizon for horizon in range(1, 15)]
    assert [
        total for (total,) in collect_sorted(forecasts, "forecast_total")
    ] == pytest.approx(expected)


def test_adds_country_trends_without_materializing_or_shuffling_origins(spark):
    rates = [("A", 3), ("A", 1), ("B", 2), (None, 4), (None, 5)]
    lines = [
        (("P", name, 1, 1), [rate * i * i + i for i in range(40)])
        for name, rate in rates
    ]
    short_feed = make_feed(
        spark, "deaths", [(("P", "A", 1, 1), [i**3 for i in range(25)])]
    )
    series = make_feed(spark, "confirmed", lines).daily().union(short_feed.daily())
    with mock.patch.object(
        features, "materialize", wraps=features.materialize
    ) as materialize_spy:
        origins = build_origin_features(series)
    assert max(call.args[0].count() for call in materialize_spy.call_args_list) == 6
    assert "Exchange" not in get_physical_plan(origins)

    assert origins.count() == 5 * 40 + 25
    window = "OVER (PARTITION BY country, age)"
    for trend in ("growth", "growth_before", "recent_growth"):
        mean_expr = f"sum(trend_weight * {trend}) {window} / (sum(trend_weight) {window} + 1) AS mean"
        actual = origins.selectExpr(
            "feed", "line_id", "age", f"country_{trend} AS mean"
        )
        assert_same_rows(
            actual, origins.selectExpr("feed", "line_id", "age", mean_expr)
        )
