"""Test curve-shape and sketch jobs against brute-force results and synthetic ground truth."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from epitally.catalog import jobs
from epitally.operators import nearest
from epitally.plans.dashboard.sketches import count_reporting_places, summarize_days
from epitally.plans.shapes.curves import cluster_shapes, find_nearest_neighbors
from epitally.plans.shapes.logistic import fit_growth_curves
from epitally.plans.shapes.waves import find_waves
from epitally.session import materialize
from epitally.sources.feeds import read_series
from epitally.sources.reports import read_reports
from epitally.sources.stored import read_published
from epitally.statements import load_statement
from tests.support import connect, day, make_series, collect_sorted


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_confirmed_totals(data_dir) -> pd.DataFrame:
    wide_df = (
        pd.read_parquet(f"{data_dir}/confirmed_wide.parquet")
        .set_index("line_id")
        .sort_index()
    )
    return wide_df.filter(regex="^d_").replace([np.inf, -np.inf], np.nan)


def reference_curves(data_dir) -> pd.DataFrame:
    weekly_totals = read_confirmed_totals(data_dir).iloc[:, ::-7].iloc[:, ::-1].dropna()
    cases = weekly_totals.diff(axis=1).iloc[:, 1:].clip(lower=0)
    return cases.div(np.linalg.norm(cases, axis=1), axis=0).dropna()


@pytest.mark.parametrize(("exact", "share"), [(False, 0.97), (True, 1)])
def test_nearest_neighbors_meet_recall_threshold(spark, data_dir, exact, share):
    curves = reference_curves(data_dir)
    similarity = curves @ curves.T - 3 * np.eye(len(curves))
    neighbors = collect_sorted(
        find_nearest_neighbors(read_series(spark, data_dir, "confirmed"), exact=exact)
    )
    assert [row[:2] for row in neighbors] == [
        (i, rank) for i in curves.index for rank in range(1, 6)
    ]
    scores = [row[3] for row in neighbors]
    assert scores == pytest.approx(
        [similarity.at[i, j] for i, _, j, _ in neighbors], abs=1e-11
    )
    fifth_best = np.sort(similarity)[:, -5].repeat(5)
    assert np.mean(scores >= fifth_best - 1e-11) >= share


def test_nearest_neighbor_comparisons_scale_near_linearly(
    spark, sample_dir, monkeypatch
):
    base_curves = reference_curves(sample_dir).to_numpy()
    rng = np.random.default_rng(0)
    comparisons = []

    def materialize_spy(df):
        materialized = materialize(df)
        if "cells" in df.columns:
            probes = materialized.selectExpr("explode(cells) AS cell")
            candidate_counts = probes.join(materialized.groupBy("cell").count(), "cell")
            comparisons[-1] += candidate_counts.selectExpr("sum(count)").first()[0]
        return materialized

    monkeypatch.setattr(nearest, "materialize", materialize_spy)
    for size in (4000, 40_000):
        # Circularly shift each sampled curve by a few weeks and draw new Poisson counts.
        weeks = (np.arange(17) + rng.integers(-3, 4, (size, 1))) % 17
        shifted = np.take_along_axis(rng.choice(base_curves, size), weeks, axis=1)
        cases = rng.poisson(500 * shifted)
        curves = cases / np.linalg.norm(cases, axis=1, keepdims=True)
        vectors_df = spark.createDataFrame(
            pa.table({"id": range(size), "vector": list(curves)})
        )
        comparisons.append(0)
        neighbors = (
            nearest.nearest_by_cosine(vectors_df, 5).where("id < 500").toPandas()
        )
        fifth_best = np.partition(curves[:500] @ curves.T, -6)[:, -6]
        assert np.mean(neighbors.similarity >= fifth_best[neighbors.id] - 1e-9) > 0.94
    assert comparisons[1] < 15 * comparisons[0]


def test_nearest_neighbors_returns_all_candidates_when_fewer_than_k(spark):
    series = make_series(
        spark, range(15), range(0, 30, 2), [5] * 15, [None, *range(14)]
    )
    assert [row[:3] for row in collect_sorted(find_nearest_neighbors(series))] == [
        (0, 1, 10),
        (10, 1, 0),
    ]


def test_clusters_explain_most_variance(spark, sample_dir, target):
    rows = cluster_shapes(
        read_series(spark, sample_dir, "confirmed"), target
    ).toPandas()
    rows = rows.set_index("line_id").sort_index()
    curves = reference_curves(sample_dir)
    centroids = np.array(
        [centroid for _, centroid in collect_sorted(read_published(spark, target))]
    )
    distances = np.linalg.norm(curves.to_numpy()[:, None] - centroids, axis=2)
    assert list(rows.cluster_no) == list(distances.argmin(axis=1))
    assert list(rows.centre_distance) == pytest.approx(distances.min(axis=1))
    assert list(rows.cluster_size) == list(rows.groupby("cluster_no").transform("size"))
    residuals = curves - curves.groupby(rows.cluster_no).transform("mean")
    assert (residuals**2).sum().sum() < 0.45 * (
        (curves - curves.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("copies", [1, 20])
def test_identical_curves_share_one_cluster(spark, target, copies):
    clustered = cluster_shapes(make_series(spark, *[range(15)] * copies), target)
    assert (
        collect_sorted(clustered, "cluster_no", "cluster_size")
        == [(0, copies)] * copies
    )


def test_clustering_is_scale_invariant(spark, target):
    clustered = cluster_shapes(make_series(spark, range(15), range(0, 30, 2)), target)
    assert collect_sorted(clustered, "cluster_no", "cluster_size") == [(0, 2), (0, 2)]


def test_growth_fit_recovers_known_logistic_parameters(spark):
    totals = list(5000 / (1 + np.exp(-0.17 * (np.arange(60) - 41.5))))
    series = make_series(
        spark, [None] * 5 + totals[5:], [None] * 33 + totals[33:], [99] * 60
    )
    (fit,) = fit_growth_curves(series).collect()
    assert fit[:2] == (0, 55)
    assert fit[3:] == pytest.approx((5000, 0.17, 41.5, 0), abs=1e-4)


def test_growth_fits_match_grid_search_accuracy(spark, data_dir):
    fits = (
        jobs()["growth_curve_fit"](spark, data_dir)
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    totals = read_confirmed_totals(data_dir)
    totals = totals[(totals.count(axis=1) >= 28) & (totals.max(axis=1) >= 100)]
    assert list(fits.index) == list(totals.index)
    days = np.arange(totals.shape[1])
    parameters = fits[["final_size", "growth_rate", "midpoint_day"]].to_numpy()
    size, rate, midpoint = parameters.T[..., None]
    residuals = totals - size / (1 + np.exp(-rate * (days - midpoint)))
    assert list(fits.fit_error) == pytest.approx(
        list(np.sqrt((residuals**2).mean(axis=1)))
    )

    observed_mask = totals.notna().to_numpy(float)
    values = totals.fillna(0).to_numpy()
    min_loss = np.full(len(totals), np.inf)
    for rate in np.geomspace(0.01, 1, 120):
        curves = 1 / (
            1 + np.exp(-rate * (days[:, None] - np.linspace(0, 2 * len(days), 480)))
        )
        dot_products = values @ curves
        sq_norms = observed_mask @ curves**2
        sizes = np.clip(
            dot_products / sq_norms, 0, 10 * fits.max_total.to_numpy()[:, None]
        )
        min_loss = np.minimum(
            min_loss, (sizes**2 * sq_norms - 2 * sizes * dot_products).min(axis=1)
        )
    grid_rmse = np.sqrt(
        np.maximum((values**2).sum(axis=1) + min_loss, 0) / fits.points_used
    )
    assert (fits.fit_error <= 1.02 * grid_rmse + 0.01).mean() >= 0.99


def test_synthetic_waves_are_detected_despite_outliers_and_nulls(spark):
    days = np.arange(120)
    cases = 100 * np.exp(-(((days - 30) / 9) ** 2)) + 60 * np.exp(
        -(((days - 90) / 9) ** 2)
    )
    totals = list(np.cumsum(cases).round())
    totals[55], totals[70:73] = totals[55] * 10, [None] * 3
    series = make_series(spark, totals, list(days**2.0), [7] * 120, [None] * 120)
    first, second, rising = find_waves(series).orderBy("line_id", "wave_no").collect()
    assert abs((first.peak_date - day(30)).days) <= 1
    assert abs((second.peak_date - day(90)).days) <= 1
    assert first.wave_cases / second.wave_cases == pytest.approx(100 / 60, rel=0.01)
    assert first.wave_cases + second.wave_cases == totals[-1]
    assert [wave.is_ongoing for wave in (first, second, rising)] == [False, False, True]


@pytest.mark.parametrize("factor", [0.1, 10])
def test_outlier_in_last_total_does_not_affect_waves(spark, factor):
    days = np.arange(120)
    totals = np.cumsum(
        sum(80 * np.exp(-(((days - peak) / 9) ** 2)) for peak in (30, 85))
    ).round()
    waves = find_waves(
        make_series(spark, list(totals), [*totals[:-1], factor * totals[-1]])
    )
    clean, with_outlier = (
        collect_sorted(waves.where(f"line_id = {i}").drop("line_id")) for i in (0, 10)
    )
    assert len(clean) == 2 and with_outlier == clean


def test_waves_are_ordered_and_never_overlap(spark, data_dir):
    waves = (
        jobs()["epidemic_waves"](spark, data_dir)
        .toPandas()
        .sort_values(["line_id", "wave_no"])
    )
    assert (
        (waves.start_date <= waves.peak_date) & (waves.peak_date <= waves.end_date)
    ).all()
    by_series = waves.groupby("line_id")
    assert (waves.wave_no == by_series.cumcount() + 1).all()
    assert not (waves.start_date <= by_series.end_date.shift()).any()


def test_approx_rise_quantiles_are_within_rank_error_bound(spark, data_dir):
    cells = (
        connect(data_dir).sql(load_statement("wide_cells")).filter("rise IS NOT NULL")
    )
    exact = sorted(
        cells.aggregate("feed, report_date, list(rise ORDER BY rise)").fetchall()
    )
    approx = collect_sorted(jobs()["approx_rise_quantiles"](spark, data_dir))
    for (feed, date, count, *quantiles, max_delta), (*key, deltas) in zip(
        approx, exact, strict=True
    ):
        assert [feed, date, count, max_delta] == [*key, len(deltas), deltas[-1]]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(np.array(deltas) == quantile) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_place_sketches_merge_across_batches(spark, data_dir):
    batches = read_reports(spark, data_dir).randomSplit([0.5, 0.5], seed=1)
    summaries = summarize_days(batches[0]).union(summarize_days(batches[1]))
    exact_sql = f"""
        SELECT area, if(area = 'world', NULL, country), grain,
               date_trunc(grain, published_at)::DATE, count(*), count(DISTINCT place)
        FROM ({load_statement("cleaned_reports")}),
             unnest(['country', 'world']) a(area), unnest(['day', 'week']) g(grain)
        GROUP BY ALL ORDER BY ALL NULLS FIRST
    """
    estimates = collect_sorted(count_reporting_places(summaries))
    for actual, expected in zip(
        estimates, connect(data_dir).sql(exact_sql).fetchall(), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(expected[-1], rel=0.03)
