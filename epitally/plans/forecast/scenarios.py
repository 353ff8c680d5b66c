"""Scenario projections from a compartmental (SIRD) model of active cases, recoveries and deaths.

Each location's infection, death and recovery rates are estimated from its last two weeks. The model
is then simulated day by day, with contacts unchanged or reduced. Both steps operate on arrays
within a row, so no shuffle is needed after the feeds and the register are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from epitally.functions.places import PLACE_COLUMNS
from epitally.operators.balance import rebalance_before_explode
from epitally.operators.joins import hint_sort_merge_join, null_safe_join
from epitally.operators.reshape import computed_once
from epitally.plans.dashboard.locations import get_latest_populations, with_outcomes
from epitally.session import work_folder
from epitally.sources.feeds import Feed, read_feeds, rename_place_columns
from epitally.sources.stored import publish
from epitally.sources.tables import read_table

RATES = ("infection_rate", "death_rate", "recovery_rate")


def project_contact_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project four weeks of each location's totals with contacts unchanged or reduced."""
    register = rename_place_columns(read_table(spark, data_dir, "place_register"))
    rates = estimate_rates(*read_feeds(spark, data_dir), register)
    return publish(project_totals(rates), work_folder(spark, "scenarios"))


def estimate_rates(
    confirmed: Feed,
    deaths: Feed,
    recovered: Feed,
    register: DataFrame,
    window_days: int = 14,
    min_days: int = 7,
) -> DataFrame:
    """Return each confirmed series' daily rates, ``population`` and latest state (``last``).

    A day is valid if it has active cases and part of the population is still susceptible. Rates are
    estimated from pairs of consecutive valid days in the window. A series needs at least
    ``min_days`` such pairs and a valid last day. A total with a net decrease over those pairs gets
    a rate of 0, and the combined death and recovery rate is capped at 1.
    """
    state_sql = _state("get(totals, day)", "get(died, day)", "get(healed, day)")
    day_indices_sql = f"sequence(size(totals) - {window_days + 1}, size(totals) - 1)"
    recent_states = with_outcomes(confirmed, deaths, recovered).selectExpr(
        "line_id",
        *PLACE_COLUMNS,
        f"transform({day_indices_sql}, day -> {state_sql}) AS recent",
    )
    joined = null_safe_join(
        recent_states,
        hint_sort_merge_join(get_latest_populations(register)),
        PLACE_COLUMNS,
    )
    is_valid_sql = "day.active_cases > 0 AND day.confirmed < population"
    valid_days_sql = f"transform(recent, day -> IF({is_valid_sql}, day, NULL))"
    day_pairs_sql = f"transform(slice(sound, 2, {window_days}), (after, i) -> (sound[i] AS before, after))"
    valid_pairs_sql = f"filter({day_pairs_sql}, step -> step.before IS NOT NULL AND step.after IS NOT NULL)"

    def build_sum_sql(value_sql: str) -> str:
        return f"aggregate(steps, 0D, (total, step) -> total + {value_sql})"

    def build_increase_sql(feed: str) -> str:
        return (
            f"greatest({build_sum_sql(f'(step.after.{feed} - step.before.{feed})')}, 0)"
        )

    exposure_sql = build_sum_sql(
        "step.before.active_cases * (1 - step.before.confirmed / population)"
    )
    return (
        rebalance_before_explode(joined, "line_id")
        .transform(computed_once, "sound", valid_days_sql)
        .transform(computed_once, "steps", valid_pairs_sql)
        .filter(f"size(steps) >= {min_days} AND sound[{window_days}] IS NOT NULL")
        .selectExpr(
            "line_id",
            "population",
            f"sound[{window_days}] AS last",
            f"try_divide({build_increase_sql('confirmed')}, {exposure_sql}) AS infection_rate",
            f"{build_increase_sql('deaths')} / {build_sum_sql('step.before.active_cases')} AS dying",
            f"{build_increase_sql('recovered')} / {build_sum_sql('step.before.active_cases')} AS recovering",
        )
        .withColumn("death_rate", expr("dying / greatest(dying + recovering, 1)"))
        .withColumn(
            "recovery_rate", expr("recovering / greatest(dying + recovering, 1)")
        )
        .drop("dying", "recovering")
    )


def project_totals(
    rates: DataFrame, contact_cuts: Sequence[int] = (0, 25, 50), horizon_days: int = 28
) -> DataFrame:
    """Project unrounded totals, with one row per series, percent contact reduction and horizon."""
    infection_risk_sql = "least(1, (1 - contact_cut / 100) * infection_rate * now.active_cases / population)"
    next_state_sql = _state(
        f"now.confirmed + (population - now.confirmed) * {infection_risk_sql}",
        "now.deaths + death_rate * now.active_cases",
        "now.recovered + recovery_rate * now.active_cases",
    )
    trajectory_sql = f"""
        aggregate(sequence(1, {horizon_days}), array(last),
                  (days, day) -> concat(days, transform(slice(days, day, 1), now -> {next_state_sql})))
    """
    return (
        rates.withColumn("contact_cut", explode(lit(list(contact_cuts))))
        .selectExpr("*", f"posexplode_outer({trajectory_sql}) AS (horizon, state)")
        .filter("horizon > 0")
        .select("line_id", "contact_cut", "horizon", *RATES, "state.*")
    )


def _state(confirmed: str, deaths: str, recovered: str) -> str:
    return f"""
        named_struct('confirmed', {confirmed}, 'deaths', {deaths}, 'recovered', {recovered},
                     'active_cases', ({confirmed}) - ({deaths}) - ({recovered}))
    """
