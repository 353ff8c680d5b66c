"""Column expressions for time series stored as arrays with one element per day.

Array length depends on the date range, not the number of places, so operations within a series need
no shuffle. Functions take column names. Indexes are zero-based; out-of-bounds reads return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A daily increase that exceeds the whole preceding week's increase by more than this many cases is
# treated as a data entry error.
MAX_PLAUSIBLE_JUMP = 20


def increase_over_days(
    days: int, position: str = "day_no", totals: str = "totals"
) -> Column:
    """Return the total at ``position`` minus the total ``days`` earlier; null if either is null."""
    return expr(f"get({totals}, {position}) - get({totals}, {position} - {days})")


def latest_increase(days: int, totals: str = "totals") -> Column:
    """Return :func:`increase_over_days` for the last day of the series."""
    return increase_over_days(days, f"size({totals}) - 1", totals)


def rises(totals: str = "totals") -> Column:
    """Return an array of day-over-day differences."""
    return expr(f"transform({totals}, (total, i) -> total - get({totals}, i - 1))")


def last_known(totals: str = "totals") -> Column:
    """Return the last non-null total."""
    return expr(f"try_element_at(array_compact({totals}), -1)")


def spans_between(values: str, boundary_condition: str) -> Column:
    """Return the index ranges between consecutive boundaries as ``(since, until)`` structs.

    ``boundary_condition`` is a SQL predicate on an element ``value`` and its index ``i``. Index 0
    is always a boundary and the last span ends at the array's size, so the spans cover the array.
    """
    return expr(_spans_between_sql(values, boundary_condition))


def runs_and_gaps(totals: str = "totals") -> Column:
    """Return contiguous runs of non-null and of null totals, in :func:`spans_between` format."""
    return expr(_runs_and_gaps_sql(totals))


def carried_forward(totals: str = "totals") -> Column:
    """Forward-fill null totals with the previous non-null value. Leading nulls are unchanged."""
    return expr(f"""
        IF(exists({totals}, total -> total IS NULL),
           flatten(transform({_runs_and_gaps_sql(totals)}, run ->
               IF({totals}[run.since] IS NULL,
                  array_repeat(get({totals}, run.since - 1), run.until - run.since),
                  slice({totals}, run.since + 1, run.until - run.since)))),
           {totals})
        """)


def never_falling(totals: str = "totals") -> Column:
    """Make the series non-decreasing by capping each total at the minimum of all later totals."""
    # Each span is already non-decreasing, so a single upper bound applies to the whole span.
    monotonic_spans = _spans_between_sql(
        totals, f"value < nvl(get({totals}, i - 1), double('inf'))"
    )
    return expr(f"""
        flatten(transform({monotonic_spans}, span -> transform(
            array(array_min(slice({totals}, span.until + 1, size({totals})))),
            ceiling -> transform(slice({totals}, span.since + 1, span.until - span.since),
                                 total -> IF(total > ceiling, ceiling, total)))[0]))
        """)


def despiked(totals: str = "totals") -> Column:
    """Apply a centred three-day median filter to remove single-day outliers."""
    prev_total = f"nvl(get({totals}, i - 1), total)"
    next_total = f"nvl(get({totals}, i + 1), total)"
    return expr(f"""
        transform({totals}, (total, i) -> IF(total IS NULL, NULL,
            least(greatest(total, least({prev_total}, {next_total})), greatest({prev_total}, {next_total}))))
        """)


def correct_trailing_outlier(totals: str = "totals") -> Column:
    """Correct an outlier in the last total, which :func:`despiked` cannot check.

    The last total is replaced with the previous day's if it decreases, or if it increases by more
    than the preceding week's increase plus :data:`MAX_PLAUSIBLE_JUMP`.
    """
    last_total, prev_total, week_ago_total = (
        f"try_element_at({totals}, -{offset})" for offset in (1, 2, 9)
    )
    weekly_increase = f"greatest({prev_total} - nvl({week_ago_total}, 0), 0)"
    corrected_total = f"IF({last_total} - {prev_total} NOT BETWEEN 0 AND {weekly_increase} + {MAX_PLAUSIBLE_JUMP}, {prev_total}, {last_total})"
    return expr(
        f"array_append(slice({totals}, 1, size({totals}) - 1), {corrected_total})"
    )


def _runs_and_gaps_sql(totals: str) -> str:
    return _spans_between_sql(totals, f"isnull(value) != isnull(get({totals}, i - 1))")


def _spans_between_sql(values: str, boundary_condition: str) -> str:
    boundaries = f"array_compact(transform({values}, (value, i) -> IF(i = 0 OR {boundary_condition}, i, NULL)))"
    # The one-element array binds the boundaries to a lambda variable so they are evaluated once.
    return f"""
        transform(array({boundaries}), marks -> transform(marks, (since, n) ->
            named_struct('since', since, 'until', nvl(get(marks, n + 1), size({values})))))[0]
    """
