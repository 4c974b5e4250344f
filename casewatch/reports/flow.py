"""Reports on case state transitions and dwell times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions import clock
from casewatch.functions.clock import HOUR, SECOND
from casewatch.functions.opening_hours import open_micros_between
from casewatch.functions.states import is_start, is_terminal
from casewatch.operators.deadlines import Rules, with_policy
from casewatch.operators.ordered import prepare_ordered_rows, sum_before
from casewatch.operators.quantiles import median, quantile, rank_values
from casewatch.operators.state_graph import compute_terminal_routes
from casewatch.sources.scratch import materialize


def state_transitions(transitions: DataFrame) -> DataFrame:
    """Count each observed transition and compute its share of the source state's exits."""
    transition_counts = transitions.groupBy("from_state", "to_state").agg(
        F.expr("count(*) AS moves"), F.expr("count(DISTINCT case_id) AS case_count")
    )
    total_exits = F.sum("moves").over(Window.partitionBy("from_state"))
    return transition_counts.withColumn("share", F.col("moves") / total_exits)


def state_dwell_times(stays: DataFrame, rules: Rules) -> DataFrame:
    """Return each state's policy and the mean and exact percentiles of its closed stay lengths."""
    open_stay_count = F.expr("count_if(length_micros IS NULL) AS unclosed")
    seconds = F.col("length_micros") / SECOND
    metrics = (
        rank_values(stays, ["state"], "length_micros", open_stay_count)
        .groupBy("state")
        .agg(
            F.expr("sum(ties) AS closed_stays"),
            F.expr("sum(unclosed) AS unclosed_stays"),
            F.try_divide(F.sum(seconds * F.col("ties")), F.sum("ties")).alias(
                "mean_seconds"
            ),
            *(
                (quantile("length_micros", p) / SECOND).alias(f"p{p}_seconds")
                for p in (50, 90, 99)
            ),
        )
    )
    return with_policy(metrics, rules).select("state", "policy", *metrics.columns[1:])


def state_survival(
    stays: DataFrame, start: datetime, end: datetime, horizons_hours: Sequence[int]
) -> DataFrame:
    """Estimate the Kaplan-Meier probability of still being in each state after each horizon.

    Covers stays entered in ``[start, end)``. Open stays are right-censored at ``end``.
    """
    observed_micros = F.coalesce(
        "length_micros", clock.micros_between("changed_at", clock.at(end))
    )
    # Durations beyond the last horizon only contribute to the risk set, so cap them at one value.
    durations = stays.filter(clock.in_time_range("changed_at", start, end)).withColumn(
        "length", F.least(observed_micros, F.lit(max(horizons_hours) * HOUR + 1))
    )
    in_horizon = f"length <= horizon_hours * {HOUR}"
    return (
        rank_values(
            durations, ["state"], "length", F.expr("count(length_micros) AS closed")
        )
        .withColumn("horizon_hours", F.explode(F.lit(list(horizons_hours))))
        .groupBy("state", "horizon_hours")
        .agg(
            F.expr("sum(ties) AS stays"),
            F.expr(f"sum(if({in_horizon}, 0, ties)) AS at_risk"),
            F.product(
                F.expr(f"if({in_horizon}, 1 - closed / (total - below), 1)")
            ).alias("survival"),
        )
    )


def business_hours_wait_times(stays: DataFrame, rules: Rules) -> DataFrame:
    """Return the elapsed and business-hours duration of each closed wait on the payment system."""
    return (
        with_policy(stays, rules)
        .filter("policy = 'business' AND left_at IS NOT NULL")
        .withColumn("open_micros", open_micros_between("changed_at", "left_at"))
        .selectExpr(
            "seq", "case_id", "state", "length_micros AS elapsed_micros", "open_micros"
        )
    )


def looping_cases(
    entries: DataFrame, window: timedelta = timedelta(hours=1), threshold: int = 4
) -> DataFrame:
    """Return cases that entered the same state at least ``threshold`` times within ``window``.

    The sliding window count is a running sum: each entry adds +1 at its timestamp and -1 just
    after the window has elapsed.
    """
    boundary_events = F.array(
        F.struct(F.col("changed_at").alias("at"), F.lit(1).alias("step")),
        F.struct(
            clock.add_micros("changed_at", clock.length(window) + 1).alias("at"),
            F.lit(-1).alias("step"),
        ),
    )
    deltas = entries.select("case_id", "state", "seq", F.inline(boundary_events))
    return (
        prepare_ordered_rows(deltas, ["case_id", "state"], ["at", "step", "seq"])
        .scan(others=sum_before("step"))
        .rows.filter("step = 1")
        .groupBy("case_id", "state")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("max(others) + 1 AS peak_entries"),
            F.expr("min(struct(-others, at)).at AS peak_at"),
        )
        .filter(F.col("peak_entries") >= threshold)
    )


def case_cohort_outcomes(lifecycles: DataFrame) -> DataFrame:
    """Summarize outcomes per weekly cohort of new cases, with the exact median time to finish."""
    outcomes = lifecycles.filter(is_start("first_state")).select(
        clock.truncate_to_week("first_at").alias("week"),
        F.col("first_state").alias("start_state"),
        "discarded",
        F.when(
            ~F.col("discarded"), clock.micros_between("first_at", "finished_at")
        ).alias("micros"),
    )
    count_exprs = F.expr("count(*) AS cases"), F.expr("count_if(discarded) AS dropped")
    return (
        rank_values(outcomes, ["week", "start_state"], "micros", *count_exprs)
        .groupBy("week", "start_state")
        .agg(
            F.expr("sum(cases) AS case_count"),
            F.expr("sum(dropped) AS discarded"),
            F.expr("sum(ties) AS finished"),
            F.expr("sum(cases - dropped - ties) AS waiting"),
            (median("micros") / HOUR).alias("median_hours"),
        )
    )


def common_case_paths(changes: DataFrame) -> DataFrame:
    """Return the frequency of each path through the states, ignoring repeat visits to a state.

    Changes are first deduplicated to one row per case and state, so loops don't grow the
    collected list.
    """
    paths = materialize(
        changes.groupBy("case_id", "state")
        .agg(F.expr("min(struct(changed_at, changed_nanos, seq)) AS first"))
        .groupBy("case_id")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(first, state))).state, '>') AS path"
            )
        )
        .groupBy("path")
        .agg(
            F.expr("count(*) AS case_count"), F.expr("min(case_id) AS example_case_id")
        )
    )
    share = F.col("case_count") / paths.agg(F.sum("case_count")).scalar()
    return paths.select("path", "case_count", share.alias("share"), "example_case_id")


def state_outcome_probabilities(stays: DataFrame) -> DataFrame:
    """Compute each non-terminal state's probability of ending in each reachable terminal state."""
    routes = compute_terminal_routes(
        _count_state_exits(stays).filter("to_state IS NOT NULL")
    )
    return routes.selectExpr(
        "source AS state", "target AS terminal_state", "probability"
    )


def routes_to_terminal(stays: DataFrame) -> DataFrame:
    """Return each state's shortest path length and best path probability to a terminal state.

    Both are null if no terminal state is reachable.
    """
    exits = _count_state_exits(stays)
    routes = compute_terminal_routes(exits.filter("to_state IS NOT NULL"))
    is_finished = is_terminal("from_state")
    zero_length_routes = exits.select(
        "from_state", F.when(is_finished, 0), F.when(is_finished, 1.0)
    )
    return (
        routes.selectExpr("source AS state", "moves", "best")
        .union(zero_length_routes)
        .groupBy("state")
        .agg(
            F.expr("min(moves) AS fewest_moves"),
            F.expr("max(best) AS best_route_probability"),
        )
    )


def _count_state_exits(stays: DataFrame) -> DataFrame:
    """Count transitions, keeping open stays as a null ``to_state`` so that every state appears."""
    transitions = stays.selectExpr("state AS from_state", "next_state AS to_state")
    return materialize(
        transitions.groupBy(*transitions.columns).agg(F.expr("count(*) AS moves"))
    )
