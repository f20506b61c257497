"""Churn rates, survival curves, and their sensitivity to the churn definition. Rates use fully observed labels only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.bands import BUCKET_LOWER_BOUNDS, bucketize
from lapsekit.functions.times import to_calendar_date, is_between_dates, is_on_or_before
from lapsekit.operators.activity import (
    filter_valid_events,
    get_latest_daily_plans,
    user_day_window,
    visits,
    with_adjacent_days,
)
from lapsekit.operators.calendar import cross_join_values, build_report_keys
from lapsekit.operators.labels import (
    churn_labels,
    churned,
    is_in_label_range,
    build_visit_labels,
)
from lapsekit.spec import ChurnSpec


def _anchor_counts() -> list[Column]:
    return [F.count("*").alias("n_anchors"), F.sum("churned").alias("n_churned")]


def _churn_rate() -> Column:
    return F.try_divide("n_churned", "n_anchors")


def churn_rate_by_day_plan(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute churn by day and plan: ``day, plan, n_anchors, n_churned, churn_rate, churn_rate_7d``."""
    daily_counts = (
        churn_labels(activity, spec.settled())
        .groupBy("day", "plan")
        .agg(*_anchor_counts())
    )
    window_7d = (
        Window.partitionBy("plan").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    rolling_rate = F.sum("n_churned").over(window_7d) / F.sum("n_anchors").over(
        window_7d
    )
    return daily_counts.withColumns(
        {"churn_rate": _churn_rate(), "churn_rate_7d": rolling_rate}
    )


def churn_by_plan_change(
    activity: DataFrame, spec: ChurnSpec, plan_order: Sequence[str]
) -> DataFrame:
    """Compute churn by the last plan on a user's previous and current active day. First active days are excluded.

    Returns ``move, previous_plan, plan, n_anchors, n_churned, churn_rate``. ``plan_order`` lists the plans from lowest
    to highest, and ``move`` is ``upgrade``, ``downgrade`` or ``same``. Unlisted plans are grouped as null, and a
    transition from or to one is ``unranked``.
    """
    plans = get_latest_daily_plans(
        activity.filter(is_on_or_before(spec.last_observed_day))
    )
    plans = plans.withColumn(
        "plan", F.when(F.col("plan").isin(*plan_order), F.col("plan"))
    )
    previous_plan = F.lag("plan").over(user_day_window())
    user_days = with_adjacent_days(plans).withColumns(
        {"previous_plan": previous_plan, "churned": churned(spec)}
    )
    return_visits = user_days.filter(
        is_in_label_range(spec.settled()) & F.col("previous_day").isNotNull()
    )
    old_rank, new_rank = (
        F.array_position(F.lit(list(plan_order)), F.col(name))
        for name in ("previous_plan", "plan")
    )
    change_type = (
        F.when(new_rank > old_rank, "upgrade")
        .when(new_rank < old_rank, "downgrade")
        .when(new_rank == old_rank, "same")
    )
    transitions = return_visits.groupBy(
        change_type.otherwise("unranked").alias("move"), "previous_plan", "plan"
    )
    return transitions.agg(*_anchor_counts()).withColumn("churn_rate", _churn_rate())


def churn_rate_by_tenure(
    activity: DataFrame,
    spec: ChurnSpec,
    lower_bounds: Sequence[int] = BUCKET_LOWER_BOUNDS,
) -> DataFrame:
    """Compute churn by buckets of tenure (days since first seen) and experience (number of prior active days).

    Returns ``tenure_from, experience_from, n_anchors, n_churned, n_users, churn_rate``.
    """
    anchors = (
        visits(activity.filter(is_on_or_before(spec.last_observed_day)))
        .withColumn("experience", F.row_number().over(user_day_window()) - 1)
        .filter(is_in_label_range(spec.settled()))
        .select(
            "user_id",
            bucketize(F.datediff("day", "first_day"), lower_bounds).alias(
                "tenure_from"
            ),
            bucketize(F.col("experience"), lower_bounds).alias("experience_from"),
            churned(spec).alias("churned"),
        )
    )
    user_counts = anchors.groupBy("user_id", "tenure_from", "experience_from").agg(
        *_anchor_counts()
    )
    totals = user_counts.groupBy("tenure_from", "experience_from").agg(
        F.sum("n_anchors").alias("n_anchors"),
        F.sum("n_churned").alias("n_churned"),
        F.count("*").alias("n_users"),
    )
    return totals.withColumn("churn_rate", _churn_rate())


def horizon_sensitivity(
    activity: DataFrame, spec: ChurnSpec, horizons: Sequence[int] = range(2, 91)
) -> DataFrame:
    """Compute the churn rate and the number of later reactivations for each candidate horizon.

    Returns ``horizon, n_anchors, n_churned, n_returned_later, churn_rate``. Horizons are evaluated on a histogram of
    gaps between visits, so adding more does not increase the user-level work.
    """
    max_horizon = F.lit(max(horizons))
    histogram = (
        visits(activity.filter(is_on_or_before(spec.last_observed_day)))
        .filter(is_in_label_range(spec))
        .groupBy(
            F.least(
                F.datediff(F.lit(spec.last_observed_day), "day") + 1, max_horizon
            ).alias("observable"),
            F.least(F.datediff("next_day", "day"), max_horizon).alias("gap"),
            F.col("next_day").isNotNull().alias("returned"),
        )
        .agg(F.count("*").alias("n"))
    )
    n_visits = F.col("n")
    is_churn = F.col("gap") >= F.col("horizon")
    totals = (
        cross_join_values(histogram, horizon=horizons)
        .filter("horizon <= observable")
        .groupBy("horizon")
        .agg(
            F.sum(n_visits).alias("n_anchors"),
            F.sum(F.when(is_churn, n_visits)).alias("n_churned"),
            F.sum(F.when(is_churn & F.col("returned"), n_visits)).alias(
                "n_returned_later"
            ),
        )
    )
    horizons_df = build_report_keys(activity.sparkSession, horizon=horizons)
    return (
        horizons_df.join(totals, "horizon", "left")
        .fillna(0)
        .withColumn("churn_rate", _churn_rate())
    )


def survival_curve(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to first churn for each monthly cohort of new users.

    Users who have not churned by the last day with fully observed labels are right-censored on that day.
    Returns ``cohort_month, duration, n_at_risk, n_churned, n_censored, survival``.
    """
    settled_spec = spec.settled()
    users = (
        build_visit_labels(activity, settled_spec)
        .filter(is_in_label_range(settled_spec, "first_day"))
        .groupBy("user_id", "first_day")
        .agg(F.min(F.when(F.col("churned") == 1, F.col("day"))).alias("churn_day"))
    )
    duration = F.datediff(
        F.coalesce("churn_day", F.lit(settled_spec.last_day)), "first_day"
    )
    exit_counts = users.groupBy(
        F.trunc("first_day", "month").alias("cohort_month"), duration.alias("duration")
    ).agg(
        F.count("churn_day").alias("n_churned"),
        F.count_if(F.col("churn_day").isNull()).alias("n_censored"),
    )

    cohort_window = Window.partitionBy("cohort_month")
    at_risk = F.sum(F.col("n_churned") + F.col("n_censored")).over(
        cohort_window.orderBy(F.desc("duration"))
    )
    survival = F.product(1 - F.col("n_churned") / F.col("n_at_risk")).over(
        cohort_window.orderBy("duration")
    )
    risk_table = exit_counts.select(
        "cohort_month",
        "duration",
        at_risk.alias("n_at_risk"),
        "n_churned",
        "n_censored",
    )
    return risk_table.withColumn("survival", survival)


def activity_definition_impact(events: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Report by month how labels would change if every action counted as activity.

    Returns ``month, narrow_label, broad_label, n_pairs, n_users``. Days that are active only under the broad
    definition have the narrow label ``absent``.
    """
    user_days = (
        filter_valid_events(events)
        .filter(is_on_or_before(spec.last_observed_day))
        .groupBy("user_id", to_calendar_date().alias("day"))
        .agg(F.max(F.col("action").isin(*spec.activity_actions)).alias("is_narrow"))
        .withColumns(
            {
                "next_day": F.lead("day").over(user_day_window()),
                "next_narrow_day": F.expr(
                    "lead(IF(is_narrow, day, NULL)) IGNORE NULLS"
                ).over(user_day_window()),
            }
        )
    )

    def build_label(next_day_col: str) -> Column:
        return F.when(churned(spec, next_day_col) == 1, "churned").otherwise("retained")

    user_counts = (
        user_days.filter(is_in_label_range(spec.settled()))
        .groupBy(
            "user_id",
            F.trunc("day", "month").alias("month"),
            F.when(F.col("is_narrow"), build_label("next_narrow_day"))
            .otherwise("absent")
            .alias("narrow_label"),
            build_label("next_day").alias("broad_label"),
        )
        .agg(F.count("*").alias("n"))
    )
    label_groups = user_counts.groupBy("month", "narrow_label", "broad_label")
    return label_groups.agg(F.sum("n").alias("n_pairs"), F.count("*").alias("n_users"))


def last_action_before_churn(events: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Compute churn by the last action of each active day, breaking ties alphabetically.

    Returns ``action, n_anchors, n_churned, churn_rate, share_of_churn``.
    """
    actions = sorted(spec.actions)
    last_timestamps = F.array(
        *[F.expr(f"max(ts) FILTER (WHERE action = '{action}')") for action in actions]
    )
    last_action = F.element_at(
        F.lit(actions), F.array_position(last_timestamps, F.max("ts")).cast("int")
    )
    anchors = (
        filter_valid_events(events)
        .filter(
            is_between_dates(spec.start, spec.last_observed_day)
            & F.col("action").isin(actions)
        )
        .groupBy("user_id", to_calendar_date().alias("day"))
        .agg(
            F.max(F.col("action").isin(*spec.activity_actions)).alias("is_active"),
            last_action.alias("action"),
        )
        .filter("is_active")
        .withColumn("next_day", F.lead("day").over(user_day_window()))
        .filter(is_in_label_range(spec.settled()))
    )
    action_counts = (
        anchors.withColumn("churned", churned(spec))
        .groupBy("action")
        .agg(*_anchor_counts())
    )
    # Collect the rows (one per action) into an array to attach the grand total to each.
    collected = action_counts.agg(
        F.collect_list(F.struct("*")).alias("actions"),
        F.sum("n_churned").alias("all_churned"),
    )
    rates = {
        "churn_rate": _churn_rate(),
        "share_of_churn": F.try_divide("n_churned", "all_churned"),
    }
    return (
        collected.select(F.inline("actions"), "all_churned")
        .withColumns(rates)
        .drop("all_churned")
    )
