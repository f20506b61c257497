"""Date intervals in a user's history: activity spells (periods of activity separated by churn) and plan periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.times import is_on_or_before
from lapsekit.operators.activity import (
    get_latest_daily_plans,
    user_day_window,
    user_days,
)
from lapsekit.spec import ChurnSpec


def day_spans(activity: DataFrame) -> DataFrame:
    """Return each active day as a single-day span: ``user_id, start_day, end_day``."""
    return user_days(activity).select(
        "user_id", F.col("day").alias("start_day"), F.col("day").alias("end_day")
    )


def merge_spans(spans: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Merge each user's spans that overlap or are less than ``spec.horizon_days`` apart.

    Returns ``user_id, spell_no, start_day, end_day, n_spans``.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_day", "end_day")
    previous_max_end = F.max("end_day").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = F.when(
        F.datediff("start_day", previous_max_end) < spec.horizon_days, 0
    ).otherwise(1)
    numbered_spans = spans.withColumn("opens", is_new_spell).withColumn(
        "spell_no", F.sum("opens").over(user_window).cast("int")
    )
    return numbered_spans.groupBy("user_id", "spell_no").agg(
        F.min("start_day").alias("start_day"),
        F.max("end_day").alias("end_day"),
        F.count("*").alias("n_spans"),
    )


def activity_spells(activity: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Sessionize each user's active days into spells separated by churn.

    Returns ``user_id, spell_no, start_day, end_day, n_active_days, days_to_return, ended``. ``ended`` is true once
    a full horizon has been observed after the spell.
    """
    spells = merge_spans(
        day_spans(activity.filter(is_on_or_before(spec.last_observed_day))), spec
    )
    next_start = F.lead("start_day").over(
        Window.partitionBy("user_id").orderBy("spell_no")
    )
    return spells.withColumnRenamed("n_spans", "n_active_days").withColumns(
        {
            "days_to_return": F.datediff(next_start, "end_day"),
            "ended": F.col("end_day") <= spec.last_settled_day,
        }
    )


def plan_history(activity: DataFrame) -> DataFrame:
    """Build each user's plan history (SCD Type 2) from the latest plan of each active day, ignoring null plans.

    Returns ``user_id, valid_from, valid_to, plan, previous_plan, n_days``; ``valid_to`` is the next period's first day.
    """
    daily_plans = get_latest_daily_plans(
        activity.filter("plan IS NOT NULL")
    ).withColumns(
        {
            "previous_plan": F.lag("plan").over(user_day_window()),
            "days_before": F.row_number().over(user_day_window()) - 1,
            "all_days": F.count("*").over(
                user_day_window().rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    plan_changes = daily_plans.filter(~F.col("plan").eqNullSafe(F.col("previous_plan")))
    cumulative_active_days = F.coalesce(
        F.lead("days_before").over(user_day_window()), "all_days"
    )
    return plan_changes.select(
        "user_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(user_day_window()).alias("valid_to"),
        "plan",
        "previous_plan",
        (cumulative_active_days - F.col("days_before")).alias("n_days"),
    )
