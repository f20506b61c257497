"""Markov chain model of weekly engagement, where a user's level is their number of active days in the week."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions.times import to_calendar_date, is_on_or_before
from lapsekit.operators.activity import filter_valid_events
from lapsekit.session import create_local_dataframe

N_ENGAGEMENT_LEVELS = 8


def count_weekly_transitions(
    activity: DataFrame, first_monday: date, n_weeks: int
) -> DataFrame:
    """Count transitions between engagement levels in consecutive weeks.

    Returns ``from_level, to_level, n``. Rows with a null ``to_level`` count the users at each level in the last week.
    No rows are generated for inactive weeks: their transitions are derived from the gaps between active weeks.
    """
    observed = filter_valid_events(activity).filter(
        is_on_or_before(first_monday + timedelta(weeks=n_weeks, days=-1))
    )
    # Clamp all earlier activity to week -1, which only marks the user as already existing.
    week = F.greatest(
        F.floor(F.datediff(to_calendar_date(), F.lit(first_monday)) / 7), F.lit(-1)
    )
    level = F.expr("bit_count(bit_or(shiftleft(1, weekday(CAST(ts AS DATE)))))")
    user_week_window = Window.partitionBy("user_id").orderBy("week")
    active_weeks = (
        observed.groupBy("user_id", week.alias("week"))
        .agg(level.alias("level"))
        .withColumns(
            {
                "next_level": F.lead("level").over(user_week_window),
                "silent_weeks": F.lead("week", default=n_weeks).over(user_week_window)
                - F.col("week")
                - 1,
            }
        )
    )

    def build_transition(from_level: Column, to_level: Column, count: Column) -> Column:
        return F.struct(
            from_level.alias("from_level"),
            to_level.alias("to_level"),
            count.cast("long").alias("n"),
        )

    level = F.col("level")
    next_level = F.col("next_level")
    inactive_weeks = F.col("silent_weeks")
    zero = F.lit(0)
    transition_array = F.array(
        build_transition(
            level,
            F.when(inactive_weeks > 0, zero).otherwise(next_level),
            F.col("week") >= 0,
        ),
        build_transition(zero, zero, inactive_weeks - 1),
        build_transition(zero, next_level, inactive_weeks > 0),
    )
    transitions = active_weeks.select(F.inline(transition_array)).filter("n > 0")
    return transitions.groupBy("from_level", "to_level").agg(F.sum("n").alias("n"))


def forecast_engagement(
    activity: DataFrame, first_day: date, last_day: date, weeks_ahead: int = 26
) -> DataFrame:
    """Forecast the number of users at each engagement level, starting from the last complete week.

    Returns ``weeks_ahead, level, expected_users``. Transition probabilities are estimated from the week of
    ``first_day`` to the last complete week ending on or before ``last_day``. A level with no observed outgoing
    transitions is treated as an absorbing state, and no new users are added.
    """
    first_monday = first_day - timedelta(days=first_day.weekday())
    n_weeks = ((last_day - first_monday).days + 1) // 7
    transition_counts = np.zeros((N_ENGAGEMENT_LEVELS, N_ENGAGEMENT_LEVELS))
    user_counts = np.zeros(N_ENGAGEMENT_LEVELS)
    for from_level, to_level, n in count_weekly_transitions(
        activity, first_monday, n_weeks
    ).collect():
        if to_level is None:
            user_counts[from_level] = n
        else:
            transition_counts[from_level, to_level] = n

    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts,
        row_totals,
        out=np.eye(N_ENGAGEMENT_LEVELS),
        where=row_totals > 0,
    )
    rows = [
        (week, level, expected_users)
        for week in range(weeks_ahead + 1)
        for level, expected_users in enumerate(
            (user_counts @ np.linalg.matrix_power(transition_matrix, week)).tolist()
        )
    ]
    return create_local_dataframe(
        activity.sparkSession, rows, "weeks_ahead int, level int, expected_users double"
    )
