"""Estimate each user's probability of not having churned, using the BG/NBD model of Fader, Hardie and Lee (2005).

Visit rates follow a gamma distribution ``(r, alpha)``, and the dropout probability after each repeat visit follows a
beta distribution ``(a, b)``. The four parameters are fitted in log space with Newton's method. Each step runs one
Spark aggregation that returns the log likelihood, its gradient and its Hessian.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.times import is_on_or_before
from lapsekit.models.errors import ConvergenceError
from lapsekit.operators.activity import user_days
from lapsekit.session import materialize

PARAMETERS = ("r", "alpha", "a", "b")

_LOG_LIMIT = 20.0
_MAX_STEP_SIZE = 2.0

_DROPOUT_LOG_ODDS = "ln(a / (b + (repeats - 1))) + (r + repeats) * log1p((age_days - span_days) / (alpha + span_days))"

# The log likelihood and its derivatives, keyed by the parameters of differentiation; missing entries are zero. It has
# a term for each repeat visit (indexed from 0 by ``visit``), one for each user, and ln(1 + the dropout odds).
_PER_VISIT_TERMS = {
    (): "ln(r + visit) - log1p(a / (b + visit))",
    ("r",): "1 / (r + visit)",
    ("a",): "-1 / (a + b + visit)",
    ("b",): "1 / (b + visit) - 1 / (a + b + visit)",
    ("r", "r"): "-pow(r + visit, -2)",
    ("a", "a"): "pow(a + b + visit, -2)",
    ("a", "b"): "pow(a + b + visit, -2)",
    ("b", "b"): "pow(a + b + visit, -2) - pow(b + visit, -2)",
}
_PER_USER_TERMS = {
    (): "-r * log1p(age_days / alpha) - repeats * ln(alpha + age_days)",
    ("r",): "-log1p(age_days / alpha)",
    ("alpha",): "r / alpha - (r + repeats) / (alpha + age_days)",
    ("r", "alpha"): "1 / alpha - 1 / (alpha + age_days)",
    (
        "alpha",
        "alpha",
    ): "(r + repeats) * pow(alpha + age_days, -2) - r * pow(alpha, -2)",
}
_LOG_ODDS_DERIVATIVES = {
    ("r",): "log1p((age_days - span_days) / (alpha + span_days))",
    ("alpha",): "(r + repeats) * (1 / (alpha + age_days) - 1 / (alpha + span_days))",
    ("a",): "1 / a",
    ("b",): "-1 / (b + (repeats - 1))",
    ("r", "alpha"): "1 / (alpha + age_days) - 1 / (alpha + span_days)",
    (
        "alpha",
        "alpha",
    ): "(r + repeats) * (pow(alpha + span_days, -2) - pow(alpha + age_days, -2))",
    ("a", "a"): "-pow(a, -2)",
    ("b", "b"): "pow(b + (repeats - 1), -2)",
}


def visit_histories(activity: DataFrame, since: date, until: date) -> DataFrame:
    """Return ``user_id, repeats, span_days, age_days`` as of ``until`` for users first seen on or after ``since``."""
    first_day = F.min("day")
    days_by_user = user_days(activity.filter(is_on_or_before(until))).groupBy("user_id")
    return days_by_user.agg(
        (F.count("*") - 1).alias("repeats"),
        F.datediff(F.max("day"), first_day).alias("span_days"),
        F.datediff(F.lit(until), first_day).alias("age_days"),
    ).filter(F.col("age_days") <= (until - since).days)


def _with_dropout_odds(df: DataFrame, parameters: np.ndarray) -> DataFrame:
    """Add the parameters, plus the dropout ``log_odds`` and probability ``gone`` (both null without repeat visits)."""
    param_exprs = [
        f"{value:.17e}D AS {name}"
        for name, value in zip(PARAMETERS, parameters, strict=True)
    ]
    with_params = df.selectExpr("*", *param_exprs)
    with_log_odds = with_params.withColumn(
        "log_odds", F.expr(f"IF(repeats > 0, {_DROPOUT_LOG_ODDS}, NULL)")
    )
    return with_log_odds.withColumn("gone", F.expr("1 / (1 + exp(-log_odds))"))


def _build_derivative_term(wrt: tuple[str, ...]) -> str:
    """Build the SQL for one row's contribution to the log likelihood's derivative with respect to ``wrt``."""
    chain_term = f"gone * ({_LOG_ODDS_DERIVATIVES.get(wrt, 0)})"
    if not wrt:
        odds_term = "greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))"
    elif len(wrt) == 1:
        odds_term = chain_term
    else:
        odds_term = f"{chain_term} + gone * (1 - gone) * ({_LOG_ODDS_DERIVATIVES[wrt[:1]]}) * ({_LOG_ODDS_DERIVATIVES[wrt[1:]]})"
    return f"IF(visit IS NULL, {_PER_USER_TERMS.get(wrt, 0)} + IF(repeats > 0, {odds_term}, 0), {_PER_VISIT_TERMS.get(wrt, 0)})"


def _aggregate_histories(histories: DataFrame) -> DataFrame:
    """Count the users (``n``) with each distinct history, and the users who made each repeat ``visit``."""
    history_counts = histories.groupBy("repeats", "span_days", "age_days").agg(
        F.count("*").alias("n")
    )
    repeat_counts = (
        histories.filter("repeats > 0").groupBy("repeats").agg(F.count("*").alias("n"))
    )
    visits = repeat_counts.selectExpr("explode(sequence(0, repeats - 1)) AS visit", "n")
    return history_counts.unionByName(
        visits.groupBy("visit").agg(F.sum("n").alias("n")), allowMissingColumns=True
    )


def _log_likelihood(
    counts_df: DataFrame, log_params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log likelihood and its gradient and Hessian with respect to the log parameters."""
    parameters = np.exp(log_params)
    derivatives = [
        wrt
        for order in range(3)
        for wrt in combinations_with_replacement(PARAMETERS, order)
    ]
    sums = (
        _with_dropout_odds(counts_df, parameters)
        .selectExpr(*[f"sum(n * {_build_derivative_term(wrt)})" for wrt in derivatives])
        .first()
    )
    gradient = np.array(sums[1:5], float) * parameters
    upper = np.zeros((4, 4))
    upper[np.triu_indices(4)] = sums[5:]
    hessian = (upper + np.triu(upper, 1).T) * np.outer(
        parameters, parameters
    ) + np.diag(gradient)
    return sums[0], gradient, hessian


def fit_parameters(
    histories: DataFrame, tolerance: float = 1e-10, max_steps: int = 100
) -> np.ndarray:
    """Return the maximum-likelihood estimate of ``(r, alpha, a, b)``.

    The fit converges when a step's predicted improvement is below ``tolerance`` per user. Raises ``ConvergenceError``
    if it has not converged after ``max_steps``.
    """
    num_users, mean_repeats, mean_span = histories.agg(
        F.count("*"), F.avg("repeats"), F.avg("span_days")
    ).first()
    if not mean_repeats:
        return np.ones(4)
    counts_df = materialize(_aggregate_histories(histories), "visit-evidence")
    log_params = np.log([0.5, mean_span / mean_repeats, 0.5, 2.0])
    log_likelihood, gradient, hessian = _log_likelihood(counts_df, log_params)
    trust_radius = _MAX_STEP_SIZE
    for _ in range(max_steps):
        # Using absolute eigenvalues gives an ascent direction even where the likelihood is not concave.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ (
            eigenvectors.T
            @ gradient
            / np.maximum(np.abs(eigenvalues), 1e-12 * num_users)
        )
        step *= trust_radius / max(np.abs(step).max(), trust_radius)
        step = np.clip(log_params + step, -_LOG_LIMIT, _LOG_LIMIT) - log_params
        if gradient @ step < tolerance * num_users:
            return np.exp(log_params)
        trial = _log_likelihood(counts_df, log_params + step)
        if trial[0] > log_likelihood:
            log_params, (log_likelihood, gradient, hessian), trust_radius = (
                log_params + step,
                trial,
                min(2 * trust_radius, _MAX_STEP_SIZE),
            )
        else:
            trust_radius = np.abs(step).max() / 4
    raise ConvergenceError("the model of visits", max_steps)


def alive_probability(histories: DataFrame) -> DataFrame:
    """Fit the model to the output of ``visit_histories`` and add each user's ``p_alive``."""
    histories = materialize(histories, "visit-histories")
    p_alive = F.coalesce(1 - F.col("gone"), F.lit(1.0)).alias("p_alive")
    return _with_dropout_odds(histories, fit_parameters(histories)).select(
        *histories.columns, p_alive
    )
