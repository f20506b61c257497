"""Validate fitted models against NumPy reference implementations and out-of-time holdout data."""

from itertools import product
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsekit import WEB_PRODUCT, cli
from lapsekit.definitions import load_sql_definition
from lapsekit.models import alive, logistic, queries
from lapsekit.models.errors import ConvergenceError
from lapsekit.models.inputs import build_count_inputs
from lapsekit.models.logistic import fit_churn, rank_at_risk
from lapsekit.models.segments import usage_profiles, segment_users
from lapsekit.models.validation import backtest, compute_calibration, select_lookback
from lapsekit.operators.features import get_count_columns, count_matrix
from lapsekit.operators.ranking import with_rank
from lapsekit.operators.summary import as_summary
from lapsekit.session import create_local_dataframe
from lapsekit.sources.action_tables import read_events
from lapsekit.streaming.queries import stream_churn_scores
from tests.comparison import running
from tests.logs import SMALL_SPEC, day, event_frame, collect_sorted_rows

COUNT_COLUMNS = get_count_columns(WEB_PRODUCT)
MIN_AUC = 0.65


@pytest.fixture(scope="module")
def results(spark, odd_dir, sample_dir):
    """Run models on the edge-case tables for exact-solution checks and on the larger sample for generalisation checks."""
    exact_queries = [
        queries.churn_logistic_fit,
        queries.churn_model_backtest,
        queries.lookback_model_selection,
    ]
    holdout_queries = [
        queries.churn_scores,
        queries.churn_feature_importance,
        queries.return_time_model,
    ]
    holdout_queries.append(queries.churn_calibration)
    source_dirs = dict.fromkeys(
        [*exact_queries, queries.at_risk_users], odd_dir
    ) | dict.fromkeys(holdout_queries, sample_dir)
    with running(spark, source_dirs) as futures:
        yield futures


@pytest.fixture(scope="module")
def settled(odd_db):
    return (
        odd_db.sql(load_sql_definition("lapsekit.plans", "count_matrix"))
        .filter("day <= '2014-07-04'")
        .df()
    )


def log_counts(df, columns=COUNT_COLUMNS):
    return np.log1p(df[columns].to_numpy(float))


def predict(weights, features):
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def fit_reference_weights(features, churned):
    """Return the intercept and weights that minimise the L2-regularised log loss, using Newton's method."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    ridge = np.diag([0] + [0.01] * features.shape[1])
    for _ in range(25):
        probs = predict(weights, features)
        gradient = design.T @ (probs - churned) / len(design) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(design) + ridge, gradient
        )
    return weights


def reference_probabilities(train_df, test_df, columns=COUNT_COLUMNS):
    return predict(
        fit_reference_weights(log_counts(train_df, columns), train_df.churned),
        log_counts(test_df, columns),
    )


def log_loss(probs, churned):
    return -np.mean(np.log(np.where(churned == 1, probs, 1 - probs)))


def area_under_roc(probs, churned):
    positive_ranks = pd.Series(np.asarray(probs)).rank()[np.asarray(churned) == 1]
    n_positives = sum(churned)
    return (positive_ranks.mean() - (n_positives + 1) / 2) / (
        len(churned) - n_positives
    )


def test_logistic_weights_minimise_the_objective(results, settled):
    def objective(weights):
        return (
            log_loss(predict(weights, log_counts(settled)), settled.churned)
            + 0.005 * weights[1:] @ weights[1:]
        )

    fit = results[queries.churn_logistic_fit].result().to_pandas().set_index("term")
    assert set(zip(fit.n_train, fit.n_churned, strict=True)) == {
        (len(settled), settled.churned.sum())
    }
    reference_loss = objective(
        fit_reference_weights(log_counts(settled), settled.churned)
    )
    assert (
        objective(fit.weight[["intercept", *COUNT_COLUMNS]].to_numpy())
        < reference_loss + 1e-6
    )


def test_backtest_trains_only_on_mature_labels(results, settled):
    folds = collect_sorted_rows(results[queries.churn_model_backtest].result())
    assert [month.month for month, *_ in folds] == [4, 5, 6]
    for month, *result in folds:
        train_df = settled[settled.day <= pd.Timestamp(month) - pd.Timedelta(days=28)]
        test_df = settled[settled.day.dt.month == month.month]
        probs = reference_probabilities(train_df, test_df)
        metrics = [
            area_under_roc(probs, test_df.churned),
            log_loss(probs, test_df.churned),
        ]
        assert result == pytest.approx(
            [len(train_df), len(test_df), test_df.churned.sum(), *metrics], abs=0.002
        )


def test_cross_validation_selects_lookback_with_lowest_loss(results, settled):
    expected = {}
    for lookback, fold in product(WEB_PRODUCT.lookbacks, range(3)):
        columns = [name for name in COUNT_COLUMNS if name.endswith(f"_{lookback}")]
        test_mask = settled.user_id % 3 == fold
        probs = reference_probabilities(
            settled[~test_mask], settled[test_mask], columns
        )
        expected[lookback, fold] = (
            test_mask.sum(),
            log_loss(probs, settled[test_mask].churned),
        )
    best_lookback = min(
        WEB_PRODUCT.lookbacks,
        key=lambda lookback: sum(expected[lookback, fold][1] for fold in range(3)),
    )
    assert collect_sorted_rows(results[queries.lookback_model_selection].result()) == [
        (*key, n_test, pytest.approx(loss, abs=0.0005), key[0] == best_lookback)
        for key, (n_test, loss) in expected.items()
    ]


def test_users_are_ranked_by_latest_churn_probability(spark, odd_dir, results, settled):
    week_spec = WEB_PRODUCT.between(day("2014-07-25"), day("2014-07-31"))
    counts = count_matrix(
        as_summary(read_events(spark, odd_dir, week_spec)), week_spec
    ).toPandas()
    latest_counts = counts.sort_values("day").groupby("user_id").last()

    ranked = results[queries.at_risk_users].result().to_pandas().sort_values("user_id")
    assert list(zip(ranked.user_id, ranked.day, strict=True)) == list(
        latest_counts.day.items()
    )
    assert list(ranked.probability) == pytest.approx(
        reference_probabilities(settled, latest_counts), abs=0.002
    )
    sorted_by_risk = ranked.sort_values(
        ["probability", "user_id"], ascending=[False, True]
    )
    assert list(sorted_by_risk.risk_rank) == list(range(1, len(ranked) + 1))


def test_ranks_are_consecutive_across_range_partitions_with_tied_scores(spark):
    scores = spark.range(200_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, hash(id)) AS score"
    )
    ranked = with_rank(scores, [F.desc("score"), F.asc("id")], "rank")
    assert len(ranked.inputFiles()) > 1
    sorted_by_score = ranked.toArrow().sort_by(
        [("score", "descending"), ("id", "ascending")]
    )
    assert sorted_by_score["rank"].to_pylist() == list(range(1, 200_001))


def test_fit_is_skipped_for_single_class_labels(spark):
    summary = as_summary(
        event_frame(spark, [(user, "eduse", "2014-03-02") for user in (6, 3)])
    )
    counts = count_matrix(summary, SMALL_SPEC).cache()
    fit = fit_churn(counts, build_count_inputs(SMALL_SPEC))
    assert set(
        collect_sorted_rows(fit.weights(spark), "weight", "n_train", "n_churned")
    ) == {(None, 2, 2)}
    ranked = rank_at_risk(
        fit.model, summary, SMALL_SPEC.start, SMALL_SPEC.last_day, SMALL_SPEC
    )
    assert collect_sorted_rows(ranked, "user_id", "probability", "risk_rank") == [
        (3, None, 1),
        (6, None, 2),
    ]
    assert collect_sorted_rows(backtest(counts, [day("2014-04-01")], SMALL_SPEC)) == [
        (day("2014-04-01"), 2, 0, 0, None, None)
    ]
    assert set(
        collect_sorted_rows(select_lookback(counts, SMALL_SPEC), "log_loss", "chosen")
    ) == {(None, False)}


def test_holdout_scores_use_only_earlier_labels(results, sample_db):
    matrix = (
        sample_db.sql(load_sql_definition("lapsekit.operators", "feature_matrix"))
        .df()
        .sort_values(["day", "user_id"])
    )
    day_start_epoch = (
        (matrix.day - pd.Timestamp("1970-01-01")).dt.total_seconds().to_numpy()[:, None]
    )
    counts, means, variances, has_done, days_since = (
        matrix.filter(like=f"_{family}").to_numpy(float)
        for family in ("count", "mean", "variance", "has_done", "days_since")
    )
    mean_age_days = np.where(counts > 0, day_start_epoch - means, 0) / 86400
    stddev_days = np.sqrt(variances) / 86400
    features = np.hstack(
        [
            has_done,
            np.log1p(np.hstack([counts, days_since, mean_age_days, stddev_days])),
        ]
    )
    train_mask = matrix.day <= "2014-05-04"
    test_mask = matrix.day.between("2014-06-01", "2014-07-04")
    train_stddevs = features[train_mask].std(axis=0, ddof=1)
    scaled = features[:, train_stddevs > 0] / train_stddevs[train_stddevs > 0]
    expected = predict(
        fit_reference_weights(scaled[train_mask], matrix.churned[train_mask]),
        scaled[test_mask],
    )

    scores = (
        results[queries.churn_scores]
        .result()
        .to_pandas()
        .sort_values(["day", "user_id"])
    )
    assert (
        scores[["user_id", "churned"]].values.tolist()
        == matrix[test_mask][["user_id", "churned"]].values.tolist()
    )
    assert list(scores.probability) == pytest.approx(expected, abs=0.002)
    assert area_under_roc(scores.probability, scores.churned) > MIN_AUC
    assert scores.probability.mean() == pytest.approx(scores.churned.mean(), abs=0.05)


def test_calibration_compares_predicted_with_observed_churn(spark):
    scored = create_local_dataframe(
        spark,
        [(0.0, 0), (0.05, 1), (0.9, 1), (1.0, 1)],
        "probability double, churned int",
    )
    assert collect_sorted_rows(compute_calibration(scored)) == [
        (0.0, 2, 0.025, 0.5),
        (0.9, 2, 0.95, 1.0),
    ]


def test_random_forest_ranks_all_features_and_exceeds_min_auc(results):
    ranking = (
        results[queries.churn_feature_importance]
        .result()
        .to_pandas()
        .sort_values("rank")
    )
    assert ranking.feature.nunique() == len(ranking) == 11 * (3 * 5 + 2)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.action.iloc[0] in WEB_PRODUCT.activity_actions
    assert ranking.test_auc.min() > MIN_AUC


def test_return_time_model_outperforms_mean_baseline(results, sample_db):
    return_times = sample_db.sql(load_sql_definition("lapsekit.models", "days_away"))
    baseline = return_times.filter("day <= '2014-05-04'").df().days_away.mean()
    predictions = results[queries.return_time_model].result()
    assert collect_sorted_rows(predictions.drop("predicted_days")) == sorted(
        return_times.filter("day >= '2014-06-01'").fetchall()
    )
    df = predictions.to_pandas()
    assert df.predicted_days.between(1, 28).all()
    assert np.mean((df.predicted_days - df.days_away) ** 2) < 0.9 * np.mean(
        (baseline - df.days_away) ** 2
    )


def test_kmeans_cost_is_close_to_best_of_random_restarts(spark, sample_dir):
    profiles = usage_profiles(
        read_events(spark, sample_dir, WEB_PRODUCT), WEB_PRODUCT
    ).select("user_id", "usage")
    users = (
        queries.user_segments(spark, sample_dir).join(profiles, "user_id").toPandas()
    )
    vectors = np.stack(users.usage)
    segments = users.segment.to_numpy()

    def compute_distances(assignments):
        centroids = np.stack(
            [
                vectors[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        )
        return np.linalg.norm(vectors[:, None] - centroids, axis=2)

    def compute_reference_cost(seed):
        assignments = np.random.default_rng(seed).integers(5, size=len(vectors))
        for _ in range(40):
            assignments = compute_distances(assignments).argmin(axis=1)
        return np.sum(compute_distances(assignments).min(axis=1) ** 2)

    assert set(segments) == set(range(5))
    assert list(users.distance) == pytest.approx(
        compute_distances(segments)[np.arange(len(users)), segments]
    )
    assert np.mean(compute_distances(segments).argmin(axis=1) == segments) > 0.98
    assert np.sum(users.distance**2) < 1.1 * min(map(compute_reference_cost, range(30)))


def test_usage_profiles_match_sql_definition(spark, odd_dir, odd_db):
    expected = sorted(
        odd_db.sql(load_sql_definition("lapsekit.models", "usage_profiles")).fetchall()
    )
    profiles = usage_profiles(read_events(spark, odd_dir, WEB_PRODUCT), WEB_PRODUCT)
    assert collect_sorted_rows(profiles) == [
        (*user_fields, pytest.approx(usage)) for *user_fields, usage in expected
    ]


@pytest.mark.parametrize("n_users", [0, 1, 3])
def test_identical_users_share_one_segment(spark, n_users):
    events = event_frame(
        spark, [(user, "eduse", "2014-03-02") for user in range(n_users)]
    )
    assert collect_sorted_rows(segment_users(events, SMALL_SPEC, restarts=1)) == [
        (user, 1, True, 0, 0) for user in range(n_users)
    ]


def reference_bgnbd_likelihood(params, frequency, recency, age):
    """Return the log likelihood and P(alive) for one visit history, using the formulas in the BG/NBD paper."""
    r, alpha, a, b = params
    common_term = lgamma(r + frequency) - lgamma(r) + r * log(alpha)
    common_term += (
        lgamma(a + b) + lgamma(b + frequency) - lgamma(b) - lgamma(a + b + frequency)
    )
    alive_term = -(r + frequency) * log(alpha + age)
    dropout_term = (
        log(a / (b + frequency - 1)) - (r + frequency) * log(alpha + recency)
        if frequency
        else -np.inf
    )
    return common_term + np.logaddexp(alive_term, dropout_term), exp(
        alive_term - np.logaddexp(alive_term, dropout_term)
    )


def test_alive_probabilities_use_maximum_likelihood_parameters(
    spark, sample_dir, sample_db
):
    result = queries.alive_probability(spark, sample_dir)
    users = collect_sorted_rows(result)
    histories = sample_db.sql(
        load_sql_definition("lapsekit.models", "visit_histories")
    ).fetchall()
    assert [row[:4] for row in users] == sorted(histories)

    def sum_log_likelihood(params):
        return sum(reference_bgnbd_likelihood(params, *row[1:4])[0] for row in users)

    fitted_params = alive.fit_parameters(result)
    assert max(
        sum_log_likelihood(fitted_params * perturbation)
        for perturbation in product((0.998, 1, 1.002), repeat=4)
    ) == sum_log_likelihood(fitted_params)
    assert [row[4] for row in users] == pytest.approx(
        [reference_bgnbd_likelihood(fitted_params, *row[1:4])[1] for row in users]
    )


@pytest.mark.parametrize(
    "history", [(0, 0, 5), (9, 9, 9)], ids=["nobody repeats", "everybody comes daily"]
)
def test_alive_probability_is_one_without_evidence_of_dropout(spark, history):
    histories = create_local_dataframe(
        spark, [history] * 2, "repeats bigint, span_days int, age_days int"
    )
    assert (
        collect_sorted_rows(alive.alive_probability(histories), "p_alive")
        == [(pytest.approx(1, abs=1e-4),)] * 2
    )


def test_fits_raise_convergence_error_at_iteration_limit(spark):
    events = event_frame(
        spark,
        [
            (user, "eduse", f"2014-03-{n:02}")
            for user in range(2, 30)
            for n in range(1, user)
        ],
    )
    with pytest.raises(ConvergenceError, match="logistic"):
        fit_churn(
            count_matrix(as_summary(events), SMALL_SPEC),
            build_count_inputs(SMALL_SPEC),
            max_steps=2,
        )
    with pytest.raises(ConvergenceError, match="k-means"):
        segment_users(events, SMALL_SPEC, restarts=1, max_steps=1)
    with pytest.raises(ConvergenceError, match="visits"):
        alive.fit_parameters(
            alive.visit_histories(events, day("2014-01-01"), day("2014-07-31")),
            max_steps=1,
        )


def test_calibration_bins_cover_all_scores(results):
    bins, scores = (
        results[query].result()
        for query in (queries.churn_calibration, queries.churn_scores)
    )
    assert sum(size for _, size, *_ in collect_sorted_rows(bins)) == len(scores)
    assert all(
        lower_bound <= predicted <= lower_bound + 0.1
        for lower_bound, _, predicted, _ in collect_sorted_rows(bins)
    )


def test_saved_model_scores_without_refitting(
    spark, tmp_path, odd_dir, odd_db, results, monkeypatch
):
    model_path = f"{tmp_path}/model"
    target_path = f"{tmp_path}/results/at_risk_users"
    expected = results[queries.at_risk_users]
    cli.main(["train", "--sources", odd_dir, "--model", model_path])
    expected = collect_sorted_rows(expected.result(), "user_id", "day")
    monkeypatch.delattr(logistic, "fit_count_model")

    earlier_cutoff_args = ["--observed-through", "2014-06-30"]
    cli.main(
        [
            "at-risk",
            "--sources",
            odd_dir,
            "--target",
            str(tmp_path),
            "--model",
            model_path,
            *earlier_cutoff_args,
        ]
    )
    assert (
        collect_sorted_rows(
            queries.at_risk_users(spark, odd_dir, model_path, target_path),
            "user_id",
            "day",
        )
        == expected
    )

    stream_scores = stream_churn_scores(spark, odd_dir, model_path)
    accepted = odd_db.sql(
        load_sql_definition("lapsekit.plans", "delivery_outcomes")
    ).filter("status = 'accepted'")
    first_daily_events = accepted.filter(
        f"action IN {WEB_PRODUCT.activity_actions}"
    ).aggregate("ts::DATE, user_id, min(ts)")
    assert collect_sorted_rows(stream_scores, "day", "user_id", "first_ts") == sorted(
        first_daily_events.fetchall()
    )
    assert all(
        0 < probability < 1
        for (probability,) in collect_sorted_rows(stream_scores, "probability")
    )
