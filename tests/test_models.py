"""Test the fitted models against their mathematical definitions and on held-out data."""

import math
from dataclasses import astuple
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from lapsewatch.models.classifier import LapseClassifier, lapse_cases
from lapsewatch.models.clusters import cluster_gap_profiles
from lapsewatch.models.dropout import DropoutModel, fit_dropout_model, repeat_statistics
from lapsewatch.models.features import FEATURE_DESCRIPTIONS
from lapsewatch.models.hazards import COVARIATES, first_lapses, hazard_ratios
from lapsewatch.models.mixture import fit_activity_rate_mixture
from lapsewatch.models.return_time import return_cases
from lapsewatch.operators.profiles import gap_profiles
from lapsewatch.queries import learning
from lapsewatch.queries.activity_sql import GAP_PROFILES
from lapsewatch.queries.marketplace import AS_OF, backtest_cutoff, read_calendars
from lapsewatch.queries.marketplace_sql import ACTIVE_DAYS, BACKTEST_CUTOFF
from lapsewatch.sources.tables import read_table
from tests import odd_tables
from tests.support import (
    assert_close,
    make_calendars_df,
    day,
    frame,
    arrow_to_records,
    rows,
    run_sql,
)

SUBJECT_SCHEMA = "pattern int, duration int, lapsed boolean"
OUTCOMES_SQL = f"""
    SELECT shipper_id, -1 - max(ahead) FILTER (ahead <= 0) AS idle_days,
           coalesce(min(ahead) FILTER (ahead > 0), 91) AS actual_days
    FROM (SELECT *, post_day - {BACKTEST_CUTOFF} AS ahead FROM ({ACTIVE_DAYS}))
    GROUP BY shipper_id HAVING idle_days < 89 ORDER BY shipper_id"""


def to_pandas_sorted_by_shipper(df):
    return df.toArrow().to_pandas().sort_values("shipper_id", ignore_index=True)


def roc_auc(scores, lapsed):
    differences = np.subtract.outer(
        scores[lapsed].to_numpy(), scores[~lapsed].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


@pytest.fixture(scope="module")
def other_future(tables, tmp_path_factory):
    """Write the medium tables with reordered rows and altered post-cutoff data to detect leakage."""
    output_dir = tmp_path_factory.mktemp("other_future")
    sql_by_table = {
        "cargo_msgs": f"""
            FROM cargo_msgs WHERE post_day <= {BACKTEST_CUTOFF} OR hash(shipper_id) % 2 = 0
            ORDER BY hash(msg_id)""",
        "user_info": f"""
            FROM user_info WHERE updated_at::DATE <= {BACKTEST_CUTOFF}
            UNION ALL
            SELECT * REPLACE (TIMESTAMP '2017-02-28' AS updated_at, true AS verified,
                              '2' AS user_type, TIMESTAMP '2000-01-01' AS registered_at)
            FROM user_info""",
    }
    for name, statement in sql_by_table.items():
        pq.write_table(
            run_sql(tables["medium"], statement), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_classifier_generalises_without_data_leakage(spark, tables, other_future):
    cases = to_pandas_sorted_by_shipper(
        learning.lapse_classifier(spark, tables["medium"])
    )
    expected = run_sql(tables["medium"], OUTCOMES_SQL).to_pandas()
    assert list(cases.shipper_id) == list(expected.shipper_id)
    assert list(cases.idle_days) == list(expected.idle_days)
    assert list(cases.lapsed) == list(expected.actual_days == 91)

    baseline_auc = roc_auc(cases.idle_days, cases.lapsed)
    assert roc_auc(cases.p_lapse, cases.lapsed) >= baseline_auc - 0.02
    assert ((cases.p_lapse - cases.lapsed) ** 2).mean() <= 0.9 * cases.lapsed.var(
        ddof=0
    )
    assert to_pandas_sorted_by_shipper(
        learning.lapse_classifier(spark, other_future)
    ).p_lapse.equals(cases.p_lapse)


def test_feature_contributions_are_ranked_by_magnitude_and_sum_to_log_odds(
    spark, tables
):
    calendars_df = read_calendars(spark, tables["medium"], AS_OF)
    users_df = read_table(spark, tables["medium"], "user_info")
    train_df, test_df = lapse_cases(calendars_df, users_df, backtest_cutoff(AS_OF))
    model = LapseClassifier.fit(train_df)
    explanations = (
        model.explain(test_df, len(FEATURE_DESCRIPTIONS)).toArrow().to_pandas()
    )
    assert explanations.contribution.any()
    for _, reasons in explanations.sort_values("reason_rank").groupby("shipper_id"):
        log_odds = model.log_odds.intercept + reasons.contribution.sum()
        assert reasons.p_lapse.iloc[0] == pytest.approx(
            1 / (1 + math.exp(-log_odds)), abs=1e-5
        )
        assert reasons.contribution.abs().is_monotonic_decreasing
        assert list(reasons.effect == "raises") == list(reasons.contribution > 0)


def test_expected_loss_at_cutoff_uses_backtest_probabilities(spark, tables):
    cutoff = backtest_cutoff(AS_OF)
    losses = to_pandas_sorted_by_shipper(
        learning.expected_freight_loss(spark, tables["small"], cutoff)
    )
    freight_sql = f"""
        SELECT sum(price)::BIGINT AS cents
        FROM (SELECT shipper_id, coalesce(max(freight_cents), 0) AS price FROM cargo_msgs
              WHERE shipper_id NOTNULL AND {BACKTEST_CUTOFF} - post_day BETWEEN 0 AND 89
              GROUP BY shipper_id, msg_id)
        GROUP BY shipper_id ORDER BY shipper_id"""
    assert (
        list(losses.freight_cents)
        == run_sql(tables["small"], freight_sql)["cents"].to_pylist()
    )
    probabilities = to_pandas_sorted_by_shipper(
        learning.lapse_classifier(spark, tables["small"])
    ).p_lapse
    assert losses.p_lapse.equals(probabilities)


@pytest.fixture
def young_market(tmp_path):
    """Write tables for three new shippers. With no training data, each lapse probability is 0.5."""
    prices = {1: [1000] * 5, 2: [1000, 9_999_999_900], 3: [None, -5]}
    shipper_price_pairs = [
        (shipper, price) for shipper in prices for price in prices[shipper]
    ]
    messages = [
        (n, shipper, AS_OF - timedelta(n % 5), AS_OF, *[None] * 5, price)
        for n, (shipper, price) in enumerate(shipper_price_pairs)
    ]
    return odd_tables.write({"cargo_msgs": messages * 2, "user_info": []}, tmp_path)


def test_price_outlier_does_not_inflate_expected_loss(spark, young_market):
    losses_df = learning.expected_freight_loss(spark, young_market)
    assert rows(
        losses_df, "shipper_id", "freight_cents", "n_suspect", "expected_loss_cents"
    ) == [
        (1, 5000, 0, 2500),
        (2, 10_000_000_900, 1, 1000),
        (3, -5, 1, 500),
    ]


def test_explanations_cover_current_shippers_and_include_as_of_date(
    spark, young_market
):
    explanations_df = learning.lapse_model_explanations(spark, young_market)
    assert rows(explanations_df, "shipper_id", "as_of", "reason_rank") == [
        (shipper, AS_OF, rank) for shipper in (1, 2, 3) for rank in (1, 2, 3)
    ]


def test_return_time_model_generalises_without_data_leakage(
    spark, tables, other_future
):
    cases = to_pandas_sorted_by_shipper(
        learning.return_time_model(spark, tables["medium"])
    )
    actual = cases.actual_days
    predicted = cases.predicted_days
    assert (
        list(actual)
        == run_sql(tables["medium"], OUTCOMES_SQL)["actual_days"].to_pylist()
    )
    assert predicted.between(1, 91).all()
    assert (predicted - actual).abs().mean() <= 0.92 * (
        actual - actual.median()
    ).abs().mean()
    perturbed_cases = to_pandas_sorted_by_shipper(
        learning.return_time_model(spark, other_future)
    )
    assert perturbed_cases.predicted_days.equals(predicted)


def test_return_after_training_date_is_censored(spark):
    train_df, _ = return_cases(
        make_calendars_df(spark, {1: [-50, 1], 2: [-50, 0]}), day(0)
    )
    latest_df = train_df.where(train_df["cutoff"] == day(0) - timedelta(weeks=6))
    assert rows(latest_df, "shipper_id", "wait_days", "returned") == [
        (1, 42, 0),
        (2, 42, 1),
    ]


def test_clusters_are_compact_converged_and_independent_of_partitioning(spark, tables):
    members = to_pandas_sorted_by_shipper(
        learning.rhythm_clusters(spark, tables["medium"])
    )
    buckets = run_sql(tables["medium"], GAP_PROFILES).to_pandas()
    counts = buckets.pivot(
        index="shipper_id", columns="bucket_ord", values="cnt"
    ).fillna(0)
    counts = counts[counts.sum(axis=1) >= 5]
    assert list(members.shipper_id) == list(counts.index)

    features = counts.to_numpy() / members[["n_gaps"]].to_numpy()
    labels = members.cluster_id
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[members.index, labels], members.distance, rtol=0, atol=1e-6
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (members.distance**2).sum() <= 0.65 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()

    repartitioned_df = gap_profiles(
        read_calendars(spark, tables["medium"], AS_OF)
    ).repartition(7)
    assert to_pandas_sorted_by_shipper(cluster_gap_profiles(repartitioned_df)).equals(
        members
    )


def test_identical_gap_distributions_share_a_cluster(spark):
    daily_profiles_df = gap_profiles(
        make_calendars_df(spark, {1: range(6), 2: range(40), 3: range(5)})
    )
    assert rows(cluster_gap_profiles(daily_profiles_df)) == [
        (1, 5, 0, 0.0),
        (2, 39, 0, 0.0),
    ]


def mean_log_likelihood(shipper_stats, r, alpha, a, b):
    """Return the mean log-likelihood of the BG/NBD dropout model using the published formula."""

    def log_beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    def log_likelihood(repeats, span, age):
        common_term = (
            math.lgamma(r + repeats)
            - math.lgamma(r)
            + r * math.log(alpha)
            - log_beta(a, b)
        )
        terms = [log_beta(a, b + repeats) - (r + repeats) * math.log(alpha + age)]
        if repeats:
            terms.append(
                log_beta(a + 1, b + repeats - 1)
                - (r + repeats) * math.log(alpha + span)
            )
        return common_term + np.logaddexp.reduce(terms)

    return np.mean([log_likelihood(*stats) for stats in shipper_stats])


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_fitted_dropout_parameters_maximise_likelihood(spark, tables, data):
    result = rows(learning.alive_probability(spark, tables[data]))
    stats_sql = f"""
        SELECT shipper_id, count(*) - 1, max(post_day) - min(post_day),
               DATE '{AS_OF}' - min(post_day)
        FROM ({ACTIVE_DAYS}) WHERE post_day >= DATE '2016-06-01' GROUP BY 1 ORDER BY 1"""
    assert [row[:4] for row in result] == arrow_to_records(
        run_sql(tables[data], stats_sql)
    )
    for _, repeats, span, age, r, alpha, a, b, p_alive in result:
        log_idle_factor = min(
            (r + repeats) * math.log((alpha + age) / (alpha + span)), 700
        )
        dropout_odds = (
            a / (b + repeats - 1) * math.exp(log_idle_factor) if repeats else 0
        )
        assert p_alive == pytest.approx(1 / (1 + dropout_odds), abs=1e-9)

    shipper_stats = [row[1:4] for row in result]
    fitted_params = np.array(result[0][4:8])
    fitted_loglik = mean_log_likelihood(shipper_stats, *fitted_params)
    rng = np.random.default_rng(4)
    for noise_std in [0.01, 0.1, 1.0] * 20:
        perturbed_params = fitted_params * np.exp(rng.normal(0, noise_std, 4))
        assert (
            mean_log_likelihood(shipper_stats, *perturbed_params)
            <= fitted_loglik + 1e-6
        )


def test_p_alive_is_zero_without_overflow_after_long_inactivity(spark):
    stats_df = frame(
        spark, "repeats int, span_days int, age_days int", [(3000, 3000, 30000)]
    )
    assert rows(stats_df.select(DropoutModel(1.0, 1.0, 1.0, 1.0).p_alive())) == [(0.0,)]


def test_model_fits_are_independent_of_partitioning(spark, shuffling, tables):
    base_df, shuffled_df = (
        read_calendars(session, tables["small"], AS_OF)
        for session in (spark, shuffling)
    )
    assert_close(
        *(
            rows(fit_activity_rate_mixture(df, iterations=3))
            for df in (base_df, shuffled_df)
        )
    )
    base_fit, shuffled_fit = (
        fit_dropout_model(repeat_statistics(df, AS_OF)) for df in (base_df, shuffled_df)
    )
    assert astuple(base_fit) == pytest.approx(astuple(shuffled_fit), 1e-4)


def test_first_lapse_occurs_91_days_into_first_long_gap(spark):
    days = {
        1: [0, 90, 180],
        2: [0, 91, 200],
        3: [50, 109],
        4: [50, 110],
        5: [0],
        6: [0],
    }
    accounts = [(1, "2", True, None), (1, "1", None, "promotion"), (5, "1", True, None)]
    accounts += [(user, "2", False, "Referral") for user in (2, 3, 4, 7)]
    schema = "user_id bigint, user_type string, verified boolean, signup_channel string"
    assert rows(
        first_lapses(
            make_calendars_df(spark, days), frame(spark, schema, accounts), day(200)
        )
    ) == [
        (1, 0b1001, 200, False),
        (2, 0, 91, True),
        (3, 0, 150, True),
        (4, 0, 150, False),
    ]


def test_hazard_ratio_matches_hand_computed_value(spark):
    # Two of four verified and one of four unverified shippers lapse on the same day. All are referrals.
    subjects = [(0b11, 100, n < 2) for n in range(4)] + [
        (0b10, 100, n < 1) for n in range(4)
    ]
    assert_close(
        rows(hazard_ratios(frame(spark, SUBJECT_SCHEMA, subjects))),
        [
            ("app_store", 0, 0, None, None),
            ("promotion", 0, 0, None, None),
            ("referral", 8, 3, None, None),
            ("verified", 4, 2, 2.0, math.sqrt(1 / 2 + 1 / 1)),
        ],
    )
    unbounded_df = hazard_ratios(
        frame(spark, SUBJECT_SCHEMA, [(1, 100, True), (0, 200, False)])
    )
    assert rows(unbounded_df, "hazard_ratio") == [(None,)] * 4


def test_hazard_ratios_maximise_subject_level_partial_likelihood(spark):
    rng = np.random.default_rng(8)
    covariates = rng.random((400, len(COVARIATES))) < 0.4
    durations = rng.exponential(20 / np.exp(covariates @ [0.7, 0, -0.5, 0.2])).astype(
        int
    )
    lapsed = rng.random(400) < 0.7
    subjects = zip(
        (covariates @ 2 ** np.arange(4)).tolist(), durations.tolist(), lapsed.tolist()
    )
    estimates = {
        row[0]: row[3:]
        for row in rows(hazard_ratios(frame(spark, SUBJECT_SCHEMA, subjects)))
    }
    ratios, std_errors = np.array([estimates[name] for name in COVARIATES]).T

    gradient = information = 0
    for subject in np.flatnonzero(lapsed):
        weights = np.exp(covariates @ np.log(ratios)) * (
            durations >= durations[subject]
        )
        gradient += covariates[subject] - np.average(
            covariates, axis=0, weights=weights
        )
        information += np.cov(covariates.T, aweights=weights, bias=True)
    assert np.abs(gradient).max() < 1e-6
    assert std_errors == pytest.approx(np.sqrt(np.linalg.inv(information).diagonal()))
