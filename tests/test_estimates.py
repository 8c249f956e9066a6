"""Accuracy tests for approximate aggregations, sampling and ML models."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ledgerlake.plans import customers, lending, quality, security, statements
from tests.comparing import assert_results_equal, connect_duckdb, sorted_rows
from tests.samples import ExportBuilder, make_change, epoch_micros


@pytest.fixture(params=["sample_export", "odd_export"])
def export(request):
    return request.getfixturevalue(request.param)


def run_exact_query(export, query):
    return connect_duckdb(export).sql(statements.prepend_views(query))


def is_percentile(value, sorted_values, quantile, relative_error):
    """Return whether `value` occurs in `sorted_values` within tolerance of the target rank."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def area_under_curve(scores, positive_ids):
    negatives = sorted(
        score for key, score in scores.items() if key not in positive_ids
    )
    doubled_ranks = [
        (bisect_left(negatives, scores[k]) + bisect_right(negatives, scores[k]))
        for k in positive_ids
    ]
    return np.mean(doubled_ranks) / 2 / len(negatives)


def test_balance_percentiles(spark, export):
    balances_expr = (
        "list(abs(balance) ORDER BY abs(balance)) FILTER (balance IS NOT NULL)"
    )
    query = f"SELECT currency_code, coalesce({balances_expr}, []) FROM bronze_account GROUP BY 1"
    balances = dict(run_exact_query(export, query).fetchall())
    actual_rows = quality.dq_balance_percentiles(spark, export).collect()
    assert len(actual_rows) == len(balances)
    for row in actual_rows:
        values = balances[row.currency_code]
        assert row.balance_count == len(values)
        for percent in (25, 50, 75, 95, 99):
            value = row[f"p{percent}"]
            assert (
                is_percentile(value, values, percent / 100, 0.001)
                if values
                else value is None
            )


def test_large_transfers(spark, sample_export):
    query = "SELECT id, currency_code, amount FROM successful_transfers ORDER BY amount"
    transfers = run_exact_query(sample_export, query).df().dropna()
    actual_pdf = security.approx_large_transfers(spark, sample_export).toPandas()
    for currency, group in transfers.groupby("currency_code"):
        large_transfers = actual_pdf[actual_pdf.currency_code == currency]
        (threshold,) = set(large_transfers.threshold) or {group.amount.max()}
        assert is_percentile(threshold, sorted(group.amount), 0.99, 0.001)
        assert sorted(large_transfers.transfer_id) == sorted(
            group.id[group.amount > threshold]
        )


def test_active_accounts(spark, export):
    query = """SELECT sign_in_time::date, list(account_id) FROM current_sign_in
        WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND sign_in_time IS NOT NULL
        GROUP BY 1"""
    ids_by_day = dict(run_exact_query(export, query).fetchall())
    actual_rows = security.approx_active_accounts(spark, export).collect()
    assert sorted(row[:2] for row in actual_rows) == sorted(
        (day, len(ids_by_day[day])) for day in ids_by_day
    )
    for row in actual_rows:
        for window_days in (1, 7, 30):
            days = [
                row.report_date - timedelta(days=offset)
                for offset in range(window_days)
            ]
            exact_count = len(
                {account for day in days for account in ids_by_day.get(day, ())}
            )
            assert row[f"active_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_rfm_scores(spark, export):
    scores_df = customers.rfm_scores(spark, export)
    measures_df = scores_df.drop("r_score", "f_score", "m_score")
    assert_results_equal(
        measures_df, run_exact_query(export, "SELECT * FROM rfm_measures")
    )
    owners = scores_df.toPandas()
    cutoffs_exceeded = {
        "recency_days": 5 - owners.r_score,
        "frequency": owners.f_score - 1,
        "monetary_vnd": owners.m_score - 1,
    }
    for measure, num_exceeded in cutoffs_exceeded.items():
        for quintile in range(1, 5):
            cutoff = owners[measure][num_exceeded < quintile].max()
            assert is_percentile(cutoff, sorted(owners[measure]), quintile / 5, 0.01)
            assert ((owners[measure] > cutoff) == (num_exceeded >= quintile)).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_customer_clusters_are_compact(spark, data_root, scale):
    clusters_pdf = customers.customer_clusters(spark, str(data_root / scale)).toPandas()
    owners = clusters_pdf.sort_values(["monetary_vnd", "owner_id"])
    features = np.log1p(
        owners[["recency_days", "frequency", "monetary_vnd"]].to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroid_distances(labels):
        """Return each point's squared distances to its assigned and nearest centroids."""
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return sq_distances[np.arange(len(features)), labels], sq_distances.min(axis=1)

    assert set(owners.cluster_id) == set(range(5))
    assigned_sq_dist, nearest_sq_dist = compute_centroid_distances(
        owners.cluster_id.to_numpy()
    )
    baseline_sq_dist, _ = compute_centroid_distances(
        np.arange(len(features)) * 5 // len(features)
    )
    assert np.mean(assigned_sq_dist == nearest_sq_dist) >= 0.95
    assert assigned_sq_dist.sum() <= baseline_sq_dist.sum()


def test_sample_depends_on_seed_not_input_order_or_duplicates(spark, tmp_path):
    rows = [make_change(n, "2025-01-01", id=n, balance=n - 9.0) for n in range(100)]
    ordered = ExportBuilder(tmp_path / "plain")
    shuffled = ExportBuilder(tmp_path / "shuffled")
    ordered.deliver("account", rows)
    for batch in (rows[::-2], rows[::2], rows[50:]):
        shuffled.deliver("account", batch)

    def sample_ids(builder, **kwargs):
        sampled_rows = quality.sample_k_rows(spark, builder.folder, **kwargs).collect()
        return sorted(row.account_id for row in sampled_rows)

    assert len(set(sample_ids(ordered))) == 20
    assert sample_ids(ordered) == sample_ids(shuffled) != sample_ids(ordered, seed=1)
    assert sample_ids(shuffled, k=500) == list(range(10, 100))


def test_default_scores_generalize_to_next_month(spark, data_root, lake):
    export = str(data_root / "sf0.1")
    as_of_filter = (
        "effective_time < '2025-06-01' AND coalesce(end_time >= '2025-06-01', true)"
    )
    query = f"""
        SELECT loan.id, coalesce(any_value(later.status) = 'DEFAULT', false),
               coalesce(avg(payment.late_days), 0)
        FROM (FROM versions_loan_account WHERE status = 'ACTIVE' AND {as_of_filter}) loan
        LEFT JOIN (FROM versions_loan_payment WHERE {as_of_filter}) payment ON payment.loan_id = loan.id
        LEFT JOIN current_loan_account later ON later.id = loan.id
        GROUP BY 1"""
    loans = run_exact_query(export, query).fetchall()
    defaulted_ids = {loan_id for loan_id, is_default, _ in loans if is_default}
    avg_late_days = {loan_id: late_days for loan_id, _, late_days in loans}

    scores = dict(lending.loan_default_scores(spark, export, lake.root).collect())
    assert scores.keys() == avg_late_days.keys() and len(defaulted_ids) >= 30
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        area_under_curve(scores, defaulted_ids)
        >= area_under_curve(avg_late_days, defaulted_ids) - 0.05
    )
    (model_path,) = Path(lake.path("models", "loan_default")).iterdir()
    assert PipelineModel.load(str(model_path)).stages


def test_default_scores_without_historical_defaults(spark, inbox):
    inbox.deliver(
        "loan_account",
        [make_change(n, "2025-01-01", id=n, status="ACTIVE") for n in (1, 2)],
    )
    scores = dict(lending.loan_default_scores(spark, inbox.folder).collect())
    assert 0 < scores[1] == scores[2] < 0.5


def test_injected_anomalies_score_highest(spark, inbox):
    rng = random.Random(4)

    def make_daily_transfer(day, time_of_day="09:10", **overrides):
        timestamp = epoch_micros(f"2025-05-{day:02} {time_of_day}")
        defaults = {
            "to_account_id": 2,
            "amount": rng.uniform(90, 110),
            "currency_code": "VND",
        }
        return make_change(
            day,
            "2025-06-01",
            id=day,
            txn_time=timestamp,
            from_account_id=1,
            **defaults | overrides,
        )

    def make_daily_sign_in(day):
        values = {
            "account_id": 1,
            "device_id": 9 if day == 31 else 1,
            "status": "SUCCESS",
        }
        timestamp = epoch_micros(f"2025-05-{day:02} 09:00")
        return make_change(day, "2025-06-01", id=day, sign_in_time=timestamp, **values)

    anomalies = [
        make_daily_transfer(28, amount=1e7),
        make_daily_transfer(29, "02:00"),
        make_daily_transfer(30, to_account_id=7),
    ]
    id_only_transfer = make_change(32, "2025-06-01", id=32)
    inbox.deliver(
        "transfer",
        [
            *map(make_daily_transfer, range(1, 28)),
            *anomalies,
            make_daily_transfer(31),
            id_only_transfer,
        ],
    )
    inbox.deliver("sign_in", map(make_daily_sign_in, range(1, 32)))

    scored_rows = security.transfer_anomaly_scores(spark, inbox.folder).collect()
    top_rows = sorted(scored_rows, key=lambda row: -row.anomaly_score)[:4]
    assert len(scored_rows) == 32
    reasons = {row.transfer_id: row.top_reason for row in top_rows}
    assert reasons == {28: "amount", 29: "time", 30: "partner", 31: "device"}


def test_each_edge_case_transfer_gets_one_finite_anomaly_score(spark, odd_export):
    scores_df = security.transfer_anomaly_scores(spark, odd_export)
    finite_df = scores_df.where("anomaly_score BETWEEN 0 AND 1000").select(
        "transfer_id"
    )
    assert sorted_rows(finite_df) == sorted_rows(
        run_exact_query(odd_export, "SELECT id FROM current_transfer")
    )
