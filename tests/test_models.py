"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeledger.models.forecast import count_daily_transactions, forecast_transactions
from changeledger.models.refund_risk import score_refund_risk, train_refund_model
from changeledger.models.segments import FEATURES, segment_merchants
from changeledger.plans import models
from changeledger.plans.period import FORECAST_TRAINED_THROUGH, REFUND_TRAINING_ENDS
from changeledger.sources.inputs import read_input
from tests.builders import make_change, day, create_df, ledger_row, write_tables
from tests.comparing import assert_same_rows, index_by_key, collect_records

parametrize_scale_factors = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_active_ledger_rows(spark, data_dir: str) -> list[dict]:
    return [
        row
        for row in collect_records(read_input(spark, data_dir, "silver_ledger"))
        if not row["is_deleted"]
    ]


@parametrize_scale_factors
def test_refund_model_outperforms_base_rate(spark, data_root, scale):
    data_dir = str(data_root / scale)
    training_rows = [
        row
        for row in read_active_ledger_rows(spark, data_dir)
        if (row["created_at"] or day(0)) < REFUND_TRAINING_ENDS
    ]
    training_labels = [
        row["status"] == "REFUNDED"
        for row in training_rows
        if row["status"] in ("SETTLED", "REFUNDED")
    ]
    scored_pdf = (
        models.refund_risk_model(spark, data_dir).dropna().toArrow().to_pandas()
    )
    is_refunded = scored_pdf.was_refunded.to_numpy()

    def log_loss(probability) -> float:
        return -np.mean(np.log(np.where(is_refunded, probability, 1 - probability)))

    area_under_roc = (
        scored_pdf.refund_probability.rank()[is_refunded].mean()
        - (is_refunded.sum() + 1) / 2
    ) / (~is_refunded).sum()
    assert area_under_roc >= (0.65 if len(training_labels) >= 10_000 else 0.60)
    assert log_loss(scored_pdf.refund_probability) < log_loss(np.mean(training_labels))


def test_every_holdout_payment_gets_refund_probability(spark, odd_dir):
    holdout_rows = [
        row
        for row in read_active_ledger_rows(spark, odd_dir)
        if (row["created_at"] or day(-99)) >= REFUND_TRAINING_ENDS
    ]
    probabilities = index_by_key(
        models.refund_risk_model(spark, odd_dir), "transaction_id", "refund_probability"
    )
    assert probabilities.keys() == {row["transaction_id"] for row in holdout_rows}
    assert all(0 < probability < 1 for probability in probabilities.values())


def test_saved_refund_model_scores_without_training_data_or_label(spark, tmp_path):
    training_rows = [
        ledger_row(
            f"{merchant}{n}",
            merchant_id=merchant,
            status="REFUNDED" if n % refund_interval == 0 else "SETTLED",
        )
        for merchant, refund_interval in {"risky": 2, "safe": 50}.items()
        for n in range(200)
    ]
    train_refund_model(create_df(spark, "silver_ledger", training_rows), str(tmp_path))
    holdout_rows = [
        ledger_row(merchant, merchant_id=merchant)
        for merchant in ("risky", "safe", "unseen")
    ]
    holdout_rows.append(ledger_row("refunded", merchant_id="safe", status="REFUNDED"))
    scored_df = score_refund_risk(
        create_df(spark, "silver_ledger", holdout_rows), str(tmp_path)
    )
    risk = index_by_key(scored_df, "transaction_id", "refund_probability")
    assert risk["refunded"] == risk["safe"] < risk["unseen"] < risk["risky"]


@parametrize_scale_factors
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    forecast_pdf = (
        models.transaction_forecast(spark, str(data_root / scale)).toArrow().to_pandas()
    )
    squared_error = (
        (forecast_pdf.predicted_transactions - forecast_pdf.actual_transactions) ** 2
    ).sum()
    assert (
        squared_error
        <= 0.8
        * (
            (forecast_pdf.baseline_transactions - forecast_pdf.actual_transactions) ** 2
        ).sum()
    )


def test_forecast_covers_full_horizon_for_every_known_merchant(spark, odd_dir):
    dated_rows = [
        row
        for row in read_active_ledger_rows(spark, odd_dir)
        if row["created_at"] and row["merchant_id"] is not None
    ]
    counts = Counter(
        (row["merchant_id"], (row["created_at"].date() - FORECAST_TRAINED_THROUGH).days)
        for row in dated_rows
    )
    expected = {
        (
            merchant,
            FORECAST_TRAINED_THROUGH + timedelta(days_ahead),
            counts[merchant, days_ahead],
            counts[merchant, days_ahead % -7],
        )
        for merchant in {merchant for merchant, day_offset in counts if day_offset <= 0}
        for days_ahead in range(1, 15)
    }
    actual = models.transaction_forecast(spark, odd_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert all(0 <= row.predicted_transactions < math.inf for row in actual)


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    counts_df = count_daily_transactions(read_input(spark, sample_dir, "silver_ledger"))
    with_future_df, without_future_df = (
        forecast_transactions(input_df, FORECAST_TRAINED_THROUGH, 14).drop(
            "actual_transactions"
        )
        for input_df in (
            counts_df,
            counts_df.filter(F.col("day") <= FORECAST_TRAINED_THROUGH),
        )
    )
    assert_same_rows(with_future_df, without_future_df)


def test_old_observations_affect_forecast(spark):
    def predict_next_day(*days_ago: int) -> dict:
        rows = [("steady", days, 10) for days in range(120)] + [
            ("dormant", days, 10) for days in days_ago
        ]
        dated_rows = [
            (merchant, FORECAST_TRAINED_THROUGH - timedelta(days), count)
            for merchant, days, count in rows
        ]
        counts_df = spark.createDataFrame(
            dated_rows, "merchant_id string, day date, count bigint"
        )
        forecast_df = forecast_transactions(counts_df, FORECAST_TRAINED_THROUGH, 1)
        return index_by_key(forecast_df, "merchant_id", "predicted_transactions")

    with_one_active_day = predict_next_day(100)
    with_two_active_days = predict_next_day(100, 90)
    assert 0 < with_one_active_day["dormant"] < with_two_active_days["dormant"] < 1
    assert with_one_active_day["steady"] == pytest.approx(10, rel=0.02)


@parametrize_scale_factors
def test_segments_are_compact_and_match_nearest_centroid(spark, data_root, scale):
    merchants_pdf = (
        models.merchant_segments(spark, str(data_root / scale)).toArrow().to_pandas()
    )
    features = merchants_pdf[FEATURES].to_numpy()
    segments = merchants_pdf.segment.to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [
            scaled_features[segments == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    nearest_segments = np.linalg.norm(
        scaled_features[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert np.mean(nearest_segments == segments) >= 0.9
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.6 * (
        scaled_features**2
    ).sum()


def test_segment_features_are_computed_from_active_rows(spark, odd_dir):
    features_by_merchant = defaultdict(list)
    for row in read_active_ledger_rows(spark, odd_dir):
        is_weekend = row["created_at"] is not None and row["created_at"].weekday() >= 5
        features_by_merchant[row["merchant_id"]].append(
            [math.log1p(row["amount"]), row["status"] == "REFUNDED", is_weekend]
        )
    features_by_merchant.pop(None, None)
    expected = {
        key: pytest.approx((math.log(len(rows)), *np.mean(rows, axis=0)))
        for key, rows in features_by_merchant.items()
    }
    assert (
        index_by_key(models.merchant_segments(spark, odd_dir), "merchant_id", *FEATURES)
        == expected
    )


def test_merchants_with_identical_features_share_a_segment(spark):
    ledger_df = create_df(
        spark,
        "silver_ledger",
        [ledger_row(f"t{n}", merchant_id=f"m{n}") for n in range(3)],
    )
    assert set(
        index_by_key(segment_merchants(ledger_df), "merchant_id", "segment").values()
    ) == {0}


def test_flags_injected_anomalies_but_not_normal_payments(spark, tmp_path):
    rng = Random(0)
    typical_amounts = {"cafe": 4.0, "grocer": 40.0, "airline": 600.0}
    ledger_rows, changes = [], []
    for merchant, typical_amount in typical_amounts.items():
        for n in range(300):
            amount = round(typical_amount * rng.lognormvariate(0, 0.4), 2)
            created_at = day(-n) + timedelta(hours=rng.uniform(8, 20))
            if n < 100:
                changes.append(
                    make_change(
                        "c",
                        1,
                        f"{merchant}{n}",
                        merchant_id=merchant,
                        amount=amount,
                        created_at=str(created_at),
                    )
                )
            else:
                ledger_rows.append(
                    ledger_row(
                        f"{merchant}{n}",
                        f"{amount:.2f}",
                        merchant_id=merchant,
                        created_at=created_at,
                    )
                )
    injected_changes = [
        make_change("c", 1, "cents as dollars", merchant_id="cafe", amount=400.0),
        make_change("c", 1, "card test", merchant_id="airline", amount=4.0),
        make_change(
            "c", 1, "wrong currency", merchant_id="grocer", amount=40.0, currency="JPY"
        ),
        make_change("c", 1, "newcomer", merchant_id="unseen", amount=400.0),
    ]
    data_dir = write_tables(
        tmp_path, silver_ledger=ledger_rows, bronze_changes=changes + injected_changes
    )
    flagged_df = models.payment_anomaly_model(spark, data_dir).filter("needs_review")
    assert index_by_key(flagged_df, "transaction_id", "main_reason") == {
        "cents as dollars": "AMOUNT",
        "card test": "AMOUNT",
        "wrong currency": "CURRENCY",
    }


def test_usual_merchant_currency_is_not_flagged_at_high_cardinality(spark, tmp_path):
    ledger_rows = [
        ledger_row(f"t{n}", merchant_id=f"m{n % 500}", currency=f"c{n % 500}")
        for n in range(10_000)
    ]
    changes = [
        make_change(
            "c",
            1,
            f"u{n}",
            merchant_id=f"m{n}",
            currency=f"c{n}",
            created_at=str(day(0)),
        )
        for n in range(500)
    ]
    changes.append(
        make_change(
            "c",
            1,
            "foreign",
            merchant_id="m0",
            currency="unheard of",
            created_at=str(day(0)),
        )
    )
    scored_df = models.payment_anomaly_model(
        spark, write_tables(tmp_path, silver_ledger=ledger_rows, bronze_changes=changes)
    )
    assert index_by_key(
        scored_df.filter("needs_review"), "transaction_id", "main_reason"
    ) == {"foreign": "CURRENCY"}


def test_review_rate_is_low_on_sample_data(spark, sample_dir):
    assert (
        0
        < np.mean(
            [
                row["needs_review"]
                for row in collect_records(
                    models.payment_anomaly_model(spark, sample_dir)
                )
            ]
        )
        < 0.05
    )


def test_anomaly_scores_are_finite_and_non_negative(spark, odd_dir):
    scored_rows = collect_records(models.payment_anomaly_model(spark, odd_dir))
    assert len(
        {(row["source_partition"], row["source_offset"]) for row in scored_rows}
    ) == len(scored_rows)
    assert all(0 <= row["anomaly_score"] < math.inf for row in scored_rows)


def test_changes_are_scored_even_with_no_history(spark, tmp_path):
    (scored_row,) = collect_records(
        models.payment_anomaly_model(
            spark, write_tables(tmp_path, bronze_changes=[make_change("c", 1)])
        )
    )
    assert math.isfinite(scored_row["anomaly_score"]) and not scored_row["needs_review"]
