"""Tests that approximate aggregations stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from changeledger.plans.finance import approx_amount_quantiles
from changeledger.plans.monitoring import approx_changed_keys, approx_hot_keys
from changeledger.sources.inputs import read_input
from tests.builders import make_change, day, ledger_row, write_tables
from tests.comparing import collect_records

ENTITY_TYPES = ("transaction", "merchant")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset whose cardinality is too high for the sketches to retain every value."""
    rng = Random(0)
    keys = [
        "stuck" if n % 100 == 0 else "busy" if n % 201 == 0 else f"t{n}"
        for n in range(30_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        silver_ledger=[
            ledger_row(f"t{n}", f"{rng.lognormvariate(4, 2) + 0.01:.2f}")
            for n in range(30_000)
        ],
        bronze_changes=[
            make_change("u", n, key, merchant_id=f"m{n % 7}", landed=day(n % 3))
            for n, key in enumerate(keys)
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def extract_ids(changes: list[dict], entity_type: str) -> list[str]:
    id_pairs = (
        [
            (row[image] or {}).get(f"{entity_type}_id")
            for image in ("after_image", "before_image")
        ]
        for row in changes
    )
    coalesced_ids = (before if after is None else after for after, before in id_pairs)
    return [key for key in coalesced_ids if key is not None]


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in collect_records(read_input(spark, data_dir, "silver_ledger")):
        if not row["is_deleted"]:
            amounts_by_group[row["merchant_id"], row["currency"]].append(row["amount"])

    for row in collect_records(approx_amount_quantiles(spark, data_dir)):
        amounts = sorted(amounts_by_group.pop((row["merchant_id"], row["currency"])))
        assert row["transaction_count"] == len(amounts)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (50, 90, 99):
            below = bisect_left(amounts, row[f"p{percentile}"])
            at_or_below = bisect_right(amounts, row[f"p{percentile}"])
            assert below < at_or_below
            assert at_or_below >= (percentile - 1) * len(amounts) // 100
            assert below <= math.ceil((percentile + 1) * len(amounts) / 100)
    assert not amounts_by_group


def test_distinct_key_counts_are_within_five_percent(spark, data_dir):
    changes = collect_records(read_input(spark, data_dir, "bronze_changes"))
    estimates = collect_records(approx_changed_keys(spark, data_dir))
    assert {row["ingest_date"]: row["changes"] for row in estimates} == Counter(
        row["ingest_date"] for row in changes
    )
    for row in estimates:
        for days in (1, 7):
            window_changes = [
                change
                for change in changes
                if 0 <= (row["ingest_date"] - change["ingest_date"]).days < days
            ]
            for entity_type in ENTITY_TYPES:
                assert row[f"{entity_type}s_{days}d"] == pytest.approx(
                    len(set(extract_ids(window_changes, entity_type))), rel=0.05
                )


def test_hot_keys_are_exactly_those_with_at_least_one_percent_of_changes(
    spark, data_dir
):
    changes = collect_records(read_input(spark, data_dir, "bronze_changes"))
    counts = [
        (entity_type, key, count)
        for entity_type in ENTITY_TYPES
        for key, count in Counter(extract_ids(changes, entity_type)).items()
    ]
    expected = [
        (entity_type, key, count, len(changes))
        for entity_type, key, count in counts
        if 100 * count >= len(changes)
    ]
    assert sorted(map(tuple, approx_hot_keys(spark, data_dir).collect())) == sorted(
        expected
    )
