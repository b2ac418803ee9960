"""Tests for the number of Spark jobs each operation triggers. AQE is disabled so that one job is one pass over the input."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

import pytest

from changeledger.jobs.backlog import backfill_ledger
from changeledger.jobs.ledger import archive_deleted, import_ledger, merge_log
from changeledger.operators.skew import SkewProfile, salted_join
from changeledger.operators.slicing import SlicedGroups
from changeledger.session import temporary_settings
from changeledger.sources.catalog import CatalogTable
from changeledger.sources.tables import Table
from tests.builders import add_file, make_change, day, ledger_row


@pytest.fixture
def jobs_of(spark, tiny_slices):
    def count_jobs(operation: Callable[[], object]) -> int:
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, "counted")
        operation()
        sc.setJobGroup("uncounted", "")
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield count_jobs


@pytest.fixture
def rows(spark):
    return spark.range(100).selectExpr(
        "id % 2 AS key", "id % 3 AS other_key", "id AS place"
    )


def test_shared_skew_profile_counts_and_samples_once(rows, jobs_of):
    profile = SkewProfile(rows, shared=rows.columns)
    assert (
        jobs_of(
            lambda: salted_join(
                rows, rows.select("key"), ["key"], ["place"], profile=profile
            )
        )
        == 3
    )
    assert (
        jobs_of(
            lambda: salted_join(
                rows,
                rows.select("other_key"),
                ["other_key"],
                ["place"],
                profile=profile,
            )
        )
        == 1
    )
    assert jobs_of(lambda: SlicedGroups(profile, ["key"], ["place"])) == 1
    assert profile.sample.rows.inputFiles()


def test_skips_skew_profiling_for_broadcast_dimension(spark, rows, jobs_of):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            jobs_of(lambda: salted_join(rows, rows.select("key"), ["key"], ["place"]))
            == 0
        )


def test_backfill_job_count_is_same_for_one_and_ten_days(spark, at, jobs_of):
    add_file(
        at.raw_log,
        "bronze_changes",
        [make_change("c", 1, f"t{n}", landed=day(n)) for n in range(11)],
    )
    for end_date in (date(2026, 4, 1), date.max):
        assert (
            jobs_of(
                lambda: backfill_ledger(
                    spark,
                    at.raw_log,
                    at.ledger,
                    at.quarantine,
                    at.state,
                    through=end_date,
                )
            )
            == 7
        )


def test_archive_and_reinsert_rewrite_only_affected_partitions(
    spark, at, tmp_path, jobs_of
):
    def get_removed_partition_days(location: str) -> list[str]:
        return [
            folder[-2:]
            for folder in Table(spark, location).history(1).first().removed_files
        ]

    archive_path = str(tmp_path / "archive")
    rows = [ledger_row(f"t{n}", created_at=day(n), is_deleted=n < 2) for n in range(4)]
    import_ledger(
        spark, add_file(tmp_path / "opening", "silver_ledger", rows), at.ledger
    )
    assert (
        jobs_of(lambda: archive_deleted(spark, at.ledger, archive_path, cutoff_ms=11))
        == 5
    )
    assert get_removed_partition_days(at.ledger) == ["01", "02"]
    add_file(at.raw_log, "bronze_changes", [make_change("c", 11, "t1")])
    assert jobs_of(lambda: merge_log(spark, at.raw_log, at.ledger, at.quarantine)) == 7
    assert (
        get_removed_partition_days(at.ledger),
        get_removed_partition_days(archive_path),
    ) == ([], ["02"])


def test_replacing_catalog_table_runs_only_the_write_job(spark, jobs_of):
    table = CatalogTable(spark, f"numbers_{uuid.uuid4().hex}", "id bigint", "parquet")
    assert jobs_of(lambda: table.replace(spark.range(3))) == 1
