"""Tests for table writes and maintenance (compaction and vacuum)."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from changeledger.jobs.compaction import compact, compact_log, get_file_stats
from changeledger.jobs.maintenance import (
    get_latest_commits,
    maintain_table,
    vacuum,
    find_unused_folders,
)
from changeledger.jobs.merging import upsert
from changeledger.jobs.raw_log import reparse_log
from changeledger.operators.upkeep import summarise_raw_log
from changeledger.session import temporary_settings
from changeledger.sources import files
from changeledger.sources.commits import ConcurrentWriteError, TableLayout
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table, read_table
from tests.builders import add_file, make_change, day, create_df
from tests.comparing import assert_same_rows, index_by_key, collect_records

# Each daily partition holds five consecutive IDs.
DAILY_LAYOUT = TableLayout(
    keys=["id"], date_column="day", dated_by="id div 5 * 86400000"
)


def create_range_df(spark, start: int, end: int, value: int = 0, parts: int = 1):
    return spark.range(start, end, numPartitions=parts).selectExpr(
        "id", f"{value} AS value"
    )


def list_parquet_files(folder) -> list[Path]:
    return sorted(Path(folder).rglob("*.parquet"))


def test_upsert_keeps_latest_value_per_key_and_matches_plain_parquet_read(
    spark, tmp_path
):
    expected, rng = {}, Random(0)
    for value in range(5):
        start = rng.randrange(20)
        upsert(
            Table(spark, str(tmp_path), DAILY_LAYOUT),
            create_range_df(spark, start, start + 10, value),
        )
        expected |= dict.fromkeys(range(start, start + 10), value)
    table = Table(spark, str(tmp_path))
    assert index_by_key(table.read(), "id", "value") == expected
    assert_same_rows(spark.read.parquet(*map(table.path, table.folders)), table.read())


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(create_range_df(spark, 0, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(create_range_df(spark, 1, 2))
    assert index_by_key(read_table(spark, str(tmp_path)), "id", "value") == {0: 0}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.declare("id bigint, value int")
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1))


def test_table_creation_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(create_range_df(spark, 0, 1))


def test_maintenance_compacts_and_vacuums_without_changing_rows(
    spark, tmp_path, fail_commits
):
    location = str(tmp_path / "a table")
    table = Table(spark, location)
    table.append(create_range_df(spark, 0, 60, parts=6))
    table.append(create_range_df(spark, 50, 70, value=1, parts=2))
    expected_rows = table.read().toArrow()
    fail_commits(location)
    with pytest.raises(OSError):
        maintain_table(spark, location, timedelta(0))
    assert_same_rows(read_table(spark, location), expected_rows)

    report = maintain_table(spark, location, timedelta(hours=1))
    assert (report.before.files, report.after.files, report.purged) == (8, 1, 0)
    assert report.after.size_bytes < report.before.size_bytes
    rerun_report = maintain_table(spark, location, timedelta(0))
    assert (rerun_report.before, rerun_report.after) == (report.after, report.after)
    assert (
        rerun_report.purged,
        rerun_report.left_to_purge,
        len(list_parquet_files(location)),
    ) == (2, 1, 2)
    assert_same_rows(read_table(spark, location), expected_rows)
    assert [
        commit["operation"]
        for commit in collect_records(get_latest_commits(spark, location, 2))
    ] == ["OPTIMIZE", "APPEND"]


def test_compaction_skips_folder_with_large_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(create_range_df(spark, 0, 50_000))
    (large_folder,), target_bytes = table.folders, get_file_stats(table).size_bytes
    for value in (1, 2):
        table.append(create_range_df(spark, 0, 10 // value, value, parts=2))
    assert [stats.files for stats in compact(table, target_bytes)] == [5, 2]
    assert table.folders[0] == large_folder
    assert index_by_key(table.read().groupBy("value").count(), "value", "count") == {
        0: 50_000,
        1: 10,
        2: 5,
    }


def test_compaction_rewrites_only_partitions_with_small_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableLayout(date_column="day"))
    for date_literal, parts in (
        ("'2026-04-01'", 1),
        ("'2026-04-02'", 3),
        ("NULL", 1),
        ("NULL", 1),
    ):
        table.append(
            create_range_df(spark, 0, 6, parts=parts).selectExpr(
                "id", f"date({date_literal}) AS day"
            )
        )
    expected_rows = table.read().toArrow()
    single_file_folder = table.folders[0]
    assert [stats.files for stats in compact(table)] == [6, 3]
    assert single_file_folder in table.folders
    assert_same_rows(table.read(), expected_rows)


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.replace(create_range_df(spark, 0, 5))
    (previous_run_folder,) = table.folders
    monkeypatch.setattr(files, "_run_token", "anotherrun")
    table.replace(create_range_df(spark, 0, 5))
    assert vacuum(table, timedelta(0)) == (0, 1)
    assert [
        row["file_path"]
        for row in collect_records(find_unused_folders(table, timedelta(0)))
    ] == [previous_run_folder]
    with pytest.raises(PermissionError):
        files.remove(spark, table.path(previous_run_folder))
    assert len(list_parquet_files(tmp_path)) == 2


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with staged(create_range_df(spark, 0, 3), "probe") as staged_df:
        (path,) = staged_df.inputFiles()
        assert files.qualify_path(spark, path).startswith(
            files.qualify_path(spark, checkpoint_dir)
        )
    assert not files.exists(spark, path)


def test_compact_log_uses_one_task_and_one_file_per_partition(
    spark, tmp_path, fail_commits
):
    log_path = str(tmp_path / "log")
    compacted_path = str(tmp_path / "compacted")
    changes_df = create_df(
        spark,
        "bronze_changes",
        [make_change("c", n, landed=day(n % 3)) for n in range(30)],
    )
    changes_df.repartition(4).write.parquet(log_path, partitionBy="ingest_date")
    source_files = list_parquet_files(log_path)
    fail_commits(compacted_path)
    with pytest.raises(OSError):
        compact_log(spark, log_path, compacted_path)

    before, after = compact_log(spark, log_path, compacted_path)
    assert (before.files, after.files, list_parquet_files(log_path)) == (
        len(source_files),
        3,
        source_files,
    )
    task_numbers = {
        Path(path).name.split("-")[1]
        for path in read_table(spark, compacted_path).inputFiles()
    }
    assert len(task_numbers) == 3
    assert (
        compact_log(spark, log_path, compacted_path, since=day(2).date())[1].files == 3
    )
    assert_same_rows(read_table(spark, compacted_path), changes_df)
    assert set(
        index_by_key(
            summarise_raw_log(read_table(spark, compacted_path)),
            "ingest_date",
            "row_count",
        ).values()
    ) == {10}


def test_compact_log_splits_large_partition_and_writes_one_file_per_small_partition(
    spark, tmp_path
):
    log_path = str(tmp_path / "log")
    compacted_path = str(tmp_path / "compacted")
    rows = [make_change("c", n, f"t{n}", landed=day(min(n, 2))) for n in range(3000)]
    changes_df = create_df(spark, "bronze_changes", rows)
    changes_df.repartition(6).write.parquet(log_path, partitionBy="ingest_date")
    large_partition_bytes = sum(
        path.stat().st_size
        for path in list_parquet_files(f"{log_path}/ingest_date=2026-04-03")
    )
    compact_log(
        spark, log_path, compacted_path, target_bytes=large_partition_bytes // 2 + 1
    )
    assert sorted(
        path.parent.name[-2:] for path in list_parquet_files(compacted_path)
    ) == ["01", "02", "03", "03"]
    assert_same_rows(read_table(spark, compacted_path), changes_df)


def test_reparse_log_extends_schema_without_modifying_source(spark, tmp_path):
    change = make_change("c", 1, channel="web", landed=day(3))
    log_path = add_file(tmp_path / "log", "bronze_changes", [change])
    original_contents = [path.read_bytes() for path in list_parquet_files(log_path)]
    reparsed_table = reparse_log(
        spark, log_path, str(tmp_path / "wider"), "channel string"
    )
    (row,) = collect_records(reparsed_table.read())
    assert (row["after_image"]["channel"], row["raw_json"]) == (
        "web",
        change["raw_json"],
    )
    assert [folder.rpartition("/")[2] for folder in reparsed_table.folders] == [
        "ingest_date=2026-04-04"
    ]
    assert [
        path.read_bytes() for path in list_parquet_files(log_path)
    ] == original_contents


def test_temporary_settings_restores_config_on_error(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.unionOutputPartitioning"]
    original_values = [spark.conf.get(key, None) for key in config_keys]
    with pytest.raises(OSError), temporary_settings(
        spark, dict(zip(config_keys, [7, False]))
    ):
        raise OSError
    assert [spark.conf.get(key, None) for key in config_keys] == original_values
