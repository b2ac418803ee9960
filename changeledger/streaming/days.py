"""Daily partitioning for streaming tables, so a micro-batch reads only the partitions it can affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.times import epoch_ms_to_utc_date
from changeledger.sources.commits import TableLayout
from changeledger.sources.tables import Table, parse_partition_date

# The last millisecond of the year 9999.
_MAX_EPOCH_MS = 253_402_300_799_999


def build_daily_layout(
    epoch_ms: str, keys: list[str] | None = None, nullable_keys: bool = False
) -> TableLayout:
    """Build a layout partitioned by the UTC date of a SQL expression. Out-of-range timestamps are clamped."""
    return TableLayout(
        keys or [], nullable_keys, date_column="day", dated_by=_clamp_epoch_ms(epoch_ms)
    )


def read_date_ranges(
    table: Table, ranges: DataFrame, start_ms: str, end_ms: str
) -> DataFrame:
    """Read the daily partitions that overlap any of the ``ranges``. Collects one row per start date to the driver."""
    start_date, end_date = (
        epoch_ms_to_utc_date(F.expr(_clamp_epoch_ms(ms))).cast("string")
        for ms in (start_ms, end_ms)
    )
    date_ranges = (
        ranges.groupBy(start_date).agg(F.max(end_date)).collect()
        if table.folders
        else []
    )
    partition_dates = {parse_partition_date(folder) for folder in table.folders}
    return table.read_dates(
        day
        for day in partition_dates
        if any(start <= day <= end for start, end in date_ranges)
    )


def _clamp_epoch_ms(epoch_ms: str) -> str:
    return f"least(greatest({epoch_ms}, 0), {_MAX_EPOCH_MS})"
