"""Builders for test input rows, with defaults for any fields a test does not set."""

from __future__ import annotations

import itertools
import json
import os
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeledger.payments import TRANSACTIONS_TOPIC
from changeledger.sources.inputs import SCHEMAS

APRIL_FIRST = datetime(2026, 4, 1, tzinfo=UTC)

_offsets = itertools.count()
_file_numbers = itertools.count()


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after 2026-04-01 00:00 UTC."""
    return APRIL_FIRST + timedelta(days=number)


def to_epoch_ms(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def uuid_of(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def make_row_image(key: str | None = "t1", **fields) -> dict:
    defaults = {
        "merchant_id": "m1",
        "amount": 100.0,
        "currency": "USD",
        "status": "SETTLED",
    }
    timestamps = {
        "created_at": "2026-04-01T10:00:00Z",
        "updated_at": "2026-04-01T10:00:00Z",
    }
    return {"transaction_id": key, **defaults, **timestamps, **fields}


def make_change(
    operation: str | None,
    ts_ms: int | None,
    key: str | None = "t1",
    *,
    before: dict | None = None,
    offset: int | None = None,
    partition: int = 0,
    landed: datetime = APRIL_FIRST,
    lsn: int | None = None,
    **fields,
) -> dict:
    """Build a bronze CDC row. ``fields`` set the after image (before image for deletes). Offsets auto-increment."""
    before, after = (
        (make_row_image(key, **fields), None)
        if operation == "d"
        else (before, make_row_image(key, **fields))
    )
    payload = {
        "before": before,
        "after": after,
        "source": {"lsn": lsn},
        "op": operation,
        "ts_ms": ts_ms,
    }
    return {
        "source_partition": partition,
        "source_offset": next(_offsets) if offset is None else offset,
        "kafka_key": json.dumps({"payload": {"transaction_id": key}}),
        "cdc_operation": operation,
        "source_ts_ms": ts_ms,
        "before_image": before,
        "after_image": after,
        "raw_json": json.dumps({"payload": payload}),
        "ingested_at": landed,
        "ingest_date": landed.date(),
    }


def make_message(
    value: str | None,
    topic: str = TRANSACTIONS_TOPIC,
    key: str | None = None,
    **columns,
) -> dict:
    return {
        "source_partition": 0,
        "source_offset": next(_offsets),
        "topic": topic,
        "message_key": None if key is None else key.encode(),
        "message_value": None if value is None else value.encode(),
        "broker_ts": APRIL_FIRST,
        **columns,
    }


def to_messages(*changes: dict) -> list[dict]:
    """Convert bronze CDC rows to the Kafka messages they would have been ingested from."""
    return [
        make_message(
            row["raw_json"], key=row["kafka_key"], source_offset=row["source_offset"]
        )
        for row in changes
    ]


def ledger_row(key: str = "t1", amount: str = "100.00", **columns) -> dict:
    return {
        **make_row_image(
            key, amount=Decimal(amount), created_at=APRIL_FIRST, updated_at=APRIL_FIRST
        ),
        "cdc_operation": "c",
        "source_ts_ms": 10,
        "is_deleted": False,
        "ingested_at": APRIL_FIRST,
        **columns,
    }


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Extra columns are ignored and missing ones are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def add_file(folder: Path | str, table_name: str, rows: list[dict]) -> str:
    """Append the rows to ``folder`` as one Parquet file. Increasing mtimes make streams read files in write order."""
    file_number = next(_file_numbers)
    path = Path(folder, f"part-{file_number:06d}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)
    os.utime(path, (file_number + 1, file_number + 1))
    return str(folder)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        add_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = SCHEMAS[table_name]
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(struct_type))
