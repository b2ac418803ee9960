"""Conversion of raw log rows to typed change records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

from changeledger.functions.times import parse_iso_timestamp
from changeledger.operators.capture import DELETE
from changeledger.spec import TableSpec


def image_field(name: str) -> Column:
    """Return a field from the after image, falling back to the before image.

    The fallback supplies the key and last values for deletes. It also means that an update to null keeps the
    old value, which is safe only while the source disallows nulls.
    """
    return F.coalesce(f"after_image.{name}", f"before_image.{name}")


def conform(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's typed columns and ``is_deleted``. Values that cannot be cast become null."""
    columns = {
        field.name: _cast_value(image_field(field.name), field.dataType)
        for field in spec.conformed_schema
    }
    return log.withColumns(
        {**columns, "is_deleted": F.col("cdc_operation").eqNullSafe(DELETE)}
    )


def _cast_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value
    return (
        parse_iso_timestamp(value)
        if isinstance(data_type, TimestampType)
        else value.try_cast(data_type)
    )
