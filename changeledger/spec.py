"""Specifications of CDC source tables, used by the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum
from typing import NamedTuple

from pyspark.sql.types import DataType, StringType, StructField, StructType


class ValidationRule(NamedTuple):
    """A rule that rejects a row with ``reason`` when its SQL condition is true. A null result passes."""

    reason: str
    broken_when: str


class GeneratedDefault(Enum):
    """Default values generated at load time."""

    CLOCK = "clock"
    UUID = "uuid"


@dataclass(frozen=True)
class ColumnSpec:
    """A required source table column and its database constraints."""

    name: str
    data_type: DataType = field(default_factory=StringType)
    default: str | GeneratedDefault | None = None
    is_uuid: bool = False
    max_length: int | None = None
    check: ValidationRule | None = None


@dataclass(frozen=True)
class TableSpec:
    """A source table and how its changes are parsed and validated.

    Row image fields are serialized as strings unless overridden in ``wire_types``, and are conformed to the column
    types unless overridden in ``conformed_types``. ``rules`` are evaluated in order to decide which changes are
    quarantined.
    """

    name: str
    key: str
    columns: tuple[ColumnSpec, ...]
    wire_types: Mapping[str, DataType] = field(default_factory=dict)
    conformed_types: Mapping[str, DataType] = field(default_factory=dict)
    rules: tuple[ValidationRule, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        """The schema of rows exported from the source."""
        return StructType([StructField(c.name, c.data_type) for c in self.columns])

    @property
    def image_schema(self) -> StructType:
        """The schema of row images parsed from change messages."""
        return StructType(
            [
                StructField(n, self.wire_types.get(n, StringType()))
                for n in self.column_names
            ]
        )

    @property
    def conformed_schema(self) -> StructType:
        """The schema of rows conformed for merging."""
        return StructType(
            [
                StructField(c.name, self.conformed_types.get(c.name, c.data_type))
                for c in self.columns
            ]
        )

    def topic(self, prefix: str) -> str:
        return f"{prefix}.{self.name}"
