"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark regexes recognise only ASCII whitespace. The predefined class matches faster than an explicit character list.
WORD_PATTERN = r"\S+"

_SCAN_BLOCK = 128


class RowExpressionBuilder:
    """Builds output columns from intermediate expressions that are each evaluated once per row.

    Spark inlines a projected expression into each lambda or filter that uses it, re-evaluating it for every array
    element or condition. ``let`` prevents this by passing the value through a single-row generator.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._steps: list[str] = []

    def let(self, value: Column) -> Column:
        name = f"step_{uuid.uuid4().hex[:12]}"
        self._rows = self._rows.select("*", F.explode_outer(F.array(value)).alias(name))
        self._steps.append(name)
        return F.col(name)

    def result(self, **columns: Column) -> DataFrame:
        """Return the DataFrame with ``columns`` added or replaced and the intermediate columns dropped."""
        return self._rows.withColumns(columns).drop(*self._steps)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Intended for use inside a lambda.

    ``body`` runs as the finish function of an ``aggregate`` over an empty array.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, treating 0 / 0 as 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def map_windows(
    items: Column,
    window_size: int,
    func: Callable[[Column], Column],
    starts: Column | None = None,
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` items. A shorter array yields one partial window.

    ``starts`` selects a subset of the windows by their 1-based start positions.
    """
    if starts is None:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items) - window_size + 1, F.lit(1))
        )
    return F.transform(starts, lambda start: func(F.slice(items, start, window_size)))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))
    return F.aggregate(bits, F.lit(0), search_step)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an integer array, starting from 0.

    Element i combines the first i integers, so the result has one more element than ``numbers``. Appending copies
    the array, so the result is built in blocks to limit the cost on long arrays.
    """

    def append(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def append_block(blocks: Column, start: Column) -> Column:
        carry = F.slice(F.element_at(blocks, -1), -1, 1)
        block = F.aggregate(F.slice(numbers, start, _SCAN_BLOCK), carry, append)
        return F.concat(blocks, F.array(F.slice(block, 2, _SCAN_BLOCK)))

    starts = F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(_SCAN_BLOCK))
    return F.flatten(F.aggregate(starts, F.array(F.array(F.lit(0))), append_block))
