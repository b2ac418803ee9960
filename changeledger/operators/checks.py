"""Table check constraints: conditions that every written row must satisfy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true


class CheckViolation(ValueError):
    """Raised when failed checks reject an entire write. ``violations`` maps check names to violating row counts."""

    def __init__(self, violations: Mapping[str, int], rows_checked: int):
        self.violations = dict(violations)
        self.rows_checked = rows_checked
        summary = ", ".join(
            f"{count} break {name}" for name, count in violations.items()
        )
        super().__init__(f"Refused a write of {rows_checked} rows: {summary}")


def violation_count_exprs(checks: Mapping[str, str]) -> list[Column]:
    """Return one violation count aggregate per check, aliased to its name. False and null both count as violations."""
    return [
        F.count_if(~is_true(F.expr(condition))).alias(name)
        for name, condition in checks.items()
    ]


def require_no_violations(
    checks: Mapping[str, str], counts: Mapping[str, int], rows_checked: int
) -> None:
    """Raise ``CheckViolation`` if any count computed by ``violation_count_exprs`` is nonzero."""
    if violations := {name: counts[name] for name in checks if counts[name]}:
        raise CheckViolation(violations, rows_checked)
