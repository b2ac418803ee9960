"""Default reporting-period dates and timestamps used by the queries."""

from datetime import UTC, date, datetime

# The ledger and the older export are snapshots as of the start of this day.
LEDGER_CLOSED_AT = datetime(2026, 4, 1, tzinfo=UTC)
REPORTING_DATE = LEDGER_CLOSED_AT.date()
BOOKS_CLOSED_THROUGH = date(2026, 3, 31)

# When the accounts and the newer transactions were exported: 2026-05-01 00:00 UTC.
EXPORTED_MS = 1_777_593_600_000

# The end of the period, used as the current time for health checks and loads.
NOW = datetime(2026, 5, 15, tzinfo=UTC)

AUDIT_TIMESTAMP = datetime(2026, 4, 15, tzinfo=UTC)

# Rows deleted before this cutoff are past their retention period: 2026-03-25 00:00 UTC.
ARCHIVE_CUTOFF_MS = 1_774_396_800_000

# Train/test split cutoffs: models are trained on earlier data and evaluated on later data.
REFUND_TRAINING_ENDS = datetime(2026, 3, 1, tzinfo=UTC)
FORECAST_TRAINED_THROUGH = date(2026, 3, 17)
