"""File-based leases in shared storage that prevent concurrent runs."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from changeledger.sources import files

logger = logging.getLogger(__name__)

LEASE_SECONDS = 300

_held_leases: list[_Lease] = []


class AlreadyRunningError(RuntimeError):
    """Another run holds the lease."""


class LeaseLostError(RuntimeError):
    """The lease expired, so another run may have started."""


@dataclass
class _Lease:
    guarded: set[str]
    lapses_at: float

    @property
    def has_lapsed(self) -> bool:
        return time.monotonic() >= self.lapses_at


@contextmanager
def exclusive_run(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] = (),
    lease_seconds: float = LEASE_SECONDS,
) -> Iterator[None]:
    """Hold an exclusive lease for the duration of the block, renewing it in a background thread.

    If a run crashes, its lease is no longer renewed and expires. Its file is left in place and the next run uses
    the next sequence number. If the lease expires inside the block, further commits to ``tables`` are rejected.
    """
    lease_files = [name for name in files.list_names(spark, folder) if name.isdigit()]
    if (
        lease_files
        and time.time() - files.modified_at(spark, f"{folder}/{lease_files[-1]}")
        < lease_seconds
    ):
        raise AlreadyRunningError(f"Another run holds {folder}/{lease_files[-1]}")
    path = f"{folder}/{int(lease_files[-1]) + 1 if lease_files else 0:010d}"
    app_id = spark.sparkContext.applicationId
    lease = _Lease(
        {files.qualify_path(spark, table) for table in tables},
        time.monotonic() + lease_seconds,
    )
    if not files.create_owned_file(spark, path, app_id):
        raise AlreadyRunningError(f"Another run has just taken {path}")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5) and not lease.has_lapsed:
            try:
                expires_at = time.monotonic() + lease_seconds
                files.write_text(spark, path, app_id)
                if not lease.has_lapsed:
                    lease.lapses_at = expires_at
            except Exception:
                logger.exception("Could not renew %s; trying again", path)

    renewal_thread = threading.Thread(
        target=renew_lease, name="lease-renewal", daemon=True
    )
    renewal_thread.start()
    _held_leases.append(lease)
    try:
        yield
    finally:
        _held_leases.remove(lease)
        stop_event.set()
        renewal_thread.join()
        files.remove(spark, path)


def require_lease(table_location: str) -> None:
    """Raise ``LeaseLostError`` to reject a write if this process holds an expired lease on the table."""
    if any(
        table_location in lease.guarded and lease.has_lapsed for lease in _held_leases
    ):
        raise LeaseLostError(f"The lease on {table_location} has lapsed")
