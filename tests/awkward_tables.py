"""Small randomized input tables covering edge cases: nulls, ties, boundary values, malformed JSON and key skew.

All data, including the corrupt messages, is synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from changeledger.payments import TRANSACTIONS, TRANSACTIONS_TOPIC
from tests.builders import day, to_epoch_ms, make_message, uuid_of

HOT_TRANSACTION = uuid_of(0)
HOT_MERCHANT = uuid_of(1000)

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_IDS = ["", " ", uuid_of(1).upper(), "￮", "\U0001f600"]
_TRANSACTION_IDS = [*map(uuid_of, range(150)), *_EDGE_CASE_IDS]
_MERCHANT_IDS = [*map(uuid_of, range(1000, 1014)), *_EDGE_CASE_IDS]
_ACCOUNT_IDS = [*map(uuid_of, range(2000, 2030)), *_EDGE_CASE_IDS]
_CURRENCIES = ["USD"] * 8 + ["EUR", "usd", "", "DOLLAR"]
_STATUSES = (
    ["SETTLED"] * 8
    + ["PENDING", "REFUNDED"] * 3
    + ["settled", " Pending ", "FAILED", ""]
)
_OPERATIONS = ["c", "c", "u", "u", "u", "d", "r", "D", None]
_WIRE_AMOUNTS = [9.99] * 9 + [
    150.0,
    0.005,
    1.005,
    2.675,
    1e15,
    0.004,
    0.0,
    -0.5,
    1e16,
    1e300,
    None,
]
_AMOUNTS = ["9.99"] * 5 + [
    "0.01",
    "40.00",
    "100.00",
    "500.00",
    "5000.00",
    "12345.67",
    "99999999999999.99",
]
_TIMESTAMP_STRINGS = [
    *[
        "2026-03-20T10:00:00.123456Z",
        "2026-03-31T23:30:00-02:00",
        "2026-04-01T00:30:00+05:30",
        "2026-04-02",
    ],
    *["2026-03-08T02:30:00", "2026-03-21 23:59:59.999", "1969-12-31T23:59:59.5Z"],
    *["2026-02-30T00:00:00Z", "12:30", "today", "", None],
]
_CHANGE_TIMES_MS = [
    to_epoch_ms(day(days)) + ms
    for days in (-20, -7, -1, 0, 1, 2, 7, 8, 30)
    for ms in (-1, 0, 1, 900_000)
]
_TIMESTAMPS = [
    *[
        day(-days) + timedelta(seconds=seconds)
        for days in range(1, 40, 3)
        for seconds in (0, 60, 120.000001)
    ],
    day(0) - timedelta(microseconds=1),
    datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
]
_MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "junk",
    "null",
    "7",
    "[]",
    "{}",
    '{"payload":null}',
    '{"payload":[1]}',
    '{"Payload":{}}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, with unique keys and non-null required columns."""
    generator = _RandomDataGenerator(seed)
    export_rows = generator.exported_transactions()
    files = [f"silver/transactions/part-{n}.parquet" for n in range(20)]
    return {
        "bronze_changes": generator.raw_log(),
        "cdc_messages": generator.messages(),
        "silver_ledger": [
            generator.ledger_row(key) for key in generator.some(_TRANSACTION_IDS)
        ],
        "quarantine_log": generator.quarantine(),
        "txn_export_old": generator.some(export_rows),
        "txn_export_new": generator.some(
            [
                generator.choice(pair)
                for pair in zip(export_rows, generator.exported_transactions())
            ]
        ),
        "merchants": [generator.merchant(key) for key in generator.some(_MERCHANT_IDS)],
        "accounts": [generator.account(key) for key in generator.some(_ACCOUNT_IDS)],
        "staged_txns": [
            generator.staged_transaction(line_id)
            for line_id in generator.some(range(300))
        ],
        "staged_merchants": [
            generator.staged_merchant(line_id) for line_id in generator.some(range(100))
        ],
        "ledger_commits": [
            generator.commit(version, files[:15])
            for version in generator.some(range(12))
        ],
        "storage_files": generator.listing(files),
    }


class _RandomDataGenerator(Random):
    def some(self, values) -> list:
        return [value for value in values if self.random() < 0.8]

    def nullable(self, values):
        return None if self.random() < 0.07 else self.choice(values)

    def skewed(self, values):
        """Return the first value (the hot key) a third of the time, otherwise a random value or None."""
        return values[0] if self.random() < 1 / 3 else self.nullable(values)

    def transaction_image(self, key: str | None) -> dict:
        return {
            "transaction_id": key,
            "merchant_id": self.skewed(_MERCHANT_IDS),
            "amount": self.choice(_WIRE_AMOUNTS),
            "currency": self.nullable(_CURRENCIES),
            "status": self.nullable(_STATUSES),
            "created_at": self.choice(_TIMESTAMP_STRINGS),
            "updated_at": self.choice(_TIMESTAMP_STRINGS),
        }

    def merchant_image(self, key: str | None) -> dict:
        return {
            "merchant_id": key,
            "name": self.nullable(["Shop", "Shop", ' "Café" ', 12]),
            "fee_percentage": self.nullable(
                [0.021, 0.021, 0.02105, 0, -0.01, 9.99995, "high"]
            ),
            "status": self.nullable(["ACTIVE", "ACTIVE", "SUSPENDED"]),
            "created_at": self.choice(_TIMESTAMP_STRINGS),
            "updated_at": self.choice(_TIMESTAMP_STRINGS),
        }

    def account_image(self, key: str | None) -> dict:
        return {
            "account_id": key,
            "merchant_id": self.skewed(_MERCHANT_IDS),
            "currency": self.nullable(_CURRENCIES),
        }

    def payload(self, image_factory, key: str | None) -> dict:
        operation = self.choice(_OPERATIONS)
        return {
            "before": (
                image_factory(key)
                if operation in ("u", "d") and self.random() < 0.95
                else None
            ),
            "after": image_factory(key) if operation != "d" else None,
            "source": {
                "lsn": self.nullable(range(150)),
                "ts_ms": self.nullable(_CHANGE_TIMES_MS),
            },
            "op": operation,
            "ts_ms": self.nullable(_CHANGE_TIMES_MS),
        }

    def text(self, payload: dict) -> str | None:
        """Serialize the payload as a JSON message, occasionally malformed or with an unexpected schema."""
        valid_json = json.dumps({"payload": payload}, ensure_ascii=self.random() < 0.5)
        drift_fields = {
            "amount": "12.5",
            "status": 3,
            "memo": 'say "hi" \\',
            "channel": True,
            "a.b": [1],
            "": {"x": None},
        }
        drifted_payload = {
            **payload,
            "after": {
                **(payload["after"] or {}),
                **dict(self.sample(list(drift_fields.items()), 3)),
            },
        }
        edge_cases = [
            self.choice(_MALFORMED_MESSAGES),
            valid_json[: self.randrange(len(valid_json))],
            valid_json + self.choice(["}", " x", valid_json, f",{valid_json}"]),
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
            json.dumps(payload),
            json.dumps(
                {"schema": {"fields": []}, "payload": drifted_payload},
                indent=2,
                sort_keys=True,
            ),
            json.dumps(
                {"payload": {**payload, "ts_ms": self.choice(["5", 5.5, 10**30, True])}}
            ),
        ]
        return self.choice(edge_cases) if self.random() < 0.3 else valid_json

    def positions(self, count: int) -> list[dict]:
        """Sample unique (partition, offset) pairs. Offsets have gaps and overlap across partitions."""
        sampled = self.sample(
            [
                (partition, offset)
                for partition in range(2)
                for offset in range(count * 6 // 10)
            ],
            count,
        )
        return [
            {"source_partition": partition, "source_offset": offset}
            for partition, offset in sampled
        ]

    def with_redeliveries(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows[:10], k=len(rows) // 5)
        return [
            {**row, **position}
            for row, position in zip(rows, self.positions(len(rows)))
        ]

    def raw_log(self) -> list[dict]:
        rows = []
        for _ in range(500):
            payload = self.payload(
                self.transaction_image, self.skewed(_TRANSACTION_IDS)
            )
            ingested_at = day(self.choice([0, 0.5, 1, 2, 9, 14, 14.001]))
            rows.append(
                {
                    "raw_json": self.text(payload),
                    "cdc_operation": payload["op"],
                    "source_ts_ms": payload["ts_ms"],
                    "before_image": payload["before"],
                    "after_image": payload["after"],
                    "ingested_at": ingested_at,
                    "ingest_date": ingested_at.date(),
                }
            )
        return self.with_redeliveries(rows)

    def messages(self) -> list[dict]:
        topics = [
            (TRANSACTIONS_TOPIC, self.transaction_image, _TRANSACTION_IDS, 300),
            ("pay.public.merchants", self.merchant_image, _MERCHANT_IDS, 120),
            ("pay.public.accounts", self.account_image, _ACCOUNT_IDS, 120),
            ("pay.archive.transactions", self.transaction_image, _TRANSACTION_IDS, 10),
            ("PAY.public.transactions", self.transaction_image, _TRANSACTION_IDS, 10),
        ]
        rows = []
        for topic, image_factory, keys, count in topics:
            topic_messages = []
            for key in (self.skewed(keys) for _ in range(count)):
                broker_ts = day(44) - timedelta(
                    seconds=self.choice([-0.5, 0, 599.9, 600, 601, 7200, 90_000])
                )
                topic_messages.append(
                    make_message(
                        self.text(self.payload(image_factory, key)),
                        topic,
                        key,
                        broker_ts=broker_ts,
                    )
                )
            rows += self.with_redeliveries(topic_messages)
        return rows

    def ledger_row(self, key: str | None) -> dict:
        return {
            **self.transaction_image(key),
            "amount": Decimal(self.choice(_AMOUNTS)),
            "created_at": self.nullable(_TIMESTAMPS),
            "updated_at": self.nullable(_TIMESTAMPS),
            "cdc_operation": self.choice(_OPERATIONS),
            "source_ts_ms": self.nullable(_CHANGE_TIMES_MS),
            "is_deleted": self.choice([False] * 4 + [True, None]),
            "ingested_at": self.choice(_TIMESTAMPS),
        }

    def quarantine(self) -> list[dict]:
        rejected_rows = [
            {
                **self.ledger_row(self.skewed(_TRANSACTION_IDS)),
                "amount": self.nullable(
                    [Decimal("9.99"), Decimal("9.99"), Decimal("-1.00")]
                ),
                "status": self.nullable(
                    ["settled", " PENDING ", "refunded\t", "FAILED"]
                ),
                "is_deleted": self.random() < 0.2,
                "rejection_reason": self.choice(
                    ["INVALID_STATUS", "INVALID_STATUS", "INVALID_AMOUNT"]
                ),
            }
            for _ in range(100)
        ]
        return [
            {**row, "quarantined_at": day(self.randrange(3))}
            for row in self.choices(rejected_rows, k=200)
        ]

    def exported_transactions(self) -> list[dict]:
        return [
            {
                "transaction_id": key,
                "merchant_id": self.choice(_MERCHANT_IDS[:3]),
                "amount": Decimal(
                    self.choice(["9.9900", "9.9850", "9.9949", "0.0001", "-5.0000"])
                ),
                "currency": self.choice(_CURRENCIES),
                "status": self.choice(_STATUSES),
                "created_at": self.choice(_TIMESTAMPS[:2]),
                "updated_at": self.choice(_TIMESTAMPS[:2]),
            }
            for key in _TRANSACTION_IDS
        ]

    def merchant(self, key: str) -> dict:
        updated_at = day(self.choice([0, 8, 30, 31])) + timedelta(
            microseconds=self.choice([0, 999, 1000])
        )
        attributes = {
            "name": f" {key} ",
            "fee_percentage": Decimal("0.0210"),
            "status": "ACTIVE",
        }
        return {
            "merchant_id": key,
            **attributes,
            "created_at": day(-90),
            "updated_at": updated_at,
        }

    def account(self, key: str) -> dict:
        attributes = {
            "merchant_id": self.choice(_MERCHANT_IDS[:6]),
            "currency": self.choice(_CURRENCIES),
        }
        return {
            "account_id": key,
            **attributes,
            "created_at": self.choice(_TIMESTAMPS[:2]),
        }

    def staged_transaction(self, line_id: int) -> dict:
        ids = [
            uuid_of(500),
            uuid_of(500).upper(),
            f"{uuid_of(501)}\n",
            *map(uuid_of, range(140, 170)),
            *_EDGE_CASE_IDS,
        ]
        amounts = ["9.99"] * 9 + [
            "-0.00005",
            "99999999999999.999949",
            "99999999999999.999950",
            "-1e14",
        ]
        return {
            **self.ledger_row(self.skewed(ids)),
            "line_id": line_id,
            "amount": self.nullable([Decimal(amount) for amount in amounts]),
            "status": self.nullable([*_STATUSES, "\U0001f600" * 32, "x" * 33]),
            "omitted_columns": self.sample(
                [*TRANSACTIONS.column_names, "STATUS", None], 4
            ),
        }

    def staged_merchant(self, line_id: int) -> dict:
        ids = [
            uuid_of(1500),
            uuid_of(1500).upper(),
            *map(uuid_of, range(1010, 1025)),
            *_EDGE_CASE_IDS,
        ]
        fees = [
            "0.021",
            "0.021",
            "0.02105",
            "-0.000049",
            "-0.00005",
            "9.999949",
            "9.99995",
            "-10",
        ]
        return {
            "line_id": line_id,
            "merchant_id": self.skewed(ids),
            "name": self.nullable(["Shop", "", "\U0001f600" * 255, "x" * 256]),
            "fee_percentage": self.nullable([Decimal(fee) for fee in fees]),
            "created_at": self.nullable(_TIMESTAMPS),
        }

    def commit(self, version: int, files: list[str]) -> dict:
        metrics = [
            '{"numTargetRowsInserted":"31","numTargetRowsUpdated":"1.5"}',
            '{"numTargetRowsUpdated":"-2"}',
            '{"numTargetRowsInserted":"31"',
        ]
        return {
            "table_version": version,
            "committed_at": day(self.choice([-2, -1, 0])),
            "operation": "MERGE",
            "operation_metrics": self.nullable(metrics),
            "added_files": self.choices(files, k=self.randrange(4)),
            "removed_files": self.choices(files, k=self.randrange(4)),
        }

    def listing(self, files: list[str]) -> list[dict]:
        edge_case_paths = [
            *[
                "silver/transactions/_log/0.parquet",
                "silver/transactions/.a.parquet",
                "silver/transactions/a_b.txt",
            ],
            *[
                "silver/transactions2/a.parquet",
                "gold/d=1/a.parquet",
                "gold/d=1/a.PARQUET",
                "top.parquet",
            ],
        ]
        sizes = [0, 1, 2**27 - 1, 2**27]
        return [
            {
                "file_path": path,
                "size_bytes": self.choice(sizes),
                "modified_at": day(self.choice([-1, 0])),
            }
            for path in self.some(files) + edge_case_paths
        ]
