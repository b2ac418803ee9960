"""The command line: one command for each job, and ``query`` for the ready-made queries."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changeledger import payments
from changeledger.jobs import (
    backlog,
    catalog,
    compaction,
    ledger,
    loading,
    maintenance,
    raw_log,
    refresh,
    serving,
    summary,
)
from changeledger.jobs.audit import audit_layers
from changeledger.jobs.dimensions import sync_merchants
from changeledger.jobs.open_tables import publish_tables
from changeledger.jobs.publishing import publish_changes
from changeledger.operators.capture import capture_changes, build_snapshot_events
from changeledger.plans.catalog import all_queries
from changeledger.session import build_session
from changeledger.sources.files import TARGET_FILE_BYTES
from changeledger.sources.inputs import SCHEMAS
from changeledger.sources.lease import AlreadyRunningError
from changeledger.sources.streams import read_file_stream, read_message_stream
from changeledger.sources.tables import Table, read_table
from changeledger.streaming.landing import (
    start_dropping_redeliveries,
    start_landing,
    start_routing,
)
from changeledger.streaming.ledger import start_merge_stream
from changeledger.streaming.refunds import start_refund_matching
from changeledger.streaming.timeouts import read_alerts, start_pending_alerts
from changeledger.streaming.windows import start_merchant_velocity, start_reject_rates

_TABLES = {spec.name: spec for spec in payments.CAPTURED_TABLES}
_MONITOR_STARTERS = {
    "velocity": start_merchant_velocity,
    "pending": start_pending_alerts,
    "refunds": start_refund_matching,
}

_LOCATION_HELP = {
    "source": "kafka://host:port, or Parquet files of broker messages",
    "checkpoint": "where the stream keeps its progress",
    "log": "the raw log",
    "ledger": "the ledger",
    "quarantine": "the quarantine",
    "summary": "the daily summary",
    "archive": "the archive of deleted rows",
    "runs": "the table of daily runs",
    "export": "Parquet files of the source table's rows",
    "merchants": "Parquet files of the source's merchants",
    "messages": "Parquet files of broker messages",
    "lines": "Parquet files of staged inserts",
    "refused": "the table of refused lines",
    "root": "the folder that holds every layer",
    "existing": "a ledger kept by other means",
    "destination": "where to write",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    try:
        args.run(build_session(f"changeledger {args.command}"), args)
    except (refresh.FeedDownError, AlreadyRunningError) as refusal:
        raise SystemExit(str(refusal)) from None


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an export as change messages: all its rows, or what differs from a previous export."""
    spec = _TABLES[args.table]
    rows = read_table(spark, args.export, spec.schema)
    if args.previous:
        events = capture_changes(
            read_table(spark, args.previous, spec.schema),
            rows,
            spec.key,
            args.exported_ms,
        )
    else:
        events = build_snapshot_events(rows, spec.key, args.exported_ms)
    publish_changes(events, spec.key, spec.topic(args.prefix), args.destination)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land a table's change topic in an append-only raw log."""
    spec = _TABLES[args.table]
    topic = spec.topic(args.prefix)
    messages = read_message_stream(spark, args.source, [topic], **dict(args.option))
    start_landing(
        messages,
        args.log,
        args.checkpoint,
        topic=topic,
        spec=spec,
        accept_bare=args.accept_bare,
        drain=args.drain,
    ).awaitTermination()


def _route(spark: SparkSession, args: Namespace) -> None:
    """Split a mixed message stream into one folder per captured table."""
    topics = [f"{args.prefix}.{table}" for table in args.tables]
    messages = read_message_stream(spark, args.source, topics, **dict(args.option))
    query = start_routing(
        messages,
        args.prefix,
        args.tables,
        args.destination,
        args.checkpoint,
        drain=args.drain,
    )
    query.awaitTermination()


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep a log that holds each message once, however often it is delivered."""
    topics = [f"{args.prefix}.{table}" for table in args.tables]
    messages = read_message_stream(spark, args.source, topics, **dict(args.option))
    start_dropping_redeliveries(
        messages, args.destination, args.checkpoint, drain=args.drain
    ).awaitTermination()


def _watch_rejects(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the share of rejected messages in each ten minutes."""
    topic = payments.TRANSACTIONS.topic(args.prefix)
    messages = read_message_stream(spark, args.source, [topic], **dict(args.option))
    start_reject_rates(
        messages, args.destination, args.checkpoint, topic=topic, drain=args.drain
    ).awaitTermination()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of payments per sliding hour, of overdue pending payments, or of settlements and their refunds."""
    log = read_file_stream(
        spark, args.log, payments.RAW_LOG_SCHEMA, **dict(args.option)
    )
    _MONITOR_STARTERS[args.monitor](
        log, args.destination, args.checkpoint, drain=args.drain
    ).awaitTermination()


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Give the overdue payments that the pending monitor has found."""
    _write_or_show(read_alerts(spark, args.table), args)


def _reparse(spark: SparkSession, args: Namespace) -> None:
    """Write a raw log anew from its stored text, with further fields and with unwrapped messages read."""
    _print_last_commit(
        raw_log.reparse_log(spark, args.log, args.destination, args.fields)
    )


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Print a raw log's stored schema and a few of its changes."""
    raw_log.verify_log(spark, args.log)


def _import_ledger(spark: SparkSession, args: Namespace) -> None:
    """Start a ledger as a copy of an existing one."""
    _print_last_commit(
        ledger.import_ledger(spark, args.existing, args.ledger, args.format)
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Quarantine a whole raw log's invalid changes and merge the rest into the ledger."""
    if args.catalog:
        catalog.merge_log(spark, args.log, args.ledger, args.quarantine, args.catalog)
    else:
        _print_last_commit(
            ledger.merge_log(spark, args.log, args.ledger, args.quarantine)
        )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep the quarantine and the ledger current from the raw log, as a stream."""
    log = read_file_stream(
        spark, args.log, payments.RAW_LOG_SCHEMA, **dict(args.option)
    )
    start_merge_stream(
        [log], args.ledger, args.quarantine, args.checkpoint, drain=args.drain
    ).awaitTermination()


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog as one run per landing day, recording what each run did."""
    runs = backlog.backfill_ledger(
        spark, args.log, args.ledger, args.quarantine, args.runs, through=args.through
    )
    runs.read().orderBy("run_number", ascending=False).show()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Merge the quarantined changes whose status was only misspelt."""
    _print_last_commit(ledger.replay_quarantine(spark, args.quarantine, args.ledger))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Mend the ledger from an export of the source's transactions."""
    _print_last_commit(
        ledger.repair_from_export(spark, args.export, args.ledger, args.exported_at)
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move rows that were deleted long ago out of the ledger."""
    _print_last_commit(
        ledger.archive_deleted(spark, args.ledger, args.archive, args.cutoff_ms)
    )


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Bring the daily merchant summary up to date with the ledger."""
    job = summary.rebuild_summary if args.rebuild else summary.refresh_summary
    _print_last_commit(job(spark, args.ledger, args.summary))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """The scheduled run: health gate, then quarantine and ledger, then the summary."""
    _print_last_commit(
        refresh.run_refresh(
            spark, refresh.Locations.under(args.root), args.connector_state
        )
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Land the waiting messages and update every layer."""
    _print_last_commit(
        refresh.run_end_to_end(
            spark, args.source, args.root, **_get_ingest_options(args)
        )
    )


def _run_catalog(spark: SparkSession, args: Namespace) -> None:
    """Land the waiting messages and update every layer, kept as catalog tables in any format."""
    layers = catalog.CatalogLayers(
        args.log, args.quarantine, args.ledger, args.summary, args.format
    )
    catalog.run_into_catalog(
        spark, args.source, layers, args.checkpoint, **_get_ingest_options(args)
    )


def _publish_tables(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy of the ledger and its summary for other engines to read."""
    publish_tables(spark, args.ledger, args.destination, args.summary)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check that the layers under a root agree with each other, and fail if they don't."""
    landed_before = datetime.now(UTC) - args.grace_hours
    checks = audit_layers(
        spark, refresh.Locations.under(args.root), args.since, landed_before
    ).collect()
    for check in checks:
        print(
            f"{check.check_name:28}{check.violations:,} violations in {check.rows_checked:,} rows"
        )
    failed = [check.check_name for check in checks if check.violations]
    if failed:
        raise SystemExit(f"The audit failed: {', '.join(failed)}")


def _sync_merchants(spark: SparkSession, args: Namespace) -> None:
    """Bring a merchants table up to date from its change topic, starting it from an export."""
    messages = read_table(spark, args.messages, payments.MESSAGE_SCHEMA)
    export = read_table(spark, args.merchants, payments.MERCHANTS.schema)
    _print_last_commit(sync_merchants(messages, export, args.destination, args.prefix))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load staged transactions under the source's constraints into a table that starts as a copy of an export."""
    loading.import_export(spark, args.export, args.destination, payments.TRANSACTIONS)
    lines = read_table(spark, args.lines, SCHEMAS["staged_txns"])
    merchants = read_table(spark, args.merchants, payments.MERCHANTS.schema)
    loading.bulk_load(
        lines, merchants, args.destination, args.refused, args.load_id
    ).groupBy("outcome").count().show()


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact a table, and count the folders that it no longer uses."""
    print(
        maintenance.maintain_table(
            spark, args.table, args.retention_hours, args.target_bytes
        )
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses and that are safe to delete."""
    _write_or_show(
        maintenance.find_unused_folders(Table(spark, args.table), args.retention_hours),
        args,
    )


def _upkeep(spark: SparkSession, args: Namespace) -> None:
    """Maintain every table under a root, holding off the scheduled run meanwhile."""
    at = refresh.Locations.under(args.root)
    for location, report in refresh.run_maintenance(
        spark, at, args.retention_hours, args.target_bytes
    ).items():
        print(f"{location}: {report}")


def _compact_log(spark: SparkSession, args: Namespace) -> None:
    """Copy a raw log into few large files per day."""
    before, after = compaction.compact_log(
        spark, args.log, args.destination, args.target_bytes, args.since
    )
    print(f"{before} -> {after}")


def _history(spark: SparkSession, args: Namespace) -> None:
    """Print a table's latest commits."""
    maintenance.get_latest_commits(spark, args.table, args.count).show(
        args.count, truncate=False
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Answer SQL on the views ledger_transactions, merchant_daily_summary and quarantined_changes."""
    at = refresh.Locations.under(args.root)
    views = {serving.LEDGER_VIEW: at.ledger, serving.QUARANTINE_VIEW: at.quarantine}
    if Table(spark, at.summary).exists:
        views[serving.SUMMARY_VIEW] = at.summary
    _write_or_show(serving.run_sql(spark, args.statement, views), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    query = all_queries()[args.name]
    _write_or_show(
        query(spark, args.data_dir, **_parse_query_parameters(query, args.set)), args
    )


def _get_ingest_options(args: Namespace) -> dict[str, object]:
    topic = payments.TRANSACTIONS.topic(args.prefix)
    return {
        "topic": topic,
        "accept_bare": args.accept_bare,
        "source_options": dict(args.option),
    }


def _parse_query_parameters(
    query: Callable, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Reads each value in the type of its parameter's default."""
    defaults = {
        p.name: p.default
        for p in inspect.signature(query).parameters.values()
        if p.default is not p.empty
    }
    readers = {
        bool: json.loads,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: _hours,
    }
    values = {}
    for name, text in assignments:
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no parameter {name!r}, only {list(defaults)}"
            )
        kind = type(defaults[name])
        values[name] = readers.get(kind, kind)(text)
    return values


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _print_last_commit(table: Table) -> None:
    maintenance.get_latest_commits(table.spark, table.location, 1).show(
        truncate=False, vertical=True
    )


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.save(args.output, args.format, header=True)
    else:
        rows.show(args.rows, truncate=False)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="changeledger",
        description="From a payments change feed to daily merchant figures.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        run: Callable, *locations: str, shares: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shares
        )
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(location, help=_LOCATION_HELP[location])
        return added

    assignments = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    topics, options, bare, packing, purging, table, result = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    topics.add_argument(
        "--prefix",
        default=payments.TOPIC_PREFIX,
        help="topics are named <prefix>.<table>",
    )
    options.add_argument(
        "--option",
        **assignments,
        help="passed to Spark's source, such as maxOffsetsPerTrigger",
    )
    bare.add_argument(
        "--accept-bare",
        action="store_true",
        help="also read messages that have no payload wrapper",
    )
    stream = ArgumentParser(add_help=False, parents=[options])
    stream.add_argument(
        "--drain",
        action="store_true",
        help="stop once the input that is there has been processed",
    )
    packing.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim for",
    )
    purging.add_argument(
        "--retention-hours",
        type=_hours,
        required=True,
        help="must outlast the slowest reader",
    )
    table.add_argument(
        "table", help="the ledger, or any other table that these jobs keep"
    )
    result.add_argument(
        "--output", help="write all rows to this new location instead of printing some"
    )
    result.add_argument("--format", default="parquet", help="the format of --output")
    result.add_argument("--rows", type=int, default=20, help="how many rows to print")
    one_topic, many_topics = (
        ArgumentParser(add_help=False, parents=[topics]) for _ in range(2)
    )
    one_topic.add_argument(
        "--table", choices=_TABLES, default=payments.TRANSACTIONS.name
    )
    many_topics.add_argument("--tables", nargs="+", default=list(_TABLES))

    publish = command(_publish, "export", "destination", shares=[one_topic])
    publish.add_argument("--previous", help="an earlier export of the same table")
    publish.add_argument(
        "--exported-ms",
        type=int,
        required=True,
        help="the export's epoch time, given to each event",
    )
    command(_land, "source", "log", "checkpoint", shares=[one_topic, stream, bare])
    command(_route, "source", "destination", "checkpoint", shares=[many_topics, stream])
    command(
        _deduplicate,
        "source",
        "destination",
        "checkpoint",
        shares=[many_topics, stream],
    )
    command(
        _watch_rejects, "source", "destination", "checkpoint", shares=[topics, stream]
    )
    watch = command(_watch, "log", "destination", "checkpoint", shares=[stream])
    watch.add_argument("--monitor", choices=_MONITOR_STARTERS, required=True)
    command(_alerts, shares=[table, result])
    reparse = command(_reparse, "log", "destination")
    reparse.add_argument(
        "--fields",
        required=True,
        help="the fields to add, such as 'channel string, memo string'",
    )
    command(_verify, "log")
    import_ledger = command(_import_ledger, "existing", "ledger")
    import_ledger.add_argument(
        "--format", default="parquet", help="any format that the session can read"
    )
    merge = command(_merge, "log", "ledger", "quarantine")
    merge.add_argument(
        "--catalog",
        metavar="FORMAT",
        help="ledger and quarantine are catalog tables in this format",
    )
    command(_follow, "log", "ledger", "quarantine", "checkpoint", shares=[stream])
    catch_up = command(_catch_up, "log", "ledger", "quarantine", "runs")
    catch_up.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last landing day; by default yesterday",
    )
    command(_replay, "quarantine", "ledger")
    repair = command(_repair, "export", "ledger")
    repair.add_argument(
        "--exported-at",
        type=datetime.fromisoformat,
        required=True,
        help="UTC unless it names a zone",
    )
    archive = command(_archive, "ledger", "archive")
    archive.add_argument(
        "--cutoff-ms",
        type=int,
        required=True,
        help="move rows deleted before this epoch time",
    )
    summarise = command(_summarise, "ledger", "summary")
    summarise.add_argument(
        "--rebuild",
        action="store_true",
        help="rewrite every date, not just those merged into",
    )
    scheduled = command(_refresh, "root")
    scheduled.add_argument(
        "--connector-state",
        required=True,
        help=f"the run fails unless this is {refresh.HEALTHY_CONNECTOR_STATE}",
    )
    command(_run, "source", "root", shares=[topics, options, bare])
    layers = "log", "quarantine", "ledger", "summary"
    run_catalog = command(
        _run_catalog, "source", *layers, "checkpoint", shares=[topics, options, bare]
    )
    run_catalog.add_argument(
        "--format",
        default="parquet",
        help="the table format in which to create missing tables",
    )
    command(_publish_tables, "ledger", "destination", "summary")
    audit = command(_audit, "root")
    audit.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first landing day to check; by default all",
    )
    audit.add_argument(
        "--grace-hours",
        type=_hours,
        default="1",
        help="younger changes need not be merged yet",
    )
    command(_sync_merchants, "messages", "merchants", "destination", shares=[topics])
    load = command(_load, "lines", "merchants", "export", "destination", "refused")
    load.add_argument(
        "--load-id",
        required=True,
        help="names these lines, so that a retry loads none twice",
    )
    command(_maintain, shares=[table, packing, purging])
    command(_unused, shares=[table, purging, result])
    command(_upkeep, "root", shares=[packing, purging])
    compact_log = command(_compact_log, "log", "destination", shares=[packing])
    compact_log.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="the first landing day to copy",
    )
    command(_history, shares=[table]).add_argument("--count", type=int, default=5)
    command(_sql, "root", shares=[result]).add_argument("statement")
    query = command(_query, shares=[result])
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query.add_argument("data_dir", help="a folder of <table>.parquet inputs")
    query.add_argument(
        "--set",
        **assignments,
        help="a parameter of the query; times in ISO 8601, spans in hours",
    )
    commands.add_parser("list", help="Name and describe the ready-made queries.")
    return parser
