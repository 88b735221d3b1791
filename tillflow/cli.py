"""The command line: ``python -m tillflow <command>``."""

from __future__ import annotations

from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillflow.config import BadParameter, DayRange, Settings, parse_day
from tillflow.deployment import MONITORS, REPORTS, TOPIC_REPORTS, Deployment
from tillflow.functions.times import timestamp_literal
from tillflow.jobs import bronze, daily, minutes, publish, retention
from tillflow.jobs.full_run import ingest_and_publish
from tillflow.jobs.handover import hand_over
from tillflow.jobs.send import send_orders
from tillflow.lake import Lake
from tillflow.operators.kpis import get_earliest_days, totals_by_event_date
from tillflow.operators.quality import layout_by_day
from tillflow.plans.index import get_named_queries, get_query_description
from tillflow.schemas import PENDING_ORDER, build_schema
from tillflow.session import build_session
from tillflow.sinks.parquet import write_parquet
from tillflow.sources.layers import stream_all_bronze
from tillflow.sources.parquet import read_parquet
from tillflow.sources.topics import FOLDER_SCHEME, Start, open_topic
from tillflow.streaming.gold_refresh import read_last_refresh, start_gold_refresh
from tillflow.streaming.ingest import (
    SilverInput,
    SilverSource,
    stream_topic,
    run_order_stream,
)
from tillflow.streaming.live_tables import start_daily_kpis, start_minute_metrics
from tillflow.streaming.outputs import BACKLOG_TRIGGER, Output, Pace, await_all

Command = Callable[[Deployment, Namespace], DataFrame | None]

_TOPIC_COMMANDS = ("send", "stream", "run", "monitor", "replay")


def _build_trigger(args: Namespace) -> Pace:
    return (
        BACKLOG_TRIGGER
        if args.backlog
        else Pace(continuous=True, interval=args.interval)
    )


def _send(deployment: Deployment, args: Namespace) -> None:
    """Price pending orders and send them to the topic."""
    pending = read_parquet(deployment.spark, args.pending, PENDING_ORDER)
    send_orders(pending, deployment.products(), deployment.topic)


def _stream(deployment: Deployment, args: Namespace) -> None:
    """Fill bronze and silver from the topic."""
    run_order_stream(
        deployment.spark,
        Settings(args.data_root, args.brokers, args.topic),
        start=args.start,
        pace=_build_trigger(args),
        silver=SilverInput(args.silver_source, args.max_clock_lead),
        few_files=args.few_files,
        added_fields=build_schema(
            **{name: DataType.fromDDL(kind) for name, kind in args.add_field}
        ),
        kafka_options=dict(args.kafka_option),
    )


def _run(deployment: Deployment, args: Namespace) -> DataFrame:
    """Take in the topic's backlog, write one day's gold, and publish."""
    lake = deployment.lake
    silver = SilverInput(args.silver_source, args.max_clock_lead)
    day = parse_day(args.day)
    messages = stream_topic(deployment.topic, lake, args.start)
    days = DayRange(day, day)
    snapshot = ingest_and_publish(
        messages,
        lake,
        days,
        silver,
        few_files=args.few_files,
        incremental=args.incremental,
    )
    return snapshot.preview()


def _monitor(deployment: Deployment, args: Namespace) -> None:
    """Run a streaming monitor on the topic, writing to data/monitors/<name>."""
    output = Output.in_lake(
        deployment.lake, f"monitors/{args.name}", _build_trigger(args)
    )
    messages = deployment.topic.stream(output.checkpoint, args.start)
    await_all(MONITORS[args.name](deployment, messages, output))


def _daily_kpis(deployment: Deployment, args: Namespace) -> DataFrame:
    """Write one day's KPIs to gold."""
    return daily.run_daily_kpis(deployment.spark, deployment.lake, args.day)


def _backfill(deployment: Deployment, args: Namespace) -> DataFrame:
    """Write gold for a range of days."""
    gold = daily.backfill_daily_kpis(
        deployment.spark, deployment.lake, args.first, args.last
    )
    return gold.orderBy("date")


def _repair_gold(deployment: Deployment, args: Namespace) -> DataFrame:
    """Rewrite gold for the days that it lacks or has stale figures for."""
    repaired = daily.repair_gold(
        deployment.spark, deployment.lake, deployment.only_days
    )
    return repaired.orderBy("date")


def _refresh_gold(deployment: Deployment, args: Namespace) -> DataFrame:
    """Follow bronze, and rewrite gold for the days that gain orders."""
    await_all(
        start_gold_refresh(deployment.spark, deployment.lake, _build_trigger(args))
    )
    return read_last_refresh(deployment.spark, deployment.lake).orderBy("date")


def _live_kpis(deployment: Deployment, args: Namespace) -> None:
    """Follow bronze, and keep the table data/gold/live_daily_kpis current."""
    output = Output.in_lake(
        deployment.lake, "gold/live_daily_kpis", _build_trigger(args)
    )
    orders = stream_all_bronze(deployment.spark, deployment.lake, output.checkpoint)
    await_all(start_daily_kpis(orders, output))


def _live_minutes(deployment: Deployment, args: Namespace) -> None:
    """Follow bronze, and keep the table data/silver/live_minute_metrics current."""
    output = Output.in_lake(
        deployment.lake, "silver/live_minute_metrics", _build_trigger(args)
    )
    orders = stream_all_bronze(deployment.spark, deployment.lake, output.checkpoint)
    await_all(start_minute_metrics(orders, output))


def _merge_kpis(deployment: Deployment, args: Namespace) -> DataFrame:
    """Merge days computed from bronze into the table daily_kpis."""
    merged = daily.upsert_daily_kpis(
        deployment.spark, deployment.lake, deployment.only_days
    )
    return merged.orderBy("date")


def _minute_metrics(deployment: Deployment, args: Namespace) -> DataFrame:
    """Compute every minute's revenue from bronze."""
    return minutes.run_minute_metrics(deployment.spark, deployment.lake)


def _export_minutes(deployment: Deployment, args: Namespace) -> DataFrame:
    """Export one day's minute revenue from bronze as CSV."""
    return minutes.export_minutes(deployment.spark, deployment.lake, args.day)


def _reconcile(deployment: Deployment, args: Namespace) -> DataFrame:
    """Publish minute_metrics from bronze, and show where silver differs."""
    compared = minutes.reconcile_silver(
        deployment.spark, deployment.lake, deployment.only_days
    )
    return compared.filter("status <> 'equal'").orderBy("minute_start")


def _publish(deployment: Deployment, args: Namespace) -> DataFrame:
    """Publish the three tables and two extracts, and show the first ten days."""
    spark = deployment.spark
    lake = deployment.lake
    source = args.minute_source
    snapshot = publish.publish_snapshot(
        spark, lake, args.day, source, incremental=args.incremental
    )
    if args.hand_over:
        hand_over(snapshot, args.hand_over)
    return snapshot.preview()


def _publish_kpis(deployment: Deployment, args: Namespace) -> DataFrame:
    """Publish only the table daily_kpis and its extract, which copies no orders."""
    return get_earliest_days(
        publish.publish_daily_kpis(deployment.spark, deployment.lake)
    )


def _sql(deployment: Deployment, args: Namespace) -> DataFrame:
    """Run Spark SQL on the published tables orders, minute_metrics and daily_kpis."""
    return publish.query_snapshot(deployment.spark, deployment.lake, args.statement)


def _publish_sample(deployment: Deployment, args: Namespace) -> DataFrame:
    """Publish a weighted sample of bronze as the table orders."""
    return publish.publish_order_sample(
        deployment.spark, deployment.lake, args.seed, args.one_in
    )


def _validate(deployment: Deployment, args: Namespace) -> DataFrame:
    """Split bronze into valid orders and a quarantine."""
    rejected = bronze.validate_bronze(deployment.spark, deployment.lake).rejected
    return rejected.groupBy("reject_reason").count()


def _deduplicate(deployment: Deployment, args: Namespace) -> DataFrame:
    """Write the latest version of each order in bronze."""
    return bronze.deduplicate_bronze(deployment.spark, deployment.lake)


def _compact(deployment: Deployment, args: Namespace) -> DataFrame:
    """Rewrite bronze as few files for each day."""
    return layout_by_day(bronze.compact_bronze(deployment.spark, deployment.lake))


def _replay(deployment: Deployment, args: Namespace) -> DataFrame:
    """Read the whole topic again, and add the orders that bronze lacks."""
    messages = deployment.messages().filter(
        F.col("broker_ts") < timestamp_literal(deployment.as_of)
    )
    added = bronze.replay_into_bronze(deployment.spark, deployment.lake, messages)
    return totals_by_event_date(added)


def _archive(deployment: Deployment, args: Namespace) -> None:
    """Move the orders before a day from bronze to the archive; print the folders to delete."""
    print(
        *retention.archive_bronze(deployment.spark, deployment.lake, args.cutoff),
        sep="\n",
    )


def _purge(deployment: Deployment, args: Namespace) -> None:
    """Take stores out of the lake, restate their days and publish; print the folders to delete."""
    purge = retention.purge_stores(
        deployment.spark, deployment.lake, args.store_id, args.day
    )
    print(*purge.retired_folders, sep="\n")


def _report(deployment: Deployment, args: Namespace) -> DataFrame:
    """Compute a report from the lake's bronze or from the topic."""
    return REPORTS[args.name](deployment)


def _query(deployment: Deployment, args: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return get_named_queries()[args.name](deployment.spark, args.tables)


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except BadParameter as error:
        raise ArgumentTypeError(str(error)) from error


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    if not text.isdecimal():
        raise ArgumentTypeError(f"expected a whole number of seconds, got {text!r}")
    return timedelta(seconds=int(text))


def _option(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_common_parser() -> ArgumentParser:
    defaults = Settings()
    shared = ArgumentParser(add_help=False)
    add = shared.add_argument
    add("--data-root", default=defaults.data_root, help="default: $DATA_ROOT, or .")
    add(
        "--brokers",
        default=defaults.brokers,
        help="host:port list or folder:<path>; default: $KAFKA_BOOTSTRAP, or localhost:9092",
    )
    add("--topic", default=defaults.topic, help="default: $KAFKA_TOPIC, or orders")
    add(
        "--kafka-option",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    add(
        "--database",
        default=Lake.database,
        help="catalog database for published tables",
    )
    add(
        "--adopted-bronze",
        metavar="PATH",
        help="earlier orders that count as part of bronze",
    )
    add("--gold-archive", metavar="PATH", help="listing of earlier gold files")
    add("--stores", metavar="PATH", help="the store list, as Parquet")
    add("--products", metavar="PATH", help="the price list, as Parquet")
    add(
        "--output",
        metavar="PATH",
        help="write the result to this new folder, not the screen",
    )
    return shared


def _build_trigger_parser() -> ArgumentParser:
    pace = ArgumentParser(add_help=False)
    add = pace.add_mutually_exclusive_group().add_argument
    add("--backlog", action="store_true", help="stop when the backlog is done")
    add(
        "--interval",
        type=_seconds,
        default="0",
        metavar="SECONDS",
        help="time between batches",
    )
    return pace


def _build_start_parser(default: Start) -> ArgumentParser:
    start = ArgumentParser(add_help=False)
    meaning = f"where in the topic the first run begins; default: {default}"
    start.add_argument(
        "--start", type=Start, choices=list(Start), default=default, help=meaning
    )
    return start


def _build_clock_parser() -> ArgumentParser:
    clock = ArgumentParser(add_help=False)
    clock.add_argument(
        "--max-clock-lead",
        type=_seconds,
        metavar="SECONDS",
        help="keep orders dated longer than this after their arrival out of event-time windows",
    )
    return clock


def _build_layer_parser() -> ArgumentParser:
    layers = ArgumentParser(add_help=False, parents=[_build_clock_parser()])
    add = layers.add_argument
    add("--silver-source", choices=list(SilverSource), default=SilverSource.TOPIC)
    add(
        "--few-files",
        action=BooleanOptionalAction,
        help="gather each batch of bronze by day; default: only if the stream keeps running",
    )
    return layers


def _add_name_argument(
    command: ArgumentParser, names: Collection[str], query_prefix: str = ""
) -> None:
    """Let ``command`` take one of ``names``, and explain each of them in its help."""
    command.add_argument(
        "name", choices=names, metavar="NAME", help="one of those below"
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {get_query_description(query_prefix + name)}" for name in names
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillflow",
        description="Order analytics on Apache Spark.",
        epilog="@FILE stands for the arguments in that file, one on each line.",
        fromfile_prefix_chars="@",
    )
    parser.set_defaults(days=None, only_days=None, as_of=None, max_clock_lead=None)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    shared = _build_common_parser()
    streaming = _build_trigger_parser()
    layers = _build_layer_parser()
    one_day = ArgumentParser(add_help=False)
    one_day.add_argument(
        "day", nargs="?", type=_day, help="YYYY-MM-DD; default: today in UTC"
    )
    as_of = ArgumentParser(add_help=False)
    as_of.add_argument(
        "--as-of", type=_moment, metavar="TIME", help="ISO-8601; default: now"
    )
    only_days = ArgumentParser(add_help=False)
    only_days.add_argument(
        "--only-days", nargs=2, type=_day, metavar="DAY", help="first and last to read"
    )
    incremental = ArgumentParser(add_help=False)
    incremental.add_argument(
        "--incremental",
        action="store_true",
        help="copy only the orders not yet published this way",
    )

    def command(run: Command, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[*parents, shared]
        )
        added.set_defaults(run=run)
        return added

    command(_send).add_argument("pending", help="the pending orders, as Parquet")
    command(_stream, streaming, _build_start_parser(Start.LATEST), layers).add_argument(
        "--add-field",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=TYPE",
        help="a further field of the messages to keep in bronze, such as channel=string",
    )
    command(_daily_kpis, one_day)
    sources = publish.MinuteSource
    add = command(_publish, one_day, incremental).add_argument
    add("--minute-source", choices=list(sources), default=sources.SILVER_OR_BRONZE)
    add(
        "--hand-over",
        metavar="FOLDER",
        help="also copy the snapshot there, for other tools",
    )
    command(_run, one_day, _build_start_parser(Start.EARLIEST), layers, incremental)
    command(_sql).add_argument("statement")
    backfill = command(_backfill)
    backfill.add_argument("first", type=_day)
    backfill.add_argument("last", type=_day)
    command(_refresh_gold, streaming)
    command(_live_kpis, streaming)
    command(_live_minutes, streaming)
    command(_export_minutes, one_day)
    for run in (_repair_gold, _merge_kpis, _reconcile):
        command(run, only_days)
    for run in (_publish_kpis, _minute_metrics, _validate, _deduplicate, _compact):
        command(run)
    command(_replay, as_of)
    command(_archive).add_argument(
        "cutoff", type=_day, help="the first UTC day that stays"
    )
    command(_purge, one_day).add_argument("--store-id", action="append", required=True)
    sample = command(_publish_sample)
    sample.add_argument("--seed", type=int, default=1)
    sample.add_argument("--one-in", type=int, default=20)
    monitor = command(
        _monitor, streaming, _build_start_parser(Start.LATEST), _build_clock_parser()
    )
    _add_name_argument(monitor, MONITORS, query_prefix="stream_")
    report = command(_report, as_of, only_days)
    _add_name_argument(report, REPORTS)
    report.add_argument(
        "--days", nargs=2, type=_day, metavar="DAY", help="first and last to fit"
    )
    query = command(_query)
    _add_name_argument(query, get_named_queries())
    query.add_argument("tables", help="the folder of input tables")
    return parser


def _needs_kafka(args: Namespace) -> bool:
    is_topic_report = args.command == "report" and args.name in TOPIC_REPORTS
    uses_topic = is_topic_report or args.command in _TOPIC_COMMANDS
    return uses_topic and not args.brokers.startswith(FOLDER_SCHEME)


def _build_deployment(args: Namespace) -> Deployment:
    spark = SparkSession.getActiveSession() or build_session(
        f"tillflow-{args.command}", with_kafka=_needs_kafka(args)
    )
    return Deployment(
        spark,
        Lake(args.data_root, args.database, args.adopted_bronze, args.gold_archive),
        open_topic(spark, args.brokers, args.topic, dict(args.kafka_option)),
        stores_path=args.stores,
        products_path=args.products,
        fitting_days=DayRange(*args.days) if args.days else None,
        only_days=DayRange(*args.only_days) if args.only_days else None,
        max_clock_lead=args.max_clock_lead,
        as_of=args.as_of or datetime.now(UTC),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.run(_build_deployment(args), args)
    except (BadParameter, FileNotFoundError) as error:
        parser.exit(2, f"tillflow {args.command}: {error}\n")
    if result is not None and args.output:
        write_parquet(result, args.output, mode="errorifexists")
    elif result is not None:
        result.show(truncate=False)
