"""The command line: set up the tables, run the jobs, maintain the tables and query them."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sunsieve import catalog, files, logs, schemas
from sunsieve.analytics import reports
from sunsieve.contract import MESSAGE_CONTRACT, load_contract
from sunsieve.history.batch_job import CLEAN_HISTORY, run_history_job
from sunsieve.learning.live_models import with_saved_model
from sunsieve.operators.rules import RULE_BUILDERS, build_rules
from sunsieve.operators.windows import Windowing
from sunsieve.session import build_session
from sunsieve.sinks import layouts, maintenance
from sunsieve.sinks.table import Table, TableError
from sunsieve.sources.feeds import Feed, JsonLinesFeed, KafkaSource, ParquetFeed
from sunsieve.streaming.job import StreamJob, Until
from sunsieve.streaming.progress import LAG_ALERTS, PROGRESS, Monitor
from sunsieve.streaming.telemetry import Bounded, Live, Processing, run_telemetry_job

TABLES = {
    "telemetry_validated": layouts.LIVE_TELEMETRY,
    "dead_letter_queue": layouts.LIVE_DEAD_LETTERS,
    "alerts": layouts.ALERTS,
    "late_readings": layouts.LATE_READINGS,
    "job_progress": PROGRESS,
    "lag_alerts": LAG_ALERTS,
    "recovered_readings": maintenance.RECOVERED_READINGS,
    "remaining_dead_letters": layouts.DEAD_LETTERS,
    "clean_history": CLEAN_HISTORY,
}

# The tables that the live job appends to, with the columns by which a row's copies are known.
STREAMING_DEDUP_KEYS = {
    "telemetry_validated": ["event_id"],
    "dead_letter_queue": ["event_id"],
    **dict.fromkeys(("alerts", "late_readings", "job_progress", "lag_alerts"), ()),
}

# The standing reports, with the table that each reads.
REPORTS = {
    "arrivals": (reports.plant_arrivals, "telemetry_validated"),
    "alive": (reports.plants_alive, "telemetry_validated"),
    "anomalies": (reports.anomaly_summary, "telemetry_validated"),
    "anomalies-today": (reports.anomalies_today, "telemetry_validated"),
    "dead-letters": (reports.dead_letter_summary, "dead_letter_queue"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and carry it out."""
    parser = _parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        for name, query in catalog.discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logs.configure_logging(options.log_level)
    try:
        options.command(build_session(options.master, dict(options.conf)), options)
    except (TableError, argparse.ArgumentTypeError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _create_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set up the output tables in the catalog."""
    for name, layout in TABLES.items():
        Table.create(
            spark, options.table_prefix + name, layout, f"{options.location}/{name}"
        )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the telemetry job."""
    processing = Processing(
        windowing=Windowing(options.window, options.lateness, options.firing_period),
        rules=build_rules(dict(options.rule)),
        contract=options.contract,
        strict=options.strict,
    )
    if options.model:
        plants = (
            ParquetFeed(options.plants, schemas.PLANTS).read(spark)
            if options.plants
            else None
        )
        processing = with_saved_model(spark, options.model, plants, processing)
    if options.bounded:
        outcome = run_telemetry_job(
            spark, _feed(options), Bounded(options.failures), processing
        )
        _deliver(outcome.windows, options)
        outcome.dead_letters.groupBy("failed_step", "error_message").count().show(
            truncate=100
        )
        return
    table = partial(_table, spark, options)
    live = Live(
        telemetry=table("telemetry_validated"),
        dead_letters=table("dead_letter_queue"),
        checkpoint=options.checkpoint,
        until=options.until,
        panes=not options.whole_windows,
        max_disorder=options.max_disorder,
        alerts=table("alerts"),
        late_readings=table("late_readings"),
        monitor=Monitor(table("job_progress"), table("lag_alerts")),
    )
    run_telemetry_job(spark, _feed(options), live, processing)


def _tick(spark: SparkSession, options: argparse.Namespace) -> None:
    """Let a job's next catch-up run move its clock to the present, although its feed is idle."""
    StreamJob(spark, options.checkpoint).tick(options.now)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a standing report over the output tables."""
    report, table = REPORTS[options.name]
    _deliver(report(_table(spark, options, table).read(), options.now), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    query = catalog.discover_queries()[options.name]
    defaults = {
        p.name: p.default
        for p in list(inspect.signature(query).parameters.values())[2:]
    }
    if unknown := dict(options.set).keys() - defaults.keys():
        raise argparse.ArgumentTypeError(
            f"{options.name} takes {[*defaults]}, not {[*unknown]}"
        )
    settings = {
        name: _parse_as_type_of(defaults[name], text) for name, text in options.set
    }
    _deliver(query(spark, options.data, **settings), options)


def _load_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean logger CSV files, export them and replace the history table."""
    run_history_job(
        spark, options.csv, options.exports, _table(spark, options, "clean_history")
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace stored panes by complete windows of archived readings."""
    readings = ParquetFeed(options.readings, schemas.SENSOR_READINGS).read(spark)
    maintenance.backfill(readings, _table(spark, options, "telemetry_validated"))


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the live job's tables in few, sorted files without repeated rows."""
    days = [day.isoformat() for day in options.days] or None
    for name, key in STREAMING_DEDUP_KEYS.items():
        maintenance.compact(_table(spark, options, name), key, days)


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the days beyond retention, and list the folders that are no longer in use."""
    for name, days in (
        ("telemetry_validated", options.telemetry_days),
        ("dead_letter_queue", options.dead_letter_days),
    ):
        table = _table(spark, options, name)
        maintenance.drop_expired_partitions(table, options.now, timedelta(days=days))
        for folder in table.unused_folders():
            print(folder)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the dead letters again and recover those that pass."""
    outcomes = maintenance.replay_dead_letters(
        _table(spark, options, "dead_letter_queue").read(),
        _table(spark, options, "recovered_readings"),
        _table(spark, options, "remaining_dead_letters"),
        options.contract,
        options.strict,
    )
    outcomes.groupBy("outcome").count().show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunsieve", epilog="Periods are given in seconds."
    )
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--table-prefix", default="", help="put before table names, as 'solar.'"
    )
    parser.add_argument(
        "--tables", help="folder of the tables, if the catalog does not keep them"
    )
    parser.add_argument("--now", type=datetime.fromisoformat, default=datetime.now(UTC))
    parser.add_argument("--log-level", default="INFO")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def command(
        action: Callable[..., None], gives_rows: bool = False
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(command=action)
        if gives_rows:
            sub.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            sub.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
        return sub

    command(_create_tables).add_argument(
        "location", help="folder for the tables' files"
    )
    _add_job_options(command(_run, gives_rows=True))
    command(_tick).add_argument("checkpoint")
    command(_report, gives_rows=True).add_argument("name", choices=REPORTS)
    query = command(_query, gives_rows=True)
    query.add_argument("name", choices=catalog.discover_queries(), metavar="NAME")
    query.add_argument("data", help="folder with one <table>.parquet per input table")
    query.add_argument(
        "--set", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    history = command(_load_history)
    history.add_argument("csv")
    history.add_argument("exports")
    command(_backfill).add_argument("readings", help="Parquet file or folder")
    command(_consolidate).add_argument(
        "days", nargs="*", type=date.fromisoformat, help="or all"
    )
    expire = command(_expire)
    expire.add_argument(
        "--telemetry-days", type=int, default=maintenance.TELEMETRY_RETENTION.days
    )
    expire.add_argument(
        "--dead-letter-days", type=int, default=maintenance.DEAD_LETTER_RETENTION.days
    )
    _add_contract_options(command(_replay))
    return parser


def _add_job_options(run: argparse.ArgumentParser) -> None:
    usual = Windowing()
    run.add_argument("messages", help="a file or folder, or HOST:PORT/TOPIC for Kafka")
    run.add_argument(
        "--format", choices=("parquet", "jsonl", "kafka"), default="parquet"
    )
    mode = run.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--checkpoint", help="run live, keeping position and state in this folder"
    )
    mode.add_argument(
        "--bounded", action="store_true", help="run once and write to no table"
    )
    run.add_argument(
        "--failures", help="bounded: report every failure in this new folder"
    )
    run.add_argument("--until", type=Until, choices=Until, default=Until.STOPPED)
    run.add_argument(
        "--whole-windows", action="store_true", help="write no early panes"
    )
    run.add_argument(
        "--batch-limit", type=int, help="most files or records per micro-batch"
    )
    run.add_argument("--max-disorder", type=_seconds, default=timedelta(seconds=10))
    run.add_argument("--window", type=_seconds, default=usual.size)
    run.add_argument("--lateness", type=_seconds, default=usual.lateness)
    run.add_argument("--firing-period", type=_seconds, default=usual.firing_period)
    run.add_argument(
        "--rule", type=_rule, action="append", default=[], metavar="NAME=THRESHOLD"
    )
    run.add_argument(
        "--model", help="folder of a saved plant power model or sequence model"
    )
    run.add_argument(
        "--plants", help="the plant register as Parquet, for the sequence model"
    )
    _add_contract_options(run)


def _add_contract_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--contract", type=load_contract, default=MESSAGE_CONTRACT, help="JSON Schema"
    )
    sub.add_argument(
        "--strict", action="store_true", help="refuse what is only tolerated"
    )


def _feed(options: argparse.Namespace) -> Feed:
    if options.format == "kafka":
        servers, _, topic = options.messages.partition("/")
        return KafkaSource(servers, topic, options.batch_limit)
    kind = JsonLinesFeed if options.format == "jsonl" else ParquetFeed
    return kind(options.messages, batch_limit=options.batch_limit)


def _table(spark: SparkSession, options: argparse.Namespace, name: str) -> Table:
    if options.tables and files.exists(spark, folder := f"{options.tables}/{name}"):
        return Table.create(spark, options.table_prefix + name, TABLES[name], folder)
    return Table(spark, options.table_prefix + name, TABLES[name])


def _deliver(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _rule(text: str) -> tuple[str, float]:
    name, threshold = _pair(text)
    if name not in RULE_BUILDERS:
        raise argparse.ArgumentTypeError(f"the rules are {', '.join(RULE_BUILDERS)}")
    return name, float(threshold)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_as_type_of(default: Any, text: str) -> Any:
    """Read ``text`` as a value of the same type as ``default``; numbers and mappings are JSON."""
    readers = {
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        timedelta: _seconds,
        str: str,
    }
    return readers.get(type(default), json.loads)(text)
