"""Find overlooked hall of fame candidates in baseball records."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortrank.jobs import catalog, loading, search, staged, stores
from cohortrank.jobs.history import CareerHistory
from cohortrank.jobs.weights import store_completed_weights
from cohortrank.plans.quality import profile_fields
from cohortrank.queries.index import QUERIES
from cohortrank.rules import (
    DOCUMENT_RULES,
    MAIN_RULES,
    PLAYER_CATEGORY_RULES,
    CandidateRules,
)
from cohortrank.session import build_session
from cohortrank.sources import schemas
from cohortrank.sources.csv_files import read_csv
from cohortrank.sources.deliveries import read_delivery
from cohortrank.sources.tables import Records, read_table, read_tables
from cohortrank.storage.reports import write_csv_report
from cohortrank.storage.warehouse import DEFAULT_DATABASE, Warehouse
from cohortrank.streaming import aggregates
from cohortrank.streaming.ballots import CandidateStream
from cohortrank.streaming.base import StoredStream, read_file_stream, read_line_stream
from cohortrank.streaming.lines import LineIngest

RULE_SETS = {
    "main": MAIN_RULES,
    "player-category": PLAYER_CATEGORY_RULES,
    "documents": DOCUMENT_RULES,
}
STREAMS = (
    "careers",
    "positions",
    "candidates",
    "lines",
    "latest-changes",
    "update-activity",
)

# The option that gives the CSV files of each dataset.
_INPUTS = {
    "weights": "woba",
    "ballots": "halloffame",
    "batting": "batting",
    "appearances": "appearances",
}
_RULE_OPTIONS = ("percentile", "min_at_bats", "before_year", "positions")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:36}{function.__doc__}")
        return
    if (
        args.command == "stream"
        and args.kind in ("careers", "candidates")
        and not args.data
    ):
        parser.error(f"the {args.kind} stream needs --data for its fixed tables")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortrank").setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def search_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search four clean CSV inputs."""
    paths = {option: getattr(args, option) for option in _INPUTS}
    search.search_csv(
        spark, **paths, multiline_notes=args.multiline_notes, **_report_options(args)
    )


def search_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the tables woba, halloffame, batting and appearances of a database."""
    catalog.search_catalog(spark, args.database, **_report_options(args))


def search_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search CSV files that may be damaged, setting their bad lines aside."""
    delivery = _read_delivery_from_args(
        spark, args, ("ballots", "batting", "appearances")
    )
    weights = read_csv(spark, args.weights, schemas.WEIGHTS_SCHEMA)
    search.search_delivery(
        delivery,
        weights,
        warehouse=_create_warehouse(spark, args),
        **_report_options(args),
    )


def search_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search CSV exports of data-frame tools, and report the types of their columns."""
    warehouse = _create_warehouse(spark, args)
    search.search_exports(
        _read_delivery_from_args(spark, args),
        warehouse=warehouse,
        **_report_options(args),
    )


def search_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files as untyped documents, and search them in stored stages."""
    loading.load_documents(
        _read_delivery_from_args(spark, args), _create_warehouse(spark, args)
    )
    search_loaded(spark, args)


def search_loaded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the documents that `load --as-text` stored earlier."""
    warehouse = _create_warehouse(spark, args)
    records = staged.read_loaded_documents(
        warehouse, allow_unreadable_weights=args.skip_bad_weights
    )
    staged.search_documents(records, warehouse=warehouse, **_report_options(args))


def search_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search mixed text lines, and write the candidates as text."""
    paths = {
        name: getattr(args, name) for name in ("lines", "weights", "ballots", "output")
    }
    search.search_text_lines(spark, **paths, rules=_rules(args))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into typed tables and a quarantine, or unchanged into text tables."""
    delivery = _read_delivery_from_args(spark, args)
    warehouse = _create_warehouse(spark, args)
    if args.as_text:
        account = profile_fields(loading.load_documents(delivery, warehouse))
    else:
        loading.load_typed(delivery, warehouse, strict=args.strict)
        account = loading.reconcile_load(warehouse)
    account = warehouse.save("load_account", account)
    _show(account)
    path = args.account or f"{warehouse.folder}/load_account.csv"
    _write_all_columns(account, path, order=account.columns[:2])
    print(f"The whole account is in {path}")


def complete_weights(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive weights for the seasons that lack them, and write all weights as CSV."""
    batting, weights = read_tables(spark, args.data, "batting", "woba_weights")
    completed = store_completed_weights(
        batting, weights, _create_warehouse(spark, args)
    )
    _write_all_columns(completed, args.output, order=["yearid"])


def career_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revise the stored history of careers by a feed, or read the careers as of a day."""
    history = CareerHistory(
        *read_tables(spark, args.data, "batting", "woba_weights"), args.folder
    )
    if args.changes:
        history.apply(
            spark.read.schema(schemas.BATTING_UPDATES_SCHEMA).parquet(args.changes)
        )
    if args.as_of:
        _write_or_show(history.as_of(args.as_of), args.output)


def merge_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed of corrections into a stored batting table."""
    store = stores.BattingStore(spark, args.folder)
    if args.batting:
        store.initialize(
            spark.read.schema(schemas.BATTING_SCHEMA).parquet(args.batting)
        )
    store.merge(spark.read.schema(schemas.BATTING_UPDATES_SCHEMA).parquet(args.changes))


def refresh_careers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store of career sums, or add a named delivery of batting rows to it."""
    batting = spark.read.schema(schemas.BATTING_SCHEMA).parquet(args.batting)
    weights = spark.read.schema(schemas.WEIGHTS_SCHEMA).parquet(args.weights)
    store = stores.CareerStore(spark, args.folder)
    if args.delivery:
        store.add(args.delivery, batting, weights)
    else:
        store.initialize(batting, weights)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table current while files arrive."""
    _build_stream(spark, args).start(args.interval).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _build_stream(spark: SparkSession, args: argparse.Namespace) -> StoredStream:
    def arriving(table: str) -> DataFrame:
        return read_file_stream(
            spark, args.input, schemas.TABLE_SCHEMAS[table], args.format
        )

    match args.kind:
        case "careers":
            weights = read_table(spark, args.data, "woba_weights")
            return aggregates.career_woba_stream(
                arriving("batting"), weights, args.folder
            )
        case "positions":
            return aggregates.primary_position_stream(
                arriving("appearances"), args.folder
            )
        case "candidates":
            weights, *facts = read_tables(
                spark, args.data, "woba_weights", "batting", "appearances"
            )
            return CandidateStream(
                Records(weights, arriving("halloffame"), *facts), args.folder
            )
        case "latest-changes":
            return aggregates.latest_change_stream(
                arriving("batting_updates"), args.folder
            )
        case "update-activity":
            return aggregates.update_activity_stream(
                arriving("batting_updates"), args.folder
            )
        case _:
            return LineIngest(read_line_stream(spark, args.input), args.folder)


def _rules(args: argparse.Namespace) -> CandidateRules:
    given = {name: getattr(args, name) for name in _RULE_OPTIONS}
    changes = {name: value for name, value in given.items() if value is not None}
    return replace(RULE_SETS[args.rules], **changes)


def _report_options(args: argparse.Namespace) -> dict:
    return {"output": args.output, "rules": _rules(args), "single_file": not args.parts}


def _read_delivery_from_args(
    spark: SparkSession,
    args: argparse.Namespace,
    options: Sequence[str] = tuple(_INPUTS),
) -> DataFrame:
    return read_delivery(
        spark, {_INPUTS[option]: getattr(args, option) for option in options}
    )


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.folder)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _write_all_columns(frame: DataFrame, path: str, order: Sequence[str]) -> None:
    write_csv_report(
        frame, path, header={name: name for name in frame.columns}, order=order
    )


def _show(frame: DataFrame) -> None:
    frame.show(100, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortrank", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        return options

    options = command(search_csv)
    _add_input_args(options, *_INPUTS)
    _add_report_args(options)
    options.add_argument(
        "--multiline-notes", action="store_true", help="ballots may span lines"
    )

    options = command(search_catalog)
    options.add_argument("--database", required=True)
    _add_report_args(options)

    for run in (search_delivery, search_exports):
        options = command(run)
        _add_input_args(options, *_INPUTS)
        _add_warehouse_args(options)
        _add_report_args(options)

    for run, inputs in ((search_documents, _INPUTS), (search_loaded, ())):
        options = command(run)
        _add_input_args(options, *inputs)
        _add_warehouse_args(options)
        _add_report_args(options, "documents")
        options.add_argument(
            "--skip-bad-weights",
            action="store_true",
            help="leave out unreadable seasons",
        )

    options = command(search_lines)
    options.add_argument(
        "--lines", required=True, nargs="+", help="text files or folders"
    )
    _add_input_args(options, "weights", "ballots")
    options.add_argument("--output", required=True, help="the folder for both results")
    _add_rule_args(options)
    options.set_defaults(rules="main")

    options = command(load)
    _add_input_args(options, *_INPUTS)
    _add_warehouse_args(options)
    options.add_argument(
        "--account", help="the CSV file for the account; else in the folder"
    )
    manner = options.add_mutually_exclusive_group()
    manner.add_argument("--strict", action="store_true", help="fail on a bad line")
    manner.add_argument(
        "--as-text", action="store_true", help="store every value unchanged"
    )

    options = command(complete_weights)
    options.add_argument("--data", required=True, help="folder of <table>.parquet")
    _add_warehouse_args(options)
    options.add_argument(
        "--output", required=True, help="the CSV file to write or replace"
    )

    options = command(career_history)
    options.add_argument("--data", required=True, help="folder with the opening tables")
    options.add_argument("--folder", required=True, help="where the history is kept")
    options.add_argument("--changes", help="a feed to apply, as Parquet")
    options.add_argument(
        "--as-of", type=date.fromisoformat, help="a day, such as 2025-08-31"
    )
    options.add_argument(
        "--output", help="a new folder for that day's careers; else show some"
    )

    options = command(merge_corrections)
    options.add_argument("--folder", required=True, help="where the table is kept")
    options.add_argument(
        "--batting", help="Parquet rows to start the table from, the first time"
    )
    options.add_argument("--changes", required=True, help="the feed, as Parquet")

    options = command(refresh_careers)
    options.add_argument("--folder", required=True, help="where the sums are kept")
    options.add_argument("--batting", required=True, help="Parquet")
    options.add_argument("--weights", required=True, help="Parquet")
    options.add_argument(
        "--delivery", help="a name for these rows; each name counts once"
    )

    options = command(stream)
    options.add_argument("kind", choices=STREAMS)
    options.add_argument(
        "--input", required=True, help="the folder in which files arrive"
    )
    options.add_argument(
        "--format", default="parquet", help="their format, unless they are lines"
    )
    options.add_argument(
        "--folder", required=True, help="where tables and checkpoint are kept"
    )
    options.add_argument(
        "--data", help="data folder with the tables that do not change"
    )
    options.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )

    options = command(query)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command list"
    )
    options.add_argument("--data", required=True, help="folder of <table>.parquet")
    options.add_argument(
        "--output", help="a new folder for the whole result; else show its start"
    )

    commands.add_parser("list", help="List the named queries.")
    return parser


def _add_input_args(options: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        options.add_argument(
            f"--{name}", required=True, help="CSV file, folder or glob"
        )


def _add_warehouse_args(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--database", default=DEFAULT_DATABASE, help="for the stored tables"
    )
    options.add_argument("--folder", required=True, help="where their files go")


def _add_report_args(options: argparse.ArgumentParser, rules: str = "main") -> None:
    options.add_argument(
        "--output", required=True, help="the CSV file to write or replace"
    )
    options.add_argument(
        "--parts", action="store_true", help="write a folder of ordered parts"
    )
    options.add_argument("--rules", choices=RULE_SETS, default=rules)
    _add_rule_args(options)


def _add_rule_args(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--percentile", type=int, help="of the inductees that sets the bar"
    )
    options.add_argument(
        "--min-at-bats", type=int, help="a candidate has more than this"
    )
    options.add_argument(
        "--before-year", type=int, help="careers must end before this year"
    )
    options.add_argument(
        "--positions", type=lambda text: tuple(text.split(",")), help="as C,1B"
    )
