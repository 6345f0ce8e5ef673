"""CLI for building and maintaining a datamart and running streaming jobs, reports and models."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskmart.audits import queries as audits
from riskmart.dates import (
    END_SETTING,
    HISTORY_START,
    START_SETTING,
    Calendar,
    MonthsFrom,
    get_history_months,
    month_starts,
    parse_date,
)
from riskmart.frames import union_all
from riskmart.models import jobs as model_jobs
from riskmart.models import queries as models
from riskmart.models.store import ModelStore
from riskmart.operators.labels import preview_labels
from riskmart.plans import amendments
from riskmart.plans import queries as plans
from riskmart.plans.backfill import add_snapshot, backfill, list_unfinished_runs
from riskmart.plans.datamart import LABEL_STORE, Datamart
from riskmart.plans.layouts import column_coverage
from riskmart.plans.quarantine import (
    CORRECTIONS,
    WITH_CORRECTIONS,
    Quarantine,
    quarantines,
    screen_lines,
)
from riskmart.plans.rebuild import STAGES, rebuild_stage
from riskmart.plans.retention import find_lapsed_customers, purge_lapsed
from riskmart.plans.stages import Source, validate_settings
from riskmart.plans.variants import load_branch_files
from riskmart.reports import queries as reports
from riskmart.session import start_session
from riskmart.sources.branch_files import BranchFiles, read_lines
from riskmart.sources.csv import CsvSource
from riskmart.sources.feeds import LOANS, get_feed_by_name
from riskmart.streaming import jobs as stream_jobs
from riskmart.streaming import queries as streaming
from riskmart.streaming.inbox import (
    Inbox,
    arriving_lines,
    corrections_schema,
    feed_schema,
)
from riskmart.streaming.mart import MartStream, interleaved

log = logging.getLogger(__name__)

STREAMS = {
    "datamart": MartStream,
    "silver_loans": stream_jobs.SilverStream,
    "label_store": lambda mart, months: stream_jobs.LabelStream(
        mart, months, mart.definition
    ),
    "feature_store": stream_jobs.FeatureStoreStream,
    "training_table": lambda mart, months: stream_jobs.TrainingStream(
        mart, months, mart.definition, mart.offset
    ),
    "bucket_totals": stream_jobs.BucketTotalsStream,
    "loan_status": stream_jobs.LoanStatusStream,
    "corrections": stream_jobs.CorrectionsStream,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that ``run`` accepts: public functions taking ``(spark, data_dir)``."""
    return {
        name: function
        for module in (plans, audits, reports, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _open_datamart(args: argparse.Namespace) -> Datamart:
    return Datamart(_get_spark(), args.datamart)


def _build_options(args: argparse.Namespace) -> dict:
    return {name: getattr(args, name) for name in ("dpd", "mob", "offset", "run_id")}


def _build_csv_source(args: argparse.Namespace, path: str) -> CsvSource:
    return CsvSource(path, dict(args.csv_options))


def _build_sources(args: argparse.Namespace, dates: Calendar) -> dict[str, Source]:
    """Return a source per feed, excluding quarantined lines when ``--quarantine`` is set."""
    if not args.quarantine:
        return {name: _build_csv_source(args, path) for name, path in args.sources}
    mart = _open_datamart(args)
    feed_names = [get_feed_by_name(name).name for name, _ in args.sources]
    lines = union_all(read_lines(mart.spark, path, name) for name, path in args.sources)
    validated = screen_lines(lines, dates, Quarantine(mart.spark, mart.root))
    return {name: validated.rows_of(name) for name in feed_names}


def _build_calendar(args: argparse.Namespace) -> Calendar:
    start = args.start or HISTORY_START
    return month_starts(start, args.end) if args.end else MonthsFrom(start)


def _print_counts(counts: DataFrame) -> None:
    for row in counts.orderBy(*counts.columns).toLocalIterator():
        print(*row, sep="\t")


def _print_run_counts(mart: Datamart) -> None:
    for (table, snapshot_date), row_count in sorted(mart.run.counts.items()):
        print(f"{table}\t{snapshot_date}\t{row_count}")


def _backfill(args: argparse.Namespace) -> None:
    """Build all tables for a range of months."""
    sources = _build_sources(args, month_starts(args.start, args.end))
    _print_counts(
        backfill(
            _open_datamart(args), sources, args.start, args.end, **_build_options(args)
        )
    )


def _add(args: argparse.Namespace) -> None:
    """Add one snapshot to all tables."""
    sources = _build_sources(args, [args.date])
    _print_counts(
        add_snapshot(_open_datamart(args), sources, args.date, **_build_options(args))
    )


def _rebuild(args: argparse.Namespace) -> None:
    """Rerun one stage from the stored tables, by default for all stored months."""
    mart, dates = _open_datamart(args), None
    if args.start or args.end:
        stored_dates = mart.dates() or [HISTORY_START]
        dates = month_starts(
            args.start or stored_dates[0], args.end or stored_dates[-1]
        )
    settings = {
        name: getattr(args, name) for name in ("dpd", "mob", "offset", "cascade")
    }
    _print_counts(rebuild_stage(mart, args.stage, dates, **settings))


def _restate(args: argparse.Namespace) -> None:
    """Overwrite snapshots of the given feeds and rebuild downstream tables."""
    mart = _open_datamart(args).running("restate")
    for feed_name, source in _build_sources(args, args.dates).items():
        amendments.restate(mart, feed_name, source, args.dates)
    _print_run_counts(mart)


def _correct(args: argparse.Namespace) -> None:
    """Upsert corrected financial rows and rebuild downstream tables."""
    mart = _open_datamart(args).running("correct")
    if args.quarantine:
        lines = read_lines(mart.spark, args.corrections, CORRECTIONS)
        quarantine = Quarantine(mart.spark, mart.root)
        validated = screen_lines(lines, mart.dates(), quarantine, WITH_CORRECTIONS)
        corrections_df = validated.rows_of(CORRECTIONS)
    else:
        corrections_df = _build_csv_source(args, args.corrections).read(mart.spark)
    amendments.correct(
        mart, amendments.winning_corrections(corrections_df, mart.dates())
    )
    _print_run_counts(mart)


def _purge(args: argparse.Namespace) -> None:
    """Delete customers not seen since the cutoff date from all tables."""
    if args.dry_run:
        print(
            f"{find_lapsed_customers(_open_datamart(args), args.cutoff).count()} customers would be erased"
        )
    else:
        _print_counts(
            purge_lapsed(_open_datamart(args), args.cutoff).filter(
                "rows_after < rows_before"
            )
        )


def _status(args: argparse.Namespace) -> None:
    """Show the settings, unfinished runs, pending corrections and quarantined lines."""
    mart = _open_datamart(args)
    print(
        f"{len(mart.dates())} snapshots, label {mart.definition.name}, offset {mart.offset}"
    )
    try:
        validate_settings(mart)
    except ValueError as error:
        print(error)
    for run_id, tables in list_unfinished_runs(mart).items():
        print(f"run {run_id} has not finished {', '.join(tables)}")
    if months := mart.waiting_corrections().months():
        print(f"corrections of {len(months)} months wait to be merged into their files")
    for quarantine in quarantines(mart):
        print(f"in {quarantine.table.path}:")
        _print_counts(quarantine.counts())


def _columns(args: argparse.Namespace) -> None:
    """Show per-snapshot counts of populated rows for each column outside a feed's declared schema."""
    _print_counts(column_coverage(_open_datamart(args)))


def _log(args: argparse.Namespace) -> None:
    """Show the row count changes in the run log, oldest first."""
    entries = _open_datamart(args).read_log()
    entries = entries.filter("emptied") if args.emptied else entries
    for entry in entries.orderBy(
        "logged_at", "table_name", "snapshot_date"
    ).toLocalIterator():
        print(*entry, sep="\t")


def _branches(args: argparse.Namespace) -> None:
    """Load branch CSV files whose schemas vary from file to file."""
    mart = _open_datamart(args)
    months = _build_calendar(args)
    for feed_name, path in args.sources:
        files = BranchFiles(read_lines(mart.spark, path, feed_name))
        print(
            f"{feed_name}: stored in {load_branch_files(mart, feed_name, files, months).path}"
        )


def _stream(args: argparse.Namespace) -> None:
    """Incrementally update the datamart, or one table, from CSV files arriving in a directory."""
    if args.corrections and args.job != "datamart":
        raise SystemExit("only the datamart job takes --corrections")
    mart = _open_datamart(args)
    job = STREAMS[args.job](mart, _build_calendar(args))

    def read_stream(path: str, is_corrections: bool) -> DataFrame:
        if args.quarantine:
            name = CORRECTIONS if is_corrections else LOANS.name
            return arriving_lines(mart.spark, path, name, args.batch_bytes)
        schema = corrections_schema() if is_corrections else feed_schema(LOANS)
        inbox = Inbox(
            mart.spark, path, schema, csv=True, csv_options=dict(args.csv_options)
        )
        return inbox.stream(args.batch_bytes)

    streams = [read_stream(args.inbox, args.job == "corrections")]
    streams += [read_stream(args.corrections, True)] if args.corrections else []
    should_interleave = args.job == "datamart" and not args.quarantine
    stream = interleaved(*streams) if should_interleave else union_all(streams)
    job.attend(job.start(stream, args.every, screen=args.quarantine))
    metrics = job.intake()
    print(
        f"{metrics['arrived']} rows so far, {metrics['left_out']} of them left out for their date"
    )


def _model_store(mart: Datamart, name: str) -> ModelStore:
    return ModelStore(mart.spark, f"{mart.root}/models/{name}")


def _train(args: argparse.Namespace) -> None:
    """Fit a loan default model on the training table and save it as a new version."""
    mart = _open_datamart(args)
    store = _model_store(mart, args.model)
    if args.model == "best":
        ranking = model_jobs.train_best(mart, store)
        ranking.show(truncate=False)
        version = None if ranking.isEmpty() else store.latest()
    else:
        version = model_jobs.train_baseline(mart, store)
    if version is None:
        raise SystemExit(
            "no model was stored: there are too few months with both labels"
        )
    print(f"stored in {store.path(version)}")


def _score(args: argparse.Namespace) -> None:
    """Use a saved model to score loans that are too recent to have a label."""
    mart = _open_datamart(args)
    table = f"scores/{args.model}"
    store = _model_store(mart, args.model)
    dates = args.dates or model_jobs.recent_dates(mart)
    model_jobs.score_loans(mart, store, mart.table(table), dates, args.version)
    _print_counts(mart.row_counts([table], dates))


def _inspect(args: argparse.Namespace) -> None:
    """Count and preview the stored labels."""
    preview_labels(_open_datamart(args).read(LABEL_STORE)).show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the jobs, audits, reports and models that can be run by name."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


@contextmanager
def _override_history(spark: SparkSession, args: argparse.Namespace) -> Iterator[None]:
    """Temporarily override the session's raw feed date range with ``--start`` and ``--end``."""
    overrides = {
        key: day
        for key, day in ((START_SETTING, args.start), (END_SETTING, args.end))
        if day
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, day in overrides.items():
        spark.conf.set(key, str(day))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(args: argparse.Namespace) -> None:
    """Run a job, audit, report or model by name."""
    spark = _get_spark()
    is_built = Datamart(spark, args.data_dir).table(LOANS.silver).exists()
    if is_built and (args.start or args.end):
        raise SystemExit(
            "--start and --end choose months of raw feeds; a datamart is read whole"
        )
    with _override_history(spark, args):
        if not (months := get_history_months(spark)):
            raise SystemExit("--end lies before --start")
        if not is_built:
            log.info("taking the months from %s through %s", months[0], months[-1])
        result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    mart_opts, feed_opts, csv_opts, month_opts, label_opts, resume_opts, model_opts = (
        parent_parsers
    )
    mart_opts.add_argument("datamart", help="folder of the stored tables")
    feed_opts.add_argument(
        "sources",
        nargs="+",
        type=_parse_key_value,
        metavar="FEED=PATH",
        help="CSV files",
    )
    reader_group = csv_opts.add_mutually_exclusive_group()
    reader_group.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines and files aside, and go on",
    )
    reader_group.add_argument(
        "--csv-option",
        type=_parse_key_value,
        action="append",
        default=[],
        dest="csv_options",
        metavar="NAME=VALUE",
        help="an option of Spark's CSV reader, such as multiLine=true for quoted line breaks",
    )
    month_opts.add_argument("--start", type=parse_date, help="first month")
    month_opts.add_argument("--end", type=parse_date, help="last month")
    label_opts.add_argument(
        "--dpd", type=int, help="days past due from which a loan has defaulted"
    )
    label_opts.add_argument(
        "--mob", type=int, help="months on book at which a loan is labelled"
    )
    label_opts.add_argument(
        "--offset", type=int, help="months by which features precede the label"
    )
    resume_opts.add_argument(
        "--run-id", help="a failed run of this id skips its finished tables"
    )
    model_opts.add_argument("--model", choices=("baseline", "best"), default="baseline")

    parser = argparse.ArgumentParser(prog="riskmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        return subparser

    backfill_parser = add_command(
        "backfill", _backfill, mart_opts, feed_opts, csv_opts, label_opts, resume_opts
    )
    backfill_parser.add_argument(
        "--start", type=parse_date, required=True, help="first month"
    )
    backfill_parser.add_argument(
        "--end", type=parse_date, required=True, help="last month"
    )
    add_parser = add_command(
        "add", _add, mart_opts, feed_opts, csv_opts, label_opts, resume_opts
    )
    add_parser.add_argument("--date", type=parse_date, required=True)
    rebuild_parser = add_command("rebuild", _rebuild, mart_opts, month_opts, label_opts)
    rebuild_parser.add_argument(
        "stage", choices=STAGES, metavar="STAGE", help=", ".join(STAGES)
    )
    rebuild_parser.add_argument(
        "--cascade", action="store_true", help="also rebuild what depends on it"
    )
    restate_parser = add_command("restate", _restate, mart_opts, feed_opts, csv_opts)
    restate_parser.add_argument(
        "--date", type=parse_date, action="append", dest="dates", required=True
    )
    correct_parser = add_command("correct", _correct, mart_opts, csv_opts)
    correct_parser.add_argument(
        "corrections", help="CSV of correction_id, received_at and financial rows"
    )
    purge_parser = add_command("purge", _purge, mart_opts)
    purge_parser.add_argument(
        "--cutoff", type=parse_date, required=True, help="who was seen since stays"
    )
    purge_parser.add_argument(
        "--dry-run", action="store_true", help="only count the customers"
    )
    add_command("status", _status, mart_opts)
    add_command("columns", _columns, mart_opts)
    log_parser = add_command("log", _log, mart_opts)
    log_parser.add_argument(
        "--emptied", action="store_true", help="only snapshots that lost all rows"
    )
    add_command("branches", _branches, mart_opts, feed_opts, month_opts)
    stream_parser = add_command("stream", _stream, mart_opts, csv_opts, month_opts)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox", help="folder in which the files arrive")
    stream_parser.add_argument(
        "--corrections", help="for datamart: folder in which corrections arrive"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="the most to take in one batch"
    )
    add_command("train", _train, mart_opts, model_opts)
    score_parser = add_command("score", _score, mart_opts, model_opts)
    score_parser.add_argument("--date", type=parse_date, action="append", dest="dates")
    score_parser.add_argument(
        "--version", help="a stored version of the model, instead of the latest"
    )
    add_command("inspect", _inspect, mart_opts)
    add_command("list", _list)
    run_parser = add_command("run", _run, month_opts)
    run_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    run_parser.add_argument(
        "data_dir", help="folder of raw Parquet feeds, or a datamart"
    )
    run_parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskmart").setLevel(logging.INFO)
    args.action(args)
