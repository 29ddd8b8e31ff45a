"""The command line: ``python -m coldledger`` or ``spark-submit coldledger/__main__.py``."""

import argparse
import json
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from coldledger import presets
from coldledger.plans import maintenance
from coldledger.plans.rulebook import Rulebook
from coldledger.plans.spares_trials import trial_spares_patterns
from coldledger.plans.update import HistoryJob, Inputs, rebuild_by_tokens
from coldledger.queries import QUERIES
from coldledger.runtime import build_session, scratch_scope
from coldledger.sinks.history import HistoryStore
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.versions import VersionedFolder
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.rule_files import RuleFiles
from coldledger.streaming import jobs
from coldledger.streaming.runner import read_declaration_stream

STREAMS = {
    "workbooks": jobs.WorkbookStaging,
    "distinct-lines": jobs.DistinctLines,
    "high-water-mark": jobs.HighWaterMark,
    "labelled-lines": jobs.LabelledLines,
    "daily-totals": jobs.DailyTotals,
    "drift-alerts": jobs.DriftAlerts,
    "new-buyers": jobs.NewBuyers,
}

_INPUT_SOURCES = ("workbooks", "declarations", "staging")
_PATH_ARGUMENTS = {
    "workbooks": "folder that holds the year folders of delivered workbooks",
    "declarations": "Parquet table of declaration lines",
    "staging": "table of the workbooks read so far (default: in the output folder)",
    "earlier_history": "history as .csv or Parquet, taken over if none is stored yet",
    "rates": "exchange rates, as the .csv download or Parquet",
    "catalog": "model catalog, as .xlsx, .csv or Parquet",
    "aliases": "competitor aliases, as .csv or Parquet (default: built in)",
    "maker_rules": "rules for single competitors, as .csv or Parquet (default: built in)",
    "lexicon": "ordinary words, as .txt, .csv or Parquet",
    "history": "folder of the stored history",
    "output": "folder for the results",
    "inbox": "folder in which Parquet files of lines, or year folders of workbooks, arrive",
    "data": "folder that holds one <name>.parquet per table",
}


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new lines into the history, check them for drift and write the reports."""
    _build_history_job(spark, args).update(replay_if_idle=args.replay_if_idle)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the latest month again, replacing its days in the history."""
    _build_history_job(spark, args).replay()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the lines that arrived too late for an update."""
    _build_history_job(spark, args).backfill()


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich all lines anew with the word-by-word matcher."""
    rebuild_by_tokens(spark, _build_inputs(args), args.output)


def relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a changed catalog to the history."""
    matcher = Rulebook(spark, _build_rule_files(args)).family_matcher
    with Outputs(spark, args.output) as outputs:
        moves = maintenance.relabel(_open_history_store(spark, args), matcher)
        outputs.write_csv("relabelled", moves)


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply newer exchange rates to the history."""
    rates = Rulebook(spark, _build_rule_files(args)).rates
    with Outputs(spark, args.output) as outputs:
        outputs.write_csv(
            "restated",
            maintenance.restate_euro_amounts(_open_history_store(spark, args), rates),
        )


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete from the history the rows that changed spares rules now mark as spares."""
    rules = Rulebook(spark, _build_rule_files(args))
    maintenance.purge_spares(_open_history_store(spark, args), rules, args.output)


def trial(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count what proposed spares patterns would hit, beside those of the catalog."""
    counts = trial_spares_patterns(spark, args.data, args.patterns, args.output)
    with Outputs(spark, args.output) as outputs:
        outputs.write_csv("trial", counts)


def takeover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make an inherited history file the stored history, rescuing dates that carry a time."""
    with Outputs(spark, args.output) as outputs:
        outputs.write_csv(
            "account",
            maintenance.migrate_legacy_history(args.file, args.history, outputs),
        )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    kind, needs = STREAMS[args.job], []
    if issubclass(kind, jobs.LabellingJob):
        if not (args.rates and args.catalog):
            raise SystemExit(f"{args.job} needs --rates and --catalog")
        needs.append(Rulebook(spark, _build_rule_files(args)))
    if issubclass(kind, jobs.HistoryWatch):
        if not args.history:
            raise SystemExit(f"{args.job} needs --history")
        needs.append(_open_history_store(spark, args).read())
    trigger = {"processingTime": args.every} if args.every else {}
    if kind is jobs.WorkbookStaging:
        needs.append(DeliveryFolder(spark, args.inbox, args.years))
        source = needs[0].stream()
    else:
        source = read_declaration_stream(spark, args.inbox)
    kind(spark, args.output, *needs, **trigger).run(source)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a data folder, and show it or save it."""
    result = QUERIES[args.name](spark, args.data)
    if args.output is None:
        result.show(truncate=60)
        return
    with Outputs(spark, args.output) as outputs:
        (outputs.write_csv if args.csv else outputs.write_table)(args.name, result)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which files of a history or output folder are current, and which have been replaced."""
    folder = VersionedFolder(spark, args.folder)
    current = {name: folder.current(name) for name in folder.entries}
    state = {"version": folder.version, "notes": folder.notes, "current": current}
    print(json.dumps(state | {"superseded": folder.superseded()}, indent=2))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coldledger")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run, **dict.fromkeys(_PATH_ARGUMENTS), no_export=False)
        for name in required:
            sub.add_argument(f"--{name}", required=True, help=_PATH_ARGUMENTS[name])
        return sub

    def optional(sub: argparse.ArgumentParser, *names: str) -> None:
        for name in names:
            sub.add_argument(f"--{name.replace('_', '-')}", help=_PATH_ARGUMENTS[name])

    def year_folders(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("--years", type=int, nargs="+", default=presets.DELIVERY_YEARS)

    for run in (update, replay, backfill):
        sub = command(run, "rates", "catalog", "history", "output")
        optional(sub, *_INPUT_SOURCES, "earlier_history", "aliases", "maker_rules")
        year_folders(sub)
        if run is not backfill:
            sub.add_argument(
                "--no-export", action="store_true", help="skip the CSV and the report"
            )
        if run is update:
            sub.add_argument(
                "--replay-if-idle", action="store_true", help="if nothing is new"
            )

    sub = command(rebuild, "rates", "catalog", "output")
    optional(sub, *_INPUT_SOURCES, "aliases", "maker_rules", "lexicon")
    year_folders(sub)

    command(relabel, "catalog", "history", "output")
    command(restate, "rates", "history", "output")
    optional(command(purge, "catalog", "history", "output"), "maker_rules")
    command(trial, "data", "output").add_argument(
        "patterns", nargs="*", metavar="PATTERN"
    )
    command(takeover, "history", "output").add_argument(
        "file", help="as .csv or Parquet"
    )

    sub = command(stream, "inbox", "output")
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--every", help="keep running and look this often, such as '10 minutes'"
    )
    optional(sub, "rates", "catalog", "aliases", "maker_rules", "history")
    year_folders(sub)

    sub = command(query, "data")
    sub.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    sub.add_argument("--csv", action="store_true", help="save CSV instead of Parquet")
    optional(sub, "output")

    command(status).add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coldledger").setLevel(logging.INFO)
    spark = build_session(f"coldledger {args.run.__name__}")
    with nullcontext() if args.run is status else scratch_scope(spark):
        args.run(spark, args)


def _build_rule_files(args: argparse.Namespace) -> RuleFiles:
    return RuleFiles(
        args.rates, args.catalog, args.aliases, args.maker_rules, args.lexicon
    )


def _build_inputs(args: argparse.Namespace) -> Inputs:
    if not any(getattr(args, name) for name in _INPUT_SOURCES):
        raise SystemExit(
            "Give --workbooks, --declarations or --staging to take lines from"
        )
    sources = {
        name: getattr(args, name)
        for name in (*_INPUT_SOURCES, "earlier_history", "years")
    }
    return Inputs(_build_rule_files(args), **sources)


def _open_history_store(spark: SparkSession, args: argparse.Namespace) -> HistoryStore:
    store = HistoryStore(spark, args.history)
    if not store.version:
        raise SystemExit(f"No history is stored in {args.history}")
    return store


def _build_history_job(spark: SparkSession, args: argparse.Namespace) -> HistoryJob:
    return HistoryJob(
        spark, _build_inputs(args), args.history, args.output, export=not args.no_export
    )
