"""Jobs that load lines into the history: incremental update, replay, backfill and full rebuild."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.functions.dates import parse_iso_date, format_month_label
from coldledger.functions.numbers import total
from coldledger.operators.drift import drift_outliers
from coldledger.operators.incremental import (
    DateWindow,
    to_history_schema,
    parse_history_dates,
    is_after,
    get_latest_date,
    with_year_month,
)
from coldledger.operators.screening import (
    filter_accepted,
    filter_rejected,
    validate_lines,
)
from coldledger.plans.enrichment import (
    TOKEN_POLICY,
    STANDARD_POLICY,
    EnrichmentPolicy,
    enrich,
)
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import checkpoint, run_concurrently
from coldledger.sinks.history import HistoryStore
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.staging import Staging
from coldledger.sinks.workbooks import write_monthly_workbooks
from coldledger.sources.csv_files import read_history_csv
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.rule_files import RuleFiles
from coldledger.sources.tables import read_parquet, rebalance_scan

log = logging.getLogger(__name__)

# Metrics logged by every run that merges a batch.
_RUN_LOG_SCHEMA = (
    "mark date, old_rows bigint, new_rows bigint, stored_rows bigint, flagged_models bigint, "
    "report_label string"
)


@dataclass(frozen=True)
class Inputs:
    """Input locations for a job.

    Lines are read from the ``declarations`` Parquet table, a ``staging`` table of workbook lines,
    or both. The staging table is first synced with the files currently under ``workbooks`` and is
    stored in the output directory by default. ``earlier_history`` is a flat history, in ``.csv``
    or Parquet format, used to seed the store if no history has been committed yet.
    """

    rules: RuleFiles
    workbooks: str | None = None
    declarations: str | None = None
    staging: str | None = None
    earlier_history: str | None = None
    years: Sequence[int] = presets.DELIVERY_YEARS

    def __post_init__(self):
        if not (self.workbooks or self.declarations or self.staging):
            raise ValueError(
                "Give workbooks, declarations or a staging table to take lines from."
            )


@dataclass(frozen=True)
class UpdateResult:
    """The history after a run, with the run's metrics and tables in ``outputs``."""

    history: DataFrame
    outputs: Outputs

    @property
    def figures(self) -> dict[str, object]:
        return self.outputs.notes

    def table(self, name: str) -> DataFrame:
        return self.outputs.spark.read.parquet(self.outputs.current(name))


class HistoryJob:
    """Maintains the history in ``history_dir`` and writes its reports to ``output_dir``.

    Each run has a single commit point: the history commit, which also references the run's
    completed outputs. A failure before the commit changes nothing. After a failure past the commit,
    the next run publishes those outputs. A retry therefore gives the same result as a clean run.

    ``check_drift`` enables the outlier file, and ``export`` enables the CSV and workbook exports of
    the full history. ``audit`` is a pre-commit hook that receives the merged history and may raise
    to abort the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        history_dir: str,
        output_dir: str,
        *,
        check_drift: bool = True,
        export: bool = True,
        audit: Callable[[DataFrame], None] | None = None,
    ):
        self.spark = spark
        self.inputs = inputs
        self.history_dir = history_dir
        self.output_dir = output_dir
        self.check_drift = check_drift
        self.export = export
        self.audit = audit
        self.rules = Rulebook(spark, inputs.rules)

    def update(
        self,
        *,
        delivered_before: date | None = None,
        replay_if_idle: bool = False,
        **figures,
    ) -> UpdateResult:
        """Merge the lines dated after the history's watermark, or all lines if there is no history.

        ``delivered_before`` excludes declarations that arrived on or after that date. ``figures``
        are extra metrics to record in the run log.
        """
        recovered_run = self.finish_stopped_run()
        outputs = Outputs(self.spark, self.output_dir)
        (store, watermark), lines = run_concurrently(
            self.spark, lambda: self._open_store(outputs), self._lines
        )
        batch = self._enrich(lines.screened(watermark, delivered_before), outputs)
        outputs.report(mark=watermark, **figures)
        if (recovered_run or replay_if_idle) and batch.isEmpty():
            return recovered_run or self._replay(
                lines.screened(None, delivered_before), store, outputs
            )
        return self._publish(batch, store, outputs, store.rows(), watermark)

    def replay(self) -> UpdateResult:
        """Reprocess the latest month of input, overwriting only those dates in the history."""
        self.finish_stopped_run()
        outputs = Outputs(self.spark, self.output_dir)
        store, _ = self._open_store(outputs)
        return self._replay(self._lines().screened(), store, outputs)

    def backfill(self) -> UpdateResult:
        """Insert late-arriving lines that are not already in the history."""
        recovered_run = self.finish_stopped_run()
        outputs = Outputs(self.spark, self.output_dir)
        store, watermark = self._open_store(outputs)
        late_lines = (
            self._lines()
            .screened()
            .filter(F.isnotnull("decl_day") & ~is_after("decl_day", watermark))
        )
        batch, _ = run_concurrently(
            self.spark,
            lambda: self._enrich(late_lines, outputs),
            store.take_over_opening,
        )
        inserted = outputs.write_table("inserted", store.lacking(batch))
        outputs.report(mark=watermark, inserted_rows=inserted.count())
        if (
            recovered_run
            and "inserted_rows" in recovered_run.figures
            and not outputs.figures["inserted_rows"]
        ):
            return recovered_run
        store.insert(inserted, run=outputs.pending())
        outputs.publish(outputs.pending())
        return UpdateResult(store.read(), outputs)

    def finish_stopped_run(self) -> UpdateResult | None:
        """Publish the pending outputs of a run that failed after committing, if there is one."""
        store = HistoryStore(self.spark, self.history_dir)
        outputs = Outputs(self.spark, self.output_dir)
        last_run = store.notes.get("run")
        if last_run is None or not outputs.awaits(last_run):
            return None
        log.warning(
            "Finishing a run that stopped after its commit: %s", last_run["figures"]
        )
        outputs.publish(last_run)
        return UpdateResult(store.read(), outputs)

    def run_log(self, *extra_fields: str) -> DataFrame:
        """Return the metrics of every committed run.

        Declare any extra metrics passed to :meth:`update` as ``"name type"`` in ``extra_fields``.
        """
        schema = f"run struct<draft string, figures struct<{', '.join([*extra_fields, _RUN_LOG_SCHEMA])}>>"
        runs = HistoryStore(self.spark, self.history_dir).all_notes(schema)
        return runs.filter("run IS NOT NULL").distinct().select("run.figures.*")

    def _lines(self) -> "InputLines":
        return InputLines(self.inputs, self.rules, self.output_dir)

    def _open_store(self, outputs: Outputs) -> tuple[HistoryStore, date | None]:
        """Return the history store and its watermark, quarantining seed rows with invalid dates."""
        store = HistoryStore(self.spark, self.history_dir)
        if store.version or self.inputs.earlier_history is None:
            return store, store.mark()
        seed_history = read_flat_history(self.spark, self.inputs.earlier_history)
        parsed_date = parse_iso_date("decl_date")
        invalid_date_rows = seed_history.filter(parsed_date.isNull()).withColumn(
            "reason", F.lit("bad_date")
        )
        (watermark, invalid_count), _ = run_concurrently(
            self.spark,
            seed_history.agg(
                F.max(parsed_date), F.count_if(parsed_date.isNull())
            ).first,
            lambda: outputs.write_table("history_quarantine", invalid_date_rows),
        )
        outputs.report(undated_history_rows=invalid_count)
        return (
            HistoryStore(
                self.spark, self.history_dir, parse_history_dates(seed_history)
            ),
            watermark,
        )

    def _enrich(
        self, validated: DataFrame, outputs: Outputs, prefix: str = ""
    ) -> DataFrame:
        """Enrich the batch and materialize it once, since several downstream steps read it."""
        batch, _ = run_concurrently(
            self.spark,
            lambda: outputs.write_table(
                f"{prefix}batch", to_history_schema(enrich(validated, self.rules))
            ),
            lambda: outputs.write_table(
                f"{prefix}quarantine", filter_rejected(validated)
            ),
        )
        return batch

    def _replay(
        self, validated: DataFrame, store: HistoryStore, outputs: Outputs
    ) -> UpdateResult:
        window = DateWindow.trailing(
            get_latest_date(filter_accepted(validated)), months=1
        )
        outputs.report(
            replayed_after=str(window.cutoff), replayed_until=str(window.last)
        )
        retained_history = store.rows().filter(~window.holds("decl_date"))
        batch, watermark = run_concurrently(
            self.spark,
            lambda: self._enrich(
                validated.filter(window.holds("decl_day")), outputs, "replay_"
            ),
            lambda: get_latest_date(retained_history),
        )
        return self._publish(batch, store, outputs, retained_history, watermark, window)

    def _publish(
        self,
        batch: DataFrame,
        store: HistoryStore,
        outputs: Outputs,
        existing_history: DataFrame,
        mark: date | None,
        window: DateWindow | None = None,
    ) -> UpdateResult:
        def check_drift() -> None:
            if self.check_drift:
                outliers = checkpoint(drift_outliers(batch, existing_history, mark))
                outputs.write_csv("outliers", outliers)
                outputs.report(flagged_models=outliers.count())

        (pending_merge, input_counts), latest_date, _ = run_concurrently(
            self.spark,
            lambda: store.prepare_merge(batch, window),
            lambda: get_latest_date(batch),
            check_drift,
        )
        history = store.scan(pending_merge)
        if self.audit:
            self.audit(history)

        monthly_counts = outputs.write_table(
            "months", _monthly_counts(history, input_counts)
        )
        totals = monthly_counts.agg(
            *map(total, ("old_rows", "batch_rows", "stored_rows"))
        )
        label = format_month_label(latest_date)
        actions = [totals.toDF("old_rows", "new_rows", "stored_rows").first]
        if self.export:
            sizes = monthly_counts.selectExpr(*schemas.MONTH, "stored_rows AS count")
            columns = schemas.REPORT_COLUMNS
            actions.append(
                lambda: export_history(history, outputs, columns, label, sizes)
            )
        outputs.report(
            **run_concurrently(self.spark, *actions)[0].asDict(), report_label=label
        )

        store.commit_merge(pending_merge, run=outputs.pending())
        outputs.publish(outputs.pending())
        return UpdateResult(history, outputs)


def _monthly_counts(history: DataFrame, input_counts: DataFrame) -> DataFrame:
    """Return input and stored row counts per month. Months not rewritten retain all their rows."""
    stored_totals = history.groupBy(*schemas.MONTH).agg(
        F.count("*").alias("stored_rows"),
        total("total_euro_amount").alias("stored_euros"),
    )
    return stored_totals.join(input_counts, list(schemas.MONTH), "left").selectExpr(
        *schemas.MONTH,
        "coalesce(old_rows, stored_rows) AS old_rows",
        "coalesce(batch_rows, 0) AS batch_rows",
        "stored_rows",
        "stored_euros",
    )


def read_flat_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat history from ``.csv`` or Parquet, leaving dates as strings."""
    if path.endswith(".csv"):
        return read_history_csv(spark, path)
    return read_parquet(spark, path, schemas.FLAT_HISTORY)


def stage_workbooks(
    spark: SparkSession, inputs: Inputs, output_dir: str
) -> Staging | None:
    """Return the staging table, synced with any workbook directory, or None if neither is set."""
    if not (inputs.workbooks or inputs.staging):
        return None
    staging = Staging(spark, inputs.staging or f"{output_dir}/staging")
    if inputs.workbooks:
        staging.follow(DeliveryFolder(spark, inputs.workbooks, inputs.years))
    elif not staging.version:
        raise FileNotFoundError(inputs.staging)
    return staging


class InputLines:
    """Reader for a job's input lines. Stages workbooks and loads rules concurrently on creation."""

    def __init__(
        self,
        inputs: Inputs,
        rules: Rulebook,
        output_dir: str,
        policy: EnrichmentPolicy = STANDARD_POLICY,
    ):
        self._declarations = inputs.declarations
        self._rules = rules
        self._staging, _ = run_concurrently(
            rules.spark,
            lambda: stage_workbooks(rules.spark, inputs, output_dir),
            lambda: rules.preload(*policy.rule_parts),
        )

    def screened(
        self, mark: date | None = None, delivered_before: date | None = None
    ) -> DataFrame:
        """Validate and return the lines that are after the watermark or have no valid date.

        Each line is identified by its ``line_id`` or by its source file and row.
        """
        spark, sources = self._rules.spark, []
        if self._declarations:
            lines = rebalance_scan(
                read_parquet(spark, self._declarations, schemas.DECLARATIONS)
            )
            if delivered_before:
                lines = lines.filter(
                    f"delivered_at < TIMESTAMP_NTZ'{delivered_before}'"
                )
            sources.append(lines.selectExpr("line_id", *schemas.TRADE))
        if self._staging:
            sources.append(self._staging.lines(mark).drop("stored_path"))
        lines = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), sources
        )
        validated = validate_lines(lines, self._rules.rates)
        is_new_or_undated = is_after("decl_day", mark) | F.isnull("decl_day")
        return validated.filter(is_new_or_undated) if mark else validated


def export_history(
    history: DataFrame,
    outputs: Outputs,
    columns: Sequence[str],
    label: str | None = None,
    sizes: DataFrame | None = None,
) -> None:
    """Export the full history to CSV and its report columns to workbooks, replacing old reports."""
    previous_reports = [
        name for name in outputs.entries if name.partition("_")[0] == "report"
    ]
    report_path = outputs.new(
        f"report_{label}" if label else "report", replacing=previous_reports
    )
    run_concurrently(
        history.sparkSession,
        lambda: outputs.write_csv("history.csv", history.selectExpr(*schemas.HISTORY)),
        lambda: write_monthly_workbooks(history, columns, report_path, sizes=sizes),
    )


def rebuild_by_tokens(
    spark: SparkSession, inputs: Inputs, output_dir: str
) -> DataFrame:
    """Reprocess all input with the token matcher, overwriting the history file and report.

    Existing history is not read and lines are not deduplicated. Only workbooks currently in the
    input directory are used, so the result does not depend on earlier runs in the output directory.
    The origin country is left blank, and doubles are truncated for tools that expect integers.
    """
    rules = Rulebook(spark, inputs.rules)
    integer_casts = {
        name: F.coalesce(name, F.lit(0)).try_cast("bigint")
        for name, dtype in schemas.HISTORY.items()
        if dtype == "double"
    }

    def build_history(validated: DataFrame) -> DataFrame:
        enriched = with_year_month(enrich(validated, rules, TOKEN_POLICY))
        return enriched.withColumns({"origin_country": F.lit(""), **integer_casts})

    with Outputs(spark, output_dir) as outputs:
        validated = InputLines(inputs, rules, output_dir, TOKEN_POLICY).screened()
        history, _ = run_concurrently(
            spark,
            lambda: outputs.write_table("history", build_history(validated)),
            lambda: outputs.write_table("quarantine", filter_rejected(validated)),
        )
        export_history(history, outputs, schemas.SHORT_REPORT_COLUMNS)
    return history
