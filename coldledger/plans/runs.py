"""Entry points that run the history jobs on a data directory, end to end or by stage.

Each job starts from the directory's ``import_history`` and writes its own history and outputs to
``output_dir``, which defaults to the shared scratch space.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.dates import parse_trade_date
from coldledger.functions.numbers import total
from coldledger.operators.drift import (
    compare_periods,
    compute_drift_by_importer,
    drift_outliers,
)
from coldledger.operators.incremental import (
    DateWindow,
    LoadResult,
    get_latest_date,
    load_batch,
)
from coldledger.operators.screening import validate_lines
from coldledger.plans.enrichment import STANDARD_POLICY, enrich
from coldledger.plans.ingest import WorkbookArchive
from coldledger.plans.rulebook import Rulebook
from coldledger.plans.update import (
    HistoryJob,
    Inputs,
    rebuild_by_tokens,
    stage_workbooks,
)
from coldledger.runtime import checkpoint, scratch_folder, run_concurrently
from coldledger.sinks.history import HistoryStore
from coldledger.sinks.outputs import Outputs
from coldledger.sources.rule_files import RuleFiles
from coldledger.sources.tables import read_table, rebalance_scan, table_path


class UpdateAbortedError(Exception):
    """Raised by an audit hook to abort an update before it commits."""


def update_import_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main pipeline (load, enrich, drift check, merge, report) and return the new history."""
    inputs = replace(
        _build_inputs(data_dir), workbooks=WorkbookArchive(spark, data_dir).restore()
    )
    return _build_history_job(spark, inputs, output_dir).update().history


def bootstrap_import_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial load, building the history from the workbooks alone."""
    workbooks_dir = WorkbookArchive(spark, data_dir).restore()
    inputs = Inputs(RuleFiles.in_folder(data_dir), workbooks=workbooks_dir)
    return _build_history_job(spark, inputs, output_dir).update().history


def catch_up_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the workbook backlog with one update per delivery year and return the run log.

    A rerun on the same directory resumes from the first year missing from the log. The yearly
    workbook folders are stored there too, so files from completed years remain available.
    """
    root = output_dir or scratch_folder(spark, "backlog")
    archive = WorkbookArchive(spark, data_dir, f"{root}/deliveries")
    job = _build_history_job(
        spark, Inputs(RuleFiles.in_folder(data_dir), workbooks=archive.root), root
    )
    job.finish_stopped_run()
    metric_fields = ("run_year int", "new_files bigint", "new_lines bigint")
    line_counts_by_year = dict(
        job.run_log(*metric_fields).select("run_year", "new_lines").collect()
    )

    delivery_year = F.year("delivered_at")
    for run_year, new_files in sorted(
        archive.files.groupBy(delivery_year).count().collect()
    ):
        if run_year not in line_counts_by_year:
            archive.restore(delivery_year == run_year)
            staged_count = (
                stage_workbooks(spark, job.inputs, job.output_dir).lines().count()
            )
            line_counts_by_year[run_year] = staged_count - sum(
                line_counts_by_year.values()
            )
            job.update(
                run_year=run_year,
                new_files=new_files,
                new_lines=line_counts_by_year[run_year],
            )
    return job.run_log(*metric_fields).selectExpr(
        "run_year",
        "new_files",
        "new_lines",
        "mark AS mark_before",
        "new_rows AS batch_rows",
        "stored_rows",
        "flagged_models",
        "report_label",
    )


def load_new_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load stage and return the cleaned declarations dated after the history's watermark."""
    lines = read_table(spark, data_dir, "declarations")
    batch, history, watermark = load_batch(
        lines, read_table(spark, data_dir, "import_history")
    )
    invalid_date_rows = lines.filter(parse_trade_date("decl_date").isNull()).withColumn(
        "reason", F.lit("bad_date")
    )
    with Outputs.of(spark, "load", output_dir) as outputs:
        old_rows, new_rows, _ = run_concurrently(
            spark,
            history.count,
            batch.count,
            lambda: outputs.write_table("quarantine", invalid_date_rows),
        )
        outputs.report(mark=watermark, old_rows=old_rows, new_rows=new_rows)
    return batch.selectExpr("line_id", *schemas.TRADE)


def check_batch_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the models whose daily volume in the new batch deviates from recent months."""
    outliers = checkpoint(drift_outliers(*_load_enriched_batch(spark, data_dir)))
    with Outputs.of(spark, "drift", output_dir) as outputs:
        outputs.write_csv("outliers", outliers)
        outputs.report(flagged_models=outliers.count())
    return outliers


def explain_drift_by_importer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each flagged model's change in daily quantity and dollar amount by importer."""
    return compute_drift_by_importer(*_load_enriched_batch(spark, data_dir))


def join_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift check statistics for every compared model, flagged or not."""
    return compare_periods(*_load_enriched_batch(spark, data_dir))


def publish_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the export stage and return input and stored row counts per month."""
    result = _build_history_job(
        spark, _build_inputs(data_dir), output_dir, check_drift=False
    ).update()
    report_label = F.lit(result.figures["report_label"]).cast("string")
    return result.table("months").withColumn("report_label", report_label)


def replay_last_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the history, replay its latest month and return daily totals."""
    job = _build_history_job(
        spark, _build_inputs(data_dir), output_dir, check_drift=False, export=False
    )
    job.update()
    job.check_drift = job.export = True
    result = job.replay()
    window_bounds = (
        date.fromisoformat(result.figures[key])
        for key in ("replayed_after", "replayed_until")
    )
    is_replayed = DateWindow(*window_bounds).holds("decl_date").alias("replayed")
    return result.history.groupBy("decl_date").agg(is_replayed, *_stored_totals())


def resume_stopped_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify failure recovery by aborting and retrying an update, then return monthly totals.

    The first update loads everything delivered before the latest delivery year. The second is
    aborted after writing its history files. Raises ``RuntimeError`` if the aborted update
    changes the row count visible to readers.
    """
    root = output_dir or scratch_folder(spark, "drill")
    create_job = partial(
        _build_history_job,
        spark,
        _build_inputs(data_dir),
        root,
        check_drift=False,
        export=False,
    )
    latest_delivery = get_latest_date(
        read_table(spark, data_dir, "declarations"), "delivered_at"
    )

    def abort_update(_merged: DataFrame) -> None:
        raise UpdateAbortedError

    job = create_job()
    initial_result = job.update(
        delivered_before=latest_delivery and date(latest_delivery.year, 1, 1)
    )
    job.audit = abort_update
    with suppress(UpdateAbortedError):
        job.update()
    if (
        HistoryStore(spark, job.history_dir).read().count()
        != initial_result.figures["stored_rows"]
    ):
        raise RuntimeError(f"A stopped update changed the history in {job.history_dir}")
    return create_job().update().history.groupBy(*schemas.MONTH).agg(*_stored_totals())


def backfill_late_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the late-arriving lines that incremental updates skip and return monthly totals."""
    result = _build_history_job(spark, _build_inputs(data_dir), output_dir).backfill()
    monthly_totals = _monthly_sums(
        (
            result.table("inserted"),
            {"rows_inserted": "1", "euros_inserted": "total_euro_amount"},
        ),
        (result.history, {"rows_after": "1"}),
    )
    return monthly_totals.selectExpr(
        *schemas.MONTH,
        "rows_after - rows_inserted AS rows_before",
        "rows_inserted",
        "rows_after",
        "euros_inserted",
    )


def rebuild_history_by_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the full history with the token matcher, clearing untrusted compressor types."""
    history = rebuild_by_tokens(
        spark, _build_inputs(data_dir), output_dir or scratch_folder(spark, "rebuild")
    )
    return history.selectExpr("line_id", *schemas.HISTORY)


def _build_inputs(data_dir: str) -> Inputs:
    return Inputs(
        RuleFiles.in_folder(data_dir),
        declarations=table_path(data_dir, "declarations"),
        earlier_history=table_path(data_dir, "import_history"),
    )


def _build_history_job(
    spark: SparkSession, inputs: Inputs, root: str | None, **options
) -> HistoryJob:
    root = root or scratch_folder(spark, "update")
    return HistoryJob(spark, inputs, f"{root}/history", f"{root}/output", **options)


def _load_enriched_batch(spark: SparkSession, data_dir: str) -> LoadResult:
    lines = rebalance_scan(read_table(spark, data_dir, "declarations"))
    load_result, rules = run_concurrently(
        spark,
        lambda: load_batch(lines, read_table(spark, data_dir, "import_history")),
        lambda: Rulebook.in_folder(spark, data_dir).preload(
            *STANDARD_POLICY.rule_parts
        ),
    )
    return load_result._replace(
        batch=enrich(validate_lines(load_result.batch, rules.rates), rules)
    )


def _stored_totals() -> list[Column]:
    return [
        F.count("*").alias("stored_rows"),
        total("quantity").alias("quantity"),
        total("total_euro_amount").alias("total_euro_amount"),
    ]


def _monthly_sums(*sources: tuple[DataFrame, dict[str, str]]) -> DataFrame:
    """Sum each source's named expressions by month, covering every month in any source."""
    projections = (
        df.selectExpr(
            *schemas.MONTH, *(f"{expr} AS {name}" for name, expr in exprs.items())
        )
        for df, exprs in sources
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projections
    )
    sums = (total(name).alias(name) for _, exprs in sources for name in exprs)
    return combined.groupBy(*schemas.MONTH).agg(*sums)
