"""Replay a data directory's stored deliveries through the streaming jobs to build their tables.

Deliveries are written to an inbox in batches, in their original arrival order. The job processes
each batch, stops, and restarts from its checkpoint for the next, just as in a scheduled run.
Tables and checkpoints are stored under ``output_dir``, or in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.functions.dates import parse_trade_date
from coldledger.functions.numbers import total
from coldledger.plans.data_folder import read_dated_history
from coldledger.plans.ingest import WorkbookArchive
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import scratch_folder
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.storage import Folder
from coldledger.sources.tables import read_table, rebalance_scan
from coldledger.streaming import jobs
from coldledger.streaming.runner import (
    StreamJob,
    read_declaration_stream,
    delivery_batch_filters,
)

NUM_REPLAY_BATCHES = 2


def replay_declarations(
    job: StreamJob, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay all stored declarations through a job and return its result."""
    lines_df = read_table(job.spark, data_dir, "declarations")
    inbox = f"{job.root}/inbox"
    for batch_filter in delivery_batch_filters(lines_df, num_batches):
        rebalance_scan(lines_df).filter(batch_filter).write.mode("append").parquet(
            inbox
        )
        job.run(read_declaration_stream(job.spark, inbox))
    return job.result()


def stream_workbook_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage workbooks as they arrive in the year directories and return a summary per workbook."""
    archive = WorkbookArchive(spark, data_dir)
    root = _resolve_output_root(spark, output_dir)
    for batch_filter in delivery_batch_filters(archive.files, NUM_REPLAY_BATCHES):
        inbox = DeliveryFolder(spark, archive.restore(batch_filter))
        job = jobs.WorkbookStaging(spark, root, inbox)
        job.run(inbox.stream())
    decl_date = parse_trade_date("decl_date")
    aggregations = {
        "line_count": F.count("*"),
        "total_dollar_amount": total("total_dollar_amount"),
        "first_date": F.min(decl_date),
        "last_date": F.max(decl_date),
    }
    summary_df = (
        job.result()
        .groupBy("stored_path")
        .agg(*(c.alias(name) for name, c in aggregations.items()))
    )
    return archive.with_ids(summary_df).select("workbook_id", *aggregations)


def stream_label_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label compressor lines as they arrive, leaving their declared quantities unchanged."""
    rules = Rulebook.in_folder(spark, data_dir)
    job = jobs.LabelledLines(spark, _resolve_output_root(spark, output_dir), rules)
    return replay_declarations(job, data_dir)


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate quantity and dollars by model and day, including arbitrarily late lines."""
    rules = Rulebook.in_folder(spark, data_dir)
    job = jobs.DailyTotals(spark, _resolve_output_root(spark, output_dir), rules)
    return replay_declarations(job, data_dir)


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines that have a valid date, deduplicated across all deliveries."""
    return replay_declarations(
        jobs.DistinctLines(spark, _resolve_output_root(spark, output_dir)), data_dir
    )


def stream_high_water_mark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the lines and dollars per delivery that an incremental load would drop as late."""
    return replay_declarations(
        jobs.HighWaterMark(spark, _resolve_output_root(spark, output_dir)), data_dir
    )


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the months in which a model's daily dollar totals drift from its recent history."""
    rules = Rulebook.in_folder(spark, data_dir)
    history_df = read_dated_history(spark, data_dir)
    job = jobs.DriftAlerts(
        spark, _resolve_output_root(spark, output_dir), rules, history_df
    )
    return replay_declarations(job, data_dir)


def stream_new_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the (competitor, importer) pairs that do not appear in the history."""
    rules = Rulebook.in_folder(spark, data_dir)
    history_df = read_table(spark, data_dir, "import_history")
    job = jobs.NewBuyers(
        spark, _resolve_output_root(spark, output_dir), rules, history_df
    )
    return replay_declarations(job, data_dir)


def _resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    if output_dir and Folder(spark, output_dir).find("_progress"):
        raise FileExistsError(
            f"{output_dir} holds a stream; a replay would repeat its lines"
        )
    return output_dir or scratch_folder(spark, "stream")
