"""Tests that rows per task stay bounded regardless of how many months the history contains."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coldledger.operators.dealing import repartition_by_month
from coldledger.operators.incremental import merge_rows
from coldledger.plans import maintenance, runs
from coldledger.sinks import history
from tests.helpers import make_history_row, line
from tests.odd_tables import make_archive_row, make_workbook

ROWS_PER_TASK = 10


@pytest.fixture
def run_on_many_months(session_with, data, tmp_path, monkeypatch):
    """Provide a helper that runs a job on many small months and returns (rows added, max rows per write task)."""
    spark = session_with({})

    def merge_in_small_tasks(existing_df, batch_df):
        merge_kwargs = (
            {"rows_per_task": ROWS_PER_TASK}
            if existing_df.sparkSession is spark
            else {}
        )
        return merge_rows(existing_df, batch_df, **merge_kwargs)

    monkeypatch.setattr(history, "merge_rows", merge_in_small_tasks)
    history_rows = [
        make_history_row(decl_date=f"{2023 - month // 12}-{month % 12 + 1:02}-0{day}")
        for month in range(3 * spark.sparkContext.defaultParallelism)
        for day in range(1, 6)
    ]
    files = [make_archive_row("2025/a.xlsx", make_workbook([line(quantity=3)]))]
    data_dir = data(import_history=history_rows, declarations=[line()], workbooks=files)

    def run(job) -> tuple[int, int]:
        job(spark, data_dir, str(tmp_path))
        task_row_counts = Counter()
        for month, draft in history.HistoryStore(
            spark, str(tmp_path / "history")
        ).entries.items():
            for file in (tmp_path / f"history/draft={draft}/{month}").glob("part-*"):
                task_row_counts[draft, file.name.split("-")[1]] += pq.read_metadata(
                    file
                ).num_rows
        return task_row_counts.total() - len(history_rows), max(
            task_row_counts.values()
        )

    return run


def test_repartition_splits_large_months_and_combines_small_months(spark):
    sizes = {
        (2024, 1): 30,
        (2024, 2): 1000,
        (2024, 3): 101,
        (2024, 4): 60,
        (2024, 5): 40,
    }
    months_df = spark.createDataFrame([(*month, size) for month, size in sizes.items()])
    df = months_df.selectExpr(
        "_1 decl_year", "_2 decl_month", "explode(sequence(1, _3)) AS lot"
    )
    repartitioned_df = repartition_by_month(df, sizes, F.col("lot"), 100)
    assignments = repartitioned_df.selectExpr(
        "decl_month", "spark_partition_id()"
    ).collect()
    assert (
        len(assignments) == 1231
        and max(Counter(task for _, task in assignments).values()) == 100
    )
    assert Counter(month for month, _ in set(assignments)) == {
        1: 1,
        2: 10,
        3: 2,
        4: 1,
        5: 1,
    }
    assert repartition_by_month(df.limit(0), {}, F.col("lot"), 100).collect() == []


def test_history_update_limits_rows_per_task(run_on_many_months):
    assert run_on_many_months(runs.update_import_history) == (2, ROWS_PER_TASK)


def test_publish_limits_rows_per_task(run_on_many_months):
    assert run_on_many_months(runs.publish_history) == (1, ROWS_PER_TASK)


def test_replay_limits_rows_per_task(run_on_many_months):
    assert run_on_many_months(runs.replay_last_month) == (1, ROWS_PER_TASK)


def test_resumed_update_limits_rows_per_task(run_on_many_months):
    assert run_on_many_months(runs.resume_stopped_update) == (1, ROWS_PER_TASK)


def test_history_migration_limits_rows_per_task(run_on_many_months):
    assert run_on_many_months(maintenance.take_over_history) == (0, ROWS_PER_TASK)
