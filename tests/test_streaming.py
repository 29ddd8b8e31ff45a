"""Tests that streaming output is independent of input batching, ordering and replays."""

from datetime import date, datetime
from functools import partial

import pytest

from coldledger.definitions import load_definition
from coldledger.operators.screening import filter_rejected, validate_lines
from coldledger.plans.arrivals import with_delivery_dates
from coldledger.plans.data_folder import read_dated_history
from coldledger.plans.enrichment import label_compressor_lines, label_or_quarantine
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import run_concurrently
from coldledger.sinks.snapshots import ChangeLog
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.tables import read_table
from coldledger.streaming import jobs, replay
from coldledger.streaming.runner import read_declaration_stream
from tests.helpers import assert_same_rows, make_history_row, line, run_sql
from tests.odd_tables import RULES, make_edge_case_tables, make_workbook
from tests.test_plans import get_query_plan


@pytest.fixture
def deliver(spark, data, tmp_path):
    """Return a helper that appends lines to the input directory, runs a job and collects its result."""
    input_dir = str(tmp_path / "inbox")

    def run(job, *lines: dict) -> list:
        if lines:
            delivery_df = read_table(spark, data(declarations=lines), "declarations")
            delivery_df.write.mode("append").parquet(input_dir)
        job.run(read_declaration_stream(spark, input_dir))
        return sorted(job.result().collect())

    return run


def test_totals_do_not_depend_on_order_or_batching(spark, folders, tmp_path):
    input_dir = str(tmp_path / "inbox")
    read_table(spark, folders["odd"], "declarations").repartition(
        3, "line_id"
    ).write.parquet(input_dir)
    job = jobs.DailyTotals(
        spark, str(tmp_path / "job"), Rulebook.in_folder(spark, folders["odd"])
    )
    job.run(read_declaration_stream(spark, input_dir, maxFilesPerTrigger=1))
    assert job.table().version == 3
    _, expected = run_sql(folders["odd"], load_definition("stream_daily_totals"))
    assert_same_rows(job.result().collect(), expected)


def test_batch_retry_after_write_is_idempotent(spark, data, deliver, tmp_path):
    class FailingDailyTotals(jobs.DailyTotals):
        def record(self, changed_df, batch_id):
            super().record(changed_df, batch_id)
            raise OSError("lost before the progress was saved")

    job_dir = str(tmp_path / "job")
    rules = Rulebook.in_folder(spark, data())
    deliver(jobs.DailyTotals(spark, job_dir, rules), line())
    with pytest.raises(Exception, match="lost before"):
        deliver(FailingDailyTotals(spark, job_dir, rules), line(), line())
    totals = deliver(jobs.DailyTotals(spark, job_dir, rules))
    assert totals == [("Nordal", "QD", date(2025, 1, 6), 3, 6, 30_000)]


def test_drift_alert_is_raised_updated_and_cleared(spark, data, deliver, tmp_path):
    history = [
        make_history_row(decl_date=f"2024-12-0{day}", total_dollar_amount=100 * day)
        for day in (1, 2, 3)
    ]
    data_dir = data(import_history=history)
    rules = Rulebook.in_folder(spark, data_dir)
    history_df = read_dated_history(spark, data_dir)
    job = jobs.DriftAlerts(spark, str(tmp_path / "job"), rules, history_df)
    assert deliver(job, line(total_dollar_amount=400)) == [
        (2025, 1, "Nordal", "QD", 400, 200, 100)
    ]
    assert [row.mean_new for row in deliver(job, line(total_dollar_amount=200))] == [
        600
    ]
    assert deliver(job, line(decl_date="2025/1/31", total_dollar_amount=None)) == []


def test_delivery_split_across_batches_uses_same_high_water_mark(
    spark, deliver, tmp_path
):
    def make_line(delivery_day: int, decl_day: int) -> dict:
        return line(
            delivered_at=datetime(2025, 1, delivery_day, decl_day),
            decl_date=f"2025/1/{decl_day}",
        )

    def make_job() -> jobs.HighWaterMark:
        return jobs.HighWaterMark(spark, str(tmp_path / "job"))

    deliver(make_job(), make_line(10, 8), make_line(10, 11), make_line(20, 15))
    assert deliver(
        make_job(),
        make_line(20, 9),
        make_line(20, 8),
        make_line(21, 2),
        make_line(22, 15),
    ) == [
        (date(2025, 1, 10), None, 1, 0, 0),
        (date(2025, 1, 20), date(2025, 1, 8), 2, 1, 10_000),
        (date(2025, 1, 21), date(2025, 1, 15), 0, 1, 10_000),
        (date(2025, 1, 22), date(2025, 1, 15), 0, 1, 10_000),
    ]
    assert sorted(
        row.decl_date.day for row in make_job().late_lines().read().collect()
    ) == [2, 8, 15]


def test_running_stream_discovers_new_year_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    inbox = DeliveryFolder(spark, str(tmp_path / "in"))
    job = jobs.WorkbookStaging(
        spark, str(tmp_path / "job"), inbox, processingTime="0.2 seconds"
    )
    (query,) = job.start(inbox.stream())
    try:
        query.processAllAvailable()
        (tmp_path / "upload").mkdir()
        (tmp_path / "upload/a.xlsx").write_bytes(make_workbook([line()]))
        (tmp_path / "upload/b.xlsx").write_bytes(make_workbook([line()])[:-30])
        (tmp_path / "upload").rename(tmp_path / "in/2026")
        # Wait twice: the first call may return after a listing that started before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.file_path for row in job.result().collect()] == ["2026/a.xlsx"]
    assert [row.file_path for row in job.table().quarantine().collect()] == [
        "2026/b.xlsx"
    ]


def test_labelling_quarantines_invalid_lines_and_replay_rejects_reused_dir(
    spark, data, tmp_path
):
    data_dir = data(
        declarations=[line(), line(decl_date="2052/1/1"), line(decl_date=None)]
    )
    job_dir = str(tmp_path / "job")
    assert replay.stream_label_lines(spark, data_dir, job_dir).count() == 1
    quarantine_df = jobs.LabelledLines(
        spark, job_dir, Rulebook.in_folder(spark, data_dir)
    ).quarantine()
    _, future_row, undated_row = sorted(
        read_table(spark, data_dir, "declarations").collect()
    )
    assert sorted(quarantine_df.collect()) == [
        (*future_row, "no_rate"),
        (*undated_row, "bad_date"),
    ]
    with pytest.raises(FileExistsError):
        replay.stream_label_lines(spark, data_dir, job_dir)


def test_single_scan_returns_compressor_lines_and_rejected_lines(spark, folders):
    lines_df = read_table(spark, folders["odd"], "declarations")
    rules = Rulebook.in_folder(spark, folders["odd"])
    validated_df = validate_lines(lines_df, rules.rates)
    result_df = label_or_quarantine(lines_df, rules)
    assert get_query_plan(result_df).count("FileScan") == 1
    expected_df = label_compressor_lines(validated_df, rules)
    labelled_df = result_df.filter("rejected IS NULL").select(*expected_df.columns)
    assert_same_rows(labelled_df.collect(), expected_df.collect())
    rejected_rows = (
        result_df.filter("rejected IS NOT NULL").select("rejected.*").collect()
    )
    assert {row.reason for row in rejected_rows} == {"bad_date", "no_rate"}
    assert_same_rows(rejected_rows, filter_rejected(validated_df).collect())


def test_labelling_streams_support_large_alias_tables(spark, data):
    unused_aliases = [(-i, f"Maker {i}", f"MAKER {i}") for i in range(1, 1001)]
    data_dir = data(
        **make_edge_case_tables()
        | {"competitor_aliases": RULES["competitor_aliases"] + unused_aliases}
    )
    streams = [
        replay.stream_label_lines,
        replay.stream_daily_totals,
        replay.stream_drift_alerts,
        replay.stream_new_buyers,
    ]
    results = run_concurrently(
        spark, *(partial(stream, spark.newSession(), data_dir) for stream in streams)
    )
    for stream, result_df in zip(streams, results):
        assert_same_rows(
            result_df.collect(), run_sql(data_dir, load_definition(stream.__name__))[1]
        )


def test_late_lines_from_many_batches_are_read_in_one_scan(spark, data, tmp_path):
    lines = [line(delivered_at=datetime(2025, 2, day)) for day in range(1, 22)]
    delivered_df = with_delivery_dates(
        read_table(spark, data(declarations=lines), "declarations")
    )
    job = jobs.HighWaterMark(spark, str(tmp_path / "job"))
    for batch_id in range(21):
        job.record(delivered_df.filter(f"line_id = {batch_id + 1}"), batch_id)
    late_df = job.late_lines().read()
    assert late_df.count() == 20 and get_query_plan(late_df).count("FileScan") == 1


def test_change_log_writes_only_batch_changes_until_compaction(spark, tmp_path):
    class FrequentlyCompactedLog(ChangeLog):
        BATCHES_PER_FOLD = 20

    def make_changes(batch_id: int, *key_range: int):
        return spark.range(*key_range).selectExpr("id", f"{batch_id} AS value")

    table = FrequentlyCompactedLog(
        spark, str(tmp_path), {"id": "bigint", "value": "int"}, ["id"]
    )
    table.append(make_changes(0, 0, 500), 0)
    for batch_id in range(1, 20):
        table.append(make_changes(batch_id, batch_id, batch_id + 2), batch_id)
    assert spark.read.parquet(table.current("batch_id=19")).count() == 2
    assert (
        get_query_plan(table.rows()).count("FileScan") == 1 and table.superseded() == []
    )

    for attempt in (1, 2):
        table.append(make_changes(20, 20, 21), 20)
        assert len(table.entries) == attempt
        assert sorted(table.rows().collect()) == [
            (n, n if n <= 20 else 0) for n in range(500)
        ]
