"""Tests for the history jobs: outputs, incremental writes, idempotency and failure recovery."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from coldledger import schemas
from coldledger.definitions import load_definition
from coldledger.operators.incremental import merge_rows
from coldledger.plans import maintenance, runs, update
from coldledger.plans.data_folder import read_dated_history
from coldledger.plans.rulebook import Rulebook
from coldledger.plans.update import HistoryJob, Inputs
from coldledger.sinks.history import HistoryStore
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.snapshots import SnapshotTable
from coldledger.sinks.staging import Staging
from coldledger.sinks.versions import VersionedFolder
from coldledger.sources import xlsx
from coldledger.sources.csv_files import read_csv, write_csv
from coldledger.sources.rule_files import RuleFiles
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tests.helpers import (
    assert_same_rows,
    make_history_row,
    line,
    to_local_path,
    read_rows,
    run_sql,
)
from tests.naive import read_deliveries
from tests.odd_tables import make_archive_row, make_workbook
from tests.test_plans import get_query_plan


def make_history_job(spark, folder: str, root: Path, **options) -> HistoryJob:
    inputs = Inputs(
        RuleFiles.in_folder(folder),
        declarations=table_path(folder, "declarations"),
        earlier_history=table_path(folder, "import_history"),
    )
    options = {"check_drift": False, "export": False} | options
    return HistoryJob(
        spark, inputs, str(root / "history"), str(root / "output"), **options
    )


def open_history_store(spark, root: Path) -> HistoryStore:
    return HistoryStore(spark, str(root / "history"))


def days_and_quantities(store: HistoryStore) -> list[tuple[str, float]]:
    return sorted((str(row.decl_date), row.quantity) for row in store.read().collect())


@pytest.mark.parametrize("folder", ["sample", "odd"])
@pytest.mark.parametrize("query", ["update_import_history", "bootstrap_import_history"])
def test_workbook_ingestion_matches_reference_merge(
    results, folders, data, query, folder
):
    tables = {name: read_rows(folders[folder], name) for name in TABLE_SCHEMAS}
    if query == "bootstrap_import_history":
        tables |= {"declarations": [], "import_history": []}
    files = read_deliveries(tables["workbooks"])
    workbook_rows = [row for file in files for row in file.lines.values()]
    tables["declarations"] += [
        row | {"line_id": -n} for n, row in enumerate(workbook_rows, 1)
    ]
    dtypes, expected_rows = run_sql(data(**tables), load_definition("merged_history"))
    result = results(query, folder)
    assert result.dtypes == dtypes and expected_rows
    assert_same_rows(result.rows, expected_rows)


def test_update_writes_outputs_and_is_idempotent(spark, data, tmp_path):
    days = ["2024/12/30", "2024/12/31", "2025/1/2", "2025/1/2", "someday", "2052/1/1"]
    folder = data(
        declarations=[line(decl_date=day) for day in days],
        import_history=[make_history_row(decl_date="2024-12-30")] * 2
        + [make_history_row(decl_date="n/a")],
        workbooks=[make_archive_row("2025/a.xlsx", make_workbook([line()]))],
    )
    first_rows = runs.update_import_history(spark, folder, str(tmp_path)).collect()
    outputs = Outputs(spark, str(tmp_path / "output"))
    assert (
        outputs.notes.items()
        >= {"old_rows": 2, "new_rows": 4, "stored_rows": 4}.items()
    )
    quarantine_df = spark.read.parquet(outputs.current("quarantine")).select(
        "decl_date", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        ("2052/1/1", "no_rate"),
        ("someday", "bad_date"),
    ]
    undated_rows = spark.read.parquet(outputs.current("history_quarantine")).collect()
    assert [row.decl_date for row in undated_rows] == ["n/a"]
    assert (
        outputs.notes.items()
        >= {"undated_history_rows": 1, "flagged_models": 0}.items()
    )
    export_df = read_csv(spark, outputs.current("history.csv"))
    assert export_df.columns == list(schemas.HISTORY) and export_df.count() == 4
    january_report = (
        to_local_path(outputs.current("report_1_2025")) / "imports_1_2025.xlsx"
    )
    sheet = xlsx.read_first_sheet(january_report.read_bytes())
    assert sheet[0] == (1, list(schemas.REPORT_COLUMNS)) and len(sheet) == 3

    entries_before = open_history_store(spark, tmp_path).entries
    assert_same_rows(
        runs.update_import_history(spark, folder, str(tmp_path)).collect(), first_rows
    )
    assert open_history_store(spark, tmp_path).entries == entries_before


def test_exported_history_can_bootstrap_new_store(spark, data, tmp_path):
    folder = data(
        declarations=[line(origin_country=None)], import_history=[make_history_row()]
    )
    first_run = make_history_job(spark, folder, tmp_path / "a", export=True).update()
    second_job = make_history_job(spark, folder, tmp_path / "b")
    export_path = Outputs(spark, str(tmp_path / "a/output")).current("history.csv")
    second_job.inputs = replace(second_job.inputs, earlier_history=export_path)
    assert_same_rows(second_job.update().history.collect(), first_run.history.collect())


def test_update_rewrites_only_affected_partitions(spark, data, tmp_path):
    lines = [line(decl_date="2025/1/6")]
    make_history_job(
        spark, data(declarations=lines, import_history=[make_history_row()]), tmp_path
    ).update()
    entries_before = open_history_store(spark, tmp_path).entries
    lines += [line(decl_date=day) for day in ("2025/1/6", "2025/1/7", "2025/2/1")]
    make_history_job(spark, data(declarations=lines), tmp_path).update()
    updated_store = open_history_store(spark, tmp_path)
    assert {
        name for name, _ in entries_before.items() & updated_store.entries.items()
    } == {"decl_year=2024/decl_month=12"}
    assert updated_store.read().count() == 4 and updated_store.mark() == date(
        2025, 2, 1
    )


@pytest.mark.parametrize("step", ["drift_outliers", "write_monthly_workbooks"])
def test_failed_run_leaves_committed_state_unchanged(
    spark, data, tmp_path, monkeypatch, step
):
    make_history_job(
        spark, data(import_history=[make_history_row()]), tmp_path
    ).update()
    job = make_history_job(spark.newSession(), data(declarations=[line()]), tmp_path)
    job.check_drift = job.export = True
    original_step = getattr(update, step)

    def failing_step(df, *args, **kwargs):
        if df.sparkSession is job.spark:
            raise OSError("storage is gone")
        return original_step(df, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(update, step, failing_step)
        job.update()
    assert days_and_quantities(open_history_store(spark, tmp_path)) == [
        ("2024-12-31", 2)
    ]
    assert Outputs(spark, job.output_dir).version == 1
    job.update()
    store = open_history_store(spark, tmp_path)
    assert days_and_quantities(store) == [("2024-12-31", 2), ("2025-01-06", 2)]
    assert len(store.superseded()) == 1


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a function that injects a one-time commit failure for a given folder and version."""
    original_commit = VersionedFolder.commit
    pending_failures = set()

    def commit_or_fail(folder: VersionedFolder, entries: dict, **metadata) -> None:
        if (
            key := (to_local_path(folder.folder.uri), folder.version + 1)
        ) in pending_failures:
            pending_failures.remove(key)
            raise OSError("storage is gone")
        original_commit(folder, entries, **metadata)

    monkeypatch.setattr(VersionedFolder, "commit", commit_or_fail)
    return lambda folder, version: pending_failures.add((folder, version))


def test_catch_up_recovers_from_failure_at_each_commit(
    spark, data, tmp_path, failing_commit
):
    def make_delivery(year: int, name: str, *lines: dict) -> dict:
        return make_archive_row(name, make_workbook(lines)) | {
            "delivered_at": datetime(year, 12, 31)
        }

    baseline = [line(decl_date=f"2024/12/{day}") for day in (30, 31)]
    folder = data(
        workbooks=[
            make_delivery(2023, "notes.xlsx", line()),
            make_delivery(2024, "2024/a.xlsx", *baseline),
            make_delivery(
                2025, "2025/b.xlsx", line(quantity=50), line(quantity=50), baseline[0]
            ),
            make_delivery(2025, "2025/c.xlsx"),
        ]
    )
    for subdir, version in (("output/staging", 2), ("history", 3), ("output", 3)):
        failing_commit(tmp_path / subdir, version)
        with pytest.raises(OSError, match="storage is gone"):
            runs.catch_up_deliveries(spark, folder, str(tmp_path))
        assert "report_12_2024" in Outputs(spark, str(tmp_path / "output")).entries
    assert sorted(runs.catch_up_deliveries(spark, folder, str(tmp_path)).collect()) == [
        (2023, 1, 0, None, 0, 0, 0, None),
        (2024, 1, 2, None, 2, 2, 0, "12_2024"),
        (2025, 2, 3, date(2024, 12, 31), 2, 3, 1, "1_2025"),
    ]
    outputs = Outputs(spark, str(tmp_path / "output"))
    assert [
        row.models for row in read_csv(spark, outputs.current("outliers")).collect()
    ] == ["QD"]
    assert [name for name in outputs.entries if "report" in name] == ["report_1_2025"]


def test_retry_after_history_commit_preserves_drift_alert(
    spark, data, tmp_path, failing_commit
):
    history = [make_history_row(decl_date=f"2024-12-{day}") for day in (30, 31)]
    make_history_job(
        spark, data(import_history=history), tmp_path, export=True
    ).update()
    job = make_history_job(spark, data(declarations=[line(quantity=50)]), tmp_path)
    job.check_drift = job.export = True
    failing_commit(tmp_path / "output", 2)
    with pytest.raises(OSError, match="storage is gone"):
        job.update()
    run = job.update()
    assert (
        run.figures.items()
        >= {"flagged_models": 1, "new_rows": 1, "stored_rows": 3}.items()
    )
    assert read_csv(spark, run.outputs.current("outliers")).count() == 1
    assert "report_1_2025" in run.outputs.entries and job.finish_stopped_run() is None
    superseded = {to_local_path(path).name for path in run.outputs.superseded()}
    assert (
        superseded >= {"history.csv", "report"}
        and "history_quarantine" not in superseded
    )


def test_update_parses_only_new_or_changed_files_and_prunes_old_partitions(
    spark, data, tmp_path
):
    def write_workbook(name: str, *days: str) -> Path:
        path = tmp_path / "in/2025" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(make_workbook([line(decl_date=day) for day in days]))
        return path

    inputs = Inputs(RuleFiles.in_folder(data()), workbooks=str(tmp_path / "in"))
    job = HistoryJob(
        spark, inputs, str(tmp_path / "history"), str(tmp_path / "out"), export=False
    )
    first_path = write_workbook("a.xlsx", "2024/11/1", "2025/1/6")
    write_workbook("b.xlsx").write_bytes(b"")
    write_workbook("c.xlsx", "someday")
    job.update()

    # Corrupt the file but preserve its size and mtime, so the test fails if it is parsed again.
    original_stat = first_path.stat()
    first_path.write_bytes(bytes(original_stat.st_size))
    os.utime(first_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_workbook("b.xlsx", "2025/1/7")
    write_workbook("c.xlsx", "2025/2/1", "2025/2/2")
    run = job.update()
    staging = Staging(spark, str(tmp_path / "out/staging"))
    assert (run.figures["new_rows"], staging.lines().count()) == (3, 5)
    assert staging.quarantine().isEmpty() and run.table("quarantine").isEmpty()
    scanned = {
        to_local_path(path).parent.name
        for path in staging.lines(date(2025, 1, 6)).inputFiles()
    }
    assert {"year_month=202501", "year_month=202502"} <= scanned
    assert "year_month=202411" not in scanned
    assert [
        to_local_path(path).name
        for path in open_history_store(spark, tmp_path).superseded()
    ] == ["decl_month=1"]


def test_staging_reloads_corrected_workbook_of_same_size(spark, tmp_path):
    path = tmp_path / "in/2025/a.xlsx"
    content = make_workbook([line()])
    path.parent.mkdir(parents=True)
    delivery_folder = DeliveryFolder(spark, str(tmp_path / "in"))
    staging = Staging(spark, str(tmp_path / "staging"))
    # Simulate an in-progress upload: the file is preallocated but has no content yet.
    path.write_bytes(bytes(len(content)))
    staging.follow(delivery_folder)
    assert (staging.lines().count(), staging.quarantine().count()) == (0, 1)

    path.write_bytes(content)
    for _ in range(2):
        staging.follow(delivery_folder)
        assert (
            staging.lines().count(),
            staging.quarantine().count(),
            staging.version,
        ) == (1, 0, 2)


def test_merge_limits_shuffles_and_handles_skewed_months_and_duplicates(
    session_with, data
):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monthly_rows = [
        make_history_row(decl_date=f"2024-{month:02}-01") for month in range(1, 6)
    ]
    df = read_dated_history(spark, data(import_history=monthly_rows))
    duplicated_df = df.selectExpr(
        "*", "explode(sequence(1, if(decl_month = 1, 2000, 1000))) AS number"
    )
    unique_df = duplicated_df.withColumn("hs_code", duplicated_df.number.cast("bigint"))

    merged_df, counts_df = merge_rows(
        unique_df, unique_df.filter("number <= 10"), rows_per_task=100
    )
    assert (
        get_query_plan(merged_df).count("Exchange") == 1 and merged_df.count() == 6000
    )
    assert min(counts_df.collect()) == (2024, 1, 2000, 10)
    partitions = (
        merged_df.selectExpr("decl_month", "spark_partition_id()").distinct().collect()
    )
    assert sum(month == 1 for month, _ in partitions) > 10

    merged_df, _ = merge_rows(unique_df, duplicated_df, rows_per_task=100)
    assert (
        get_query_plan(merged_df).count("Exchange") == 2 and merged_df.count() == 6005
    )


@pytest.mark.parametrize("as_csv", [False, True])
def test_migration_reconciles_all_rows_and_supports_later_updates(
    spark, data, tmp_path, as_csv
):
    days = ["2024-12-05", "2024-12-05 00:00:00", "2024-12-06T23:59:59.125", None, " "]
    bad_dates = [
        "2024-12-05 24:00:00",
        "2024-12-05 10:00",
        "2024-12-05 10:00:00.",
        "2024-02-30 00:00:00",
    ]
    rows = [
        make_history_row(decl_date=day, total_euro_amount=7) for day in days + bad_dates
    ]
    folder = data(import_history=rows, declarations=[line()])
    source_path = None
    if as_csv:
        source_path = str(tmp_path / "inherited.csv")
        write_csv(read_table(spark, folder, "import_history"), source_path)
    reconciliation_df = maintenance.take_over_history(
        spark, folder, str(tmp_path), source_path
    )
    assert sorted(reconciliation_df.collect()) == [
        ("", "bad_date", 4, 28),
        ("", "no_date", 2, 14),
        ("2024-12", "repeat", 1, 7),
        ("2024-12", "stored", 2, 14),
    ]
    outputs = Outputs(spark, str(tmp_path / "output"))
    assert list(outputs.notes.values()) == [9, 2, 1, 6, 2]
    quarantined_rows = spark.read.parquet(
        outputs.current("history_quarantine")
    ).collect()
    assert {
        row.decl_date for row in quarantined_rows if row.reason == "bad_date"
    } == set(bad_dates)
    assert (
        make_history_job(spark, folder, tmp_path).update().figures["stored_rows"] == 3
    )
    with pytest.raises(FileExistsError):
        maintenance.take_over_history(spark, folder, str(tmp_path), source_path)


def test_purge_is_idempotent_and_archives_deleted_rows(spark, data, tmp_path):
    seal = make_history_row(
        competitor="VORTA", detailed_description="A_SEAL_KIT", euros_unit_price=1500
    )
    rows = [seal, seal, seal | {"euros_unit_price": 1499}, seal | {"competitor": None}]
    folder = data(import_history=[*rows, make_history_row(decl_date="2024-01-01")])
    summary_df = maintenance.purge_history_spares(spark, folder, str(tmp_path))
    assert sorted(summary_df.collect()) == [
        (2024, 12, 1, 1, 10_000),
        (2024, 12, 4, 2, 20_000),
    ]
    assert maintenance.purge_history_spares(spark, folder, str(tmp_path)).isEmpty()
    store = open_history_store(spark, tmp_path)
    outputs = Outputs(spark, str(tmp_path / "output"))
    assert store.read().count() == 2 and store.drafts_by_partition()[
        2024, 1
    ].startswith("v000001")
    deleted_rows = (
        maintenance.purged_rows_table(spark, str(tmp_path / "output")).read().collect()
    )
    assert [row.detailed_description for row in deleted_rows] == ["A_SEAL_KIT"] * 3
    assert read_csv(spark, outputs.current("invalid_patterns")).first().rule_id == "6"


def test_each_purge_archives_deleted_rows_exactly_once(
    spark, data, tmp_path, failing_commit
):
    def purge(pattern: str) -> None:
        folder = data(model_catalog=[{"company": "Nordal", "spares_pattern": pattern}])
        rules = Rulebook.in_folder(spark, folder)
        maintenance.purge_spares(
            open_history_store(spark, tmp_path), rules, str(tmp_path / "output")
        )

    rows = [
        make_history_row(detailed_description=text) for text in ("KIT", "SEAL", "QD120")
    ]
    open_history_store(spark, tmp_path).replace(
        read_dated_history(spark, data(import_history=rows))
    )
    purge("KIT")
    failing_commit(tmp_path / "history", 3)
    with pytest.raises(OSError, match="storage is gone"):
        purge("SEAL")
    purge("SEAL")
    deleted_df = maintenance.purged_rows_table(spark, str(tmp_path / "output")).read()
    assert sorted(deleted_df["history_version", "detailed_description"].collect()) == [
        (1, "KIT"),
        (2, "SEAL"),
    ]


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    first_writer, second_writer = (
        VersionedFolder(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.commit({"a": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({"a": "second"})
    assert VersionedFolder(spark, str(tmp_path)).entries == {"a": "first"}


def test_replay_is_opt_in_and_preserves_rows_on_cutoff_date(spark, data, tmp_path):
    def make_input(quantity: int, *days: str) -> str:
        return data(
            declarations=[line(decl_date=day, quantity=quantity) for day in days]
        )

    make_history_job(
        spark,
        make_input(1, "2024/2/28", "2024/2/29", "2024/3/1", "2024/3/31"),
        tmp_path,
    ).update()
    job = make_history_job(spark, make_input(9, "2024/2/29", "2024/3/31"), tmp_path)
    assert job.update().figures["new_rows"] == 0
    expected = [("2024-02-28", 1), ("2024-02-29", 1), ("2024-03-31", 9)]
    job.update(replay_if_idle=True)
    assert days_and_quantities(open_history_store(spark, tmp_path)) == expected
    job.replay()
    assert days_and_quantities(open_history_store(spark, tmp_path)) == expected


def test_backfill_is_idempotent_and_skips_unaffected_partitions(spark, data, tmp_path):
    existing_row = make_history_row(
        indian_importer="BUYER ONE", foreign_exporter="NORDAL WORKS"
    )
    late_lines = [
        line(decl_date="2024/12/31"),
        *[line(decl_date="2024/12/1")] * 2,
        line(),
    ]
    history = [existing_row, existing_row, make_history_row(decl_date="2024-11-01")]
    folder = data(declarations=late_lines, import_history=history)
    first_summary = sorted(
        runs.backfill_late_lines(spark, folder, str(tmp_path)).collect()
    )
    assert first_summary == [(2024, 11, 1, 0, 1, 0), (2024, 12, 2, 1, 3, 10_000)]
    entries_before = open_history_store(spark, tmp_path).entries
    assert len(set(entries_before.values())) == 2
    second_summary = runs.backfill_late_lines(spark, folder, str(tmp_path)).collect()
    assert all(row.rows_inserted == 0 for row in second_summary)
    assert open_history_store(spark, tmp_path).entries == entries_before


def test_relabelling_updates_two_columns_and_is_idempotent(spark, data, tmp_path):
    rows = [
        make_history_row(comp_family="Kept"),
        make_history_row(
            models="Q",
            comp_types="Old",
            comp_family="Old",
            decl_date="?",
            decl_year=None,
        ),
        make_history_row(competitor=None, models=None, decl_month=1),
    ]
    folder = data(import_history=rows)
    assert sorted(
        maintenance.relabel_history(spark, folder, str(tmp_path)).collect()
    ) == [
        ("Nordal", "Q", "QD", 1, 10_000),
        ("Other", "", "Unknown_Company", 1, 10_000),
    ]
    assert maintenance.relabel_history(spark, folder, str(tmp_path)).isEmpty()
    table = SnapshotTable(
        spark, str(tmp_path / "flat_history"), schemas.FLAT_HISTORY, schemas.MONTH
    )
    assert table.version == 2
    assert set(table.read().select(*schemas.LABELS).collect()) == {
        ("Nordal", "QD", "Scroll", "Kept"),
        ("Nordal", "QD", "Old", "Fixed"),
        (None, "Unknown_Company", "Scroll", "Unknown_Family"),
    }


def test_restatement_rewrites_only_changed_partitions_and_is_idempotent(
    spark, data, tmp_path
):
    days = ["2024-12-31", "2025-03-01", "2030-01-01"]
    folder = data(import_history=[make_history_row(decl_date=day) for day in days])
    for expected in ([0, 1, 0], [0, 0, 0]):
        summary = sorted(
            maintenance.restate_history_euros(spark, folder, str(tmp_path)).collect()
        )
        assert [row.changed_rows for row in summary] == expected
        assert [row.euros_after for row in summary] == [10_000, 8_000, 10_000]
    versions = [
        entry[:7]
        for _, entry in sorted(open_history_store(spark, tmp_path).entries.items())
    ]
    assert versions == ["v000001", "v000002", "v000001"]


def test_update_removes_duplicates_created_by_restatement(spark, data, tmp_path):
    provisional = [
        make_history_row(decl_date="2025-03-01", total_euro_amount=euros)
        for euros in (1, 2)
    ]
    folder = data(import_history=[make_history_row(), *provisional])
    job = make_history_job(spark, folder, tmp_path)
    assert job.update().figures["stored_rows"] == 3
    maintenance.restate_history_euros(spark, folder, str(tmp_path))
    assert job.update().figures["stored_rows"] == 2
    assert (
        open_history_store(spark, tmp_path)
        .drafts_by_partition()[2024, 12]
        .startswith("v000001")
    )


def test_rebuild_writes_short_report(spark, data, tmp_path):
    runs.rebuild_history_by_tokens(
        spark, data(declarations=[line()] * 2), str(tmp_path / "out")
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    (report_path,) = to_local_path(outputs.current("report")).iterdir()
    sheet = xlsx.read_first_sheet(report_path.read_bytes())
    assert len(sheet) == 3 and len(sheet[0][1]) == 11
    assert read_csv(spark, outputs.current("history.csv")).columns == list(
        schemas.HISTORY
    )


def test_drift_check_accepts_boundary_values_and_clears_stale_outliers(
    spark, data, tmp_path
):
    def make_rows(model: str, *quantities: int) -> list[dict]:
        return [
            make_history_row(
                models=model, decl_date=f"2024-12-{31 - index}", quantity=quantity
            )
            for index, quantity in enumerate(quantities)
        ]

    history = [
        *make_rows("QD", 10, 20, 30),
        *make_rows("ZJ", 10, 20, 30),
        *make_rows("VMV300", 1),
    ]
    history += [
        *make_rows("ZJ...TC", 5, 5),
        make_history_row(decl_date="2024-09-30", quantity=9999),
    ]

    def get_flagged_models(**quantities: int) -> list[str]:
        lines = [
            line(detailed_description=text, quantity=n)
            for text, n in quantities.items()
        ]
        folder = data(declarations=lines, import_history=history)
        runs.check_batch_drift(spark, folder, str(tmp_path))
        outliers_df = read_csv(spark, Outputs(spark, str(tmp_path)).current("outliers"))
        assert len(outliers_df.columns) == 8
        return sorted(row.models for row in outliers_df.collect())

    assert get_flagged_models(QD=31, ZJ=9, VMV300=500, ZJ1TC=6) == [
        "QD",
        "ZJ",
        "ZJ...TC",
    ]
    assert get_flagged_models(QD=30, ZJ=10, ZJ1TC=5) == []


def test_resumed_update_ignores_uncommitted_files(spark, data, tmp_path):
    lines = [line(decl_date="2024/12/1", delivered_at=datetime(2024, 12, 20)), line()]
    summary = runs.resume_stopped_update(
        spark, data(declarations=lines), str(tmp_path)
    ).collect()
    assert [row.stored_rows for row in summary] == [1, 1]
    (uncommitted_path,) = open_history_store(spark, tmp_path).superseded()
    assert list(to_local_path(uncommitted_path).rglob("*.parquet"))
