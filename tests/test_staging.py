"""Tests that the staging table stays in sync with the delivery folder. All workbooks are synthetic."""

import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from coldledger.plans.update import HistoryJob, Inputs, rebuild_by_tokens
from coldledger.runtime import checkpoint, run_concurrently
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.staging import Staging, first_load_to_compact
from coldledger.sources import storage
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.rule_files import RuleFiles
from coldledger.streaming.jobs import WorkbookStaging
from tests.helpers import assert_same_rows, line, to_local_path
from tests.odd_tables import make_workbook


class LandingDirectory:
    """A test delivery folder that tracks the expected line quantities for each file."""

    def __init__(self, spark, root: Path):
        self.year = root / "2025"
        self.year.mkdir(parents=True)
        self.folder = DeliveryFolder(spark, str(root), [2025])
        self.quantities: dict[str, tuple[int, ...]] = {}

    def deliver(self, name: str, *quantities: int, **overrides) -> None:
        """Write a workbook with one line per quantity, or a truncated file if none are given."""
        content = make_workbook(
            [line(quantity=quantity, **overrides) for quantity in quantities]
        )
        (self.year / f"{name}.xlsx").write_bytes(
            content if quantities else content[:99]
        )
        self.quantities[name] = quantities

    def rename(self, name: str, new_name: str) -> None:
        (self.year / f"{name}.xlsx").rename(self.year / f"{new_name}.xlsx")
        self.quantities[new_name] = self.quantities.pop(name)

    def withdraw(self, name: str) -> None:
        (self.year / f"{name}.xlsx").unlink()
        del self.quantities[name]

    def assert_mirrored_by(self, staging: Staging) -> None:
        visible_names = (name for name in self.quantities if not name.startswith("_"))
        quantities_by_path = {
            f"2025/{name}.xlsx": self.quantities[name] for name in visible_names
        }
        staged_df = staging.lines()["file_path", "quantity"].union(
            staging.quarantine()["file_path", "quantity"]
        )
        expected = [
            (path, qty)
            for path, quantities in quantities_by_path.items()
            for qty in quantities or [None]
        ]
        assert Counter(map(tuple, staged_df.collect())) == Counter(expected)


@pytest.fixture
def inbox(spark, tmp_path) -> LandingDirectory:
    return LandingDirectory(spark, tmp_path / "in")


def test_staging_syncs_renamed_deleted_overwritten_and_restored_files(
    spark, inbox, tmp_path
):
    def sync_and_verify() -> tuple[int, int]:
        staging = Staging(spark, str(tmp_path / "staging"))
        changes = staging.follow(inbox.folder)
        inbox.assert_mirrored_by(staging)
        return changes["added_files"], changes["removed_files"]

    for quantity, name in enumerate("abcde"):
        inbox.deliver(name, quantity, quantity)
    inbox.deliver("broken")
    assert sync_and_verify() == (6, 0)
    inbox.rename("a", "january")
    inbox.rename("b", "_hidden")
    inbox.deliver("c")
    inbox.withdraw("broken")
    assert sync_and_verify() == (2, 4)
    # The restored file has the same size and modification time as when it was first staged.
    inbox.rename("_hidden", "b")
    inbox.deliver("c", 7)
    assert (sync_and_verify(), sync_and_verify()) == ((2, 1), (0, 0))
    for name in list(inbox.quantities):
        inbox.withdraw(name)
    assert (
        sync_and_verify() == (0, 5)
        and Staging(spark, str(tmp_path / "staging")).entries == {}
    )


def test_file_count_and_commit_size_stay_bounded_after_fifty_loads(
    spark, inbox, tmp_path
):
    rng = random.Random(0)
    staging = Staging(spark, str(tmp_path / "staging"))
    for i in range(60):
        inbox.deliver(f"old{i}", i)
    for load in range(50):
        inbox.deliver(f"new{load}", *range(load % 4))
        random_file = rng.choice(sorted(inbox.quantities))
        if load % 3 == 1:
            inbox.withdraw(random_file)
        elif load % 6 == 2:
            inbox.rename(random_file, f"moved{load}")
        staging.follow(inbox.folder)
        assert (
            len({load_no for load_no, *_ in staging.drafts_by_partition()})
            <= Staging.MAX_LOADS
        )
        if load == 20:
            inbox.assert_mirrored_by(staging)
            assert staging.drafts_by_partition()[1, "loaded", 202501].startswith(
                "v000001"
            )
    inbox.assert_mirrored_by(staging)
    assert staging.files().count() == len(inbox.quantities)
    assert len(staging.lines().inputFiles()) <= Staging.MAX_LOADS
    assert (
        max(path.stat().st_size for path in (tmp_path / "staging/_commits").iterdir())
        < 4000
    )


@given(st.lists(st.integers(0, 10**9), max_size=80), st.integers(1, 8))
def test_compaction_bounds_load_count_for_any_load_sizes(sizes, max_loads):
    assert all(
        len(loads) <= max_loads for loads, _ in simulate_compaction(sizes, max_loads)
    )


def test_compaction_has_low_write_amplification_for_equal_loads():
    assert (
        sum(
            rewritten
            for _, rewritten in simulate_compaction([1] * 1000, Staging.MAX_LOADS)
        )
        < 6 * 1000
    )


def simulate_compaction(sizes: list[int], max_loads: int):
    """Yield the remaining loads and the size of the rewritten data after each load."""
    loads = {}
    for load_no, size in enumerate(sizes):
        loads[load_no] = size
        first_load = first_load_to_compact(loads, 0, max_loads)
        if first_load is not None:
            loads[first_load] = sum(
                loads.pop(load) for load in list(loads) if load >= first_load
            )
        yield loads, loads.get(first_load, 0)


def test_lists_large_folder_fully_and_skips_files_deleted_after_listing(spark, inbox):
    for i in range(25_000):
        (inbox.year / f"{i}.xlsx").touch()
    listing_df = checkpoint(inbox.folder.listing())
    assert listing_df.select("stored_path").distinct().count() == 25_000
    (inbox.year / "1.xlsx").unlink()
    parsed_df = inbox.folder.parse(listing_df.filter("stored_path RLIKE '/[12][.]'"), 0)
    assert [row.file_path for row in parsed_df.collect()] == ["2025/2.xlsx"]


def test_remote_storage_listing_matches_local_listing(tmp_path, monkeypatch):
    (tmp_path / "2025/deeper").mkdir(parents=True)
    for size, name in enumerate(
        ["empty.xlsx", "two words.xlsx", "一月%20.xlsx", "deeper/a.xlsx"]
    ):
        (tmp_path / "2025" / name).write_bytes(b"x" * size)
    original_resolver = storage.task_file_system
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())

    def resolve_file_system(uri: str) -> tuple:
        return (
            (remote_fs, uri.removeprefix("store:"))
            if uri.startswith("store:")
            else original_resolver(uri)
        )

    with monkeypatch.context() as patch:
        patch.setattr(storage, "task_file_system", resolve_file_system)
        files_2025, files_2022 = (
            sorted(storage.list_files_on_executor(f"store:{year}"))
            for year in (2025, 2022)
        )
    assert files_2025 == sorted(storage.list_files_on_executor(f"file:{tmp_path}/2025"))
    assert [size for _, size, _ in files_2025] == [0, 1, 2] and files_2022 == []


def test_rebuild_over_existing_output_matches_fresh_rebuild(
    spark, data, inbox, tmp_path
):
    inputs = Inputs(RuleFiles.in_folder(data()), workbooks=str(tmp_path / "in"))
    rebuild_existing, rebuild_fresh = (
        partial(rebuild_by_tokens, spark, inputs, str(tmp_path / n)) for n in "ab"
    )
    inbox.deliver("a", 1, 2)
    inbox.deliver("february", 3, decl_date="2025/2/2")
    assert rebuild_existing().count() == 3
    inbox.rename("a", "january")
    inbox.withdraw("february")
    actual, expected = (
        df.collect() for df in run_concurrently(spark, rebuild_existing, rebuild_fresh)
    )
    assert_same_rows(actual, expected)
    report_dir = to_local_path(Outputs(spark, str(tmp_path / "a")).current("report"))
    assert len(actual) == 2 and [path.name for path in report_dir.iterdir()] == [
        "imports_1_2025.xlsx"
    ]


def test_update_computes_batch_and_medians_from_current_files(
    spark, data, inbox, tmp_path
):
    inputs = Inputs(RuleFiles.in_folder(data()), workbooks=str(tmp_path / "in"))
    for name, weight in (("a", 10), ("b", 20), ("c", 900)):
        inbox.deliver(name, weight, quantity_units="KGS")
    Staging(spark, str(tmp_path / "out/staging")).follow(inbox.folder)
    inbox.rename("a", "january")
    inbox.withdraw("c")
    job = HistoryJob(
        spark, inputs, str(tmp_path / "history"), str(tmp_path / "out"), export=False
    )
    assert [row.quantity for row in job.update().table("batch").collect()] == [15, 15]


def test_stream_stages_incrementally_and_resyncs_on_rename_and_completion(
    spark, inbox, tmp_path
):
    def process_file(name: str, batch_id: int) -> None:
        job.record(
            inbox.folder.listing().filter(f"stored_path = '2025/{name}.xlsx'"), batch_id
        )

    job = WorkbookStaging(spark, str(tmp_path / "job"), inbox.folder)
    inbox.deliver("a", 1)
    inbox.deliver("unannounced", 2, 3)
    for _ in range(2):
        process_file("a", 1)
    assert [row.quantity for row in job.result().collect()] == [1]
    inbox.rename("a", "january")
    process_file("january", 2)
    inbox.assert_mirrored_by(job.table())

    job.run(inbox.folder.stream())
    inbox.withdraw("january")
    inbox.deliver("unannounced", 4)
    job.run(inbox.folder.stream())
    inbox.assert_mirrored_by(job.table())
