"""Staging table for the workbooks in a delivery folder, so that each file is parsed only once."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.dates import parse_trade_date
from coldledger.runtime import broadcast_if_small, checkpoint_with_metrics
from coldledger.sinks.snapshots import SnapshotTable
from coldledger.sources.deliveries import BYTES_PER_TASK, DeliveryFolder

log = logging.getLogger(__name__)

_REVISION_SCHEMA = {"file_size": "bigint", "modified_ms": "bigint"}
_FILE_SCHEMA = {"stored_path": "string", "file_path": "string", **_REVISION_SCHEMA}
_PARTITION_SCHEMA = {"load_no": "int", "outcome": "string", "year_month": "int"}
STAGING_SCHEMA = {
    **_FILE_SCHEMA,
    "sheet_row": "int",
    **schemas.TRADE,
    "decl_day": "date",
    "reason": "string",
    "removed_from": "int",
    **_PARTITION_SCHEMA,
}
_OUTCOMES_SQL = """
    CASE WHEN sheet_row IS NULL AND reason IS NULL THEN array('file')
         WHEN sheet_row IS NULL THEN array('file', 'quarantined')
         WHEN reason IS NULL THEN array('loaded')
         ELSE array('quarantined') END
"""
# A file's contribution to the size of a load. The fixed overhead is there because even an empty
# file has rows in the table.
_FILE_WEIGHT_SQL = "file_size + 1024"


class Staging(SnapshotTable):
    """Mirrors a delivery folder through incremental loads.

    A file is identified by its path, size and modification time. One commit stores the new files
    with their loaded and quarantined rows, and a tombstone for each staged file that no longer
    exists. Renaming, overwriting, deleting or restoring a workbook therefore gives the same result
    as a full reload of the folder.

    Loads are compacted when there are more than ``MAX_LOADS``, or when most of their data has been
    removed. That bounds the number of paths that a run reads and the size of a commit.
    """

    MAX_LOADS = 8

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, STAGING_SCHEMA, _PARTITION_SCHEMA)

    def follow(self, folder: DeliveryFolder) -> dict[str, int]:
        """Sync the whole folder, and return the ``added_files`` and ``removed_files`` counts."""
        return self._reconcile(
            folder, folder.listing(), self.files() if self.version else None
        )

    def add(self, folder: DeliveryFolder, files_df: DataFrame) -> dict[str, int]:
        """Sync only the given files, without listing the folder.

        Falls back to a full sync if a file has the same size and modification time as a staged
        file at another path, since it may have been renamed.
        """
        staged_df = self.files()
        incoming_df = broadcast_if_small(files_df)
        revisions_df = incoming_df.selectExpr(
            *_REVISION_SCHEMA, "stored_path AS new_path"
        )
        if (
            not staged_df.join(revisions_df, list(_REVISION_SCHEMA))
            .filter("stored_path != new_path")
            .isEmpty()
        ):
            return self.follow(folder)
        return self._reconcile(
            folder, files_df, staged_df.join(incoming_df, "stored_path", "semi")
        )

    def files(self) -> DataFrame:
        """Return the staged files, each with the ``load_no`` partition that contains its rows."""
        return self._current("file").select(*_FILE_SCHEMA, "load_no")

    def lines(self, after: date | None = None) -> DataFrame:
        """Return the loaded lines. If ``after`` is given, read only later and undated lines."""
        lines_df = self._current("loaded", after and after.year * 100 + after.month)
        if after:
            lines_df = lines_df.filter(f"decl_day > DATE'{after}' OR decl_day IS NULL")
        return lines_df.selectExpr(
            "stored_path", "file_path", "sheet_row", *schemas.TRADE
        )

    def quarantine(self) -> DataFrame:
        """Return unreadable files and invalid rows, with their delivery path and failure reason."""
        quarantined_df = self._current("quarantined")
        return quarantined_df.selectExpr(
            "file_path", "sheet_row", "reason", *schemas.TRADE
        )

    def _reconcile(
        self, folder: DeliveryFolder, listing_df: DataFrame, staged_df: DataFrame | None
    ) -> dict[str, int]:
        """Detect and measure file changes in one job, then write them in a second."""
        changes_df = listing_df.selectExpr(
            *_FILE_SCHEMA, "true AS is_listed", "int(NULL) AS removed_from"
        )
        if staged_df is not None:
            existing_df = staged_df.withColumnRenamed("load_no", "removed_from")
            joined_df = changes_df.drop("removed_from").join(
                existing_df, list(_FILE_SCHEMA), "full"
            )
            changes_df = joined_df.filter("is_listed IS NULL OR removed_from IS NULL")
        changes_df, metrics = checkpoint_with_metrics(
            changes_df,
            added_files=F.expr("if(is_listed, 1, 0)"),
            removed_files=F.expr("if(is_listed, 0, 1)"),
            added=F.expr(f"if(is_listed, {_FILE_WEIGHT_SQL}, 0)"),
            removed=F.expr(f"if(is_listed, 0, {_FILE_WEIGHT_SQL})"),
        )
        log.info(
            "Staging %(added_files)d files; %(removed_files)d left or changed", metrics
        )
        if metrics["added"] or metrics["removed"]:
            self._store(folder, changes_df, metrics["added"], metrics["removed"])
        self._fold_if_due()
        return {name: metrics[name] for name in ("added_files", "removed_files")}

    def _store(
        self,
        folder: DeliveryFolder,
        changes_df: DataFrame,
        added_size: int,
        removed_size: int,
    ) -> None:
        load_no = self.version + 1
        df = _explode_outcomes(folder.parse(changes_df.filter("is_listed"), added_size))
        if removed_size:
            tombstones_df = changes_df.filter("is_listed IS NULL").withColumn(
                "outcome", F.lit("removed")
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        # Rebalancing would coalesce all the months of a small load into a single task.
        if is_small := added_size < BYTES_PER_TASK:
            parallelism = self.spark.sparkContext.defaultParallelism
            df = df.repartition(parallelism, "outcome", "year_month")
        self.commit(
            self.prepare(
                df.withColumn("load_no", F.lit(load_no)), partitions=[], dealt=is_small
            ),
            weights=self.notes.get("weights", {}) | {str(load_no): added_size},
            removed_weight=self.notes.get("removed_weight", 0) + removed_size,
        )

    def _fold_if_due(self) -> None:
        """Compact the newer loads if needed, dropping their removed files and matching tombstones."""
        stored_sizes = self.notes.get("weights", {})
        removed_size = self.notes.get("removed_weight", 0)
        partitions = list(self.drafts_by_partition())
        load_sizes = {
            load_no: stored_sizes.get(str(load_no), 0) for load_no, *_ in partitions
        }
        first_load = first_load_to_compact(load_sizes, removed_size, self.MAX_LOADS)
        if first_load is None:
            return
        to_compact = [
            partition for partition in partitions if partition[0] >= first_load
        ]
        tombstones_df = self._stored("removed").filter(
            f"load_no >= {first_load} AND removed_from < {first_load}"
        )
        df = self._without_removed(self.read(to_compact).filter("outcome != 'removed'"))
        entries = self.prepare(
            df.unionByName(tombstones_df).withColumn("load_no", F.lit(first_load)),
            to_compact,
        )

        (compacted_size,) = (
            df.filter("outcome = 'file'")
            .selectExpr(f"coalesce(sum({_FILE_WEIGHT_SQL}), 0)")
            .first()
        )
        older_sizes = {
            str(load_no): size
            for load_no, size in load_sizes.items()
            if load_no < first_load
        }
        purged_size = (
            sum(load_sizes.values()) - sum(older_sizes.values()) - compacted_size
            if older_sizes
            else removed_size
        )
        self.commit(
            entries,
            weights=older_sizes | {str(first_load): compacted_size},
            removed_weight=removed_size - purged_size,
        )

    def _current(self, outcome: str, first_month: int | None = None) -> DataFrame:
        return self._without_removed(self._stored(outcome, first_month))

    def _without_removed(self, df: DataFrame) -> DataFrame:
        if all(outcome != "removed" for _, outcome, _ in self.drafts_by_partition()):
            return df
        tombstones_df = self._stored("removed").selectExpr(
            "stored_path", "removed_from AS load_no"
        )
        return df.join(
            broadcast_if_small(tombstones_df), tombstones_df.columns, "left_anti"
        )

    def _stored(self, outcome: str, first_month: int | None = None) -> DataFrame:
        return self.read(
            (load_no, partition_outcome, month)
            for load_no, partition_outcome, month in self.drafts_by_partition()
            if partition_outcome == outcome
            and (month is None or month >= (first_month or 0))
        )


def first_load_to_compact(
    load_sizes: dict[int, int], removed_size: int, max_loads: int
) -> int | None:
    """Return the load number from which to compact, or None if no compaction is needed.

    A load is skipped while it is larger than all newer loads combined. The bulk of the table is
    therefore rewritten only when the table has doubled, or half of its data has been removed.
    """
    loads = sorted(load_sizes)
    remaining_size = sum(load_sizes.values())
    if loads and 2 * removed_size > remaining_size:
        return loads[0]
    if len(loads) <= max_loads:
        return None
    for load_no in loads[: max_loads - 1]:
        remaining_size -= load_sizes[load_no]
        if load_sizes[load_no] <= remaining_size:
            return load_no
    return loads[max_loads - 1]


def _explode_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files and lines into one row for each ``outcome`` partition they belong in."""
    month = "if(outcome = 'loaded', year(decl_day) * 100 + month(decl_day), NULL) AS year_month"
    day = parse_trade_date("decl_date")
    outcome = F.explode(F.expr(_OUTCOMES_SQL))
    exploded_df = parsed_df.select("*", day.alias("decl_day"), outcome.alias("outcome"))
    return exploded_df.selectExpr("*", month)
