"""The history table, which is the only state carried over between runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldledger import schemas
from coldledger.operators.incremental import (
    DateWindow,
    find_new_rows,
    get_latest_date,
    merge_rows,
)
from coldledger.sinks.snapshots import SnapshotTable


class HistoryStore(SnapshotTable):
    """Enriched rows partitioned by year and month. A merge rewrites only the affected months.

    ``initial_df`` holds existing history from another source. It is read in place of the store
    until the first commit, which migrates it.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial_df: DataFrame | None = None
    ):
        super().__init__(spark, root, schemas.HISTORY, schemas.MONTH)
        self._opening = initial_df

    def rows(self) -> DataFrame:
        """Return the current history, or an empty DataFrame if there is none yet."""
        return self.read() if self.version or self._opening is None else self._opening

    def mark(self) -> date | None:
        """Return the high-water mark (latest date). For a stored history, read only its last month."""
        months = self.drafts_by_partition()
        return get_latest_date(self.read([max(months)]) if months else self.rows())

    def prepare_merge(
        self, batch: DataFrame, replacing: DateWindow | None = None
    ) -> tuple[dict[str, str], DataFrame]:
        """Write the deduplicated union of the history and a batch, without committing it.

        Existing rows dated within ``replacing`` are dropped. Months that were not last written by
        a merge may contain duplicates, so they are rewritten as well. Returns the entries to
        commit, and the ``old_rows`` and ``batch_rows`` input counts for each rewritten month.
        """
        months = None
        if self.version:
            merged = self.notes.get("merged_drafts", [])
            months = {
                month
                for month, draft in self.drafts_by_partition().items()
                if draft not in merged
            }
            months.update(
                self.partitions_of(batch), replacing.months() if replacing else ()
            )
        existing_df = self.rows() if months is None else self.read(months)
        if replacing:
            existing_df = existing_df.filter(~replacing.holds("decl_date"))
        merged, input_counts_df = merge_rows(existing_df, batch)
        return self.prepare(merged, months, dealt=True), input_counts_df

    def commit_merge(self, entries: dict[str, str], **notes) -> None:
        """Commit the entries returned by :meth:`prepare_merge`."""
        self.commit(entries, merged_drafts=sorted(set(entries.values())), **notes)

    def lacking(self, batch: DataFrame) -> DataFrame:
        """Return the distinct rows of a batch that are not in the stored history."""
        return find_new_rows(batch, self.read(self.partitions_of(batch)))

    def insert(self, rows: DataFrame, **notes) -> None:
        """Insert rows already known to be new. Months without new rows are not rewritten."""
        if months := self.partitions_of(rows):
            entries = self.prepare(self.read(months).unionByName(rows), months)
            self.commit(entries, **self.notes | notes)

    def take_over_opening(self) -> None:
        """Commit the initial rows without deduplication, unless a history is already stored."""
        if not self.version:
            self.replace(self.rows())
