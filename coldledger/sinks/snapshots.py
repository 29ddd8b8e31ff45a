"""A partitioned Parquet table that can overwrite any set of partitions atomically."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.sinks.versions import VersionedFolder

Partition = tuple[int | str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SnapshotTable(VersionedFolder):
    """A table partitioned by low-cardinality integer or alphabetic values, such as months."""

    # Spark discovers Hive-style folder names as partitions, so it reads all drafts in one scan.
    DRAFT_PREFIX = "draft="

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: schemas.Schema,
        partition_by: Iterable[str],
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.partition_by = list(partition_by)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        if partitions is None:
            return self.scan(self.entries)
        selected_names = self.entries.keys() & map(self.partition_name, partitions)
        return self.scan({name: self.entries[name] for name in selected_names})

    def scan(self, entries: dict[str, str]) -> DataFrame:
        """Read the snapshot described by ``entries``, whether committed or only prepared."""
        if not entries:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs)
        reader = self.spark.read.schema(
            schemas.to_ddl({**self.schema, "draft": "string"})
        )
        paths = [
            f"{self.draft_folder(draft)}/{name}" for name, draft in entries.items()
        ]
        return (
            reader.options(basePath=self.folder.uri)
            .parquet(*paths)
            .selectExpr(*self.schema)
        )

    def prepare(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        *,
        dealt: bool = False,
    ) -> dict[str, str]:
        """Write ``df`` as the new content of the given partitions, or of the whole table.

        Returns the entries to :meth:`commit`; the data is invisible to readers until then. Set
        ``dealt`` if ``df`` is already repartitioned by the partition columns. Otherwise it is
        rebalanced, so a small partition gets one file and a large one is split across tasks.
        """
        draft = self.new_draft()
        df = df.selectExpr(*self.schema)
        df = df if dealt else df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(self.draft_folder(draft))
        segments = [
            self.DRAFT_PREFIX + draft,
            *(f"{name}=*" for name in self.partition_by),
        ]
        written = {
            path.partition("/")[2]: draft
            for path in self.folder.find("/".join(segments))
        }
        replaced = set(
            self.entries if partitions is None else map(self.partition_name, partitions)
        )
        return {
            name: old for name, old in self.entries.items() if name not in replaced
        } | written

    def replace(
        self, df: DataFrame, partitions: Sequence[Partition] | None = None
    ) -> None:
        """Prepare and commit in one call. An empty list of partitions is a no-op."""
        if partitions is None or partitions:
            self.commit(self.prepare(df, partitions), **self.notes)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert ``changes_df`` by key, treating changes that fail ``keep`` as deletes.

        The operation is idempotent and rewrites only the affected partitions. Keys must be
        non-null and must determine the partition.
        """
        changes_df = changes_df.persist()
        try:
            partitions = self.partitions_of(changes_df)
            unchanged_df = self.read(partitions).join(
                changes_df, list(keys), "left_anti"
            )
            upserts_df = changes_df if keep is None else changes_df.filter(keep)
            self.replace(
                unchanged_df.unionByName(upserts_df.selectExpr(*self.schema)),
                partitions,
            )
        finally:
            changes_df.unpersist()

    def drafts_by_partition(self) -> dict[Partition, str]:
        """Map each committed partition to the draft that contains it."""

        def parse_value(segment: str) -> int | str | None:
            text = segment.partition("=")[2]
            if text == _NULL_PARTITION:
                return None
            return text if text.isalpha() else int(text)

        return {
            tuple(map(parse_value, name.split("/"))): draft
            for name, draft in self.entries.items()
        }

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def partition_name(self, partition: Partition) -> str:
        """Return the Hive-style path of a partition, which is also its key in ``entries``."""
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in zip(self.partition_by, partition, strict=True)
        )


class ChangeLog(SnapshotTable):
    """A merge-on-read table for streaming updates scattered across the key space.

    Each batch writes only its own rows, and reads return the latest row for each key. Batches are
    periodically compacted into one.
    """

    BATCHES_PER_FOLD = 64

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: schemas.Schema,
        keys: Iterable[str],
    ):
        super().__init__(spark, root, {**schema, "batch_id": "int"}, ["batch_id"])
        self._columns = list(schema)
        self._keys = list(keys)

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch with one row per key, overwriting any earlier attempt at that batch."""
        entries = self.prepare(
            changes_df.withColumn("batch_id", F.lit(batch_id)), [(batch_id,)]
        )
        if len(entries) > self.BATCHES_PER_FOLD:
            entries = self.prepare(
                self._latest(entries).withColumn("batch_id", F.lit(-1))
            )
        self.commit(entries)

    def rows(self) -> DataFrame:
        """Return the latest committed row for each key."""
        return self._latest(self.entries)

    def _latest(self, entries: dict[str, str]) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._columns), "batch_id").alias("row")
        return self.scan(entries).groupBy(*self._keys).agg(latest_row).select("row.*")
