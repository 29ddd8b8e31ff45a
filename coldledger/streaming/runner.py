"""Utilities for running streaming queries and feeding them from stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coldledger import schemas
from coldledger.runtime import session_defaults
from coldledger.sources.tables import nullify_non_finite

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under one directory.

    ``trigger`` is passed to Spark. By default a job processes all available data and then stops; a
    later job with the same root directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, **trigger):
        self.spark = spark
        self.root = root
        self._trigger = trigger or {"availableNow": True}

    @abstractmethod
    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on a streaming source."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def run(self, source_df: DataFrame) -> None:
        """Start the job and await termination. If one of its queries fails, all are stopped."""
        with session_defaults(self.spark, _stream_settings(self.spark)):
            queries = self.start(source_df)
            try:
                while not all([query.awaitTermination(1) for query in queries]):
                    pass
            finally:
                for query in queries:
                    query.stop()

    def append_to(self, name: str, df: DataFrame, *partition_by: str) -> StreamingQuery:
        """Append to the Parquet table ``name``. The file sink commits each batch exactly once."""
        writer = df.writeStream.format("parquet").option("path", f"{self.root}/{name}")
        return self._launch(name, writer.partitionBy(*partition_by))

    def for_each_batch(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``write_batch``, which must tolerate retries."""
        return self._launch(
            name, df.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_dir = f"{self.root}/_progress/{name}"
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**self._trigger)
            .start()
        )


def read_declaration_stream(spark: SparkSession, inbox: str, **options) -> DataFrame:
    """Stream declaration lines from the Parquet files that arrive in ``inbox``."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.DECLARATIONS))
    return nullify_non_finite(
        reader.options(**options).parquet(inbox), schemas.DECLARATIONS
    )


def _stream_settings(spark: SparkSession) -> dict[str, object]:
    return {
        # Without a watermark, state is unbounded and would outgrow the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        # File listing would otherwise launch one task per new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
    }


def delivery_batch_filters(df: DataFrame, num_batches: int) -> Iterator[Column]:
    """Yield filters that split a table into consecutive ``delivered_at`` ranges, earliest first."""
    min_ts, max_ts = df.agg(F.min("delivered_at"), F.max("delivered_at")).first()
    if min_ts is None:
        yield F.lit(True)
        return
    already_delivered = F.lit(False)
    for index in range(1, num_batches + 1):
        cutoff = max_ts - (max_ts - min_ts) * (num_batches - index) / num_batches
        within_cutoff = F.expr(f"delivered_at <= TIMESTAMP_NTZ'{cutoff}'")
        yield within_cutoff & ~already_delivered
        already_delivered = within_cutoff
