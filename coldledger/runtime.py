"""Spark session utilities: shared scratch space, size-checked broadcasts and code serialization."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from coldledger.sources.storage import Folder

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20

_COMMON_SUBDIR = "coldledger"
# Config key for the subdirectory of the shared folder where a session stages its tables.
_STAGE_SUBDIR_KEY = "coldledger.stage.part"


def build_session(
    name: str = "coldledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: dict[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="coldledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(
    spark: SparkSession, prefix: str, subdir: str = _COMMON_SUBDIR
) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{shared_folder(spark)}/{subdir}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame like :func:`checkpoint`, but as Parquet to allow column pruning."""
    spark = df.sparkSession
    path = path or scratch_folder(
        spark, "stage", spark.conf.get(_STAGE_SUBDIR_KEY, _COMMON_SUBDIR)
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`stage` wrote in this scope without an explicit path.

    They live in a temporary folder owned by the scope, so results that depend on them must be
    saved before it exits. Job outputs are retained, even in the scratch space. A nested scope
    defers cleanup of its tables to the outer one.
    """
    with (
        Folder(spark, shared_folder(spark)).temporary(_COMMON_SUBDIR) as subdir,
        session_defaults(spark, {_STAGE_SUBDIR_KEY: subdir}),
    ):
        yield


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join, and broadcast it only if it is within the size limits.

    Tasks measure the size while checkpointing, so nothing is collected before its size is known.
    Larger inputs get a sort-merge join hint, which lets adaptive execution split skewed keys.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, rows=F.lit(1), bytes=_row_bytes(df)
    )
    if (
        metrics["rows"] <= MAX_BROADCAST_ROWS
        and metrics["bytes"] <= MAX_BROADCAST_BYTES
    ):
        return F.broadcast(checkpointed_df)
    return checkpointed_df.hint("merge")


def checkpoint_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Return a :func:`checkpoint` of ``df`` and the sum of each metric, computed in one job."""
    observation = Observation()
    totals = (
        F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in metrics.items()
    )
    return checkpoint(df.observe(observation, *totals)), observation.get


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect a rule table to build expressions from, or return None above the broadcast limits.

    The first fetch is bounded: for a row larger than its share of the byte limit, it returns only
    the size. A second fetch is needed only if the table has such rows.
    """
    row_size = _row_bytes(df)
    small_row = F.when(
        row_size <= MAX_BROADCAST_BYTES // max(MAX_BROADCAST_ROWS, 1), F.struct("*")
    )
    head = df.select(row_size, small_row).take(MAX_BROADCAST_ROWS + 1)
    if (
        len(head) > MAX_BROADCAST_ROWS
        or sum(size for size, _ in head) > MAX_BROADCAST_BYTES
    ):
        return None
    rows = [row for _, row in head]
    return df.collect() if None in rows else rows


def _row_bytes(df: DataFrame) -> Column:
    sizes = (_byte_size_sql(quoted(field.name), field.dataType) for field in df.schema)
    return F.expr(" + ".join(sizes))


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of a value, in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        sizes = (
            _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
        return " + ".join(["8L", *sizes])
    if isinstance(dtype, MapType):
        keys_size = _byte_size_sql(f"map_keys({expr})", ArrayType(dtype.keyType))
        return f"{keys_size} + {_byte_size_sql(f'map_values({expr})', ArrayType(dtype.valueType))}"
    if isinstance(dtype, ArrayType):
        item_size = _byte_size_sql("item", dtype.elementType)
        return (
            f"coalesce(aggregate({expr}, 8L, (total, item) -> total + {item_size}), 8L)"
        )
    return "8L"


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores by a unique key, ahead of a step that fans out rows.

    Adaptive execution sizes tasks by input bytes, so it would give such a step too few tasks.
    """
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, F.xxhash64(key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
