"""Read delivered workbooks from year folders. Their Chinese headers vary from file to file."""

import logging
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.runtime import broadcast_if_small, register_pickle_by_value
from coldledger.sources.sheets import (
    ContentLoader,
    decode_sheets,
    held_bytes,
    typed_cells,
)
from coldledger.sources.storage import Folder, list_files_on_executor, task_file_system

log = logging.getLogger(__name__)

_HEADERS_BY_COLUMN = {name: header for header, name in presets.HEADER_NAMES.items()}
TRADE_HEADERS = {name: _HEADERS_BY_COLUMN[name] for name in schemas.TRADE}

# Optional lookup table in a delivery folder, for files not stored at their delivery path.
SUBSTITUTES_DIR = "_substitutes"

# Decoding costs far more than reading, so partitions are smaller than in a regular scan.
BYTES_PER_TASK = 16 * 2**20

_LISTING_BATCH_SIZE = 10_000
_LISTING_SCHEMA = {
    "stored_path": "string",
    "file_size": "bigint",
    "modified_ms": "bigint",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def is_delivery(
    file_path: Column | str, years: Sequence[int] = presets.DELIVERY_YEARS
) -> Column:
    """Check whether a relative path is ``YEAR/NAME.xlsx`` (no subfolders) for one of ``years``."""
    year_pattern = "|".join(map(str, years))
    return F.regexp_like(file_path, F.lit(rf"\A({year_pattern})/[^/]+\.xlsx\z"))


class DeliveryFolder:
    """Lists and reads the workbooks in the year folders under a root path, using executors.

    Each file has a ``stored_path``, ``file_path`` (delivery path), ``file_size`` and
    ``modified_ms`` (modification time). Missing year folders are skipped. Following Spark's
    convention, so are files whose names start with a dot or an underscore, which lets an upload be
    renamed into place when it is complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        years: Sequence[int] = presets.DELIVERY_YEARS,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._years = sorted(set(years))
        if not self._folder.exists():
            raise FileNotFoundError(root)
        if skipped := [
            name for name in self._folder.find("[0-9]" * 4) if int(name) not in years
        ]:
            log.warning(
                "Skipping the folders %s, which are not among the years to read",
                skipped,
            )
        register_pickle_by_value()

    def listing(self) -> DataFrame:
        """List the files present at evaluation time, including empty ones, without opening them."""
        uri, years = self._folder.uri, self._years

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                (f"{years[index]}/{name}", size, modified_ms)
                for batch in batches
                for index in batch["id"].to_pylist()
                for name, size, modified_ms in list_files_on_executor(
                    f"{uri}/{years[index]}"
                )
                if not name.startswith((".", "_"))
            )
            for chunk in batched(entries, _LISTING_BATCH_SIZE):
                yield pa.record_batch(
                    dict(zip(_LISTING_SCHEMA, map(list, zip(*chunk))))
                )

        years_df = self._spark.range(len(years), numPartitions=len(years))
        return self._delivered(
            years_df.mapInArrow(list_files, schemas.to_ddl(_LISTING_SCHEMA))
        )

    def parse(self, files_df: DataFrame, num_bytes: int) -> DataFrame:
        """Run :func:`parse_deliveries` on files from :meth:`listing` totaling about ``num_bytes``.

        Each task loads one file at a time. Files removed since the listing produce no rows.
        """
        uri = self._folder.uri

        def read_files(batch: pa.RecordBatch) -> Iterator[bytes | None]:
            fs, root = task_file_system(uri)
            for path in batch["stored_path"].to_pylist():
                try:
                    with fs.open_input_stream(
                        f"{root}/{path}", compression=None
                    ) as stream:
                        yield stream.read()
                except FileNotFoundError:
                    yield None

        num_tasks = max(
            num_bytes // BYTES_PER_TASK, self._spark.sparkContext.defaultParallelism
        )
        return parse_deliveries(
            files_df.repartition(num_tasks, "stored_path"), contents=read_files
        )

    def stream(self) -> DataFrame:
        """Stream a :meth:`listing` row for each new path. Empty files produce no rows."""
        stream_df = (
            self._spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(
                recursiveFileLookup=True,
                pathGlobFilter="*.xlsx",
                maxFilesPerTrigger=100_000,
            )
            .options(ignoreMissingFiles=True)
            .load(f"{self._folder.uri}/{{{','.join(map(str, self._years))}}}")
        )
        files_df = stream_df.selectExpr(
            f"substr(path, {len(self._folder.uri) + 2}) AS stored_path",
            "length AS file_size",
            "unix_millis(modificationTime) AS modified_ms",
        )
        return self._delivered(files_df)

    def _delivered(self, files_df: DataFrame) -> DataFrame:
        path = F.col("stored_path")
        if self._folder.exists(SUBSTITUTES_DIR):
            reader = self._spark.read.schema("stored_path string, file_path string")
            path_mapping_df = reader.parquet(
                f"{self._folder.uri}/{SUBSTITUTES_DIR}/*.parquet"
            )
            files_df = files_df.join(
                broadcast_if_small(path_mapping_df), "stored_path", "left"
            )
            path = F.coalesce("file_path", path)
        return files_df.withColumn("file_path", path).filter(
            is_delivery("file_path", self._years)
        )


def file_status() -> Column:
    """Classify the source file of a decoded row as 'unreadable', 'no_header' or 'ok'."""
    has_header = F.size(F.array_except(F.lit(list(TRADE_HEADERS)), "lacking")) > 0
    return (
        F.when(F.isnotnull("damage"), "unreadable")
        .when(has_header, "ok")
        .otherwise("no_header")
    )


def parse_deliveries(
    files_df: DataFrame,
    extra_schema: schemas.Schema | None = None,
    contents: ContentLoader = held_bytes,
) -> DataFrame:
    """Return one row per file and one per line, with the 17 trade columns and a ``reason``.

    File metadata rows have a null ``sheet_row``. ``reason`` explains why a file or line is
    rejected, and is null if it is valid. Lines with no value in any trade column are dropped.
    ``extra_schema`` lists additional columns to read, which do not affect filtering or validation.
    """
    schema = {**schemas.TRADE, **(extra_schema or {})}
    has_value = F.isnotnull(F.array_max(F.slice("cells", 1, len(schemas.TRADE))))
    is_metadata_row = F.isnull("sheet_row")
    is_data_row = (F.col("sheet_row") > presets.TRADE_HEADER_ROW) & has_value
    typed_cols = typed_cells(schema)
    typed_cols["origin_country"] = F.when(
        _is_column_missing("origin_country"), ""
    ).otherwise(typed_cols["origin_country"])
    status = file_status()
    reason = F.when(
        is_metadata_row, F.when(status != "ok", F.concat_ws(": ", status, "damage"))
    )
    for name in presets.REQUIRED_NUMBERS:
        reason = reason.when(
            F.isnull(name) & ~_is_column_missing(name), f"no_number: {name}"
        )
    header_map = {name: _HEADERS_BY_COLUMN[name] for name in schema}
    return (
        decode_sheets(files_df, presets.TRADE_HEADER_ROW, header_map, contents=contents)
        .filter(is_metadata_row | is_data_row)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
    )


def _is_column_missing(name: str) -> Column:
    return F.array_contains("lacking", name)
