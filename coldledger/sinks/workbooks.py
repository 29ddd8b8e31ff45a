"""Workbook writers that run on executors."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.operators.dealing import repartition_by_month
from coldledger.runtime import register_pickle_by_value
from coldledger.sources import xlsx
from coldledger.sources.deliveries import is_delivery
from coldledger.sources.storage import Folder, exists_on_executor, write_on_executor

# A month with more rows than this is split across several tasks, each writing its own file.
ROWS_PER_WORKBOOK = 100_000

# Hadoop file systems reject empty names and colons, and hide names that start with a dot or an
# underscore. A bare year and the id-based fallback names are reserved.
_UNSAFE_PATH_PATTERN = (
    r"(\A|/)([/._]|\z)|[:\x00-\x1f]|\A\d{4}\z|(\A|/)@-?\d+\.xlsx(/|\z)"
)
_UNSAFE_OR_NON_ASCII_PATTERN = _UNSAFE_PATH_PATTERN + r"|\P{ASCII}"

# The name limit is the usual 255 bytes, minus the five that a checksum file's name adds. The path
# limit leaves room for a root prefix within a 1,024-byte object store key.
_MAX_NAME_BYTES = 250
_MAX_PATH_BYTES = 800


def write_monthly_workbooks(
    rows: DataFrame,
    columns: Sequence[str],
    path: str,
    *,
    sizes: DataFrame | None = None,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
    sheet_limit: int = xlsx.MAX_SHEET_ROWS,
) -> int:
    """Write each month's rows to ``imports_<month>_<year>.xlsx``; return the number of files.

    A large month is split into further files suffixed ``_part2``, ``_part3`` and so on. Rows are
    assigned to parts by their hash and input partition id, which spreads even duplicate rows and
    is deterministic across task retries. ``sizes`` may supply a precomputed ``count`` per month.

    Spark does the sorting, so Python holds only one batch and one compressed file in memory.
    """
    folder = Folder(rows.sparkSession, path)
    folder.create()
    uri = folder.uri

    if sizes is None:
        sizes = rows.groupBy(*schemas.MONTH).count()
    month_counts = sizes.select(*schemas.MONTH, "count").dropna().collect()
    partitioned_df = repartition_by_month(
        rows.dropna(subset=list(schemas.MONTH)).select(*columns),
        {(year, month): count for year, month, count in month_counts},
        F.hash(*columns).cast("bigint") + F.spark_partition_id(),
        rows_per_workbook,
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *schemas.MONTH, "part", *map(F.asc_nulls_last, columns)
    )
    stem = "'imports_' || decl_month || '_' || decl_year || if(part > 0, '_part' || (part + 1), '')"
    output_df = sorted_df.select(*columns, F.expr(stem).alias("stem"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in groupby(
            _split_batches_by_file(batches, sheet_limit - 1), itemgetter(0)
        ):
            write_on_executor(
                uri, name, xlsx.write_table(columns, map(itemgetter(1), chunks))
            )
            yield pa.record_batch({"files": [1]})

    register_pickle_by_value()
    return _count_files(output_df.mapInArrow(write_partition, "files bigint"))


def assign_stored_paths(archive_df: DataFrame) -> DataFrame:
    """Return each archived workbook's id and ``file_path`` with a safe, unique ``stored_path``.

    The stored path is the ``file_path``, unless that is duplicated, collides with another file's
    folder, escapes the root, or cannot be stored or listed. Such a file falls back to a name based
    on its id, and stays in its year folder if it was a delivery.
    """
    system = getattr(archive_df.sparkSession._jvm, "java.lang.System")
    unsafe_pattern = (
        _UNSAFE_PATH_PATTERN
        if system.getProperty("sun.jnu.encoding") == "UTF-8"
        else _UNSAFE_OR_NON_ASCII_PATTERN
    )
    segments = "split(file_path, '/')"
    is_too_long = F.expr(
        f"octet_length(file_path) > {_MAX_PATH_BYTES}"
        f" OR exists({segments}, name -> octet_length(name) > {_MAX_NAME_BYTES})"
    )
    is_valid_path = ~is_too_long & ~F.col("file_path").rlike(unsafe_pattern)

    prefixes_df = archive_df.filter(~is_too_long).selectExpr(
        "file_path",
        f"explode(transform({segments}, (_, i) -> substring_index(file_path, '/', i + 1))) AS place",
    )
    collisions_df = (
        prefixes_df.groupBy("place")
        .agg(F.expr("count(*) > 1 AND bool_or(place = file_path) AS is_contested"))
        .filter("is_contested")
    )
    year_prefix = F.when(
        is_delivery("file_path"), F.substring("file_path", 1, 5)
    ).otherwise("")
    fallback_path = F.format_string("%s@%d.xlsx", year_prefix, "workbook_id")
    stored_path = F.when(
        is_valid_path & F.isnull("is_contested"), F.col("file_path")
    ).otherwise(fallback_path)
    joined_df = archive_df.join(collisions_df, F.expr("file_path = place"), "left")
    return joined_df.select(
        "workbook_id", "file_path", stored_path.alias("stored_path")
    )


def restore_files(files_df: DataFrame, root: str, *, overwrite: bool = False) -> int:
    """Write each row's ``file_bytes`` to its ``stored_path``; return the number of files.

    Existing files are left unchanged unless ``overwrite`` is set.
    """
    folder = Folder(files_df.sparkSession, root)
    folder.create()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                if overwrite or not exists_on_executor(uri, name.as_py()):
                    write_on_executor(uri, name.as_py(), content.as_py())
            yield pa.record_batch({"files": [batch.num_rows]})

    register_pickle_by_value()
    return _count_files(
        files_df.select("stored_path", "file_bytes").mapInArrow(
            write_partition, "files bigint"
        )
    )


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (file name, chunk) pairs, splitting batches when ``stem`` changes or a file is full."""
    row_counts = Counter()
    for batch in batches:
        data = batch.select([name for name in batch.schema.names if name != "stem"])
        runs, start = pc.run_end_encode(batch["stem"]), 0
        for stem, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            while start < end:
                file_index, rows_in_file = divmod(row_counts[stem], rows_per_file)
                chunk_size = min(end - start, rows_per_file - rows_in_file)
                suffix = f"_continued{file_index + 1}" if file_index else ""
                yield f"{stem}{suffix}.xlsx", data.slice(start, chunk_size)
                row_counts[stem] += chunk_size
                start += chunk_size


def _count_files(counts_df: DataFrame) -> int:
    return counts_df.agg(F.sum("files")).first()[0] or 0
