"""Read workbooks as rows of strings. Executors decode one file at a time; Spark casts the types."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.numbers import parse_cell
from coldledger.runtime import register_pickle_by_value
from coldledger.sources import xlsx

HeaderMapping = Mapping[str, str]
# Runs on an executor and yields the file content for each row, or None if the file is missing.
ContentLoader = Callable[[pa.RecordBatch], Iterable[bytes | None]]

_ROWS_PER_BATCH = 10_000
_STRING_ARRAY_TYPE = ("array<string>", pa.list_(pa.string()))
_DECODED_FIELDS = {
    "sheet_row": ("int", pa.int32()),
    "cells": _STRING_ARRAY_TYPE,
    "lacking": _STRING_ARRAY_TYPE,
    "header": _STRING_ARRAY_TYPE,
    "damage": ("string", pa.string()),
}


def held_bytes(files: pa.RecordBatch) -> Iterator[bytes]:
    return (content.as_py() for content in files["file_bytes"])


def decode_sheets(
    files: DataFrame,
    header_row: int,
    header_map: HeaderMapping | None = None,
    *,
    strict: bool = False,
    contents: ContentLoader = held_bytes,
) -> DataFrame:
    """Decode the first sheet of each workbook in ``file_bytes``, passing other columns through.

    Each file produces one metadata row with a null ``sheet_row``, its trimmed ``header`` and, if
    it is unreadable, the error in ``damage``. A readable file also produces its sheet rows from
    the header row onward, with their ``cells``.

    ``header_map`` maps column names to headers. If given, ``cells`` contains only those columns,
    using the leftmost match for duplicate headers, and ``lacking`` lists the missing columns.
    With ``strict``, corrupt files and missing columns fail the job, so rows need not be buffered
    until the whole file has been read. A custom ``contents`` loader fetches each file in the task
    that decodes it, so the bytes bypass the JVM.
    """
    passthrough = {name: dtype for name, dtype in files.dtypes if name != "file_bytes"}
    types = [arrow_type for _, arrow_type in _DECODED_FIELDS.values()]

    def iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for index, content in enumerate(contents(batch)):
            if content is None:
                continue
            for record in _iter_sheet_records(
                content, header_row, header_map or {}, strict
            ):
                *_, missing_cols, _, error = record
                if strict and (error or missing_cols):
                    (file_info,) = (
                        batch.select(list(passthrough)).slice(index, 1).to_pylist()
                    )
                    reason = error or f"no header for {', '.join(missing_cols)}"
                    raise ValueError(f"Unreadable workbook {file_info}: {reason}")
                yield index, *record

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(iter_records(batch), _ROWS_PER_BATCH):
                indexes, *fields = zip(*chunk)
                file_cols = batch.select(list(passthrough)).take(list(indexes)).columns
                yield pa.record_batch(
                    [*file_cols, *map(pa.array, fields, types)],
                    [*passthrough, *_DECODED_FIELDS],
                )

    register_pickle_by_value()
    decoded_schema = {name: dtype for name, (dtype, _) in _DECODED_FIELDS.items()}
    return files.mapInArrow(
        decode_batches, schemas.to_ddl(passthrough | decoded_schema)
    )


def typed_cells(schema: schemas.Schema) -> dict[str, Column]:
    """Parse ``cells`` into typed columns. Rows must be decoded with headers in schema order."""
    return {
        name: parse_cell(F.get("cells", index), dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }


def read_sheets(
    spark: SparkSession,
    path: str,
    header_row: int,
    header_map: HeaderMapping | None = None,
) -> DataFrame:
    """Read and decode a workbook or a directory of workbooks, failing on any invalid file."""
    df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "content AS file_bytes")
    )
    return decode_sheets(df, header_row, header_map, strict=True).filter(
        "sheet_row IS NOT NULL"
    )


def read_sheet_table(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``sheet_row`` and the typed columns from workbooks whose header is on row 1.

    ``renames`` maps headers to column names where the two differ.
    """
    header_map = {name: name for name in schema} | {
        name: h for h, name in (renames or {}).items()
    }
    df = read_sheets(spark, path, 1, header_map).filter("sheet_row > 1")
    return df.withColumns(typed_cells(schema)).select("sheet_row", *schema)


def _iter_sheet_records(
    content: bytes, header_row: int, header_map: HeaderMapping, streaming: bool
) -> Iterator[tuple]:
    """Yield a file's records. With ``streaming``, some rows may precede an error record."""
    read_fn = xlsx.stream_first_sheet if streaming else xlsx.read_first_sheet
    try:
        yield from _iter_rows_from_header(
            iter(read_fn(content)), header_row, header_map
        )
    except xlsx.UnreadableWorkbookError as error:
        yield None, None, None, None, str(error)


def _iter_rows_from_header(
    rows: Iterator[tuple], header_row: int, header_map: HeaderMapping
) -> Iterator[tuple]:
    buffered_rows, header_cells = [], []
    for row_number, cells in rows:
        buffered_rows.append((row_number, cells))
        if row_number == header_row:
            header_cells = cells
            break
    headers = [(cell or "").strip(" ") for cell in header_cells]
    missing_cols = [
        name for name, header in header_map.items() if header not in headers
    ]
    col_indexes = [
        headers.index(h) if h in headers else None for h in header_map.values()
    ]
    yield None, None, missing_cols, headers, None
    for row_number, cells in chain(buffered_rows, rows):
        if row_number >= header_row:
            selected = (
                list(map(dict(enumerate(cells)).get, col_indexes))
                if header_map
                else cells
            )
            yield row_number, selected, missing_cols, None, None
