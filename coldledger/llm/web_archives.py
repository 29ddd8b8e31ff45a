"""Convert legacy ARC files to WARC, deduplicating payloads.

The first pass lists every capture with its payload digest, and Spark selects the original for each
digest from these narrow rows. The second pass rewrites each ARC file as one WARC file, replacing
duplicate captures with revisit records. Both passes stream the files, and the second merge-joins
each file with its revisits by offset, so a task holds only one record in memory at a time.
"""

import io
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coldledger.llm.groups import with_group_aggregates
from coldledger.llm.web_records import (
    ArcFile,
    Capture,
    digest,
    split_http_response,
    encode_warc_record,
    iter_warc_records,
)
from coldledger.runtime import register_pickle_by_value, stage
from coldledger.sources.storage import Folder, open_on_executor, write_on_executor

# Values defined by the WARC 1.1 standard.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS_PER_BATCH = 1000
_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_TASK = 32 * 2**20
_CAPTURES_SCHEMA = pa.schema(
    dict.fromkeys(("file", "offset", "size", "rank"), pa.int64())
    | dict.fromkeys(("date", "url", "digest"), pa.string())
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("path", "warc_name", "error"), pa.string())
    | dict.fromkeys(("records", "revisits", "skipped_bytes"), pa.int64())
)
_WARC_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip": "warc-ip-address",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(("path", *_WARC_HEADER_FIELDS, "http_head"), pa.string())
    | {"payload": pa.binary(), "payload_bytes": pa.int64(), "intact": pa.bool_()}
)


def list_archive_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of each plain or gzipped file with the given extension.

    Files are not opened. Spark skips zero-byte files, so they never appear in a report.
    """
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": True,
    }
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def convert_arc_files(
    files: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    rank_header: str | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each ARC file to a WARC file in a new directory.

    Files of any size are streamed from ``path``, a fully qualified URI as returned by
    :func:`list_archive_files`. If ``files`` has a ``content`` column, it is read instead.

    The file description becomes a warcinfo record, HTTP responses become response records, and
    everything else becomes a resource record. Complete responses with identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: one is kept as the original and the rest become
    revisit records. The original is chosen by the lowest integer in the ``rank_header`` HTTP
    header, if present, then by earliest date, with ties broken deterministically. Record ids are
    derived from the file and offset, so task retries are idempotent.

    Returns a report with one row per file. Null, empty and non-ARC files get an ``error`` and no
    WARC file. A truncated file keeps the records read so far. Duplicate input rows are written
    once, and empty input produces an empty directory and report.
    """
    register_pickle_by_value()
    target = Folder(files.sparkSession, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    target.create()
    target_uri = target.uri
    sources = _load_sources(files).withColumn("file", F.xxhash64("path", "content"))

    def convert_file(rows: Iterator[dict]) -> tuple:
        source, type_counts = next(rows), Counter()
        warc_name = _make_warc_name(source["path"], source["file"])

        def convert_records(arc: ArcFile) -> Iterator[bytes]:
            for capture, original in _pair_with_originals(arc, rows):
                fields, block = _capture_to_warc(
                    capture, source["file"], warc_name, original
                )
                type_counts[fields["WARC-Type"]] += 1
                yield encode_warc_record(fields, block, gzip_level)

        with _open_source(source) as stream:
            records = convert_records(arc := ArcFile(stream))
            if first_record := next(records, None):
                write_on_executor(target_uri, warc_name, chain([first_record], records))
        outcome = source["path"], warc_name if type_counts else None, arc.error
        return *outcome, type_counts.total(), type_counts["revisit"], arc.skipped_bytes

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_file = groupby(_iter_rows(batches), itemgetter("file"))
        return _iter_batches(
            (convert_file(rows) for _, rows in by_file), _REPORT_SCHEMA
        )

    captures = stage(_captures(sources, min_revisit_bytes, rank_header))
    # The shuffled rows are narrow, so base the partition count on the payload bytes they represent.
    (total_bytes,) = captures.selectExpr("coalesce(sum(size), 0)").first()
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return stage(
        sources.withColumn("offset", F.lit(-1))
        .unionByName(_find_revisits(captures), allowMissingColumns=True)
        .repartition(num_partitions, "file")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(convert_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_warc_files(files: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read one row per WARC record. ``intact`` is true if it matches its declared SHA-1 digests.

    See :func:`convert_arc_files` for the format of ``files``. Revisit records have an empty
    payload. If ``payloads`` is false, payloads are omitted and only their sizes are returned.
    """
    register_pickle_by_value()

    def record_to_row(path: str, fields: dict[str, str], block: bytes) -> tuple:
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = split_http_response(block) if is_http else (b"", block)
        digest_inputs = {"warc-block-digest": block}
        if fields.get("warc-type") != "revisit":
            digest_inputs["warc-payload-digest"] = payload
        intact = all(
            fields[name] == digest(data)
            for name, data in digest_inputs.items()
            if fields.get(name, "").startswith("sha1:")
        )
        metadata = (
            path,
            *map(fields.get, _WARC_HEADER_FIELDS.values()),
            head.decode("latin-1"),
        )
        return *metadata, payload if payloads else None, len(payload), intact

    def read_records(source: dict) -> Iterator[tuple]:
        with _open_source(source) as stream:
            for record in iter_warc_records(stream):
                yield record_to_row(source["path"], *record)

    return _map_files(_load_sources(files), read_records, _RECORDS_SCHEMA)


def _captures(files: DataFrame, min_bytes: int, rank_header: str | None) -> DataFrame:
    """Return a narrow metadata row for each capture eligible for deduplication."""
    rank_pattern = rank_header and re.compile(
        rb"\n%b:[ \t]*(-?\d{1,19})\s" % re.escape(rank_header.encode()), re.IGNORECASE
    )

    def parse_rank(capture: Capture) -> int | None:
        match = rank_pattern and rank_pattern.search(capture.head)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    def read_captures(source: dict) -> Iterator[tuple]:
        with _open_source(source) as stream:
            for capture in ArcFile(stream):
                if (
                    capture.head
                    and not capture.truncated
                    and len(capture.payload) >= min_bytes
                ):
                    int_fields = (
                        source["file"],
                        capture.offset,
                        len(capture.payload),
                        parse_rank(capture),
                    )
                    yield *int_fields, capture.date, capture.url, digest(
                        capture.payload
                    )

    return _map_files(files, read_captures, _CAPTURES_SCHEMA)


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return ``file``, ``offset`` and ``original`` for each capture with a duplicate payload."""
    captures = captures.withColumn("place", F.xxhash64("file", "offset"))
    sort_key = F.expr("struct(rank IS NULL AS unranked, rank, date, file, offset, url)")
    return (
        with_group_aggregates(captures, "digest", "place", original=(F.min, sort_key))
        .where("file != original.file OR offset != original.offset")
        .select("file", "offset", "original")
    )


def _pair_with_originals(arc: ArcFile, revisits: Iterator[dict]) -> Iterator[tuple]:
    """Yield each capture with its original, or None. Inputs must be in ascending offset order."""
    revisit = next(revisits, None)
    for capture in arc:
        while revisit and revisit["offset"] < capture.offset:
            revisit = next(revisits, None)
        yield capture, (
            revisit["original"]
            if revisit and revisit["offset"] == capture.offset
            else None
        )


def _capture_to_warc(
    capture: Capture, file_id: int, warc_name: str, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to the header fields and content block of a WARC record."""
    fields = {
        "WARC-Record-ID": _make_record_id(file_id, capture.offset),
        "WARC-Date": capture.date,
    }
    if capture.url.startswith("filedesc:"):
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Filename": warc_name,
            "Content-Type": "text/plain",
        }
        return warcinfo | fields, capture.head + capture.payload

    mime = capture.mime if "/" in capture.mime else "application/octet-stream"
    fields |= {
        "WARC-Target-URI": capture.url,
        "WARC-IP-Address": None if capture.ip in ("-", "0", "0.0.0.0") else capture.ip,
        "WARC-Payload-Digest": digest(capture.payload),
        "WARC-Truncated": "unspecified" if capture.truncated else None,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE if capture.head else mime,
    }
    if original is None:
        record_type = "response" if capture.head else "resource"
        return {"WARC-Type": record_type} | fields, capture.head + capture.payload
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["file"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return {"WARC-Type": "revisit"} | fields, capture.head


def _make_record_id(file_id: int, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{file_id}:{offset}').urn}>"


def _make_warc_name(path: str | None, file_id: int) -> str:
    """Build a WARC name from the ARC name. The id prefix avoids collisions across directories."""
    stem = (path or "").rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    return (
        f"{file_id % 2**64:016x}-{re.sub(r'[^A-Za-z0-9.-]', '_', stem)[:200]}.warc.gz"
    )


def _load_sources(files: DataFrame) -> DataFrame:
    """Select ``path`` and ``content``. Content is null only for files that tasks must open."""
    content_sql = (
        "coalesce(content, X'')" if "content" in files.columns else "binary(NULL)"
    )
    return files.selectExpr("path", f"{content_sql} AS content")


def _open_source(source: dict) -> BinaryIO:
    if source["content"] is None and source["path"]:
        return open_on_executor(source["path"])
    return io.BytesIO(source["content"] or b"")


def _map_files(
    sources: DataFrame, read_file: Callable[[dict], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            chain.from_iterable(map(read_file, _iter_rows(batches))), schema
        )

    return sources.mapInArrow(read_partition, from_arrow_schema(schema))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying at most a few MiB or one file's content at a time."""
    for batch in batches:
        step = _RECORDS_PER_BATCH if batch.nbytes <= _BYTES_PER_BATCH else 1
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def _iter_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches bounded by row count and byte size."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(buffer) == _RECORDS_PER_BATCH or buffer_bytes >= _BYTES_PER_BATCH:
            yield _to_record_batch(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([*map(list, zip(*rows))], schema=schema)
