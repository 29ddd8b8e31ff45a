"""Converting ARC v1 and v2 files to WARC preserves their captures. All crawl data is synthetic."""

import gzip
import random
import tracemalloc

import pytest

from coldledger.llm.web_archives import (
    list_archive_files,
    convert_arc_files,
    read_warc_files,
)
from coldledger.llm.web_records import (
    ArcFile,
    digest,
    encode_warc_record,
    iter_warc_records,
)
from coldledger.sources.storage import open_on_executor, write_on_executor

FILES_SCHEMA = "path string, content binary"


def make_http_response(payload: bytes, *headers: bytes) -> bytes:
    return b"\r\n".join([b"HTTP/1.0 200 OK", *headers, b"", payload])


def make_arc_file(version: int, *captures: tuple[bytes, bytes, bytes]) -> bytes:
    file_header = (
        b"filedesc://a.arc",
        b"19960923142103",
        b"%d 0 Example\nURL ...\n" % version,
    )
    v2_fields = b" 200 - - 0 a.arc" * (version == 2)
    return b"".join(
        b"%b 192.0.2.7 %b text/html%b %d\n%b\n"
        % (url, date, v2_fields, len(block), block)
        for url, date, block in (file_header, *captures)
    )


def convert_and_read_back(spark, base_dir, rows, **options) -> tuple[list, list]:
    files_df = spark.createDataFrame(rows, FILES_SCHEMA).selectExpr(
        "*", "1 AS file", "2 AS revisits"
    )
    report = convert_arc_files(files_df, str(base_dir / "warc"), **options).collect()
    return (
        report,
        read_warc_files(
            list_archive_files(spark, str(base_dir / "warc"), "warc")
        ).collect(),
    )


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_end_at_their_declared_length(version, pack):
    nested = make_arc_file(
        version, (b"http://inner.example/", b"20000101000000", b"not a record")
    )
    content = make_arc_file(
        version,
        (
            b"http://a.example/two words\xe9",
            b"199611041421",
            make_http_response(nested),
        ),
        (b"dns:a.example", b"1996110414210355", b"a.example. IN A 192.0.2.7"),
    )
    arc_file = ArcFile(pack(content))
    _, http_record, dns_record = arc_file
    assert http_record[1:5] == (
        "http://a.example/two%20words%E9",
        "192.0.2.7",
        "1996-11-04T14:21:00Z",
        "text/html",
    )
    assert (http_record.head, http_record.payload) == (make_http_response(b""), nested)
    assert (dns_record.date, dns_record.head) == ("1996-11-04T14:21:03Z", b"")
    assert content[dns_record.offset :].startswith(b"dns:")
    assert (arc_file.error, arc_file.skipped_bytes) == (None, 0)


def test_corruption_is_reported_and_remaining_records_are_kept():
    valid = (b"http://a.example/", b"19961104142103", make_http_response(b"x" * 50))
    arc_file = ArcFile(
        make_arc_file(
            1, (b"http://b.example/", b"19961399000000", b"bad date"), valid, valid
        )[:-11]
    )
    assert [(len(record.payload), record.truncated) for record in arc_file][1:] == [
        (50, False),
        (40, True),
    ]
    assert arc_file.skipped_bytes > 0

    corrupt_file = ArcFile(
        gzip.compress(make_arc_file(1, valid)) + gzip.compress(b"x" * 999)[:12]
    )
    assert len(list(corrupt_file)) == 2 and corrupt_file.error


def test_encoded_record_follows_warc_format():
    record = encode_warc_record(
        {"WARC-Type": "resource", "WARC-Truncated": None}, b"abc", 1
    )
    assert gzip.decompress(record) == (
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
        b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    assert [block for _, block in iter_warc_records(record * 2)] == [b"abc", b"abc"]


def test_duplicates_become_revisits_of_earliest_capture_across_files(spark, tmp_path):
    large_payload = bytes(range(256)) * 8000
    captures = {
        "http://late.example/": (b"20050101000000", large_payload),
        "http://empty.example/": (b"20010101000000", b""),
        "http://early.example/": (b"19990101000000", large_payload),
        "http://void.example/": (b"20020101000000", b""),
    }
    records = [
        (url.encode(), date, make_http_response(body))
        for url, (date, body) in captures.items()
    ]
    dns_record = (b"dns:a.example", b"20010101000000", large_payload)
    rows = [("a/x.arc", make_arc_file(1, *records[:2], dns_record))]
    rows += [("b/x.arc", gzip.compress(make_arc_file(2, *records[2:])))]
    report, actual = convert_and_read_back(spark, tmp_path, rows, min_revisit_bytes=1)

    by_url = {row.url: row for row in actual}
    assert [by_url[url].record_type for url in (*captures, "dns:a.example", None)] == (
        ["revisit", "response", "response", "response", "resource", "warcinfo"]
    )
    late = by_url["http://late.example/"]
    early = by_url["http://early.example/"]
    assert (late.refers_to, late.payload, early.payload) == (
        early.record_id,
        b"",
        large_payload,
    )
    assert late.payload_digest == early.payload_digest == digest(large_payload)
    assert (late.date, late.ip) == ("2005-01-01T00:00:00Z", "192.0.2.7")
    assert len({row.record_id for row in actual if row.intact}) == 7
    assert sorted((row.records, row.revisits) for row in report) == [(3, 0), (4, 1)]


def test_rank_header_orders_duplicates_and_ties_keep_one_response(spark, tmp_path):
    headers = [b"Rank: 10", b"Other: 1", b"rank: -9", b"rank: -9", b"Rank: 2"]
    captures = [
        (b"http://a.example/", b"20010101000000", make_http_response(b"", header))
        for header in headers
    ]
    _, actual = convert_and_read_back(
        spark, tmp_path, [("x.arc", make_arc_file(1, *captures))], rank_header="Rank"
    )
    assert [i for i, row in enumerate(actual[1:]) if row.record_type == "response"] == [
        2
    ]


def test_invalid_files_are_reported_and_duplicate_files_written_once(spark, tmp_path):
    valid_file = (
        None,
        make_arc_file(
            1, (b"http://a.example/", b"20010101000000", make_http_response(b"x"))
        ),
    )
    invalid_files = [("n", None), ("e", b""), ("t", b"text")]
    report, actual = convert_and_read_back(
        spark, tmp_path, [valid_file, valid_file, *invalid_files]
    )
    assert [row.record_type for row in actual] == ["warcinfo", "response"]
    assert sorted(row.path for row in report if row.error and not row.warc_name) == [
        "e",
        "n",
        "t",
    ]


def test_directory_files_are_streamed_and_revisits_match_linear_search(spark, tmp_path):
    rng, input_dir = random.Random(0), tmp_path / "old crawl #1"
    bodies = [b"%d" % min(rng.randrange(900), 600) for _ in range(6000)]
    captures = [
        (
            b"http://a.example/%d" % i,
            b"20010101000000",
            make_http_response(body, b"Rank: %d" % i),
        )
        for i, body in enumerate(bodies)
    ]
    rng.shuffle(captures)
    (input_dir / "deeper").mkdir(parents=True)
    (input_dir / "a%20b.arc").write_bytes(make_arc_file(1, *captures[:2500]))
    (input_dir / "deeper" / "c.arc.gz").write_bytes(
        gzip.compress(make_arc_file(2, *captures[2500:]))
    )
    (input_dir / "foreign.arc").write_bytes(b"text")

    files_df = list_archive_files(spark, str(input_dir), "arc")
    assert files_df.columns == ["path"]
    duplicated_df = files_df.union(files_df).union(spark.sql("SELECT string(NULL)"))
    report = convert_arc_files(
        duplicated_df, str(tmp_path / "warc"), rank_header="Rank"
    ).collect()
    assert sorted(row.records for row in report) == [0, 0, 2501, 3501]
    assert sum(row.revisits for row in report) == len(bodies) - len(set(bodies))

    records_df = read_warc_files(
        list_archive_files(spark, str(tmp_path / "warc"), "warc")
    )
    actual = records_df.filter("url IS NOT NULL AND intact").collect()
    page_by_id = {row.record_id: int(row.url.rpartition("/")[2]) for row in actual}
    assert {
        page_by_id[row.record_id]: page_by_id[row.refers_to or row.record_id]
        for row in actual
    } == {i: bodies.index(body) for i, body in enumerate(bodies)}


def test_peak_memory_scales_with_largest_record_not_file_size(tmp_path):
    capture = (
        b"http://a.example/",
        b"20010101000000",
        make_http_response(random.Random(0).randbytes(2**18)),
    )
    (tmp_path / "a.arc.gz").write_bytes(
        gzip.compress(make_arc_file(1, *[capture] * 200), 0)
    )
    tracemalloc.start()
    with open_on_executor(f"file:{tmp_path}/a.arc.gz") as stream:
        records = (
            encode_warc_record({}, record.payload, 0) for record in ArcFile(stream)
        )
        write_on_executor(f"file:{tmp_path}", "a.warc.gz", records)
    with open_on_executor(f"file:{tmp_path}/a.warc.gz") as stream:
        sizes = [len(block) for _, block in iter_warc_records(stream)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[1:] == [2**18] * 200 and peak < sum(sizes) / 10


def test_empty_input_creates_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    assert convert_and_read_back(spark, tmp_path, []) == ([], [])
    with pytest.raises(FileExistsError):
        convert_and_read_back(spark, tmp_path, [])
