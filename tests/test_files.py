"""Workbook and CSV I/O tests: lossless round trips and handling of synthetic corrupt input."""

import io
import tracemalloc
import zipfile
from collections import Counter
from datetime import date
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from coldledger import presets, schemas
from coldledger.plans import ingest
from coldledger.plans.exploration import sort_lines_by_date
from coldledger.plans.maintenance import migrate_history_csv, write_monthly_reports
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.staging import Staging
from coldledger.sinks.workbooks import write_monthly_workbooks
from coldledger.sources import xlsx
from coldledger.sources.csv_files import (
    InvalidFileError,
    read_csv,
    read_history_csv,
    read_rates_csv,
)
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.rule_files import read_lexicon
from coldledger.sources.sheets import decode_sheets
from coldledger.streaming.replay import stream_workbook_arrivals
from tests.helpers import (
    assert_same_rows,
    make_history_row,
    line,
    to_local_path,
    parse_day,
    read_rows,
    make_sheet,
)
from tests.naive import read_deliveries
from tests.odd_tables import RULES, make_archive_row, make_workbook

RATE_HEADER = '"DATE","TIME PERIOD","US dollar/Euro (EXR.D.USD.EUR.SP00.A)"\n'

texts = st.text(
    st.characters(codec="utf-8") | st.sampled_from("_x0041\r\n\t <&"), min_size=1
)


@given(st.lists(st.lists(texts | st.none(), max_size=30), max_size=4))
def test_workbook_round_trips_arbitrary_text(rows):
    expected = [(row_number, row or [None]) for row_number, row in enumerate(rows, 1)]
    assert xlsx.read_first_sheet(make_sheet(rows)) == expected


@given(st.data())
def test_corrupt_workbook_raises_or_reads_intact(data):
    content = bytearray(make_sheet([["a", 1], ["b", 2.5]]))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    try:
        rows = xlsx.read_first_sheet(bytes(content))
    except xlsx.UnreadableWorkbookError:
        return
    assert rows == [(1, ["a", "1"]), (2, ["b", "2.5"])]


def test_reads_first_sheet_with_shared_strings_rich_text_and_sparse_cells():
    parts = {
        "_rels/.rels": '<R><L Id="a" Type="t/officeDocument" Target="/book/main.xml"/></R>',
        "book/main.xml": '<w xmlns="m" xmlns:r="r"><sheets><sheet r:id="second"/></sheets></w>',
        "book/_rels/main.xml.rels": (
            '<R><L Id="first" Type="t/worksheet" Target="sheet1.xml"/>'
            '<L Id="second" Type="t/worksheet" Target="../book/sheet2.xml"/>'
            '<L Id="texts" Type="t/sharedStrings" Target="texts.xml"/></R>'
        ),
        "book/texts.xml": (
            '<sst xmlns="m"><si><t/></si>'
            "<si><r><t>bold </t></r><r><t>plain</t></r><rPh><t>hint</t></rPh></si></sst>"
        ),
        "book/sheet2.xml": (
            '<x:w xmlns:x="m"><x:sheetData><x:row r="3">\n <x:c r="B3" t="s">\n <x:v>1</x:v></x:c>'
            '<x:c t="s"><x:v>0</x:v></x:c><x:c r="AB3"><x:f>1+1</x:f><x:v>2</x:v></x:c></x:row>'
            "<x:row/></x:sheetData></x:w>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    expected = [(3, [None, "bold plain", *[None] * 25, "2"]), (4, [])]
    assert xlsx.read_first_sheet(buffer.getvalue()) == expected


@pytest.mark.parametrize("folder", ["sample", "odd"])
@pytest.mark.parametrize(
    "query",
    [
        "ingest_workbooks",
        "audit_workbooks",
        "translate_headers",
        "stream_workbook_arrivals",
    ],
)
def test_ingestion_queries_match_reference_reader(results, folders, query, folder):
    files = read_deliveries(read_rows(folders[folder], "workbooks"))
    rows = results(query, folder).rows
    if query == "ingest_workbooks":
        expected = [
            (f.id, n, *values.values()) for f in files for n, values in f.lines.items()
        ]
    elif query == "audit_workbooks":
        expected = [file.audit for file in files]
    elif query == "translate_headers":
        counts = Counter(header for file in files for header in set(file.header) - {""})
        expected = [
            (header, presets.HEADER_NAMES.get(header), n)
            for header, n in counts.items()
        ]
        rows = [(row.header, row.column_name, row.file_count) for row in rows]
    else:
        expected = []
        for file in (file for file in files if file.lines):
            lines = file.lines.values()
            dates = {parse_day(values["decl_date"], "%Y/%m/%d") for values in lines} - {
                None
            }
            total_usd = sum(values["total_dollar_amount"] or 0 for values in lines)
            date_range = min(dates, default=None), max(dates, default=None)
            expected.append((file.id, len(lines), total_usd, *date_range))
    assert expected
    assert_same_rows(rows, expected)


def test_workbook_ingestion_edge_cases(spark, data, tmp_path):
    def make_delivery_sheet(*rows: list) -> bytes:
        return make_sheet([[]] * 7 + list(rows))

    numeric_workbook = make_delivery_sheet(
        [" 数量 ", "数量", "合同号", None, "日期", "海关编码"],
        [-2.9, 5, "x", "y", 45731, "N/A"],
        ["12.0", None, None, None, " 2025/1/5", 8.4143e7],
        ["1,200", 5, None, None, "2025/1/5"],
        [None, None, "only an ignored column"],
        [2**53 + 1],
    )
    single_row_workbook = make_workbook([line()], ["quantity"])
    files = [
        make_archive_row("2025/numbers.xlsx", numeric_workbook),
        make_archive_row("2025/twice.xlsx", single_row_workbook),
        make_archive_row("2025/twice.xlsx", single_row_workbook),
        make_archive_row("2021/_odd: [name]%20.xlsx", single_row_workbook),
        make_archive_row("2025/low header.xlsx", make_workbook([line()], header_row=9)),
        make_archive_row("2025/~$lock.xlsx", b"locked"),
        make_archive_row("2025/empty.xlsx", b""),
        make_archive_row("../2025/outside.xlsx", single_row_workbook),
        make_archive_row("2020/early.xlsx", single_row_workbook),
        make_archive_row("2025/upper.XLSX", single_row_workbook),
    ]
    folder = data(workbooks=files)
    output = str(tmp_path / "out")
    lines_df = ingest.ingest_workbooks(spark, folder, output)
    columns = [
        "workbook_id",
        "sheet_row",
        "quantity",
        "decl_date",
        "hs_code",
        "origin_country",
    ]
    assert sorted(lines_df.select(columns).collect()) == [
        (1, 9, -2, "45731", None, ""),
        (1, 10, 12, " 2025/1/5", 84143000, ""),
        (1, 13, 2**53 + 1, None, None, ""),
        *((workbook_id, 9, 2, None, None, "") for workbook_id in (2, 3, 4)),
    ]
    quarantine = (
        Staging(spark, Outputs(spark, output).current("staging")).quarantine().collect()
    )
    assert {
        (row.file_path, row.sheet_row, row.reason.split(":")[0]) for row in quarantine
    } == {
        ("2025/numbers.xlsx", 11, "no_number"),
        ("2025/low header.xlsx", None, "no_header"),
        ("2025/~$lock.xlsx", None, "unreadable"),
        ("2025/empty.xlsx", None, "unreadable"),
    }
    audit = sorted(ingest.audit_workbooks(spark, folder).collect())
    statuses = ["ok"] * 4 + ["no_header"] + ["unreadable"] * 2 + ["skipped"] * 3
    assert [row.status for row in audit] == statuses
    assert audit[0][4:] == (1, 3, 1)


def test_missing_delivery_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DeliveryFolder(spark, str(tmp_path / "mistyped"))


def test_skipped_year_folder_is_logged(spark, tmp_path, caplog):
    (tmp_path / "2027").mkdir()
    assert DeliveryFolder(spark, str(tmp_path)).listing().collect() == []
    assert "['2027']" in caplog.text


@pytest.mark.parametrize("job", [ingest.ingest_workbooks, stream_workbook_arrivals])
def test_corrupt_files_are_quarantined_once_with_original_paths(
    spark, data, tmp_path, job
):
    safe_names = ["Jan, Feb", "x" * 80, "50% [a] {b,c} *?#+ 副本", "back\\slash %20"]
    unsafe_names = [
        "twice",
        "twice",
        "_hidden",
        "a:b",
        "y" * 300,
        "@1",
        "also a folder",
    ]
    paths = [f"2025/{name}.xlsx" for name in safe_names + unsafe_names]
    files = [
        make_archive_row(path, b"no workbook", day) for day, path in enumerate(paths, 1)
    ]
    empty_file_paths = ["2024/empty, too.xlsx", "2026/late.xlsx"]
    files += [
        make_archive_row(path, b"", day) for path, day in zip(empty_file_paths, (1, 28))
    ]
    skipped_paths = ["2025/also a folder.xlsx/deep.xlsx", "2025", "/a", ""]
    files += [make_archive_row(path, b"") for path in skipped_paths]
    folder = data(workbooks=files)
    output = str(tmp_path / "out")
    assert job(spark, folder, output).collect() == []

    is_batch = job is ingest.ingest_workbooks
    staging_path = (
        Outputs(spark, output).current("staging") if is_batch else f"{output}/staging"
    )
    quarantine = Staging(spark, staging_path).quarantine().collect()
    assert sorted(row.file_path for row in quarantine) == sorted(
        paths + empty_file_paths
    )
    root = to_local_path(ingest.WorkbookArchive(spark, folder).restore())
    assert all(
        (root / path).is_file() for path in paths[: len(safe_names)] if path.isascii()
    )


def test_rule_workbooks_match_rule_tables(spark, data, tmp_path):
    folder = data()
    catalog = tmp_path / "catalog.xlsx"
    suppliers = tmp_path / "suppliers.xlsx"
    rules = [rule[:0:-1] for rule in RULES["model_catalog"]]
    catalog.write_bytes(
        make_sheet([list(presets.CATALOG_HEADERS)[::-1], *rules, [None]])
    )
    table_rows = ingest.load_model_catalog(spark, folder).collect()
    assert_same_rows(
        ingest.load_model_catalog(spark, folder, str(catalog)).collect(),
        [(row.rule_id + 1, *row[1:]) for row in table_rows],
    )
    cells = dict(RULES["supplier_sheet"])
    suppliers.write_bytes(
        make_sheet(cells.get(row_number, []) for row_number in range(1, 10))
    )
    assert_same_rows(
        ingest.load_supplier_aliases(spark, folder, str(suppliers)).collect(),
        ingest.load_supplier_aliases(spark, folder).collect(),
    )
    catalog.write_bytes(b"cut off")
    with pytest.raises(PySparkException, match="Unreadable workbook"):
        ingest.load_model_catalog(spark, folder, str(catalog)).collect()
    catalog.write_bytes(make_sheet([["Firm", *list(presets.CATALOG_HEADERS)[1:]]]))
    with pytest.raises(PySparkException, match="no header for company"):
        ingest.load_model_catalog(spark, folder, str(catalog)).collect()


def test_read_lexicon_adds_preset_trade_words(spark, tmp_path):
    (tmp_path / "words.txt").write_text("air\nunit\n")
    words = {
        row.word for row in read_lexicon(spark, str(tmp_path / "words.txt")).collect()
    }
    assert words == {"air", "unit", *presets.TRADE_WORDS}


def test_reads_rates_csv_with_bom_and_missing_rate(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text(
        f"\N{ZERO WIDTH NO-BREAK SPACE}{RATE_HEADER}2025-01-02,x,1.1\n2025-01-03,x,-\n"
    )
    rates = sorted(read_rates_csv(spark, str(path)).collect())
    assert rates == [(date(2025, 1, 2), 1.1), (date(2025, 1, 3), None)]


@pytest.mark.parametrize(
    "second, problem", [("2025-01-02", "repeated"), ("2025-1-3", "invalid")]
)
def test_duplicate_or_invalid_rate_date_raises(spark, tmp_path, second, problem):
    (tmp_path / "rates.csv").write_text(
        f"{RATE_HEADER}2025-01-02,x,1.1\n{second},x,1.2\n"
    )
    with pytest.raises(InvalidFileError, match=f"{problem} rate date '{second}'"):
        read_rates_csv(spark, str(tmp_path / "rates.csv"))


def test_reads_history_csv_exported_from_spreadsheet(spark, tmp_path):
    aliases = {"decl_date": "Date", "decl_year": "Year", "decl_month": "Month"}
    columns = list(schemas.FLAT_HISTORY)[::-1]
    row = make_history_row(
        total_euro_amount=12.0, decl_year=2024.0, quantity_units="KGS "
    )
    header = ",".join(["Note", *(aliases.get(name, name.title()) for name in columns)])
    values = ",".join(["checked", *(str(row.get(name, "")) for name in columns)])
    (tmp_path / "saved.csv").write_text(f"{header}\r\n{values}\r\n")
    (actual,) = read_history_csv(spark, str(tmp_path / "saved.csv")).collect()
    assert actual.asDict() == {name: row.get(name) for name in schemas.FLAT_HISTORY}
    (tmp_path / "short.csv").write_text("Date,Quantity\n")
    with pytest.raises(InvalidFileError, match="hs_code"):
        read_history_csv(spark, str(tmp_path / "short.csv"))


@pytest.mark.parametrize("job", [migrate_history_csv, write_monthly_reports])
def test_control_characters_and_quotes_round_trip_in_any_order(spark, data, job):
    tokens = [*'"\\,#&< \t\r\n\x00\x0b\x85é📦', "_x000D_"]
    expected = ["".join(combination) for combination in product(tokens, repeat=3)]
    folder = data(
        import_history=[make_history_row(indian_importer=text) for text in expected]
    )
    assert sorted(
        row.indian_importer for row in job(spark, folder).collect()
    ) == sorted(expected)


def test_migration_records_dropped_row_count(spark, data, tmp_path):
    rows = [
        make_history_row(decl_date=day)
        for day in ("2024-01-31", "2024-02-30", None, "2024-02-01")
    ]
    assert (
        migrate_history_csv(
            spark, data(import_history=rows), str(tmp_path / "m")
        ).count()
        == 2
    )
    assert Outputs(spark, str(tmp_path / "m/output")).notes == {"invalid_date_rows": 2}


def test_rerun_replaces_monthly_reports(spark, data, tmp_path):
    def write_reports(*days: str) -> set[str]:
        folder = data(import_history=[make_history_row(decl_date=day) for day in days])
        write_monthly_reports(spark, folder, str(tmp_path / "out"))
        current = to_local_path(Outputs(spark, str(tmp_path / "out")).current("report"))
        return {path.name for path in current.iterdir()}

    assert write_reports("2024-12-31", "2025-01-01") == {
        "imports_12_2024.xlsx",
        "imports_1_2025.xlsx",
    }
    assert write_reports("2025-01-01") == {"imports_1_2025.xlsx"}


def test_splits_large_month_of_duplicate_rows_across_files(spark, tmp_path):
    df = spark.range(0, 90, 1, 9).selectExpr(
        "2025 decl_year", "1 decl_month", "'same' AS text"
    )
    limits = {"rows_per_workbook": 20, "sheet_limit": 8}
    file_count = write_monthly_workbooks(df, df.columns, str(tmp_path), **limits)
    sheets = {
        path.name: xlsx.read_first_sheet(path.read_bytes())
        for path in tmp_path.iterdir()
    }
    assert len(sheets) == file_count and any("_part" in name for name in sheets)
    assert all(
        len(sheet) <= 8 and sheet[0] == (1, df.columns) for sheet in sheets.values()
    )
    assert sum(len(sheet) - 1 for sheet in sheets.values()) == 90


def test_workbook_rows_are_sorted_across_arrow_batches(session_with, tmp_path):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(0, 60, 1, 4).selectExpr(
        "2025 decl_year", "int(id % 3 + 1) decl_month", "nullif(59 - id, 2) AS number"
    )
    assert write_monthly_workbooks(df, df.columns, str(tmp_path), sheet_limit=12) == 6
    first, second = (
        xlsx.read_first_sheet((tmp_path / f"imports_1_2025{suffix}.xlsx").read_bytes())
        for suffix in ("", "_continued2")
    )
    assert len(first) == 12 and first[0] == second[0] == (1, df.columns)
    assert [cells[2] for _, cells in first[1:] + second[1:]] == [
        *map(str, range(5, 60, 3)),
        None,
    ]


def decode_locally(content: bytes, **options):
    """Run the decoding task on one workbook in-process and return its Arrow batches."""
    batch = pa.record_batch({"path": ["a.xlsx"], "file_bytes": [content]})
    stub_df = SimpleNamespace(
        dtypes=[("path", "string")], mapInArrow=lambda func, _: func([batch])
    )
    return decode_sheets(stub_df, 1, {"text": "text"}, **options)


def make_long_sheet(num_rows: int) -> bytes:
    return xlsx.write_sheet(
        [pa.record_batch({"text": ["text", *["x" * 500] * num_rows]})]
    )


def test_strict_read_memory_does_not_grow_with_row_count():
    def measure_retained_bytes(num_rows: int) -> int:
        batches = decode_locally(make_long_sheet(num_rows), strict=True)
        tracemalloc.start()
        try:
            assert next(batches).num_rows > 1
            snapshot = tracemalloc.take_snapshot()
        finally:
            tracemalloc.stop()
        assert max(batch["sheet_row"][-1].as_py() for batch in batches) == num_rows + 1
        xlsx_snapshot = snapshot.filter_traces(
            [tracemalloc.Filter(True, xlsx.__file__)]
        )
        return sum(trace.size for trace in xlsx_snapshot.traces)

    assert measure_retained_bytes(36_000) < 1.2 * measure_retained_bytes(12_000)


def test_truncated_sheet_raises_in_strict_mode_and_otherwise_yields_only_error_row():
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_long_sheet(12_000))) as original:
        with zipfile.ZipFile(buffer, "w") as truncated:
            for name in original.namelist():
                truncated.writestr(
                    name, original.read(name).removesuffix(b"</worksheet>")
                )
    with pytest.raises(ValueError, match="Unreadable workbook"):
        list(decode_locally(buffer.getvalue(), strict=True))
    (batch,) = decode_locally(buffer.getvalue())
    assert batch.num_rows == 1 and batch["damage"][0].as_py().startswith("ParseError")


def test_output_is_globally_sorted_across_files(session_with, folders, tmp_path):
    spark = session_with(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "100",
        }
    )
    rows = sort_lines_by_date(spark, folders["odd"], str(tmp_path)).collect()
    outputs = Outputs(spark, str(tmp_path))
    files = sorted(to_local_path(outputs.current("lines_by_date")).glob("*.parquet"))
    stored_ids = [row["line_id"] for f in files for row in read_rows(f.parent, f.stem)]
    sorted_rows = sorted(rows, key=lambda row: (row.decl_date or date.max, row.line_id))
    assert len(files) > 8 and stored_ids == [row.line_id for row in sorted_rows]
    assert [row.position_no for row in sorted_rows] == list(
        range(1, len(stored_ids) + 1)
    )
    preview = read_csv(spark, outputs.current("preview")).collect()
    assert [int(row.line_id) for row in preview] == stored_ids[:10]
