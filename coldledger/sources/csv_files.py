"""Lossless CSV readers and writers for the history file and the exchange-rate download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.functions.dates import parse_iso_date
from coldledger.functions.numbers import parse_cell
from coldledger.sources.tables import nullify_non_finite

# UTF-8 with a header and doubled quotes. Whitespace is preserved, since 'KGS ' differs from 'KGS'.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Headers that spreadsheet exports of the history use for the three date columns.
_DATE_HEADERS = {"date": "decl_date", "year": "decl_year", "month": "decl_month"}


class InvalidFileError(ValueError):
    """Raised when a file fails validation, so its rows cannot be trusted."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header.

    Values may contain line breaks, so the files are not splittable on read. The row count per file
    is capped so that a single task can read each one.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=1_000_000).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: schemas.Schema | None = None
) -> DataFrame:
    """Read CSV files by position using ``schema``, or as strings named by the header if omitted."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    if schema is None:
        return reader.csv(path)
    return nullify_non_finite(reader.schema(schemas.to_ddl(schema)).csv(path), schema)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the 25 history columns from a CSV export, leaving the date as a string.

    Headers are matched case-insensitively, in any order. Integers may be formatted like ``12.0``,
    as spreadsheet tools do when a column has an empty cell.
    """
    headers = [header.strip().lower() for header in read_csv(spark, path).columns]
    columns = [_DATE_HEADERS.get(header, header) for header in headers]
    if missing := [name for name in schemas.FLAT_HISTORY if name not in columns]:
        raise InvalidFileError(f"{path} lacks the history columns {', '.join(missing)}")
    int_cols = {
        name
        for name, dtype in schemas.FLAT_HISTORY.items()
        if dtype in ("int", "bigint")
    }
    csv_schema = {}
    for position, name in enumerate(columns):
        if name not in schemas.FLAT_HISTORY:
            csv_schema[f"unused_{position}"] = "string"
        else:
            csv_schema[name] = (
                "decimal(19, 0)" if name in int_cols else schemas.FLAT_HISTORY[name]
            )
    return read_csv(spark, path, csv_schema).selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in schemas.FLAT_HISTORY.items()
        )
    )


def write_rates_csv(rates_df: DataFrame, path: str) -> None:
    """Write exchange rates in the central bank's CSV format."""
    write_csv(
        rates_df.select(*presets.RATE_HEADERS.values()).toDF(*presets.RATE_HEADERS),
        path,
    )


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange rates from the central bank's CSV, raising on duplicate or invalid dates."""
    raw_df = read_csv(spark, path)
    if missing := [
        header for header in presets.RATE_HEADERS if header not in raw_df.columns
    ]:
        raise InvalidFileError(f"{path} lacks the columns {missing}")
    rates_df = raw_df.withColumnsRenamed(presets.RATE_HEADERS)
    violation = (
        rates_df.groupBy("rate_date")
        .count()
        .withColumn("invalid", parse_iso_date("rate_date").isNull())
        .filter("invalid OR count > 1")
        .orderBy("rate_date")
        .first()
    )
    if violation:
        reason = "invalid" if violation.invalid else "repeated"
        raise InvalidFileError(
            f"{path} holds the {reason} rate date {violation.rate_date!r}"
        )
    return rates_df.select(
        parse_iso_date("rate_date").alias("rate_date"),
        parse_cell(F.col("usd_per_eur"), "double").alias("usd_per_eur"),
    )
