"""Load rule tables from Parquet, analyst-maintained files or the presets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldledger import presets, schemas
from coldledger.sources.csv_files import read_csv, read_rates_csv
from coldledger.sources.sheets import read_sheet_table, read_sheets
from coldledger.sources.tables import read_parquet, table_path


@dataclass(frozen=True)
class RuleFiles:
    """Paths to the rule tables. Omitted tables fall back to the presets."""

    rates: str
    catalog: str
    aliases: str | None = None
    maker_rules: str | None = None
    lexicon: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> "RuleFiles":
        """Build the rule table paths for a data directory."""
        names = (
            "fx_rates",
            "model_catalog",
            "competitor_aliases",
            "maker_rules",
            "lexicon",
        )
        return cls(*(table_path(data_dir, name) for name in names))


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange rates from the ``.csv`` download or from Parquet."""
    if path.endswith(".csv"):
        return read_rates_csv(spark, path)
    return read_parquet(spark, path, schemas.RATES)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the model catalog from a table, or from a workbook using row numbers as ``rule_id``."""
    if not path.endswith(".xlsx"):
        return _read_table(spark, path, schemas.CATALOG)
    schema = schemas.subset(schemas.CATALOG, presets.CATALOG_HEADERS.values())
    catalog_df = read_sheet_table(spark, path, schema, presets.CATALOG_HEADERS)
    return catalog_df.dropna("all", subset=list(schema)).selectExpr(
        "CAST(sheet_row AS bigint) AS rule_id", *schema
    )


def read_supplier_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the supplier sheet as ``sheet_row`` and ``cells`` from a workbook or from Parquet."""
    if not path.endswith(".xlsx"):
        return read_parquet(spark, path, schemas.SHEET)
    sheet_df = read_sheets(spark, path, presets.SUPPLIER_HEADER_ROW)
    return sheet_df.selectExpr("CAST(sheet_row AS bigint) AS sheet_row", "cells")


def read_aliases(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the competitor aliases, with their priority as ``alias_id``."""
    if path is not None:
        return _read_table(spark, path, schemas.ALIASES)
    rows = [
        (name, alias)
        for name, aliases in presets.DEFAULT_ALIASES.items()
        for alias in aliases
    ]
    return _create_numbered_df(spark, rows, schemas.ALIASES)


def read_maker_rules(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the competitor-specific replacement rules and word lists."""
    if path is not None:
        return _read_table(spark, path, schemas.MAKER_RULES).fillna(
            "", ["competitor", "new_text"]
        )
    rules = []
    for name, rewrites in presets.DEFAULT_REWRITES.items():
        rules += [("rewrite", name, old, new) for old, new in rewrites.items()]
    rules += [("underscore", name, " ", "_") for name in presets.DEFAULT_UNDERSCORED]
    word_lists_by_type = {
        "void_type": presets.DEFAULT_VOID_TYPES,
        "watch_model": presets.DEFAULT_WATCHED_MODELS,
        "known_code": presets.DEFAULT_KNOWN_CODES,
        "major_name": {"": presets.DEFAULT_MAJOR_NAMES},
    }
    for rule_type, lists in word_lists_by_type.items():
        rules += [
            (rule_type, name, word, "")
            for name, words in lists.items()
            for word in words
        ]
    return _create_numbered_df(spark, rules, schemas.MAKER_RULES)


def read_lexicon(spark: SparkSession, path: str | None) -> DataFrame:
    """Read common words from a table, or union the preset trade terms with any ``.txt`` list."""
    if path is not None and not path.endswith(".txt"):
        return _read_table(spark, path, schemas.LEXICON)
    words_df = spark.createDataFrame(
        zip(presets.TRADE_WORDS), schemas.to_ddl(schemas.LEXICON)
    )
    return words_df if path is None else words_df.union(spark.read.text(path))


def _read_table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    read_fn = read_csv if path.endswith(".csv") else read_parquet
    return read_fn(spark, path, schema)


def _create_numbered_df(
    spark: SparkSession, rows: list[tuple], schema: schemas.Schema
) -> DataFrame:
    numbered_rows = [(row_number, *row) for row_number, row in enumerate(rows, 1)]
    return spark.createDataFrame(numbered_rows, schemas.to_ddl(schema))
