"""Column names and types of every table. Schemas are never inferred from files."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

TRADE = {
    "hs_code": "bigint",
    "detailed_description": "string",
    "decl_date": "string",
    "indian_importer": "string",
    "quantity_units": "string",
    "quantity": "bigint",
    "total_dollar_amount": "bigint",
    "usd_unit_price": "bigint",
    "total_rupees_amount": "bigint",
    "rupees_unit_price": "bigint",
    "trans_amount_foreign_currency": "double",
    "trans_unit_price_foreign_currency": "double",
    "currency": "string",
    "foreign_exporter": "string",
    "product_description": "string",
    "importer_address": "string",
    "origin_country": "string",
}

EUROS = {"total_euro_amount": "bigint", "euros_unit_price": "bigint"}
LABELS = dict.fromkeys(("competitor", "models", "comp_types", "comp_family"), "string")
MONTH = {"decl_year": "int", "decl_month": "int"}

DECLARATIONS = {
    "line_id": "bigint",
    "file_id": "bigint",
    "delivered_at": "timestamp_ntz",
    **TRADE,
    "importer_company_code": "bigint",
}

ENRICHED = {**TRADE, "decl_date": "date", "quantity": "double", **EUROS, **LABELS}
HISTORY = {**ENRICHED, **MONTH}

# A flat-file history stores its dates as strings, which may be invalid.
FLAT_HISTORY = {**HISTORY, "decl_date": "string"}

WORKBOOKS = {
    "workbook_id": "bigint",
    "file_path": "string",
    "delivered_at": "timestamp_ntz",
    "file_bytes": "binary",
}

REVIEWED_LINES = {
    "review_id": "bigint",
    "decl_date": "string",
    "hs_code": "bigint",
    "foreign_exporter": "string",
    "detailed_description": "string",
    "total_rupees_amount": "bigint",
    "reviewed_type": "string",
    "is_spare": "boolean",
}

RATES = {"rate_date": "date", "usd_per_eur": "double"}

CATALOG = {
    "rule_id": "bigint",
    "company": "string",
    "model_family": "string",
    "model_details": "string",
    "compressor_type": "string",
    "compressor_family": "string",
    "spares_pattern": "string",
    "min_unit_price": "double",
}

ALIASES = {"alias_id": "bigint", "competitor": "string", "alias_text": "string"}

MAKER_RULES = {
    "rule_no": "bigint",
    "rule_kind": "string",
    "competitor": "string",
    "find_text": "string",
    "new_text": "string",
}

SHEET = {"sheet_row": "bigint", "cells": "array<string>"}
LEXICON = {"word": "string"}

# Columns of the analysts' report, in display order.
REPORT_COLUMNS = (
    "decl_year",
    "decl_month",
    "competitor",
    "comp_types",
    "comp_family",
    "models",
    "indian_importer",
    "detailed_description",
    "total_dollar_amount",
    "usd_unit_price",
    "total_euro_amount",
    "euros_unit_price",
    "total_rupees_amount",
    "rupees_unit_price",
    "quantity",
    "currency",
)

SHORT_REPORT_COLUMNS = (
    *REPORT_COLUMNS[:8],
    "total_euro_amount",
    "total_rupees_amount",
    "quantity",
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def subset(schema: Schema, columns: Iterable[str]) -> Schema:
    """Return a schema with only the given columns, in the order of ``columns``."""
    return {name: schema[name] for name in columns}
