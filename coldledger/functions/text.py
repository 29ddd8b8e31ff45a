"""Column expressions for searching, normalizing and tokenizing free text."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any phrase as a literal substring; false for null text."""
    conditions = (F.contains(text, F.lit(phrase)) for phrase in phrases)
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def map_first_match(text: Column, mappings: Iterable[tuple[str, object]]) -> Column:
    """Return the value of the first mapping whose phrase occurs in the text, or null if none."""
    case_expr = F.when(F.lit(False), None)
    for phrase, value in mappings:
        case_expr = case_expr.when(F.contains(text, F.lit(phrase)), value)
    return case_expr


def replace_in_order(text: Column | str, replacements: Column | str) -> Column:
    """Apply an array of ``(find_text, new_text)`` replacements, each to the previous result."""
    return F.aggregate(
        F.coalesce(replacements, F.array()),
        text,
        lambda acc, replacement: F.replace(
            acc, replacement.find_text, replacement.new_text
        ),
    )


def split_words(text: Column | str) -> Column:
    """Split text on Unicode whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"(?U)\s+"), "")


def extract_character_runs(text: Column | str, char_class: str) -> Column:
    """Extract the maximal runs of a character class, such as ``A-Z``, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(f"[{char_class}]+"), 0)


def char_ngrams(text: Column | str, size: int) -> Column:
    """Extract all character n-grams of length ``size``, in time linear in the text length."""
    if size == 0:
        return F.array(F.lit(""))
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def normalize_name(name: Column | str) -> Column:
    """Upper-case a name and strip non-alphanumeric characters."""
    return F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", "")


def contains_whole_phrase(phrase: Column | str, text: Column | str) -> Column:
    """Check whether the text contains the phrase with no adjacent A-Z letter."""
    escaped_phrase = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    return F.regexp_like(
        text, F.concat(F.lit("(?<![A-Z])"), escaped_phrase, F.lit("(?![A-Z])"))
    )


def row_digest(schema: Mapping[str, str]) -> Column:
    """Hash the schema's columns into a 32-byte SHA-256 key to shuffle or store in their place."""
    # Adding 0 normalizes -0.0 to 0.0, so that equal values get the same hash.
    field_exprs = (
        f"{name} + 0 AS {name}" if data_type == "double" else name
        for name, data_type in schema.items()
    )
    return F.unhex(F.sha2(F.to_json(F.expr(f"struct({', '.join(field_exprs)})")), 256))
