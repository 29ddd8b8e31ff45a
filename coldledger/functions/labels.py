"""Column expressions for business rules: compressor types, models, units and the price floor."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.text import contains_any, map_first_match, null_to_empty


def is_car_maker(upper_name: Column) -> Column:
    """Check whether an upper-case exporter name contains a car maker's name, even inside a word."""
    return contains_any(upper_name, presets.CAR_MAKERS)


def has_invalid_quantity() -> Column:
    """Check whether the quantity is zero or negative. A null quantity is treated as valid."""
    return F.coalesce(F.col("quantity") <= 0, F.lit(False))


def keyword_type(text: Column) -> Column:
    """Extract the compressor type named in an upper-case description, or ``''`` if none."""
    return null_to_empty(
        map_first_match(
            text, ((keyword.upper(), keyword) for keyword in presets.KEYWORD_TYPES)
        )
    )


def consolidate_type(catalog_type: Column | str, keyword_type: Column | str) -> Column:
    """Resolve a line's final type from its catalog type and its description's keyword type.

    Unless the catalog type overrides the keyword type, the two are concatenated so that the
    conflict shows up in the quality reports.
    """
    type_mapping = {"": presets.UNKNOWN_TYPE, " ": presets.UNKNOWN_TYPE}
    for type_name, overridden_keywords in presets.OVERRULED_KEYWORDS.items():
        type_mapping.update(
            {type_name + keyword: type_name for keyword in overridden_keywords}
        )
    lookup = F.str_to_map(
        F.lit(",".join(f"{old}:{new}" for old, new in type_mapping.items()))
    )
    combined_type = F.concat(catalog_type, keyword_type)
    return F.coalesce(
        F.try_element_at(lookup, combined_type),
        combined_type,
        F.lit(presets.UNKNOWN_TYPE),
    )


def format_model_label(family: Column, details: Column) -> Column:
    """Return ``family...details``, just the family without details, or null without a family."""
    return F.when(
        family != "", F.concat_ws("...", family, F.nullif(details, F.lit("")))
    )


def contains_model(text: Column, family: Column, details: Column) -> Column:
    """Check whether the text contains the family and then any details, by first occurrence."""
    in_order = F.instr(text, family) < F.instr(text, details)
    return F.contains(text, family) & ((details == "") | in_order)


def is_known_model() -> Column:
    """Check whether ``models`` is a known model rather than a placeholder; null if it is null."""
    return ~F.col("models").isin(presets.UNKNOWN_MODEL, presets.UNKNOWN_COMPANY)


def is_unit_in(units: Sequence[str]) -> Column:
    """Check whether the unit exactly matches one of ``units``; false for a null unit."""
    return F.isnotnull("quantity_units") & F.col("quantity_units").isin(*units)


def is_sold_by_weight() -> Column:
    """Check whether the line has a weight unit, in which case enrichment replaces its quantity."""
    return is_unit_in(presets.WEIGHT_UNITS)


def is_priced_per_piece() -> Column:
    """Check whether the price is per piece: the trimmed, upper-cased unit is not ``KGS``."""
    return ~F.upper(F.trim("quantity_units")).eqNullSafe("KGS")


def meets_price_floor(
    exempt_units: Sequence[str], price_floor: int = presets.PRICE_FLOOR
) -> Column:
    """Check whether the price exceeds the compressor floor. Null prices and exempt units pass."""
    return is_unit_in(exempt_units) | F.coalesce(
        F.col("euros_unit_price") > price_floor, F.lit(True)
    )
