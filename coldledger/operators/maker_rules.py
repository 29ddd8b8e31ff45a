"""Competitor-specific rules: text replacements, invalid types and code lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.labels import keyword_type
from coldledger.functions.text import null_to_empty, replace_in_order
from coldledger.runtime import broadcast_if_small


def filter_rules_by_kind(maker_rules: DataFrame, kind: str) -> DataFrame:
    return maker_rules.filter(F.col("rule_kind") == kind)


def build_replacement_lists(maker_rules: DataFrame) -> DataFrame:
    """Return one row per competitor with its ``rewrites`` and ``underscores``, in rule order."""

    def collect_rules(kind: str) -> Column:
        rule = F.struct("rule_no", "find_text", "new_text")
        return F.sort_array(F.collect_list(F.when(F.col("rule_kind") == kind, rule)))

    return broadcast_if_small(
        maker_rules.groupBy("competitor").agg(
            collect_rules("rewrite").alias("rewrites"),
            collect_rules("underscore").alias("underscores"),
        )
    )


def prepare_texts(lines: DataFrame, replacements: DataFrame) -> DataFrame:
    """Derive three columns from the description for downstream steps.

    ``keyword_type`` is extracted from the upper-cased text, ``rewritten_text`` is the input to
    spare-part rules, and ``match_text`` is the input to model rules.
    """
    text = F.col("upper_text")
    return (
        lines.withColumn("upper_text", F.upper(null_to_empty("detailed_description")))
        .withColumn("keyword_type", keyword_type(text))
        .join(replacements, "competitor", "left")
        .withColumn("rewritten_text", replace_in_order(text, "rewrites"))
        .withColumn("match_text", replace_in_order("rewritten_text", "underscores"))
        .drop("upper_text", "rewrites", "underscores")
    )


def restore_rewritten_text(history: DataFrame, replacements: DataFrame) -> DataFrame:
    """Rebuild ``rewritten_text`` by reversing underscore replacements in stored descriptions."""
    inverse_rules = F.transform(
        F.reverse("underscores"),
        lambda rule: F.struct(
            rule.new_text.alias("find_text"), rule.find_text.alias("new_text")
        ),
    )
    restored = replace_in_order(null_to_empty("detailed_description"), inverse_rules)
    joined = history.join(replacements, "competitor", "left")
    return joined.select(*history.columns, restored.alias("rewritten_text"))


def reset_invalid_types(lines: DataFrame, maker_rules: DataFrame) -> DataFrame:
    """Set ``comp_types`` to unknown where the competitor is known not to make that type."""
    invalid_types = (
        filter_rules_by_kind(maker_rules, "void_type")
        .selectExpr("competitor", "find_text AS comp_types", "true AS distrusted")
        .distinct()
    )
    cleaned_type = F.when(F.col("distrusted"), presets.UNKNOWN_TYPE).otherwise(
        F.col("comp_types")
    )
    return (
        lines.join(
            broadcast_if_small(invalid_types), ["competitor", "comp_types"], "left"
        )
        .withColumn("comp_types", cleaned_type)
        .drop("distrusted")
    )


def filter_by_codes(
    df: DataFrame, codes: DataFrame, text_col: str, *, present: bool
) -> DataFrame:
    """Keep rows containing any of their competitor's codes, or none if ``present`` is false.

    Rows whose competitor is not listed in ``codes`` are always dropped.
    """
    code_lists = codes.groupBy("competitor").agg(
        F.collect_set("find_text").alias("codes")
    )
    has_code = F.exists("codes", lambda code: F.contains(text_col, code))
    return (
        df.join(broadcast_if_small(code_lists), "competitor")
        .filter(has_code if present else ~has_code)
        .select(*df.columns)
    )
