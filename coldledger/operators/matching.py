"""Match each line to a model in its maker's catalog.

Each line is joined to a single row holding its company's rules, and the best match is selected
with array functions. Lines are therefore neither exploded nor shuffled, need no unique key, and
may come from a stream. Rules are grouped by family prefix, so a group can be skipped when the
text does not contain its prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.labels import contains_model, format_model_label
from coldledger.functions.text import null_to_empty, split_words
from coldledger.operators.maker_rules import filter_rules_by_kind
from coldledger.operators.phrases import join_on_substring
from coldledger.runtime import broadcast_if_small

MATCH_COLUMNS = ("rule_id", "models", "catalog_type", "comp_family")

_STEM_LENGTH = 2


def rule_priority() -> list[Column]:
    """Return the sort keys for a company's rules: longest family first, then sheet order."""
    return [(-F.length("model_family")).alias("shortness"), F.col("rule_id")]


def index_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row per company (as ``competitor``) with its model rules in ``rule_groups``."""
    family = F.col("model_family")
    match_result = F.struct(
        "rule_id",
        format_model_label(family, F.col("model_details")).alias("models"),
        F.col("compressor_type").alias("catalog_type"),
        F.coalesce("compressor_family", F.lit(presets.UNKNOWN_FAMILY)).alias(
            "comp_family"
        ),
    )
    rule = F.struct(
        *rule_priority(),
        family.alias("family"),
        null_to_empty("model_details").alias("details"),
        match_result.alias("outcome"),
    )
    rule_group = F.when(F.col("stem") != "", F.struct("stem", "rules"))
    return (
        catalog.filter(F.col("company") != presets.OTHER)
        .repartition("company")
        .groupBy("company", F.substring(family, 1, _STEM_LENGTH).alias("stem"))
        .agg(F.collect_list(rule).alias("rules"))
        .groupBy(F.col("company").alias("competitor"))
        .agg(F.collect_list(rule_group).alias("rule_groups"))
    )


class LongestFamilyMatcher:
    """Matches on the whole ``match_text``, preferring longest family, then lowest ``rule_id``."""

    def __init__(self, catalog: DataFrame):
        self._index = broadcast_if_small(index_catalog(catalog))

    def match(self, lines: DataFrame) -> DataFrame:
        """Add the :data:`MATCH_COLUMNS`."""
        best_match = F.array_min(_find_matching_rules(F.col("match_text"))).outcome
        joined = lines.join(self._index, "competitor", "left")
        return joined.select(
            *lines.columns, _expand_match_columns(best_match, F.isnull("rule_groups"))
        )

    def all_matches(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and matching ``rule_id``; ``place`` is 0 for the best match."""
        ranked_rule_ids = F.sort_array(
            _find_matching_rules(F.col("match_text"))
        ).rule_id
        joined = lines.join(self._index, "competitor")
        return joined.select(
            *lines.columns, F.posexplode(ranked_rule_ids).alias("place", "rule_id")
        )


class LastTokenMatcher:
    """Matches on the last non-lexicon token that names a model, preferring highest ``rule_id``.

    Only lexicon words that contain one of the company's families can affect the result. They are
    precomputed, so the cost per line does not depend on the size of the lexicon.
    """

    def __init__(self, catalog: DataFrame, maker_rules: DataFrame, lexicon: DataFrame):
        families = catalog.filter("model_family != ''").selectExpr(
            "company AS competitor", "model_family"
        )
        stop_words = (
            join_on_substring(lexicon, "word", families, "model_family")
            .groupBy("competitor")
            .agg(F.collect_set("word").alias("ordinary_words"))
        )
        self._index = broadcast_if_small(
            index_catalog(catalog)
            .join(stop_words, "competitor", "left")
            .join(get_single_token_makers(maker_rules), "competitor", "left")
        )

    def match(self, lines: DataFrame) -> DataFrame:
        """Add the :data:`MATCH_COLUMNS`."""
        text = F.col("match_text")
        candidates = F.filter(
            _find_candidate_rules(text), lambda rule: F.contains(text, rule.family)
        )

        def is_model_token(token: Column) -> Column:
            is_stop_word = F.coalesce(
                F.array_contains("ordinary_words", token), F.lit(False)
            )
            return (
                F.size(_filter_matching_rules(F.col("candidates"), token)) > 0
            ) & ~is_stop_word

        last_token = F.try_element_at(
            F.filter(tokenize_match_text(), is_model_token), F.lit(-1)
        )
        best_match = F.array_max(
            _filter_matching_rules(F.col("candidates"), F.col("token")).outcome
        )
        return (
            lines.join(self._index, "competitor", "left")
            .withColumn("candidates", candidates)
            .withColumn("token", F.when(F.size("candidates") > 0, last_token))
            .select(
                *lines.columns,
                _expand_match_columns(best_match, F.col("competitor") == presets.OTHER),
            )
        )


def get_single_token_makers(maker_rules: DataFrame) -> DataFrame:
    """Return the competitors with multi-word model names, flagged as ``single_token``."""
    underscore_rules = filter_rules_by_kind(maker_rules, "underscore")
    return underscore_rules.selectExpr("competitor", "true AS single_token").distinct()


def tokenize_match_text() -> Column:
    """Split ``match_text`` into words, or keep it as one token where ``single_token`` is set."""
    return F.when(F.col("single_token"), F.array("match_text")).otherwise(
        split_words("match_text")
    )


def _find_candidate_rules(text: Column) -> Column:
    return F.flatten(
        F.filter("rule_groups", lambda group: F.contains(text, group.stem)).rules
    )


def _filter_matching_rules(rules: Column, text: Column) -> Column:
    return F.filter(rules, lambda rule: contains_model(text, rule.family, rule.details))


def _find_matching_rules(text: Column) -> Column:
    return _filter_matching_rules(_find_candidate_rules(text), text)


def _expand_match_columns(best_match: Column, is_unknown_company: Column) -> Column:
    """Expand the match struct into columns, with defaults for unmatched lines.

    Uses a generator so that the search runs once per line. With a plain projection, predicate
    pushdown would copy the whole search expression into a downstream filter.
    """
    models = F.when(is_unknown_company, presets.UNKNOWN_COMPANY).otherwise(
        presets.UNKNOWN_MODEL
    )
    fallback = F.struct(
        F.lit(None).cast("bigint").alias("rule_id"),
        models.alias("models"),
        F.lit("").alias("catalog_type"),
        F.lit(presets.UNKNOWN_FAMILY).alias("comp_family"),
    )
    return F.inline(F.array(F.coalesce(best_match, fallback)))
