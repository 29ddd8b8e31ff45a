"""Enrichment pipeline from raw declaration lines to labelled compressor lines in euros.

Step order matters: spares rules run on the rewritten text before underscores are inserted, and
weight medians are computed before the price floor is applied. No step shuffles the lines; each is
a column expression or a join to a rule table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.functions.labels import meets_price_floor, consolidate_type
from coldledger.operators.maker_rules import prepare_texts, reset_invalid_types
from coldledger.operators.phrases import with_competitor
from coldledger.operators.rates import euro_amounts
from coldledger.operators.screening import (
    REPAIRABLE_REASONS,
    filter_accepted,
    validate_lines,
)
from coldledger.operators.weights import replace_weight_quantities
from coldledger.plans.rulebook import Rulebook


@dataclass(frozen=True)
class EnrichmentPolicy:
    """Settings that differ between the two enrichment modes."""

    matcher: str
    voids_types: bool
    floor_exempt_units: tuple[str, ...]

    @property
    def rule_parts(self) -> tuple[str, ...]:
        """Names of the rulebook components this policy requires."""
        return ("rates", "aliases", "replacements", "spares", self.matcher)


STANDARD_POLICY = EnrichmentPolicy(
    "family_matcher", voids_types=False, floor_exempt_units=("KGS",)
)
TOKEN_POLICY = EnrichmentPolicy(
    "token_matcher", voids_types=True, floor_exempt_units=presets.WEIGHT_UNITS
)


def prepare_lines(lines: DataFrame, rules: Rulebook) -> DataFrame:
    """Add the competitor and preprocessed text columns without dropping any rows."""
    return prepare_texts(with_competitor(lines, rules.aliases), rules.replacements)


def label(
    validated: DataFrame, rules: Rulebook, policy: EnrichmentPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return accepted lines, excluding spares, with euro amounts and the four label columns.

    Columns outside the trade schema, such as ``line_id``, are passed through.
    """
    lines = filter_accepted(validated)
    passthrough_cols = [
        name for name in lines.columns if name not in {*schemas.ENRICHED, "usd_per_eur"}
    ]
    labelled = _with_labels(
        rules.spares.exclude(prepare_lines(lines, rules)), rules, policy
    )
    return labelled.selectExpr(*passthrough_cols, *schemas.ENRICHED)


def label_compressor_lines(validated: DataFrame, rules: Rulebook) -> DataFrame:
    """Like :func:`enrich`, but without quantity imputation. Single-pass and streaming-safe."""
    return label(validated, rules).filter(
        meets_price_floor(STANDARD_POLICY.floor_exempt_units)
    )


def label_or_quarantine(lines: DataFrame, rules: Rulebook) -> DataFrame:
    """Return the :func:`label_compressor_lines` rows and the repairable rejects in a single pass.

    ``rejected`` is null for compressor lines. For rejects it holds the raw record and its
    ``reason``, and the other columns should be ignored.
    """
    is_repairable = F.col("status").isin(*REPAIRABLE_REASONS)
    rejected_record = F.struct(*lines.columns, F.col("status").alias("reason"))
    converted = (
        validate_lines(lines, rules.rates)
        .filter(F.col("status").isin("ok", *REPAIRABLE_REASONS))
        .withColumn("rejected", F.when(is_repairable, rejected_record))
        .withColumns({"decl_date": F.col("decl_day"), **euro_amounts()})
    )
    is_compressor = (F.array_size("hit_by") == 0) & meets_price_floor(
        STANDARD_POLICY.floor_exempt_units
    )
    filtered = rules.spares.mark(prepare_lines(converted, rules)).filter(
        is_repairable | is_compressor
    )
    return _with_labels(filtered, rules, STANDARD_POLICY)


def enrich(
    validated: DataFrame, rules: Rulebook, policy: EnrichmentPolicy = STANDARD_POLICY
) -> DataFrame:
    """Run the full enrichment on a batch, using weight medians computed from that batch."""
    imputed = replace_weight_quantities(label(validated, rules, policy))
    return imputed.filter(meets_price_floor(policy.floor_exempt_units))


def _with_labels(
    prepared: DataFrame, rules: Rulebook, policy: EnrichmentPolicy
) -> DataFrame:
    matched = getattr(rules, policy.matcher).match(prepared)
    labelled = matched.withColumns(
        {
            "detailed_description": F.col("match_text"),
            "indian_importer": F.upper("indian_importer"),
            "comp_types": consolidate_type("catalog_type", "keyword_type"),
        }
    )
    return (
        reset_invalid_types(labelled, rules.maker_rules)
        if policy.voids_types
        else labelled
    )
