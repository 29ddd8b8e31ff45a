"""Distinguish spare parts from compressors using the catalog's patterns and minimum prices."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.functions.patterns import PatternMatcher
from coldledger.runtime import broadcast_if_small, collect_if_small, run_concurrently

log = logging.getLogger(__name__)


def prepare_spares_rules(catalog: DataFrame) -> DataFrame:
    """Add non-null ``pattern`` and ``minimum``, and a ``spares_kind`` indicating which are set."""
    return catalog.selectExpr(
        "*",
        "coalesce(spares_pattern, '') AS pattern",
        "coalesce(min_unit_price, 0) AS minimum",
    ).selectExpr(
        "*",
        """CASE WHEN pattern != '' AND minimum != 0 THEN 'both'
                WHEN pattern != '' THEN 'pattern'
                WHEN minimum != 0 THEN 'price'
                ELSE 'none' END AS spares_kind""",
    )


def compile_catalog_patterns(catalog: DataFrame) -> PatternMatcher:
    """Build a matcher for the catalog's spares patterns."""
    rows = collect_if_small(
        catalog.select("spares_pattern").filter("spares_pattern != ''")
    )
    return PatternMatcher(None if rows is None else (pattern for (pattern,) in rows))


class SparesRules:
    """Per-company spares rules, applied to all of a company's lines regardless of model.

    Input may be batch or streaming and must have ``competitor``, ``rewritten_text`` and
    ``euros_unit_price``. Rules with an invalid pattern never match; they are logged and exposed as
    ``invalid``.
    """

    def __init__(self, catalog: DataFrame):
        rule = F.struct("spares_kind", "pattern", "minimum", "rule_id")
        active_rules = F.collect_list(F.when(F.expr("spares_kind != 'none'"), rule))
        companies = prepare_spares_rules(catalog).groupBy(
            F.col("company").alias("competitor")
        )
        by_company = companies.agg(F.sort_array(active_rules).alias("spares_rules"))
        by_company, _ = run_concurrently(
            catalog.sparkSession,
            lambda: broadcast_if_small(by_company),
            lambda: self._check_patterns(catalog),
        )
        python_patterns = self._patterns.left_to_python(F.col("spares_rules.pattern"))
        self._by_company = by_company.withColumn("for_python", python_patterns)

    def exclude(self, lines: DataFrame) -> DataFrame:
        """Return lines that belong to a catalog company and match no spares rule.

        The anti join key comes from the right side of the first join. If it used the input's own
        column, Spark would push the join below text preparation and recompute that for every rule.
        """
        companies = self._by_company.selectExpr("competitor AS company", "for_python")
        rules = self._by_company.selectExpr(
            "competitor AS owner", "explode(spares_rules) AS rule"
        )
        return (
            self._searched(lines.join(companies, F.expr("competitor = company")))
            .join(
                rules,
                F.expr("company = owner") & self._hits(F.col("rule")),
                "left_anti",
            )
            .selectExpr(*lines.columns)
        )

    def mark(self, lines: DataFrame) -> DataFrame:
        """Add the matching rule IDs as ``hit_by``, which is null for non-catalog companies."""
        prepared = self._searched(lines.join(self._by_company, "competitor", "left"))
        marked = prepared.withColumn(
            "hit_by", F.filter("spares_rules", self._hits).rule_id
        )
        return marked.selectExpr(*lines.columns, "hit_by")

    def _check_patterns(self, catalog: DataFrame) -> None:
        self._patterns = compile_catalog_patterns(catalog)
        invalid_rules = catalog.filter(
            ~self._patterns.is_valid(F.col("spares_pattern"))
        )
        self.invalid = invalid_rules.select("rule_id", "company", "spares_pattern")
        if (rules := collect_if_small(self.invalid)) is None:
            log.warning(
                "Ignoring the invalid spares patterns of %d rules", self.invalid.count()
            )
        for rule in rules or ():
            log.warning(
                "Ignoring rule %s of %s, whose spares pattern is invalid: %r", *rule
            )

    def _searched(self, lines: DataFrame) -> DataFrame:
        return self._patterns.prepare(
            lines, F.col("rewritten_text"), F.col("for_python")
        )

    def _hits(self, rule: Column) -> Column:
        price = F.col("euros_unit_price")
        minimum = rule.minimum
        price_match = (minimum == 0) | F.coalesce(price < minimum, F.lit(False))
        text_match = self._patterns.match(F.col("rewritten_text"), rule.pattern)
        price_only_match = F.coalesce(price <= minimum, F.lit(True))
        return F.when(rule.spares_kind == "price", price_only_match).otherwise(
            price_match & text_match
        )
