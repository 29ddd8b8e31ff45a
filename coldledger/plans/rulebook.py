"""Rule tables, loaded and prepared for use in joins."""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from coldledger.operators.maker_rules import build_replacement_lists
from coldledger.operators.matching import LastTokenMatcher, LongestFamilyMatcher
from coldledger.operators.phrases import PhraseTable, build_alias_table
from coldledger.operators.rates import daily_rates
from coldledger.operators.spares import SparesRules
from coldledger.runtime import broadcast_if_small, run_concurrently
from coldledger.sources import rule_files
from coldledger.sources.rule_files import RuleFiles


class Rulebook:
    """Lazily loads and prepares each rule table, then reuses it across all passes of a job."""

    def __init__(self, spark: SparkSession, files: RuleFiles):
        self.spark = spark
        self.files = files

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(spark, RuleFiles.in_folder(data_dir))

    def preload(self, *names: str) -> Self:
        """Load the named properties concurrently, since each needs only a few small tasks."""
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in names))
        return self

    @cached_property
    def catalog(self) -> DataFrame:
        return rule_files.read_catalog(self.spark, self.files.catalog)

    @cached_property
    def maker_rules(self) -> DataFrame:
        return rule_files.read_maker_rules(self.spark, self.files.maker_rules)

    @cached_property
    def lexicon(self) -> DataFrame:
        return rule_files.read_lexicon(self.spark, self.files.lexicon)

    @cached_property
    def rates(self) -> DataFrame:
        return broadcast_if_small(
            daily_rates(rule_files.read_rates(self.spark, self.files.rates))
        )

    @cached_property
    def aliases(self) -> PhraseTable:
        return build_alias_table(
            rule_files.read_aliases(self.spark, self.files.aliases)
        )

    @cached_property
    def replacements(self) -> DataFrame:
        return build_replacement_lists(self.maker_rules)

    @cached_property
    def spares(self) -> SparesRules:
        return SparesRules(self.catalog)

    @cached_property
    def family_matcher(self) -> LongestFamilyMatcher:
        return LongestFamilyMatcher(self.catalog)

    @cached_property
    def token_matcher(self) -> LastTokenMatcher:
        return LastTokenMatcher(self.catalog, self.maker_rules, self.lexicon)
