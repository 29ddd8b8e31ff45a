"""Structured Streaming jobs.

Lines can arrive months late and must still be counted, so no job sets a watermark. Every table is
either written by Spark's file sink or updated with absolute values, so retrying a micro-batch
after a failure is idempotent.
"""

from collections.abc import Iterator
from datetime import date
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldledger import schemas
from coldledger.functions.dates import parse_trade_date, year_month_columns
from coldledger.functions.labels import is_sold_by_weight
from coldledger.functions.numbers import total, sum_if
from coldledger.functions.text import row_digest
from coldledger.operators import drift
from coldledger.operators.incremental import (
    NULL_TO_EMPTY_COLUMNS,
    is_after,
    get_latest_date,
    with_year_month,
)
from coldledger.operators.screening import validate_lines
from coldledger.plans.arrivals import with_delivery_dates
from coldledger.plans.enrichment import (
    STANDARD_POLICY,
    label_compressor_lines,
    label_or_quarantine,
)
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import broadcast_if_small, stage
from coldledger.sinks.snapshots import ChangeLog, SnapshotTable
from coldledger.sinks.staging import Staging
from coldledger.sources.deliveries import DeliveryFolder
from coldledger.sources.tables import read_parquet
from coldledger.streaming.runner import StreamJob


class WorkbookStaging(StreamJob):
    """Appends lines from incoming workbooks to a staging table and quarantines invalid input.

    Each micro-batch looks up only its own paths. Spark's file source does not report overwritten,
    deleted or empty files, so the whole inbox is synced every few batches and when the job ends.
    """

    BATCHES_PER_SWEEP = 16

    def __init__(
        self, spark: SparkSession, root: str, inbox: DeliveryFolder, **trigger
    ):
        super().__init__(spark, root, **trigger)
        self.inbox = inbox

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        return [self.for_each_batch("staging", source_df, self.record)]

    def run(self, source_df: DataFrame) -> None:
        super().run(source_df)
        self.table().follow(self.inbox)

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % self.BATCHES_PER_SWEEP == 0:
            self.table().follow(self.inbox)
        else:
            self.table().add(self.inbox, batch_df)

    def table(self) -> Staging:
        return Staging(self.spark, f"{self.root}/staging")

    def result(self) -> DataFrame:
        return self.table().lines()


class DistinctLines(StreamJob):
    """Deduplicates lines. The state store holds one digest per line rather than the full row."""

    SCHEMA = {**schemas.TRADE, "decl_date": "date"}

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        lines_df = (
            source_df.withColumn("decl_date", parse_trade_date("decl_date"))
            .filter("decl_date IS NOT NULL")
            .fillna("", NULL_TO_EMPTY_COLUMNS)
            .select(*self.SCHEMA, row_digest(self.SCHEMA).alias("digest"))
        )

        # Spark does no map-side deduplication on a stream, so every copy of a heavily
        # duplicated line would be shuffled to the same task and cause skew.
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

        pre_deduped_df = lines_df.mapInArrow(
            deduplicate_batches, schemas.to_ddl(dict(lines_df.dtypes))
        )
        deduped_df = pre_deduped_df.dropDuplicates(["digest"]).drop("digest")
        return [self.append_to("lines", deduped_df)]

    def result(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.root}/lines", self.SCHEMA)


class HighWaterMark(StreamJob):
    """Classifies each delivery's lines as new or late, and stores the late lines separately.

    Deliveries must arrive in order, but may be split across micro-batches in any way. The job
    stores totals per delivery date and declaration date, and derives high-water marks from them.
    """

    TALLIES = {
        "delivery_date": "date",
        "decl_date": "date",
        "lines": "bigint",
        "dollars": "bigint",
        "batch_id": "int",
    }
    LATE_LINES = {
        **schemas.DECLARATIONS,
        "decl_date": "date",
        "delivery_date": "date",
        "mark_before": "date",
        "batch_id": "int",
    }

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        return [
            self.for_each_batch("tallies", with_delivery_dates(source_df), self.record)
        ]

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's totals and late lines, overwriting any previous attempt.

        Earlier batches can no longer be retried, so their totals are compacted into one partition.
        """
        batch_df = batch_df.withColumn("batch_id", F.lit(batch_id))
        totals_table = self._tallies()
        date_columns = ["delivery_date", "decl_date"]
        previous_df = totals_table.read().filter(F.col("batch_id") < batch_id)
        totals_table.replace(
            previous_df.selectExpr(*date_columns, "-1 AS batch_id", "lines", "dollars")
            .union(
                batch_df.selectExpr(
                    *date_columns, "batch_id", "1", "total_dollar_amount"
                )
            )
            .groupBy(*date_columns, "batch_id")
            .agg(F.sum("lines").alias("lines"), F.sum("dollars").alias("dollars"))
        )
        joined_df = batch_df.join(
            broadcast_if_small(self._marks(totals_table.read())), "delivery_date"
        )
        self.late_lines().replace(
            joined_df.filter("decl_date <= mark_before"), [(batch_id,)]
        )

    def late_lines(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.root}/late_lines", self.LATE_LINES, ["batch_id"]
        )

    def result(self) -> DataFrame:
        totals_df = self._tallies().read()
        is_late = F.expr("coalesce(decl_date <= mark_before, false)")
        return (
            totals_df.join(self._marks(totals_df), "delivery_date")
            .groupBy("delivery_date", "mark_before")
            .agg(
                sum_if(~is_late, "lines").alias("new_lines"),
                sum_if(is_late, "lines").alias("late_lines"),
                sum_if(is_late, "dollars").alias("late_dollars"),
            )
        )

    def _tallies(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.root}/tallies", self.TALLIES, ["batch_id"]
        )

    @staticmethod
    def _marks(totals_df: DataFrame) -> DataFrame:
        """Return the high-water mark before each delivery.

        The window is unpartitioned, but only covers one row per delivery date.
        """
        preceding_window = Window.orderBy("delivery_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        deliveries_df = totals_df.groupBy("delivery_date").agg(
            F.max("decl_date").alias("latest")
        )
        high_water_mark = F.max("latest").over(preceding_window)
        return deliveries_df.select(
            "delivery_date", high_water_mark.alias("mark_before")
        )


class LabellingJob(StreamJob):
    """Base class for jobs that apply stateless labelling to a stream's compressor lines."""

    def __init__(self, spark: SparkSession, root: str, rules: Rulebook, **trigger):
        super().__init__(spark, root, **trigger)
        self.rules = rules.preload(*STANDARD_POLICY.rule_parts)

    def labelled(self, source_df: DataFrame) -> DataFrame:
        return label_compressor_lines(
            validate_lines(source_df, self.rules.rates), self.rules
        )


class LabelledLines(LabellingJob):
    """Appends labelled compressor lines to a table and quarantines lines without a date or rate.

    Both outputs are partitions of one table, so each delivery is read once and committed atomically.
    """

    SCHEMA = {
        "line_id": "bigint",
        "decl_date": "date",
        **schemas.LABELS,
        "quantity": "bigint",
        "by_weight": "boolean",
        **schemas.EUROS,
    }

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        outcome = F.expr("if(rejected IS NULL, 'labelled', 'quarantined') AS outcome")
        lines_df = label_or_quarantine(source_df, self.rules).withColumn(
            "by_weight", is_sold_by_weight()
        )
        output_df = lines_df.select(*self.SCHEMA, "rejected", outcome)
        return [self.append_to("outcomes", output_df, "outcome")]

    def result(self) -> DataFrame:
        return self._stored("labelled", self.SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the raw lines that lack a valid date or a rate, with the rejection ``reason``."""
        fields_ddl = schemas.to_ddl({**schemas.DECLARATIONS, "reason": "string"})
        return self._stored(
            "quarantined", {"rejected": f"struct<{fields_ddl}>"}
        ).select("rejected.*")

    def _stored(self, outcome: str, schema: schemas.Schema) -> DataFrame:
        df = read_parquet(
            self.spark, f"{self.root}/outcomes", {**schema, "outcome": "string"}
        )
        return df.filter(F.col("outcome") == outcome).drop("outcome")


class DailyTotals(LabellingJob):
    """Aggregates line count, quantity and dollars by model and day, with one state row per key."""

    KEYS = {"competitor": "string", "models": "string", "decl_date": "date"}
    SCHEMA = {**KEYS, **dict.fromkeys(("line_count", *drift.MEASURES), "bigint")}

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        totals_df = with_year_month(
            drift.compute_daily_totals(self.labelled(source_df))
        )
        return [self.for_each_batch("totals", totals_df, self.record)]

    def record(self, updates_df: DataFrame, _batch_id: int) -> None:
        self.table().upsert(updates_df, list(self.KEYS))

    def table(self) -> SnapshotTable:
        schema = self.SCHEMA | schemas.MONTH
        return SnapshotTable(self.spark, f"{self.root}/totals", schema, schemas.MONTH)

    def result(self) -> DataFrame:
        return self.table().read().select(*self.SCHEMA)


class HistoryWatch(LabellingJob):
    """Base class for jobs that compare incoming lines with a static history table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Rulebook,
        history: DataFrame,
        **trigger,
    ):
        super().__init__(spark, root, rules, **trigger)
        self.history = history


class DriftAlerts(HistoryWatch):
    """Raises, updates and clears drift alerts per model and month. ``history`` needs parsed dates.

    The mean of a month's daily sums equals its total divided by the number of days with lines, so
    the state only holds that total and a bitmask of days.
    """

    KEYS = {**schemas.MONTH, "competitor": "string", "models": "string"}
    SCHEMA = {**KEYS, **dict.fromkeys(("mean_new", "mean_old", "std_old"), "double")}

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        num_active_days = F.expr("bit_count(bit_or(shiftleft(1L, day(decl_date))))")
        means_df = (
            self.labelled(source_df)
            .filter(is_after("decl_date", self._mark))
            .groupBy(*year_month_columns(), *drift.MODEL_KEYS)
            .agg((total("total_dollar_amount") / num_active_days).alias("mean_new"))
        )
        return [self.for_each_batch("alerts", means_df, self.record)]

    def record(self, updates_df: DataFrame, _batch_id: int) -> None:
        has_drifted = drift.has_drifted(
            F.col("mean_new"), F.col("mean_old"), F.col("std_old")
        )
        joined_df = updates_df.join(self._baseline, drift.MODEL_KEYS, "left")
        self.table().upsert(joined_df, list(self.KEYS), keep=has_drifted)

    def table(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.root}/alerts", self.SCHEMA, ["decl_year"]
        )

    def result(self) -> DataFrame:
        return self.table().read()

    @cached_property
    def _mark(self) -> date | None:
        return get_latest_date(self.history)

    @cached_property
    def _baseline(self) -> DataFrame:
        return broadcast_if_small(
            drift.compute_baseline_stats(self.history, self._mark).selectExpr(
                *drift.MODEL_KEYS,
                "total_dollar_amount_mean_old AS mean_old",
                "total_dollar_amount_std_old AS std_old",
            )
        )


class NewBuyers(HistoryWatch):
    """Tracks (competitor, importer) pairs that do not appear in the history.

    Lines are aggregated per pair before the anti join with the history, so a high-volume importer
    does not skew the join.
    """

    KEYS = {"competitor": "string", "indian_importer": "string"}
    SCHEMA = {
        **KEYS,
        "first_date": "date",
        "line_count": "bigint",
        "total_euro_amount": "bigint",
    }

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        pairs_df = (
            self._with_buyer(self.labelled(source_df))
            .groupBy(*self.KEYS)
            .agg(
                F.min("decl_date").alias("first_date"),
                F.count("*").alias("line_count"),
                total("total_euro_amount").alias("total_euro_amount"),
            )
        )
        return [self.for_each_batch("buyers", pairs_df, self.record)]

    def record(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table().append(
            updates_df.join(self._known_pairs, list(self.KEYS), "left_anti"), batch_id
        )

    def table(self) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.root}/buyers", self.SCHEMA, self.KEYS)

    def result(self) -> DataFrame:
        return self.table().rows()

    @cached_property
    def _known_pairs(self) -> DataFrame:
        return stage(self._with_buyer(self.history).select(*self.KEYS).distinct())

    @staticmethod
    def _with_buyer(df: DataFrame) -> DataFrame:
        normalised_df = df.withColumn(
            "indian_importer", F.upper(F.trim("indian_importer"))
        )
        return normalised_df.filter("indian_importer != ''")
