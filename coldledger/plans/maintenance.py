"""Maintenance jobs that migrate, export and correct an existing history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.functions.dates import parse_iso_date, parse_iso_date_prefix
from coldledger.functions.numbers import total, sum_if
from coldledger.functions.text import null_to_empty
from coldledger.operators.incremental import NULL_TO_EMPTY_COLUMNS, with_year_month
from coldledger.operators.maker_rules import restore_rewritten_text
from coldledger.operators.matching import LongestFamilyMatcher
from coldledger.operators.rates import euro_amounts, with_rate
from coldledger.plans.data_folder import read_dated_history
from coldledger.plans.rulebook import Rulebook
from coldledger.plans.update import read_flat_history
from coldledger.runtime import checkpoint, scratch_folder, stage, run_concurrently
from coldledger.sinks.history import HistoryStore
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.snapshots import SnapshotTable
from coldledger.sinks.workbooks import write_monthly_workbooks
from coldledger.sources.csv_files import read_history_csv
from coldledger.sources.sheets import read_sheet_table
from coldledger.sources.tables import read_table, rebalance_scan, table_path


def import_history_csv(path: str, store: HistoryStore) -> int:
    """Load a CSV export as the stored history and return the number of undated rows dropped.

    The CSV is parsed only once. Rows with a missing or invalid date are written to a separate
    partition, which is counted and then excluded from the commit.
    """
    history = read_history_csv(store.spark, path).withColumn(
        "decl_date", parse_iso_date("decl_date")
    )
    partitions = store.prepare(
        with_year_month(history).fillna("", NULL_TO_EMPTY_COLUMNS)
    )
    dropped_count = store.scan(partitions).filter("decl_year IS NULL").count()
    partitions.pop(store.partition_name((None, None)), None)
    store.commit(partitions)
    return dropped_count


def migrate_legacy_history(path: str, history_dir: str, outputs: Outputs) -> DataFrame:
    """Migrate a legacy history file to the history store and reconcile all input rows.

    Timestamps are truncated to dates, and undated rows are quarantined unchanged. Returns row
    counts and euro totals per month and outcome: 'stored', 'repeat', 'no_date' or 'bad_date'.
    """
    spark = outputs.spark
    legacy = read_flat_history(spark, path).withColumn(
        "day", parse_iso_date_prefix("decl_date")
    )
    legacy = stage(legacy) if path.endswith(".csv") else legacy
    reason = F.expr("if(trim(coalesce(decl_date, '')) = '', 'no_date', 'bad_date')")
    undated = legacy.filter("day IS NULL").drop("day").withColumn("reason", reason)
    dated = with_year_month(
        legacy.filter("day IS NOT NULL").withColumn("decl_date", F.col("day"))
    )

    def sum_by_month(
        df: DataFrame, date_col: str, outcome: Column, *extra_aggs: Column
    ) -> DataFrame:
        month = null_to_empty(F.date_format(date_col, "yyyy-MM")).alias("history_month")
        return df.groupBy(month, outcome.alias("outcome")).agg(
            F.count("*").alias("rows"),
            total("total_euro_amount").alias("euros"),
            *extra_aggs,
        )

    store = HistoryStore(spark, history_dir, dated)
    if store.version and store.notes.get("taken_from") != path:
        raise FileExistsError(
            f"{history_dir} holds a history that has gone its own way"
        )
    timestamp_count = F.expr(
        "count_if(day IS NOT NULL AND length(decl_date) > 10) AS timed"
    )
    outcome = F.when(F.isnull("day"), reason).otherwise("repeat")
    (merged, _), input_totals, _ = run_concurrently(
        spark,
        lambda: store.prepare_merge(store.scan({})),
        lambda: checkpoint(sum_by_month(legacy, "day", outcome, timestamp_count)),
        lambda: outputs.write_table("history_quarantine", undated),
    )

    # All dated rows are first counted as 'repeat'; subtracting stored rows leaves the duplicates.
    stored_totals = sum_by_month(
        store.scan(merged), "decl_date", F.lit("stored"), F.lit(0).alias("timed")
    )
    adjustments = stored_totals.selectExpr(
        "history_month", "'repeat'", "-rows", "-euros", "timed"
    )
    reconciliation = checkpoint(
        input_totals.union(stored_totals)
        .union(adjustments)
        .groupBy("history_month", "outcome")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "euros", "timed")))
    )
    metrics = reconciliation.agg(
        total("rows").alias("read_rows"),
        sum_if(F.expr("outcome = 'stored'"), "rows").alias("stored_rows"),
        sum_if(F.expr("outcome = 'repeat'"), "rows").alias("repeated_rows"),
        sum_if(F.expr("history_month = ''"), "rows").alias("quarantined_rows"),
        total("timed").alias("timed_dates"),
    )
    outputs.report(**metrics.first().asDict())
    store.commit_merge(merged, taken_from=path)
    return reconciliation.filter("rows > 0").selectExpr(
        "history_month", "outcome", "rows AS row_count", "euros AS total_euro_amount"
    )


def purge_spares(store: HistoryStore, rules: Rulebook, output_dir: str) -> DataFrame:
    """Delete stored rows matching the spares rules and return deleted totals per month and rule.

    The rows are first written to :func:`purged_rows_table` so that every deletion has an audit
    record. Only month partitions with matches are rewritten.
    """

    def with_spares_rule_id(df: DataFrame) -> DataFrame:
        flagged = rules.spares.mark(restore_rewritten_text(df, rules.replacements))
        first_rule_id = F.explode(F.array(F.array_min("hit_by"))).alias("rule_id")
        return flagged.select(*schemas.HISTORY, first_rule_id)

    deleted = stage(with_spares_rule_id(store.read()).filter("rule_id IS NOT NULL"))
    partitions = store.partitions_of(deleted)
    with Outputs(store.spark, output_dir) as outputs:
        outputs.write_csv("invalid_patterns", rules.spares.invalid)
        outputs.report(deleted_rows=deleted.count())
        audit_records = deleted.withColumn("history_version", F.lit(store.version))
        purged_rows_table(store.spark, output_dir).replace(
            audit_records, [(store.version,)]
        )
    store.replace(
        with_spares_rule_id(store.read(partitions)).filter("rule_id IS NULL"),
        partitions,
    )
    return deleted.groupBy(*schemas.MONTH, "rule_id").agg(
        F.count("*").alias("deleted_rows"),
        total("total_euro_amount").alias("deleted_euros"),
    )


def purged_rows_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the audit table of purged rows, partitioned by their source ``history_version``.

    Retrying a failed purge is idempotent: it sees the same version and overwrites that partition.
    """
    schema = {**schemas.HISTORY, "rule_id": "bigint", "history_version": "int"}
    return SnapshotTable(spark, f"{output_dir}/deleted", schema, ["history_version"])


def relabel(table: SnapshotTable, matcher: LongestFamilyMatcher) -> DataFrame:
    """Rematch the stored history against the catalog and return totals per label change.

    Only ``models`` and ``comp_family`` are updated, and only changed partitions are rewritten.
    """
    is_changed = F.col("models") != F.col("old_models")
    updates = {
        "competitor": F.col("stored_competitor"),
        "models": F.col("models"),
        "comp_family": F.when(is_changed, F.col("comp_family")).otherwise(
            F.col("stored_comp_family")
        ),
    }

    def rematch_models(df: DataFrame) -> DataFrame:
        return matcher.match(
            df.withColumnsRenamed({name: f"stored_{name}" for name in updates})
            .withColumn(
                "competitor", F.coalesce("stored_competitor", F.lit(presets.OTHER))
            )
            .withColumn("match_text", null_to_empty("detailed_description"))
            .withColumn("old_models", null_to_empty("stored_models"))
        )

    change_keys = ["competitor", "old_models", "new_models"]
    changes = checkpoint(
        rematch_models(table.read())
        .filter(is_changed)
        .withColumnRenamed("models", "new_models")
        .groupBy(*table.partition_by, *change_keys)
        .agg(F.count("*").alias("rows"), total("total_euro_amount").alias("euros"))
    )
    partitions = table.partitions_of(changes)
    table.replace(
        rematch_models(table.read(partitions)).withColumns(updates), partitions
    )
    return changes.groupBy(*change_keys).agg(
        F.sum("rows").alias("changed_rows"), F.sum("euros").alias("total_euro_amount")
    )


def restate_euro_amounts(store: HistoryStore, rates: DataFrame) -> DataFrame:
    """Recalculate stored euro amounts using new daily rates and return the monthly impact.

    Rows with no rate for their date keep their amounts. Only changed partitions are rewritten.
    """
    amounts = {
        name: F.when(F.isnull("usd_per_eur"), F.col(name)).otherwise(converted)
        for name, converted in euro_amounts().items()
    }
    same_total, same_price = (
        amount.eqNullSafe(F.col(name)) for name, amount in amounts.items()
    )
    decl_date = F.col("decl_date")
    monthly_impact = checkpoint(
        with_rate(store.read(), rates, decl_date)
        .groupBy(*schemas.MONTH)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(~(same_total & same_price)).alias("changed_rows"),
            total("total_euro_amount").alias("euros_before"),
            total(amounts["total_euro_amount"]).alias("euros_after"),
        )
    )
    partitions = store.partitions_of(monthly_impact.filter("changed_rows > 0"))
    store.replace(
        with_rate(store.read(partitions), rates, decl_date).withColumns(amounts),
        partitions,
    )
    return monthly_impact


def migrate_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history to CSV, load it into a month-partitioned table and return its rows."""
    root = output_dir or scratch_folder(spark, "migration")
    store = HistoryStore(spark, f"{root}/history")
    history = rebalance_scan(read_table(spark, data_dir, "import_history"))
    with Outputs(spark, f"{root}/output") as outputs:
        csv_path = outputs.write_csv("history.csv", history)
        outputs.report(invalid_date_rows=import_history_csv(csv_path, store))
    return store.read()


def take_over_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Migrate the legacy history before the first run. ``source`` is an optional CSV path."""
    root = output_dir or scratch_folder(spark, "takeover")
    source = source or table_path(data_dir, "import_history")
    with Outputs(spark, f"{root}/output") as outputs:
        return migrate_legacy_history(source, f"{root}/history", outputs)


def write_monthly_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the analyst report as one workbook per month, then read back and return its rows."""
    history = read_dated_history(spark, data_dir)
    with Outputs.of(spark, "reports", output_dir) as outputs:
        files = write_monthly_workbooks(
            history, schemas.REPORT_COLUMNS, outputs.new("report")
        )
        outputs.report(workbooks=files)
    schema = schemas.subset(schemas.HISTORY, schemas.REPORT_COLUMNS)
    return read_sheet_table(spark, outputs.current("report"), schema).drop("sheet_row")


def relabel_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current catalog to a stored copy of the history, including undated rows."""
    root = output_dir or scratch_folder(spark, "relabelling")
    history_copy = SnapshotTable(
        spark, f"{root}/flat_history", schemas.FLAT_HISTORY, schemas.MONTH
    )

    def ensure_history_copy() -> None:
        if not history_copy.version:
            history_copy.replace(read_table(spark, data_dir, "import_history"))

    rules = Rulebook.in_folder(spark, data_dir)
    matcher, _ = run_concurrently(
        spark, lambda: rules.family_matcher, ensure_history_copy
    )
    return relabel(history_copy, matcher)


def restate_history_euros(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current exchange rates to a stored copy of the history."""
    root = output_dir or scratch_folder(spark, "restatement")
    store = HistoryStore(spark, f"{root}/history", read_dated_history(spark, data_dir))
    rules = Rulebook.in_folder(spark, data_dir)
    rates, _ = run_concurrently(spark, lambda: rules.rates, store.take_over_opening)
    return restate_euro_amounts(store, rates)


def purge_history_spares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current spares rules to a stored copy of the history."""
    root = output_dir or scratch_folder(spark, "purge")
    store = HistoryStore(spark, f"{root}/history", read_dated_history(spark, data_dir))
    rules = Rulebook.in_folder(spark, data_dir)
    run_concurrently(
        spark, lambda: rules.preload("spares", "replacements"), store.take_over_opening
    )
    return purge_spares(store, rules, f"{root}/output")
