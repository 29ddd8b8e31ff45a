"""Ingest delivered workbooks and manually maintained rule files into tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.functions.labels import format_model_label
from coldledger.operators.matching import rule_priority
from coldledger.operators.rates import daily_rates
from coldledger.operators.spares import compile_catalog_patterns, prepare_spares_rules
from coldledger.runtime import broadcast_if_small, scratch_folder
from coldledger.sinks.outputs import Outputs
from coldledger.sinks.staging import Staging
from coldledger.sinks.workbooks import restore_files, assign_stored_paths
from coldledger.sources import deliveries
from coldledger.sources.csv_files import read_rates_csv, write_rates_csv
from coldledger.sources.rule_files import read_catalog, read_supplier_sheet
from coldledger.sources.sheets import decode_sheets
from coldledger.sources.storage import Folder
from coldledger.sources.tables import read_table, rebalance_scan, table_path


class WorkbookArchive:
    """Restores files from a data folder's ``workbooks`` table to a directory.

    Uses a new scratch directory by default. If ``root`` is given, existing files in it are not
    overwritten.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        workbooks = read_table(spark, data_dir, "workbooks")
        paths = broadcast_if_small(assign_stored_paths(workbooks))
        self._ids = paths.drop("file_path")
        self.files = rebalance_scan(workbooks).join(self._ids, "workbook_id")
        self.root = root or scratch_folder(spark, "deliveries")
        self._is_new = root is None
        remapped_paths = paths["stored_path", "file_path"].filter(
            "stored_path != file_path"
        )
        mapping_dir = Folder(spark, f"{self.root}/{deliveries.SUBSTITUTES_DIR}")
        if not (mapping_dir.exists("_SUCCESS") or remapped_paths.isEmpty()):
            remapped_paths.write.mode("append").parquet(mapping_dir.uri)

    def restore(self, condition: Column | None = None) -> str:
        """Restore files to their stored paths, optionally filtered, and return the root path."""
        selected_files = (
            self.files if condition is None else self.files.filter(condition)
        )
        restore_files(selected_files, self.root, overwrite=self._is_new)
        return self.root

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Add ``workbook_id`` to rows read from the restored files."""
        return df.join(self._ids, "stored_path")


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lines of all delivered workbooks into one schema with English column names."""
    archive = WorkbookArchive(spark, data_dir)
    with Outputs.of(spark, "ingest", output_dir) as outputs:
        staging = Staging(spark, outputs.new("staging"))
        staging.follow(deliveries.DeliveryFolder(spark, archive.restore()))
    return archive.with_ids(staging.lines()).selectExpr(
        "workbook_id", "sheet_row", *schemas.TRADE
    )


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, schema mismatches and row counts of each archived file."""
    files = read_table(spark, data_dir, "workbooks").drop("delivered_at")
    is_delivery = deliveries.is_delivery("file_path")
    known_headers = ["", *deliveries.TRADE_HEADERS.values()]
    audit_columns = {
        "missing_columns": F.array_join(F.sort_array("lacking"), ","),
        "extra_headers": F.col("extra"),
        "loaded_rows": F.col("loaded"),
        "quarantined_rows": F.col("lines") - F.col("loaded"),
    }
    is_ok = F.col("status") == "ok"
    audited = (
        deliveries.parse_deliveries(rebalance_scan(files).filter(is_delivery))
        .groupBy("workbook_id", "file_path", "lacking", "damage")
        .agg(
            F.max(
                F.size(F.filter("header", lambda name: ~name.isin(known_headers)))
            ).alias("extra"),
            F.count("sheet_row").alias("lines"),
            F.expr("count(sheet_row) FILTER (WHERE reason IS NULL)").alias("loaded"),
        )
        .withColumn("status", deliveries.file_status())
        .select(
            "workbook_id",
            "file_path",
            "status",
            *(
                F.when(is_ok, value).alias(name)
                for name, value in audit_columns.items()
            ),
        )
    )
    skipped = files.filter(~is_delivery).select(
        "workbook_id", "file_path", F.lit("skipped").alias("status")
    )
    return audited.unionByName(skipped, allowMissingColumns=True)


def translate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source header with its English name and file count, to detect schema drift."""
    files = rebalance_scan(read_table(spark, data_dir, "workbooks"))
    delivery_files = files.filter(deliveries.is_delivery("file_path"))
    header_map = F.map_from_arrays(
        F.lit(list(presets.HEADER_NAMES)), F.lit(list(presets.HEADER_NAMES.values()))
    )
    return (
        decode_sheets(
            delivery_files, presets.TRADE_HEADER_ROW, deliveries.TRADE_HEADERS
        )
        .filter(F.isnull("sheet_row") & (deliveries.file_status() == "ok"))
        .select(
            F.explode(F.array_remove(F.array_distinct("header"), "")).alias("header"),
            F.to_date("delivered_at").alias("day"),
        )
        .groupBy("header")
        .agg(
            F.try_element_at(header_map, "header").alias("column_name"),
            F.col("header").isin(*deliveries.TRADE_HEADERS.values()).alias("is_loaded"),
            F.count("*").alias("file_count"),
            F.min("day").alias("first_delivery"),
            F.max("day").alias("last_delivery"),
        )
    )


def validate_catalog(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each catalog rule's label, priority within its company and any validation error."""
    label = F.col("model_label")
    priority_window = Window.partitionBy("company").orderBy(
        label.isNull(), *rule_priority()
    )
    first_rule_id = F.min("rule_id").over(Window.partitionBy("company", label))
    validation_error = (
        F.when(
            ~compile_catalog_patterns(catalog).is_valid(F.col("pattern")), "bad_pattern"
        )
        .when(F.isnull("is_competitor"), "unknown_company")
        .when(label.isNull(), "no_family")
        .when(F.upper(label) != label, "lower_case")
        .when(F.col("rule_id") > first_rule_id, "repeat")
    )
    is_matchable = label.isNotNull() & F.isnotnull("company")
    competitors = aliases.selectExpr(
        "competitor AS company", "true AS is_competitor"
    ).distinct()
    return (
        prepare_spares_rules(catalog)
        .withColumn(
            "model_label",
            format_model_label(F.col("model_family"), F.col("model_details")),
        )
        .join(competitors, "company", "left")
        .withColumn(
            "try_order", F.when(is_matchable, F.row_number().over(priority_window))
        )
        .withColumn("problem", validation_error)
        .select(
            "rule_id", "company", "model_label", "try_order", "spares_kind", "problem"
        )
    )


def load_model_catalog(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Load and validate the model catalog table, or the ``source`` workbook if given."""
    catalog = read_catalog(spark, source or table_path(data_dir, "model_catalog"))
    return validate_catalog(catalog, read_table(spark, data_dir, "competitor_aliases"))


def load_supplier_aliases(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Unpivot the supplier sheet to one row per alias. ``source`` is an optional workbook path."""
    sheet = read_supplier_sheet(spark, source or table_path(data_dir, "supplier_sheet"))
    cells = sheet.selectExpr(
        "sheet_row", "posexplode(cells) AS (position, text)"
    ).dropna()
    row = F.col("sheet_row")
    suppliers = cells.filter(row == presets.SUPPLIER_HEADER_ROW)
    return (
        cells.filter(row > presets.SUPPLIER_HEADER_ROW)
        .join(suppliers.selectExpr("position", "text AS supplier"), "position")
        .select(
            (F.col("position") + 1).alias("column_no"),
            F.row_number()
            .over(Window.partitionBy("position").orderBy(row))
            .alias("alias_no"),
            "supplier",
            F.col("text").alias("alias_text"),
        )
    )


def fill_daily_rates(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return an exchange rate for every calendar day from the downloaded CSV at ``source``.

    If ``source`` is omitted, the stored rates are exported in the same CSV format and read back.
    """
    if source is None:
        source = scratch_folder(spark, "rates")
        write_rates_csv(read_table(spark, data_dir, "fx_rates"), source)
    return daily_rates(read_rates_csv(spark, source))
