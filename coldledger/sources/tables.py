"""Read Parquet tables by path or from a data directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.numbers import finite_or_null

TABLE_SCHEMAS = {
    "declarations": schemas.DECLARATIONS,
    "workbooks": schemas.WORKBOOKS,
    "import_history": schemas.FLAT_HISTORY,
    "reviewed_lines": schemas.REVIEWED_LINES,
    "fx_rates": schemas.RATES,
    "model_catalog": schemas.CATALOG,
    "competitor_aliases": schemas.ALIASES,
    "maker_rules": schemas.MAKER_RULES,
    "supplier_sheet": schemas.SHEET,
    "lexicon": schemas.LEXICON,
}

# Below this size, a single task is faster than a shuffle.
MIN_BYTES_TO_REPARTITION = 2**20
MAX_FILES_TO_REPARTITION = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return nullify_non_finite(
        spark.read.schema(schemas.to_ddl(schema)).parquet(path), schema
    )


def nullify_non_finite(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Replace NaN and infinities with null, as Spark sorts NaN and +inf above any finite value."""
    double_cols = {
        name: finite_or_null(F.col(name))
        for name, dtype in schema.items()
        if dtype == "double"
    }
    return df.withColumns(double_cols) if double_cols else df


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across all cores before expensive per-row processing.

    A row group is read by one task, so a table stored as a few large row groups leaves most cores
    idle. Only such tables are shuffled; tables with many files are returned unchanged.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # Unlike DataFrame.inputFiles, this avoids copying all the paths from the JVM to Python.
    input_files = df._jdf.inputFiles()
    if len(input_files) > MAX_FILES_TO_REPARTITION:
        return df
    row_group_sizes = [
        size for path in input_files for size in _row_group_sizes(spark, path)
    ]
    if (
        2 * len(row_group_sizes) > parallelism
        or sum(row_group_sizes) < MIN_BYTES_TO_REPARTITION
    ):
        return df
    return df.repartition(parallelism)


def _row_group_sizes(spark: SparkSession, uri: str) -> list[int]:
    def get_jvm_class(name: str):
        return getattr(spark._jvm, name)

    path = get_jvm_class("org.apache.hadoop.fs.Path")(
        get_jvm_class("java.net.URI")(uri)
    )
    reader = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path)
    return [row_group.getCompressedSize() for row_group in footer.getBlocks()]
