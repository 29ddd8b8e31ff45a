"""Market segmentation: cluster importers by the mix of compressor types they buy."""

from collections import Counter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.runtime import checkpoint
from coldledger.sources.tables import read_table

SHARE_COLUMNS = [
    f"{comp_type.lower()}_share" for comp_type in (*presets.KEYWORD_TYPES, "other")
]


def assign_segments(
    df: DataFrame, columns: list[str], segments: int, seed: int = 0
) -> DataFrame:
    """Add a 1-based ``segment_no`` by running k-means on the given columns.

    Many rows share a few feature vectors, so the model is fitted on distinct points weighted by row
    count. Each empty cluster is assigned the point that is farthest from its own centroid.
    """
    feature_vector = array_to_vector(F.array(*columns))
    points_df = checkpoint(
        df.groupBy(*columns).count().withColumn("features", feature_vector)
    )
    k = min(segments, points_df.count())
    if k < 2:
        return df.withColumn("segment_no", F.lit(1))
    model = KMeans(k=k, weightCol="count", tol=1e-3, seed=seed).fit(points_df)
    cluster_sizes = Counter(dict(enumerate(model.summary.clusterSizes)))
    centroid = F.lit([centre.tolist() for centre in model.clusterCenters()])[
        F.col("prediction")
    ]
    distance = sum(
        (F.col(name) - centroid[axis]) ** 2 for axis, name in enumerate(columns)
    )

    cluster = F.col("prediction")
    for empty_id in [
        cluster_id for cluster_id in range(k) if not cluster_sizes[cluster_id]
    ]:
        donor_ids = [
            cluster_id for cluster_id, size in cluster_sizes.items() if size > 1
        ]
        candidates_df = model.transform(points_df).filter(cluster.isin(donor_ids))
        donor_id, *point = (
            candidates_df.orderBy(distance.desc(), *columns)
            .select(cluster, *columns)
            .first()
        )
        cluster = F.when(F.array(*columns) == F.lit(point), empty_id).otherwise(cluster)
        cluster_sizes.update({donor_id: -1, empty_id: 1})
    clustered_df = model.transform(df.withColumn("features", feature_vector))
    return clustered_df.select(*df.columns, (cluster + 1).alias("segment_no"))


def segment_importers(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Return each importer's compressor type shares and assigned segment."""
    comp_type = F.coalesce("comp_types", F.lit(""))
    conditions = [
        *(comp_type == name for name in presets.KEYWORD_TYPES),
        ~comp_type.isin(*presets.KEYWORD_TYPES),
    ]
    shares_df = checkpoint(
        read_table(spark, data_dir, "import_history")
        .filter("indian_importer IS NOT NULL")
        .groupBy("indian_importer")
        .agg(
            *(
                (F.count_if(cond) / F.count("*")).alias(name)
                for name, cond in zip(SHARE_COLUMNS, conditions)
            )
        )
    )
    return assign_segments(shares_df, SHARE_COLUMNS, segments)
