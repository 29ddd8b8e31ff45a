"""Mixing sources to target weights, with a limit on how often a source may be repeated.

Targets come from water-filling: sources that their share would take beyond the limit are clamped,
and the rest share the excess by weight until none is above. Every document is then taken as often
as its source has whole epochs. For the fraction of an epoch, documents are taken in a seeded order
up to the point that comes closest to the target. All of it runs on built-in functions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.llm.groups import unique_column_name
from coldledger.operators.ordering import SortedFiles
from coldledger.runtime import broadcast_if_small, scratch_folder, stage

# Takes one row per source, with `source` and `source_size`, and adds its `weight`.
Weighting = Callable[[DataFrame], DataFrame]

# The seeded order is searched in 2 ** 12 bands, of which one per source has to be sorted.
_BAND_BITS = 12


def word_count(text: Column | str) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weights by the name of the source. ``None`` names the documents without one."""

    def weigh(sources: DataFrame) -> DataFrame:
        names = [name for name in weights if name is not None]
        table = F.map_from_arrays(
            F.lit(names).cast("array<string>"),
            F.lit([float(weights[name]) for name in names]).cast("array<double>"),
        )
        unnamed = F.when(F.isnull("source"), weights.get(None, default)).otherwise(
            default
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(table, "source"), unnamed)
        )

    return weigh


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Weights dealt in turn to the sources in code point order, with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        folder = scratch_folder(sources.sparkSession, "sources")
        numbered = SortedFiles(sources, [F.asc_nulls_last("source")], folder).numbered()
        turn = ((F.col("position_no") - 1) % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in pattern])[turn]
        )

    return weigh


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``.

    The mix aims at ``total_epochs`` times the words of the corpus, and is smaller if the limit
    allows no more. A source misses its target by at most half a document. Rows with equal ids in
    a source are drawn together and count as one document for that.

    Null is a source like any other. A null or empty text has size 0 and is drawn like the rest.
    A source without words, or whose weight is null or not positive, gets no copies.

    An empty table gives an empty mix.
    """
    size = word_count(text_column)
    draw = F.xxhash64(F.lit(seed), F.col(id_column).cast("bigint"))
    drawn = stage(docs.select(source_column, size, draw).toDF("source", "size", "draw"))
    sources = stage(
        weighting(drawn.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets = allocate_source_targets(sources, total_epochs, max_epochs)

    name = unique_column_name(docs, "plan")
    plan = F.col(name)
    plans = _with_sampling_cutoff(targets, drawn).select(F.struct("*").alias(name))
    extra = F.coalesce(draw <= plan.last_draw, F.lit(False)).cast("int")
    return (
        docs.join(
            broadcast_if_small(plans), F.col(source_column).eqNullSafe(plan.source)
        )
        .withColumns(
            {
                "size": size,
                "source_size": plan.source_size,
                "target": plan.target,
                "copies": (plan.epochs + extra).cast("int"),
            }
        )
        .drop(name)
    )


def repeat_documents(planned: DataFrame) -> DataFrame:
    """Each row ``copies`` times, with the number of the repetition in ``epoch``, from 0."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return planned.filter(F.col("copies") > 0).withColumn("epoch", F.explode(epochs))


def allocate_source_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for sources that have a ``weight``.

    ``level`` is the words that a unit of weight gets. Each pass is one aggregate that raises it
    by what the sources clamped so far cannot take, and the passes end when no more are clamped.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = weight * level > limit
        words, open_weight = sources.agg(
            F.sum("source_size") * total_epochs
            - F.sum(F.when(is_clamped, limit).otherwise(0)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if not open_weight or words / open_weight <= level:
            break
        level = words / open_weight
    return sources.select(
        "source", "source_size", F.least(weight * level, limit).alias("target")
    )


def _with_sampling_cutoff(targets: DataFrame, drawn: DataFrame) -> DataFrame:
    """Add each source's whole ``epochs``, and the ``last_draw`` that is taken once more."""
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumns({"epochs": whole, "key": F.struct("source")})
    wanted = targets.selectExpr("key", "target - epochs * source_size AS wanted")
    banded = drawn.select(
        F.struct("source").alias("key"),
        F.shiftright("draw", 64 - _BAND_BITS).alias("band"),
        "draw",
        "size",
    )

    def words_before(order: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order)) - F.col(
            "size"
        )

    last_bands = (
        banded.groupBy("key", "band")
        .agg(F.sum("size").alias("size"))
        .join(wanted, "key")
        .withColumn("wanted", F.col("wanted") - words_before("band"))
        .filter("wanted > 0 AND wanted <= size")
        .drop("size")
    )
    last_draws = (
        banded.join(broadcast_if_small(last_bands), ["key", "band"])
        .groupBy("key", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("wanted", F.col("wanted") - words_before("draw"))
        .filter("wanted > 0 AND wanted <= size")
        .selectExpr(
            "key", "if(2 * wanted >= size, draw, try_subtract(draw, 1)) AS last_draw"
        )
    )
    return targets.join(last_draws, "key", "left").drop("key")
