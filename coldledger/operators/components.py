"""Group transitively linked names into connected components."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldledger.runtime import checkpoint, stage

_NUM_SALT_BUCKETS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in a two-column edge list.

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.

    Each iteration contracts every node into the neighbour with the lowest hash and keeps only the
    edges between different contracted nodes (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each hash seed is used for two iterations, enough to collapse a
    star, and then changed so that even a long chain converges in O(log n) iterations. Adjacency
    lists are never built: the minimum is partially aggregated before the shuffle, regardless of
    node degree.
    """
    edges = _materialize_distinct_edges(edges.toDF("one", "other"))
    contractions = []
    for iteration in count():
        if edges.isEmpty():
            break
        leaders = checkpoint(_select_leaders(edges, seed=iteration // 2))
        contractions.append(leaders)
        edges = _materialize_distinct_edges(
            edges.join(leaders.toDF("one", "first"), "one")
            .join(leaders.toDF("other", "second"), "other")
            .selectExpr("first AS one", "second AS other")
        )

    components = contractions.pop() if contractions else edges
    for leaders in reversed(contractions):
        components = checkpoint(
            leaders.join(
                components.toDF("leader", "component"), "leader", "left"
            ).selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components.toDF("node", "component")


def assign_group_names(members: DataFrame, name_column: str) -> DataFrame:
    """Add each ``component``'s ``group_name``, ``group_size`` and ``group_lines`` to its members.

    A group is named after the member with the highest ``line_count``; ties go to the smallest name.
    The aggregation and join are salted to spread a skewed group across many tasks.
    """
    salted = members.withColumn(
        "salt", F.pmod(F.xxhash64(name_column), F.lit(_NUM_SALT_BUCKETS))
    )
    component_window = Window.partitionBy("component")
    totals = (
        salted.groupBy("component", "salt")
        .agg(
            F.min(F.struct(-F.col("line_count"), name_column)).alias("best"),
            F.count("*").alias("size"),
            F.sum("line_count").alias("lines"),
        )
        .select(
            "component",
            "salt",
            F.min("best").over(component_window)[name_column].alias("group_name"),
            F.sum("size").over(component_window).alias("group_size"),
            F.sum("lines").over(component_window).alias("group_lines"),
        )
    )
    return salted.join(totals, ["component", "salt"]).drop("salt")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_column: str) -> str:
        return f"struct(xxhash64({seed}, {node_column}) AS hash, {node_column} AS node)"

    return (
        edges.selectExpr(
            f"least({build_sort_key('one')}, {build_sort_key('other')}) AS lowest",
            "explode(array(one, other)) AS node",
        )
        .groupBy("node")
        .agg(F.min("lowest").node.alias("leader"))
    )


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges and write them out so Spark knows their actual size.

    A checkpoint would retain the size estimate instead. Every join multiplies that estimate, and
    after about fifteen iterations it has so many digits that query planning takes minutes.
    """
    non_loop_edges = edges.filter("one != other")
    return stage(
        non_loop_edges.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        ).distinct()
    )
