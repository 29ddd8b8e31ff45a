"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the document id
and the child's path, with its weight as the rate, and the lowest score wins. Shards therefore
receive rows in proportion to their weights. A score does not depend on the other children, so when
weights change, a row moves only out of or into a subtree whose weight changed (Weil et al.,
"CRUSH", 2006).
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.llm.groups import with_group_row_number, unique_column_name

_LEVELS = ("region", "rack", "shard")
_CHILDREN_SCHEMA = (
    "array<array<struct<node int, label string, path string, weight double>>>"
)


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    When all regions are full, an added shard starts a new region, and rows move only to that shard.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    *,
    id_column: str = "doc_id",
    prefix: str = "",
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, prefixed with ``prefix``, without a shuffle.

    Assignment depends only on the id and the layout, not the text, so rows with the same id
    (including null) share a shard. A shard of weight 0 gets no rows. Empty input gives empty output.
    """
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ.")
    if min((shard.weight for shard in layout), default=0) < 0 or not any(
        s.weight for s in layout
    ):
        raise ValueError("Weights must not be negative, and one must be positive.")

    def score_child(child: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(child.path, F.col(id_column).cast("bigint")), 11
        )
        score = -F.ln((bits + 1) / 2.0**53) / child.weight
        return F.struct(
            score.alias("wait"), child.node.alias("node"), child.label.alias("label")
        )

    winner_column = unique_column_name(docs, "winner")
    parent = F.lit(0)
    for level, children in zip(_LEVELS, _group_children_by_level(layout)):
        candidates = F.from_json(F.lit(json.dumps(children)), _CHILDREN_SCHEMA)[parent]
        docs = docs.withColumn(
            winner_column, F.array_min(F.transform(candidates, score_child))
        )
        label = F.col(winner_column).label
        docs = docs.withColumn(
            prefix + level, label.cast("int") if level == "shard" else label
        )
        parent = F.col(winner_column).node
    return docs.drop(winner_column)


def assign_slots(sharded: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Add ``slot``, a gapless zero-based row number per shard in deterministic pseudorandom order.

    Duplicate rows get separate slots. The numbering of each shard is distributed across tasks.
    """
    return with_group_row_number(sharded, "shard", [id_column], "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``region``, ``rack`` and ``shard``.

    Large shards are split across multiple files.
    """
    sharded.hint("rebalance", *_LEVELS).write.partitionBy(*_LEVELS).parquet(path)


def _group_children_by_level(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes of each level grouped by parent, with their total subtree weights."""
    levels, parents = [], {(): 0}
    for depth in range(1, len(_LEVELS) + 1):
        weights = defaultdict(float)
        for shard in sorted(layout):
            if shard.weight:
                weights[shard[:depth]] += shard.weight
        children = [[] for _ in parents]
        for node, (path, weight) in enumerate(weights.items()):
            children[parents[path[:-1]]].append(
                {
                    "node": node,
                    "label": str(path[-1]),
                    "path": json.dumps(path),
                    "weight": weight,
                }
            )
        levels.append(children)
        parents = {path: node for node, path in enumerate(weights)}
    return levels
