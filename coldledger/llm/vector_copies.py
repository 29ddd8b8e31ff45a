"""Group near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated into one weighted node. Each node is indexed in its nearest cell
(as a "resident") and probes that cell and the next nearest (as a query, or "visitor"). Cosine
similarity between queries and indexed nodes is computed in double precision. Oversized cells are
split into tiles of bounded size. A tile emits only each node's link count and one node it is
connected to, never the matching pairs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.arrays import lengths_to_offsets, concat_ranges
from coldledger.llm.components import find_connected_components, find_component_roots
from coldledger.llm.groups import with_group_aggregates
from coldledger.llm.multi_index import MultiIndex, fit_index, l2_normalize
from coldledger.runtime import broadcast_if_small, register_pickle_by_value, stage

NODES_PER_CELL = 64
NODES_PER_TILE = 1024

_SAMPLES_PER_CENTROID = 8
_BASE_SAMPLE_SIZE = 8192
_BATCH_SIZE = 1024
_CELL_KEYS = ("label", "dimensions", "cell")
_IS_COMPARABLE = """
    label IS NOT NULL AND array_size(array_compact(vector)) = array_size(vector)
    AND array_max(vector) < double('inf') AND array_min(vector) > double('-inf')
    AND (array_max(vector) != 0 OR array_min(vector) != 0)
"""


def group_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    target_recall: float = 0.999,
    sample_rows: int = 2**15,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    nodes_per_tile: int = NODES_PER_TILE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same label and length are linked if their cosine similarity is at least
    ``threshold``. There are no false positives, and recall is approximately ``target_recall``; a
    target of 1 finds every link regardless of the sample. The index is fitted on at most
    ``sample_rows`` vectors, but all vectors are indexed. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Repeated rows are linked like any other duplicates. ``component_id``
    is null only if all ids in the component are null. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    register_pickle_by_value()
    digest_sql = (
        "struct(xxhash64(label, vector) AS high, xxhash64(1, vector, label) AS low)"
    )
    hashed_df = (
        vectors.select(
            F.col(id_column).cast("bigint"), vector_column, label_column or F.lit(0)
        )
        .toDF("vec_id", "vector", "label")
        .withColumn("digest", F.when(F.expr(_IS_COMPARABLE), F.expr(digest_sql)))
    )
    valid_df = hashed_df.filter("digest IS NOT NULL")
    nodes = stage(
        valid_df.groupBy("digest", "label", "vector")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    index = _fit_index_on_sample(nodes, threshold, target_recall, sample_rows, seed)
    matches = stage(
        _search_cells(_assign_probe_cells(nodes, index), threshold, nodes_per_tile)
    )
    linked_df = stage(
        nodes.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_connected_components(matches.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(links, 0) + weight - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    components = with_group_aggregates(
        linked_df, "component", "digest", component_id=(F.min, "first_id")
    )
    invalid_df = hashed_df.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return (
        valid_df.join(broadcast_if_small(components), "digest")
        .select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _fit_index_on_sample(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> MultiIndex:
    """Fit an index sized for the largest label. The sample scales with it up to ``sample_rows``."""
    max_label_size, total = (
        nodes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    )
    if not total:
        return MultiIndex((np.zeros((1, 1)), np.zeros((1, 1))), 0.0)
    target_centroids = math.isqrt(max_label_size // NODES_PER_CELL) + 2
    sample_rows = min(
        sample_rows, max(_BASE_SAMPLE_SIZE, _SAMPLES_PER_CENTROID * target_centroids)
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), "digest"), F.lit(total))
    sample_df = (
        nodes.filter(bucket < 2 * sample_rows)
        .orderBy(bucket, "digest")
        .limit(sample_rows)
        .select("vector")
    )
    sample = sample_df.toArrow()["vector"].combine_chunks()
    dimensions = int(np.median(sample.value_lengths()))
    num_centroids = min(target_centroids, len(sample) // _SAMPLES_PER_CENTROID + 1)
    return fit_index(
        _to_unit_matrix(sample, dimensions), num_centroids, threshold, recall, seed
    )


def _assign_probe_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Add the ``cells`` each node probes, starting with the cell it is indexed in."""

    @F.arrow_udf("array<bigint>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        cell_lists = []
        for start in range(0, len(vectors), _BATCH_SIZE):
            batch = vectors.slice(start, _BATCH_SIZE)
            matrix = _to_unit_matrix(batch, index.dimensions)
            if index.to_borders:
                # Truncation could separate similar vectors, so all longer vectors share one cell.
                matrix[batch.value_lengths().to_numpy() > index.dimensions] = 0
            cells, offsets = index.visit(matrix)
            cell_lists.append(pa.ListArray.from_arrays(offsets.astype(np.int32), cells))
        return pa.concat_arrays(cell_lists)

    assigned_nodes = nodes.select(
        "node", "weight", "label", "vector", nearest_cells("vector").alias("cells")
    ).withColumn("dimensions", F.array_size("vector"))
    return stage(assigned_nodes)


def _search_cells(nodes: DataFrame, threshold: float, nodes_per_tile: int) -> DataFrame:
    """Return the link count (``links``) and a connected ``root`` for each ``node`` in each tile.

    Unsplit cells in the same grid row share a task, so a vector is shuffled once for all of them.
    """

    def explode_probes(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "posexplode(cells) AS (step, cell)")

    def search_tiles(probes: DataFrame, *keys: str) -> DataFrame:
        tiles = _assign_tiles(probes, *keys).groupBy(*_CELL_KEYS, *keys, "tile")
        return tiles.applyInArrow(
            lambda tile: _find_tile_links(threshold, tile),
            "node bigint, links bigint, root bigint",
        )

    by_cell = explode_probes(nodes).groupBy(*_CELL_KEYS)
    tile_counts = by_cell.agg(
        F.expr(f"count(*) DIV {nodes_per_tile} + 1 AS across"),
        F.expr(f"count_if(step = 0) DIV {nodes_per_tile} + 1 AS down"),
    )
    oversized_cells = broadcast_if_small(tile_counts.filter("across > 1"))
    grid_rows = F.expr(
        "explode(array_distinct(transform(cells, own -> shiftright(own, 32))))"
    )
    by_row = nodes.withColumn("grid_row", grid_rows).repartition(
        "label", "dimensions", "grid_row"
    )
    regular_cell_probes = (
        explode_probes(by_row)
        .filter("shiftright(cell, 32) = grid_row")
        .join(oversized_cells, list(_CELL_KEYS), "anti")
        .withColumns({"across": F.lit(1), "down": F.lit(1)})
    )
    oversized_cell_probes = explode_probes(nodes).join(
        oversized_cells, list(_CELL_KEYS)
    )
    return search_tiles(regular_cell_probes, "grid_row").union(
        search_tiles(oversized_cell_probes)
    )


def _assign_tiles(probes: DataFrame, *keys: str) -> DataFrame:
    """Replicate each probe to the tiles of its cell where the node is a query, indexed, or both."""
    tile_exprs = {
        "as_visitor": """
            transform(sequence(0, down - 1), y -> y * across + pmod(xxhash64(node), across))
        """,
        "as_resident": """
            if(step > 0, array(),
               transform(sequence(0, across - 1), x -> pmod(xxhash64(node), down) * across + x))
        """,
    }
    return (
        probes.withColumns({name: F.expr(sql) for name, sql in tile_exprs.items()})
        .withColumn("tile", F.explode(F.array_union(*tile_exprs)))
        .selectExpr(
            *_CELL_KEYS,
            *keys,
            "tile",
            "node",
            "weight",
            "vector",
            "cells[0] AS home",
            "if(step = 0, cells, NULL) AS cells",
            "array_contains(as_visitor, tile) AS is_visitor",
            "array_contains(as_resident, tile) AS is_resident",
        )
    )


def _find_tile_links(threshold: float, tile: pa.Table) -> pa.Table:
    """Find links between a tile's query and indexed nodes, skipping those another tile counts."""
    node, weight, primary_cell = (
        tile[name].to_numpy() for name in ("node", "weight", "home")
    )
    queries, indexed = (
        np.flatnonzero(tile[role]) for role in ("is_visitor", "is_resident")
    )
    vectors = _to_unit_matrix(
        tile["vector"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    rows, columns = np.nonzero(vectors[queries] @ vectors[indexed].T >= threshold)
    src, dst = queries[rows], indexed[columns]

    # If dst also probes src's primary cell, the pair is found twice; count it only when src < dst.
    probe_cells = tile["cells"].combine_chunks()
    cells, cell_codes = np.unique(
        np.append(primary_cell, probe_cells.flatten()), return_inverse=True
    )
    probe_rows = np.repeat(
        np.arange(len(node)), probe_cells.value_lengths().fill_null(0)
    )
    probe_keys = probe_rows * len(cells) + cell_codes[len(node) :]
    keep_mask = (node[src] < node[dst]) | ~np.isin(
        dst * len(cells) + cell_codes[src], probe_keys
    )
    src, dst = src[keep_mask], dst[keep_mask]

    sum_by_node = partial(np.bincount, minlength=len(node))
    link_counts = (
        sum_by_node(src, weight[dst]) + sum_by_node(dst, weight[src])
    ).astype(np.int64)
    roots = node[find_component_roots(len(node), src, dst)]
    return pa.table({"node": node, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _to_unit_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return L2-normalized float64 rows, truncated or zero-padded as needed for cell assignment."""
    lengths = vectors.value_lengths().to_numpy()
    used_lengths = np.minimum(lengths, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    values = vectors.flatten().to_numpy()
    matrix[np.arange(dimensions) < used_lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], used_lengths)
    ]
    return l2_normalize(matrix)
