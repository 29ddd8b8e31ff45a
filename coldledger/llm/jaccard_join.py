"""Similarity self-join of documents on the exact Jaccard similarity of their word shingles.

1. Count shingle frequencies across the corpus and prune documents with too many unique shingles to
   match anything. The rest get prefix signatures from :mod:`coldledger.llm.prefixes`.
2. Collapse documents with identical shingle sets into one node.
3. Pick the lowest-rarity node of each signature as its centre, and verify each node against its
   lowest-rarity centre. This connects a cluster of near-duplicates in linear time.
4. Filter the remaining pairs of each signature block by block, using bitmaps sized to the sets, and
   verify the candidates. Signatures with nearly the same nodes share a bucket. When computing
   groups, already connected pairs are skipped, which does not affect the result.

Shingles are identified by their 64-bit hashes.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.llm.arrays import (
    Texts,
    TokenizedTexts,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from coldledger.llm.components import find_connected_components
from coldledger.llm.groups import unique_column_name, with_group_aggregates
from coldledger.llm.prefixes import CLASS_MAGNITUDES, PrefixScheme
from coldledger.llm.text_shards import TextShards, magnitudes
from coldledger.runtime import broadcast_if_small, quoted, stage

SHARD_BYTES = 4 * 2**20
NODES_PER_BLOCK = 1024
PAIRS_PER_PART = 256

_BYTES_PER_WORD = 6
_SHINGLES_PER_BLOCK = 2**25
_PARITY_BITS_PER_SHINGLE = 2
_SET_FIELDS = pa.struct(
    {
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "rarity": pa.float32(),
        "parity": pa.binary(),
        "signatures": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
    }
)
_SHINGLE_SET_SCHEMA = (
    "row bigint, doc_id bigint, text_hash bigint, size bigint, digest binary, shingles binary, "
    "rarity float, parity binary, signatures array<bigint>, reaches array<bigint>"
)


class JaccardJoin:
    """Similarity index for finding near-duplicate groups and pairs, built on construction.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a
    shorter text forms a single shingle. Two documents match if their similarity is at least the
    threshold, compared using integer arithmetic.

    Null texts and texts without words never match. Duplicate rows match like any identical texts,
    but sharing an id is not enough. A group's id is null only if all of its ids are null. Other
    columns are ignored, and empty input gives empty results. Texts are never split, so one that is
    larger than a shard needs about fifteen times its size in memory.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        class_magnitudes: tuple[int, ...] = CLASS_MAGNITUDES,
        shard_bytes: int = SHARD_BYTES,
    ):
        self._scheme = PrefixScheme(threshold, class_magnitudes)
        texts = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
            "doc_id", "text"
        )
        shards = TextShards(
            texts.withColumn("text_hash", F.xxhash64("text")), shard_bytes
        )
        counts = shards.frequencies(
            lambda shard: build_shingle_sets(shard["text"], width)[0], _BYTES_PER_WORD
        )
        set_records = stage(
            shards.apply(
                partial(_build_set_records, width, self._scheme),
                counts,
                _SHINGLE_SET_SCHEMA,
            )
        )

        rows = set_records.select("row", "doc_id", "text_hash", "size", "digest")
        self._alone = rows.filter("digest IS NULL")
        candidates = rows.filter("digest IS NOT NULL")
        self._members = stage(
            with_group_aggregates(candidates, "digest", "row", node=(F.min, "row"))
        )
        shingle_sets = set_records.withColumnRenamed("row", "node").filter(
            "shingles IS NOT NULL"
        )
        representatives = broadcast_if_small(
            self._members.filter("row = node").select("node")
        )
        self._nodes = shingle_sets.join(representatives, "node")
        self._entries = _entries(self._nodes)

    def groups(self) -> DataFrame:
        """Assign every input row to a group of near-duplicates.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.
        ``component_id`` is the smallest id in the connected component, and ``kept`` flags one row
        with that id.
        """
        best_centre = F.min(F.struct("rarity", "centre")).centre
        centre_pairs = (
            self._entries.filter("meets_centre").groupBy("node").agg(best_centre)
        )
        star_components = stage(
            find_connected_components(self._verified(centre_pairs).drop("similarity"))
        )
        remaining_edges = self._verified(self._open_pairs(star_components)).drop(
            "similarity"
        )
        grouped = self._members.join(
            stage(find_connected_components(star_components.union(remaining_edges))),
            "node",
            "left",
        )
        return self._named(
            stage(grouped.withColumn("component", F.coalesce("component", "node")))
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``, the smallest id with the same shingles."""
        labelled = self._named(self._members.withColumn("component", F.col("node")))
        return labelled.selectExpr("doc_id", "component_id AS set_id")

    def links(self) -> DataFrame:
        """Return ``set_id``, ``other_set_id`` and ``similarity`` for matches between distinct sets.

        Unlike :meth:`groups`, the output can be quadratic in the size of a near-duplicate group.
        """
        empty_components = self._members.selectExpr("node", "node AS component").limit(
            0
        )
        set_ids = self._members.groupBy("node").agg(F.min("doc_id"))
        return (
            self._verified(self._open_pairs(empty_components))
            .join(set_ids.toDF("one", "set_id"), "one")
            .join(set_ids.toDF("other", "other_set_id"), "other")
            .select("set_id", "other_set_id", "similarity")
        )

    def _named(self, members: DataFrame) -> DataFrame:
        sort_key = F.expr("struct(doc_id IS NULL AS unnamed, doc_id, text_hash, row)")
        grouped = with_group_aggregates(
            members, "component", "row", first=(F.min, sort_key)
        )
        singletons = self._alone.withColumn("first", sort_key)
        return grouped.unionByName(singletons, allowMissingColumns=True).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "first.row = row AS kept",
            "text_hash",
        )

    def _open_pairs(self, components: DataFrame) -> DataFrame:
        """Return unconnected pairs that share a signature, pruned by size and parity filters."""
        node_components = broadcast_if_small(
            self._nodes.join(components, "node", "left").selectExpr(
                "node", "coalesce(component, node) AS component"
            )
        )
        members = stage(
            self._entries.groupBy("bucket", "centre", "node", "size")
            .agg(
                F.expr("bit_or(shiftleft(1L, int(signature & 63))) AS signatures"),
                F.max("reach").alias("reach"),
                F.max("meets_centre").alias("meets_centre"),
            )
            .join(
                node_components.selectExpr("node AS centre", "component AS inside"),
                "centre",
            )
            .join(node_components, "node")
            .withColumn("is_outside", F.col("component") != F.col("inside"))
        )
        full_blocks_sql = f"greatest(count(*) DIV {NODES_PER_BLOCK}, sum(size) DIV {_SHINGLES_PER_BLOCK})"
        buckets = members.groupBy("bucket").agg(
            F.expr(f"{full_blocks_sql} + 1 AS blocks"),
            F.expr(
                f"ceil(({full_blocks_sql} + 1) * count_if(is_outside) / count(*)) AS outer_blocks"
            ),
            F.expr("count(*) > 1 AS has_pairs"),
        )
        # Each tile pairs a block of nodes outside the centre's component with a block of all nodes.
        tile_exprs = {
            "as_outsider": """if(NOT is_outside, array(), transform(sequence(0, blocks - 1),
                other -> pmod(xxhash64(node, 1), outer_blocks) * blocks + other))""",
            "as_member": """transform(sequence(0, outer_blocks - 1),
                other -> other * blocks + pmod(xxhash64(node, 1), blocks))""",
        }
        scheme = self._scheme
        buckets = buckets.filter("has_pairs AND outer_blocks > 0")
        pairs = (
            members.join(broadcast_if_small(buckets), "bucket")
            .join(self._nodes.select("node", "parity"), "node")
            .withColumns({name: F.expr(expr) for name, expr in tile_exprs.items()})
            .withColumn("tile", F.explode(F.array_union(*tile_exprs)))
            .withColumns(
                {name: F.array_contains(name, F.col("tile")) for name in tile_exprs}
            )
            .groupBy("bucket", "tile")
            .applyInArrow(
                lambda tile: _find_candidate_pairs(scheme, tile),
                "node bigint, other bigint",
            )
        )
        return pairs.union(
            members.filter("is_outside AND meets_centre").select("node", "centre")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that meet the threshold, with their exact ``similarity``."""
        numerator = self._scheme.shared
        denominator = self._scheme.whole

        @F.arrow_udf("double")
        def compute_match_similarity(
            left_sets: pa.Array, right_sets: pa.Array
        ) -> pa.Array:
            similarities = []
            for left, right in zip(left_sets, right_sets):
                merged = np.sort(
                    np.frombuffer(left.as_py() + right.as_py(), np.uint64),
                    kind="stable",
                )
                overlap = np.count_nonzero(merged[1:] == merged[:-1])
                union = len(merged) - overlap
                similarities.append(
                    overlap / union
                    if overlap * denominator >= union * numerator
                    else None
                )
            return pa.array(similarities, pa.float64())

        edges = pairs.toDF("a", "b").selectExpr(
            "least(a, b) AS one", "greatest(a, b) AS other"
        )
        edges = stage(edges.distinct())
        degrees = (
            edges.selectExpr("explode(array(one, other)) AS node")
            .groupBy("node")
            .count()
        )
        salt_counts = broadcast_if_small(
            degrees.selectExpr("node", f"count DIV {PAIRS_PER_PART} + 1 n")
        )

        # Salt high-degree nodes to avoid join skew, replicating the shingle set once per salt.
        salted_sets = self._nodes.join(salt_counts, "node").selectExpr(
            "node", "explode(sequence(0, n - 1))", "shingles"
        )
        return (
            edges.join(salt_counts.toDF("one", "one_parts"), "one")
            .join(salt_counts.toDF("other", "other_parts"), "other")
            .withColumn("one_part", F.pmod(F.xxhash64("other"), "one_parts"))
            .withColumn("other_part", F.pmod(F.xxhash64("one"), "other_parts"))
            .join(salted_sets.toDF("one", "one_part", "ones"), ["one", "one_part"])
            .join(
                salted_sets.toDF("other", "other_part", "others"),
                ["other", "other_part"],
            )
            .withColumn(
                "similarity",
                compute_match_similarity.asNondeterministic()("ones", "others"),
            )
            .filter("similarity IS NOT NULL")
            .select("one", "other", "similarity")
        )


def deduplicate_by_group(
    docs: DataFrame,
    groups: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :meth:`JaccardJoin.groups` flagged as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated to one arbitrary row.
    """

    def build_join_key(id_name: str, text_hash: Column) -> Column:
        return F.concat_ws(" ", F.col(id_name).cast("bigint"), text_hash)

    key_column = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(
        key_column, build_join_key(id_column, F.xxhash64(text_column))
    )
    retained_keys = groups.filter("kept").select(
        build_join_key("doc_id", F.col("text_hash")).alias(key_column)
    )
    return (
        keyed_docs.dropDuplicates([key_column])
        .join(retained_keys, key_column, "semi")
        .select(*map(quoted, docs.columns))
    )


def build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = TokenizedTexts(Texts.of(texts).lowered())
    hashes = words.hashes()
    counts = np.where(words.counts < width, words.counts > 0, words.counts - width + 1)
    offsets = lengths_to_offsets(counts)
    ngram_hashes = np.pad(hash_ngrams(hashes, width), (0, width))
    for length in range(1, width):
        starts = words.offsets[:-1][words.counts == length]
        short_text_hashes = hashes[(starts[:, None] + np.arange(length)).ravel()]
        ngram_hashes[starts] = hash_ngrams(short_text_hashes, length)[::length]

    shingles = ngram_hashes[concat_ranges(words.offsets[:-1], counts)]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def _build_set_records(
    width: int, scheme: PrefixScheme, docs: pa.Table, counts: pa.Table
) -> pa.Table:
    """Build one record per document in a shard.

    Documents that could match another get a digest. Only the first with each digest stores the set.
    """
    shingles, offsets = build_shingle_sets(docs["text"], width)
    freq_magnitudes = magnitudes(shingles, counts)
    sizes = np.diff(offsets)
    is_candidate = (sizes > 0) & (
        segment_sums(freq_magnitudes > 1, offsets) >= scheme.least_overlap(sizes)
    )

    records, seen_digests = [{}] * len(sizes), set()
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        digest = hashlib.sha256(shingles[doc_slice]).digest()[:16]
        records[row] = {"digest": digest}
        if digest not in seen_digests:
            seen_digests.add(digest)
            signatures, max_match_sizes = scheme.signatures(
                shingles[doc_slice], freq_magnitudes[doc_slice]
            )
            records[row] |= {
                "shingles": shingles[doc_slice].tobytes(),
                "rarity": -freq_magnitudes[doc_slice].mean(),
                "parity": _build_parity_bitmap(shingles[doc_slice]),
                "signatures": signatures,
                "reaches": max_match_sizes,
            }
    row_ids = (docs["shard"][0].as_py() << 32) + np.arange(len(sizes))
    id_columns = {
        "row": row_ids,
        "doc_id": docs["doc_id"],
        "text_hash": docs["text_hash"],
    }
    set_columns = dict(zip(_SET_FIELDS.names, pa.array(records, _SET_FIELDS).flatten()))
    return pa.table({**id_columns, "size": sizes, **set_columns})


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric
    difference. The length is a power of two so that it can be XOR-folded to match a smaller bitmap.
    """
    num_bits = max(
        2 ** (_PARITY_BITS_PER_SHINGLE * len(shingles) - 1).bit_length(), 512
    )
    bitmap = np.zeros(num_bits, bool)
    np.logical_xor.at(bitmap, (shingles % num_bits).view(np.int64), True)
    return np.packbits(bitmap).tobytes()


def _find_candidate_pairs(scheme: PrefixScheme, tile: pa.Table) -> pa.Table:
    """Return the pairs in a tile that pass the cheap component, signature, size and parity filters.

    Each pair consists of an ``as_outsider`` row and an ``as_member`` row.
    """
    columns = (
        "node",
        "component",
        "size",
        "reach",
        "signatures",
        "is_outside",
        "as_member",
    )
    node, component, size, max_match_size, signatures, is_outside, is_member = (
        tile[name].to_numpy() for name in columns
    )
    bitmaps = [
        np.frombuffer(parity, np.uint64) for parity in tile["parity"].to_pylist()
    ]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    folded_by_width = {}
    pairs = [np.empty((0, 2), np.int64)]

    def compute_hamming_distances(
        probe: int, candidates: np.ndarray, width: int
    ) -> np.ndarray:
        if width not in folded_by_width:
            foldable = (
                bitmap.reshape(-1, width) for bitmap in bitmaps if len(bitmap) >= width
            )
            folded = np.stack([np.bitwise_xor.reduce(bitmap) for bitmap in foldable])
            folded_by_width[width] = folded, np.cumsum(widths >= width) - 1
        folded, folded_index = folded_by_width[width]
        differences = folded[folded_index[candidates]] ^ folded[folded_index[probe]]
        return np.bitwise_count(differences).sum(axis=1, dtype=np.int64)

    for probe in np.flatnonzero(tile["as_outsider"]):
        is_eligible = (
            is_member
            & (component != component[probe])
            & ((node > node[probe]) | ~is_outside)
        )
        is_compatible = (
            (signatures & signatures[probe] != 0)
            & (size <= max_match_size[probe])
            & (size[probe] <= max_match_size)
        )
        if len(candidates := np.flatnonzero(is_eligible & is_compatible)):
            distances = compute_hamming_distances(
                probe, candidates, min(widths[probe], widths[candidates].min())
            )
            scaled_limits = (size[probe] + size[candidates]) * (
                scheme.whole - scheme.shared
            )
            candidates = candidates[
                distances * (scheme.whole + scheme.shared) <= scaled_limits
            ]
            pairs.append(
                np.column_stack(
                    [np.full(len(candidates), node[probe]), node[candidates]]
                )
            )
    return pa.table(list(np.concatenate(pairs).T), ["node", "other"])


def _entries(nodes: DataFrame) -> DataFrame:
    """Return each signature's non-centre nodes that could have a match under that signature.

    Signatures share a ``bucket`` if they have the same centre and the same min-hash of their nodes.
    """
    index = nodes.selectExpr(
        "node",
        "size",
        "rarity",
        "inline(arrays_zip(signatures, reaches)) AS (signature, reach)",
    )
    signature_stats = index.groupBy("signature").agg(
        F.min(F.struct("rarity", "node", "size", "reach")).alias("centre"),
        F.min("size").alias("smallest"),
        F.count("*").alias("nodes"),
        F.min(F.xxhash64("node")).alias("min_hash"),
    )
    return stage(
        index.join(broadcast_if_small(signature_stats.filter("nodes > 1")), "signature")
        .filter("node != centre.node AND reach >= smallest")
        .selectExpr(
            "signature",
            "node",
            "size",
            "reach",
            "centre.node AS centre",
            "centre.rarity AS rarity",
            "size <= centre.reach AND centre.size <= reach AS meets_centre",
            "xxhash64(centre.node, min_hash) AS bucket",
        )
    )
