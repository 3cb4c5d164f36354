"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the near duplicates.

Identical texts are collapsed into one row with a duplicate count. An LSH forest generates candidates, which are then
verified with exact Jaccard similarity. Pairs are never materialized as rows. Instead, texts are partitioned into
blocks of bounded size that co-locate likely matches. Two blocks that share a forest node form a tile, in which a
matrix product counts all shared shingles. A tile emits one row per matched text: its edge count and the root of its
connected component within the tile.

A passage shared by many dissimilar texts puts them all under one node. Such skewed groups are pruned first with a
linear-time shingle count, so only texts that could still have a match reach the tiles.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import lengths_to_offsets, get_segment_ids, slice_batches
from tripmetrics.llm.corpus import (
    DOCUMENT_KEY,
    select_kept_rows,
    select_texts,
    join_document_results,
)
from tripmetrics.llm.lsh_forest import LSHForest, Shingles
from tripmetrics.operators.graphs import connected_components
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.session import materialize

_BLOCK_BYTES = 2 << 20
_SKEW_THRESHOLD_BLOCKS = 4
_SHINGLES_PER_PRODUCT = 2048


def _assign_primary_groups(
    node_members: DataFrame, distinct_texts: DataFrame, block_texts: int
) -> DataFrame:
    """Return texts that share a node, with their ``nodes``, primary group (``home``) and block fraction (``share``).

    A text's primary group is the smallest ``text_id`` in any of its nodes, so most of its matches get the same group.
    """
    shared_nodes = (
        node_members.groupBy("node")
        .agg(F.min("text_id").alias("home"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    assignments = (
        lookup_join(node_members, materialize(shared_nodes), ["node"], "inner")
        .groupBy("text_id")
        .agg(F.min("home").alias("home"), F.collect_list("node").alias("nodes"))
    )
    block_fraction = F.least(
        F.greatest(F.col("n_bytes") / _BLOCK_BYTES, F.lit(1 / block_texts)), F.lit(1.0)
    ).alias("share")
    return materialize(
        assignments.join(
            distinct_texts.select("text_id", *DOCUMENT_KEY, "copies", block_fraction),
            "text_id",
        )
    )


def _assign_blocks(homed: DataFrame) -> DataFrame:
    """Add the block count of each text's primary group (``blocks``) and the text's block index (``block``)."""
    large_groups = (
        homed.groupBy("home")
        .agg(F.ceil(F.sum("share")).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = lookup_join(homed, materialize(large_groups), ["home"]).fillna(
        {"blocks": 1}
    )
    return with_block_counts.withColumn("block", F.pmod("text_hash", "blocks"))


def _replicate_to_candidate_groups(blocked_texts: DataFrame) -> DataFrame:
    """Pair each text with every group it shares a node with (``host``) and its block count (``host_blocks``)."""
    node_members = blocked_texts.withColumn("node", F.explode("nodes"))
    candidate_groups = materialize(
        node_members.selectExpr(
            "node", "home AS host", "blocks AS host_blocks"
        ).distinct()
    )
    return lookup_join(node_members, candidate_groups, ["node"], "inner")


def _join_text(docs: DataFrame, df: DataFrame) -> DataFrame:
    """Replace the document key in ``df`` with the document's ``text``. Repeated documents produce duplicate rows."""
    text = F.coalesce("row.text", F.lit("")).alias("text")
    return (
        join_document_results(docs, materialize(df.distinct()), "inner")
        .select("*", text)
        .drop("key", "row")
    )


def _find_unmatchable_texts(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the ``text_id`` of each text with too many unshared shingles to reach the similarity threshold.

    Hash collisions can only make a shingle appear shared, so a text that has a match is never returned.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BLOCK_BYTES):
            shingles = Shingles(batch["text"], forest.shingle_words)
            postings, doc_freqs = shingles.holdings()
            hashes = np.empty(len(doc_freqs), np.int64)
            hashes[shingles.numbers] = shingles.hashes().view(np.int64)
            first_text = postings[lengths_to_offsets(doc_freqs)[:-1]]
            text_columns = {
                "text_id": batch["text_id"].take(first_text),
                "size": np.bincount(postings)[first_text],
            }
            yield pa.record_batch(
                {"shingle": hashes, "holders": doc_freqs} | text_columns
            )

    partial_counts = texts.mapInArrow(
        count_doc_frequencies,
        "shingle bigint, holders bigint, text_id bigint, size bigint",
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        F.min("text_id").alias("text_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        shingle_counts.filter("holders = 1").groupBy("text_id", "size").count()
    )
    return unshared_counts.filter(
        (F.col("size") - F.col("count")) / F.col("size") < forest.threshold
    ).select("text_id")


def _prune_skewed_groups(
    docs: DataFrame, homed: DataFrame, forest: LSHForest
) -> DataFrame:
    """Drop unmatchable texts from skewed groups. This is safe as all their candidates are replicated to the group."""
    if (
        homed.groupBy("home")
        .agg(F.sum("share").alias("blocks"))
        .filter(F.col("blocks") > _SKEW_THRESHOLD_BLOCKS)
        .isEmpty()
    ):
        return homed
    blocked_texts = _assign_blocks(homed)
    candidates = (
        _replicate_to_candidate_groups(blocked_texts)
        .filter(F.col("host_blocks") > _SKEW_THRESHOLD_BLOCKS)
        .select(*DOCUMENT_KEY, "text_id")
    )
    skewed_ids = blocked_texts.filter(F.col("blocks") > _SKEW_THRESHOLD_BLOCKS).select(
        "text_id"
    )
    unmatchable_ids = _find_unmatchable_texts(
        _join_text(docs, candidates), forest
    ).join(skewed_ids, "text_id", "left_semi")
    return materialize(homed.join(unmatchable_ids, "text_id", "left_anti"))


def _compare(docs: DataFrame, visits: DataFrame, forest: LSHForest) -> DataFrame:
    """Compare each text's block with its candidate groups' blocks, returning ``text_id``, ``links`` and ``root``."""
    block_id = F.xxhash64("home", "block").alias("block")
    visits = _join_text(
        docs,
        visits.select(
            *DOCUMENT_KEY, "text_id", "copies", block_id, "host", "host_blocks"
        ),
    )
    visits = visits.distinct()
    candidate_block_id = F.xxhash64("host", "host_block")
    tiles = visits.withColumn(
        "host_block", F.explode(F.sequence(F.lit(0), F.col("host_blocks") - 1))
    ).select(
        F.least("block", candidate_block_id).alias("low"),
        F.greatest("block", candidate_block_id).alias("high"),
        "block",
        "text_id",
        "copies",
        "text",
    )
    schema = "text_id bigint, links bigint, root bigint"
    return materialize(
        tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _verify_tile(tile, forest), schema
        )
    )


def _find_all_edges(docs: DataFrame, homed: DataFrame, forest: LSHForest) -> DataFrame:
    return _compare(docs, _replicate_to_candidate_groups(_assign_blocks(homed)), forest)


def _find_spanning_edges(
    docs: DataFrame, homed: DataFrame, forest: LSHForest
) -> DataFrame:
    """Find enough edges to preserve the clusters, in roughly linear time for a large group of near duplicates.

    Texts in a skewed group are initially compared only with its first block. Those that become connected need no
    further comparison with each other, so they move to a new group with a negative id, which is compared only with
    the remaining texts.
    """
    blocked_texts = _assign_blocks(homed)
    skewed_texts = blocked_texts.filter(F.col("blocks") > _SKEW_THRESHOLD_BLOCKS)
    if skewed_texts.isEmpty():
        return _compare(docs, _replicate_to_candidate_groups(blocked_texts), forest)
    first_block_routing = {
        "host": F.col("home"),
        "host_blocks": F.expr("if(block = 0, blocks, 1)"),
    }
    initial_edges = _compare(
        docs, skewed_texts.withColumns(first_block_routing), forest
    )
    connected = homed.join(_merge_components(initial_edges), "text_id").withColumn(
        "home", -1 - F.col("component")
    )
    reassigned = (
        _assign_blocks(materialize(connected))
        .filter("blocks > 1")
        .select(homed.columns)
    )
    assignments = materialize(
        homed.join(reassigned, "text_id", "left_anti").unionByName(reassigned)
    )
    return initial_edges.union(
        _compare(
            docs,
            _replicate_to_candidate_groups(_assign_blocks(assignments)).filter(
                "home >= 0 OR host != home"
            ),
            forest,
        )
    )


def _compute_jaccard_matrix(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the ``left`` and ``right`` texts."""
    n_texts = len(shingles.words.counts)
    postings, doc_freqs = shingles.holdings()
    set_sizes = np.bincount(postings)
    postings = postings[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]

    intersections = np.zeros((len(left), len(right)))
    offsets = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        batch_freqs = doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        incidence = np.zeros((n_texts, len(batch_freqs)), np.float32)
        incidence[
            postings[offsets[start] : offsets[start + len(batch_freqs)]],
            get_segment_ids(batch_freqs),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _find_component_roots(
    n_texts: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each text's connected component. Edges must be given in both directions."""
    roots = np.arange(n_texts)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    return roots


def _verify_tile(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Compare a tile's two blocks, or its single block with itself. Each pair of texts is in at most one tile."""
    tile = tile.sort_by("text_id")
    text_ids, block_ids, copies = (
        tile[name].to_numpy() for name in ("text_id", "block", "copies")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    similarity = _compute_jaccard_matrix(
        Shingles(tile["text"].combine_chunks(), forest.shingle_words), left, right
    )
    rows, columns = np.nonzero(
        (np.triu(similarity, 1) if low == high else similarity) >= forest.threshold
    )
    sources = np.append(left[rows], right[columns])
    targets = np.append(right[columns], left[rows])
    degrees = np.bincount(sources, copies[targets], len(tile)).astype(np.int64)
    roots = text_ids[_find_component_roots(len(tile), sources, targets)]
    return pa.table(
        {
            "text_id": text_ids[degrees > 0],
            "links": degrees[degrees > 0],
            "root": roots[degrees > 0],
        }
    )


def _merge_components(tile_results: DataFrame) -> DataFrame:
    """Return ``links`` and ``component`` for each matched text. Only texts with multiple roots connect tiles."""
    with_min_root = tile_results.withColumn(
        "node", F.min("root").over(Window.partitionBy("text_id"))
    )
    degrees = with_min_root.groupBy("text_id", "node").agg(
        F.sum("links").alias("links")
    )
    cross_tile_edges = materialize(
        with_min_root.filter("root != node")
        .selectExpr("root AS source", "node AS target")
        .distinct()
    )
    if cross_tile_edges.isEmpty():
        return degrees.withColumnRenamed("node", "component")
    joined = lookup_join(degrees, connected_components(cross_tile_edges), ["node"])
    return joined.select(
        "text_id", "links", F.coalesce("component", "node").alias("component")
    )


def _run_similarity_join(
    docs: DataFrame, forest: LSHForest, block_texts: int, find_edges: Callable
) -> DataFrame:
    text_metadata = {
        "digest": F.unhex(F.sha2("text", 256)),
        "n_bytes": F.octet_length("text"),
    }
    signatures = materialize(forest.sign(select_texts(docs).withColumns(text_metadata)))
    distinct_texts = signatures.groupBy(signatures.drop("doc_id").columns).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_texts = materialize(
        distinct_texts.withColumn("text_id", F.monotonically_increasing_id())
    )

    assignments = _assign_primary_groups(
        materialize(forest.shared_nodes(distinct_texts)), distinct_texts, block_texts
    )
    components = _merge_components(
        find_edges(docs, _prune_skewed_groups(docs, assignments, forest), forest)
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("is_last"), *DOCUMENT_KEY)
    cluster_members = distinct_texts.join(components, "text_id", "left").filter(
        "copies > 1 OR links > 0"
    )
    degree = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    cluster_members = materialize(
        cluster_members.select(
            "digest",
            "copies",
            sort_key.alias("place"),
            degree.alias("n_links"),
            F.coalesce("component", "text_id").alias("component"),
        )
    )
    clusters = cluster_members.groupBy("component").agg(
        F.min("place").alias("leader"), F.sum("copies").alias("class_size")
    )
    cluster_lookup = lookup_join(
        cluster_members, materialize(clusters), ["component"]
    ).select("digest", "n_links", "leader", "class_size")
    canonical_key = F.coalesce("leader", sort_key)
    return lookup_join(
        signatures.select(*DOCUMENT_KEY, "digest"),
        materialize(cluster_lookup),
        ["digest"],
    ).select(
        "doc_id",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (canonical_key == sort_key).alias("kept"),
        "text_hash",
    )


def find_similarity_clusters(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and ``text_hash`` for each input row.

    Two rows share an edge if the Jaccard similarity of their shingle sets reaches the forest's threshold.
    ``n_links`` counts a row's edges, including those to exact duplicates. A cluster is a connected component. Its
    smallest ``doc_id`` becomes the ``class_id`` and is kept; null ids sort last, and ties are broken by text hash.
    A text shorter than one shingle matches only texts with exactly the same words, so all null, empty and blank
    texts form one cluster. Repeated rows are exact duplicates of each other and get the same result.

    There are no false positives, and a true edge is missed with probability at most ``1 - forest.recall``.
    Comparison is quadratic in the number of distinct texts under one node, and is distributed over tiles of about
    ``block_texts`` texts per side.
    """
    return _run_similarity_join(docs, forest, block_texts, _find_all_edges)


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = 1024
) -> DataFrame:
    """Keep one row, with all its columns, per ``find_similarity_clusters`` cluster. Only spanning edges are needed."""
    return select_kept_rows(
        docs, _run_similarity_join(docs, forest, block_texts, _find_spanning_edges)
    )
