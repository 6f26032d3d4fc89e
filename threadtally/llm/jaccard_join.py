"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012) without materializing pairs as rows:

1. Deduplicate identical texts, recording the number of copies of each.
2. Bucket texts by MinHash signature band, and split large buckets into tiles.
3. Within each tile, compare each pair's signatures incrementally. Prune the pair once its
   similarity is almost certainly below the threshold.
4. Fetch only the texts with a remaining candidate pair, tile them again and compare their shingles
   exactly. This yields a link count and a class representative for each text.

Bucket and class sizes are not capped. In a large group of near-duplicates, texts that are provably
pairwise similar form a clique (see ``cliques``), whose internal pairs are counted without being
enumerated. Only pairs with a text outside the clique are compared, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from threadtally.llm.batches import (
    as_numpy,
    group_bounds,
    factorize_rows,
    expand_ranges,
    portions,
    run_sums,
    iter_text_chunks,
    rebatch_by_group,
)
from threadtally.llm.cliques import find_cliques
from threadtally.llm.documents import (
    KEY_TYPE,
    document_key,
    doc_id_from_key,
    keep_by_keys,
    temp_column_name,
    with_texts,
    exclude_by_keys,
)
from threadtally.llm.minhash import (
    SimilarityConfig,
    prune_candidate_pairs,
    signature_matrix,
    signatures,
    similar_pairs,
)
from threadtally.operators.connectivity import connected_components
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary

_PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Tiling:
    """Average size of one side of a tile, and the text count above which a group is oversized.

    These settings bound per-task memory and work. They do not affect the result.
    """

    signatures: int = 512
    texts: int = 512
    text_bytes: int = 3 << 20
    crowd: int = 256


DEFAULT_SIMILARITY = SimilarityConfig()
DEFAULT_TILING = Tiling()


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``key`` and ``class_key`` for each input row.

    ``n_links`` counts the other rows with similar text, including identical texts and duplicate
    rows. A class is a connected component of the similarity graph, identified by its minimum id
    (nulls last). A text without words links only to its exact duplicates, and a null text has no
    links. Other input columns are ignored.
    """
    sketches = materialize(_compute_signatures(docs, similarity))
    distinct_texts = materialize(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("key").alias("node"),
            count("*").alias("copies"),
            first("bytes").alias("bytes"),
            first("signature").alias("signature"),
        )
        # Compact surrogate key for the exploded band rows. Materializing keeps it stable.
        .withColumn("number", monotonically_increasing_id())
    )
    candidates = _find_lsh_candidates(distinct_texts, similarity)
    cliques = find_cliques(docs, candidates, similarity, tiling.crowd)
    candidates = materialize(_assign_cells(_with_cliques(candidates, cliques), tiling))
    requests = materialize(_build_verification_requests(candidates, similarity, tiling))
    verified = materialize(_verify_candidates(docs, requests, similarity)).unionByName(
        cliques.drop("clique")
    )
    linked = distinct_texts.select("digest", "node", "copies").join(
        _resolve_classes(verified), "node", "left"
    )
    classes_by_digest = linked.select(
        "digest",
        coalesce("class_key", "node").alias("class_key"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    doc_classes = join_summary(
        sketches.select("key", "digest"), classes_by_digest, ["digest"], "left"
    )
    return doc_classes.withColumn("class_key", coalesce("class_key", "key")).select(
        doc_id_from_key("key").alias("doc_id"),
        doc_id_from_key("class_key").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "key",
        "class_key",
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep exactly one unchanged copy of the representative row of each ``jaccard_join`` class."""
    members = classes.filter("n_links > 0").groupBy("key", "class_key").count()
    duplicates = materialize(members.filter("key != class_key OR count > 1"))
    unique_docs = exclude_by_keys(docs, duplicates)
    repeated_representatives = duplicates.filter("key = class_key")
    if repeated_representatives.isEmpty():
        return unique_docs
    key_col = temp_column_name()
    deduplicated = (
        keep_by_keys(docs, repeated_representatives)
        .withColumn(key_col, document_key())
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated.drop(key_col))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [signatures(texts[chunk], similarity) for chunk in iter_text_chunks(texts)]
        )

    return docs.select(
        document_key().alias("key"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("bytes"),
        arrow_udf(compute_minhash, "BINARY")("text").alias("signature"),
    )


def _find_lsh_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that share an LSH bucket, with their shared ``buckets`` and a ``home``.

    ``home`` is a locality key: the minimum hash of any text in those buckets, so similar texts
    usually share it. It affects only partitioning, never which texts are compared.
    """
    band_bytes = 2 * similarity.band_values
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    texts = texts.filter("signature IS NOT NULL")
    bucket_entries = texts.select(
        "*", posexplode(array(*buckets)).alias("band", "bucket")
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min(xxhash64("node")).alias("home"))
        .filter("size > 1")
    )
    candidate_buckets = (
        join_summary(bucket_entries, shared_buckets, ["bucket"])
        .groupBy("number")
        .agg(
            collect_list(struct("band", "bucket", "size")).alias("buckets"),
            F.min("home").alias("home"),
        )
    )
    return materialize(candidate_buckets.join(texts.drop("digest"), "number"))


def _with_cliques(candidates: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add ``clique`` and give each clique its own ``home``. Other texts are singleton cliques."""
    joined = candidates.join(
        cliques.select("node", "clique").hint("merge"), "node", "left"
    )
    joined = joined.withColumn("is_tight", isnotnull("clique"))
    locality_key = when(col("is_tight"), xxhash64("home")).otherwise(col("home"))
    return joined.withColumns(
        {"home": locality_key, "clique": coalesce("clique", "number")}
    )


def _assign_cells(candidates: DataFrame, tiling: Tiling) -> DataFrame:
    """Salt each ``home`` into cells small enough, in texts and bytes, to compare at once."""
    load = greatest(count("*") / tiling.texts, F.sum("bytes") / tiling.text_bytes)
    cell_counts = candidates.groupBy("home").agg(ceil(load).alias("cells"))
    cell = xxhash64("home", pmod(xxhash64("node"), col("cells")))
    return join_summary(candidates, cell_counts, ["home"]).withColumn("cell", cell)


def _in_tiles(candidates: DataFrame, tiling: Tiling) -> DataFrame:
    """Split each bucket into blocks and replicate their rows to one ``tile`` per block pair.

    A bucket's largest clique is its core if it fills the bucket or exceeds ``tiling.crowd``. The
    last blocks are reserved for the core and are paired only with non-core blocks, so a bucket
    that contains only its core produces no tiles.
    """
    payload_cols = ["node", "copies", "clique", "cell", "signature"]
    members = candidates.select(*payload_cols, "is_tight", inline("buckets"))
    cores = (
        members.filter("is_tight")
        .groupBy("bucket", "size", col("clique").alias("core"))
        .agg(count("*").alias("core_size"))
        .filter((col("core_size") > tiling.crowd) | (col("core_size") == col("size")))
        .groupBy("bucket")
        .agg(F.max(struct("core_size", "core")).alias("largest"))
        .select("bucket", "largest.*")
    )
    may_have_core = col("is_tight") | (col("size") > tiling.crowd)
    members = join_summary(
        members.filter(may_have_core), cores, ["bucket"], "left"
    ).unionByName(members.filter(~may_have_core), allowMissingColumns=True)

    core_size = coalesce("core_size", lit(0))
    node_hash = xxhash64("node")
    n_core_blocks = ceil(core_size / tiling.signatures)
    n_other_blocks = ceil((col("size") - core_size) / tiling.signatures)
    in_core = col("clique") == col("core")
    blocked = members.withColumns(
        {
            "block": when(
                in_core, n_other_blocks + pmod(node_hash, n_core_blocks)
            ).otherwise(pmod(node_hash, n_other_blocks)),
            "meets": when(in_core, n_other_blocks).otherwise(
                n_other_blocks + n_core_blocks
            ),
        }
    )
    replicated = blocked.filter("meets > 0").withColumn(
        "other", expr("explode(sequence(0, meets - 1))")
    )
    return replicated.select(
        struct("band", "bucket", *_ordered_pair("block", "other")).alias("tile"),
        (col("block") > col("other")).alias("is_right"),
        *payload_cols,
    )


def _build_verification_requests(
    candidates: DataFrame, similarity: SimilarityConfig, tiling: Tiling
) -> DataFrame:
    """Return texts with unpruned candidates outside their clique, whose cells are ``partners``."""
    requests = (
        _in_tiles(candidates, tiling)
        .repartition("tile")
        .sortWithinPartitions("tile.bucket", "tile", "is_right")
        .mapInArrow(
            partial(_prune_tiles, similarity, similarity.pruning_steps()),
            f"key {KEY_TYPE}, copies BIGINT, cell BIGINT, partner BIGINT",
        )
    )
    by_text = requests.groupBy("key", "copies", "cell")
    return by_text.agg(collect_set("partner").alias("partners"))


def _prune_tiles(
    similarity: SimilarityConfig,
    steps: list[tuple[slice, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        minhashes = signature_matrix(batch["signature"])
        banded = minhashes.reshape(len(batch), similarity.bands, -1).transpose(2, 1, 0)
        band_codes = factorize_rows(
            *banded.reshape(similarity.band_values, -1)
        ).reshape(-1, len(batch))
        tile_band = as_numpy(batch["tile"].field("band"))
        clique = as_numpy(batch["clique"])
        cells, cell_idx = np.unique(as_numpy(batch["cell"]), return_inverse=True)
        requests = np.empty(0, np.int64)
        for left, right in _pairs_in_tiles(batch):
            is_cross_clique = clique[left] != clique[right]
            left, right = _deduplicate_band_pairs(
                band_codes, tile_band, left[is_cross_clique], right[is_cross_clique]
            )
            left, right = prune_candidate_pairs(minhashes, left, right, steps)
            request_parts = [
                requests,
                left * len(cells) + cell_idx[right],
                right * len(cells) + cell_idx[left],
            ]
            requests = as_numpy(pa.array(np.concatenate(request_parts)).unique())
        row_idx, partner_idx = np.divmod(requests, len(cells))
        request_batch = batch.select(["node", "copies", "cell"]).take(row_idx)
        request_batch = request_batch.rename_columns({"node": "key"})
        yield request_batch.append_column("partner", pa.array(cells[partner_idx]))


def _pairs_in_tiles(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs: the cross product for a two-block tile, otherwise all combinations."""
    bounds = group_bounds(batch["tile"])
    rows = np.arange(len(batch))
    sizes = np.diff(bounds)
    is_right = as_numpy(batch["is_right"])
    low, high = (as_numpy(batch["tile"].field(side)) for side in ("low", "high"))
    end = np.repeat(bounds[1:], sizes)
    first_right = end - np.repeat(run_sums(is_right, sizes), sizes)
    start = np.where(low == high, rows + 1, np.where(is_right, end, first_right))
    for chunk in portions(end - start, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], end[chunk] - start[chunk]), expand_ranges(
            start[chunk], end[chunk] - start[chunk]
        )


def _deduplicate_band_pairs(
    band_codes: np.ndarray, tile_band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also collide in an earlier band, since that band's tile handles them."""
    for band in range(tile_band[left].max(initial=0)):
        is_new = (band_codes[band][left] != band_codes[band][right]) | (
            tile_band[left] <= band
        )
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_candidates(
    docs: DataFrame, requests: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified ``links`` and minimum connected key (``root``) per text and tile."""
    replicated = with_texts(requests, docs).select(
        "*", explode("partners").alias("partner")
    )
    tile = struct(*_ordered_pair("cell", "partner")).alias("tile")
    return (
        replicated.select(tile, "key", "copies", "cell", "text")
        .repartition("tile")
        .sortWithinPartitions("tile.low", "tile", "key")
        .mapInArrow(
            partial(_verify_tiles, similarity),
            f"node {KEY_TYPE}, links BIGINT, root {KEY_TYPE}",
        )
    )


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        copies = as_numpy(batch["copies"])
        cells = as_numpy(batch["cell"])
        low, high = map(as_numpy, batch["tile"].flatten())
        links, roots = np.empty((2, len(batch)), np.int64)
        for start, end in pairwise(group_bounds(batch["tile"])):
            adjacency = similar_pairs(batch["text"][start:end], similarity)
            roots[start:end] = start + _label_connected_components(adjacency)
            # Count each pair only in the tile keyed by its two cells, to avoid double counting.
            if low[start] != high[start]:
                adjacency &= cells[start:end, None] != cells[start:end]
            links[start:end] = adjacency @ copies[start:end]
        columns = {
            "node": batch["key"],
            "links": links,
            "root": batch["key"].take(roots),
        }
        yield pa.record_batch(columns)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _resolve_classes(verified: DataFrame) -> DataFrame:
    """Return the total ``links`` and the ``class_key`` of each verified text.

    Most classes fit in one tile and need no merging. Classes that span tiles are detected by
    texts with multiple roots.
    """
    nodes = materialize(
        verified.groupBy("node").agg(
            F.sum("links").alias("links"), F.min("root").alias("least")
        )
    )
    root_edges = (
        verified.select("node", "root").join(nodes, "node").filter("root != least")
    )
    root_edges = materialize(
        root_edges.selectExpr("least AS a", "root AS b").distinct()
    )
    if root_edges.isEmpty():
        return nodes.withColumnRenamed("least", "class_key")
    components = materialize(connected_components(root_edges))
    labels = components.groupBy("component").agg(F.min("node").alias("name"))
    root_labels = join_summary(components, labels, ["component"]).selectExpr(
        "node AS least", "name"
    )
    labeled_nodes = nodes.join(root_labels, "least", "left")
    return labeled_nodes.select(
        "node", "links", coalesce("name", "least").alias("class_key")
    )


def _ordered_pair(one: str, other: str) -> tuple[Column, Column]:
    return least(one, other).alias("low"), greatest(one, other).alias("high")
