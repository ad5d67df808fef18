"""Near-duplicate detection using an exact Jaccard join of word shingles over parity sketches.

1. Each sketch is split into parts per size band (see `parity_sketch`), and the frequency of each
   part's signature is counted across the corpus (see `signature_census`).
2. Each document keeps its rarest signatures, one more than the number in which it may differ from
   a match, so any two similar documents share at least one. Signatures unique to one document
   produce no candidates, so most documents are pruned here. A common passage is selected only when
   the document contains little else.
3. The remaining documents are assigned to blocks of bounded size. Blocks that share a signature
   are compared in a tile, where Hamming distances prune most pairs and the rest are verified
   against their shingles.

When only connected components are needed, pairs within a known component are skipped. Each block is
first paired with a single hub, the neighboring block with the most typical document. This merges
any number of duplicates and variants of a text in linear work, and only documents that remain in
different components are compared exhaustively. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import select_texts, row_as_struct
from marketlake.llm.parity_sketch import (
    Similarity,
    fold,
    hamming_distances,
    jaccard_index,
)
from marketlake.llm.signature_census import select_rarest_signatures
from marketlake.operators.components import find_connected_components
from marketlake.operators.joins import lookup
from marketlake.workspace import Snapshot, materialize

BATCH_BYTES = 6 * 2**20
BLOCK_SHINGLES = 2**19

# Minimum load per document, which bounds the number of documents in a block.
_MIN_DOCUMENT_LOAD = 1024
_SKETCH_BITS_PER_SHINGLE = 8
# A set of documents is considered small if this many sets of its size fit in a block.
_SMALL_PER_BLOCK = 4


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    batch_bytes: int = BATCH_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its component.

    Two documents are linked if the Jaccard index of their distinct `width`-word shingles is at
    least `threshold`. A text shorter than `width` words is a single shingle, and long texts are not
    truncated. A text that is null or has no words has no shingles and is never linked. Rows with a
    null id are dropped; for duplicate ids, the text that sorts last is used. Other columns are
    ignored, and empty input returns no rows. `batch_bytes` and `block_shingles` control task size
    and do not affect the result.
    """
    similarity = Similarity.of(width, threshold)
    probes = _build_probes(documents, similarity, batch_bytes)
    candidates = probes.filter(F.col("anchor").isNotNull())

    blocks = _assign_blocks(candidates, block_shingles)
    cross_block_postings = materialize(_find_cross_block_postings(blocks))
    single_block_tiles = blocks.withColumn("tile", F.col("block"))
    star_tiles = lookup(
        _build_star_tiles(cross_block_postings, blocks, block_shingles), blocks, "block"
    )
    merges = _merge_in_tiles(single_block_tiles.unionByName(star_tiles), similarity)
    components = _relabel_components(
        probes.select("doc_id", "n_shingles", "component_id"), merges
    )

    unresolved = Snapshot(
        _find_unresolved_documents(
            _relabel_components(cross_block_postings, merges), candidates
        ),
        count=F.count("*"),
    )
    if unresolved.metrics["count"]:
        reanchored = _isolate_large_groups(unresolved.rows, block_shingles)
        blocks = materialize(_assign_blocks(reanchored, block_shingles))
        merges = _merge_in_tiles(
            lookup(_build_cross_group_tiles(blocks), blocks, "block"), similarity
        )
        components = _relabel_components(components, merges)
    return components.select("doc_id", "n_shingles", "component_id")


def jaccard_links(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    batch_bytes: int = BATCH_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the links behind `jaccard_components`: `doc_id`, the larger `other_id` and `jaccard`.

    Each distinct text is represented by its smallest id. Exact duplicates link only to their
    representative and are flagged with `is_copy`. Each link between different texts appears once,
    between their representatives. Nulls, duplicate ids and other edge cases are handled as in
    `jaccard_components`.
    """
    similarity = Similarity.of(width, threshold)
    candidates = _build_probes(documents, similarity, batch_bytes).filter(
        F.col("anchor").isNotNull()
    )
    candidates = candidates.withColumn("digest", F.sha2("text", 256))
    representatives = candidates.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = lookup(candidates, materialize(representatives), "digest")
    blocks = materialize(
        _assign_blocks(members.filter("doc_id = first"), block_shingles)
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        similar_pairs = _find_similar_pairs(tile, ids, similarity)
        links = np.array(
            [(*sorted((ids[i], ids[j])), jaccard) for i, j, jaccard in similar_pairs],
            [("doc_id", np.int64), ("other_id", np.int64), ("jaccard", np.float64)],
        )
        return pa.table({name: links[name] for name in links.dtype.names})

    tile_rows = lookup(_build_cross_group_tiles(blocks), blocks, "block").select(
        "tile", "block", "doc_id", "text"
    )
    schema = "doc_id BIGINT, other_id BIGINT, jaccard DOUBLE"
    links = tile_rows.groupBy("tile").applyInArrow(find_tile_links, schema)
    duplicate_links = members.filter("doc_id != first").select(
        "first", "doc_id", F.lit(1.0), F.lit(True)
    )
    return links.withColumn("is_copy", F.lit(False)).union(duplicate_links)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are kept, and rows that share an id are kept or dropped together.
    """
    components = jaccard_components(documents, width, threshold)
    duplicate_ids = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    rows = documents.select("doc_id", row_as_struct())
    return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _build_probes(
    documents: DataFrame, similarity: Similarity, batch_bytes: int
) -> DataFrame:
    """Materialize `select_rarest_signatures` and initialize each document as its own component."""
    texts = select_texts(documents).filter(F.col("doc_id").isNotNull())
    probes = materialize(select_rarest_signatures(texts, similarity, batch_bytes))
    return probes.withColumn("component_id", F.col("doc_id"))


def _total_load() -> Column:
    return F.sum(F.greatest("n_shingles", F.lit(_MIN_DOCUMENT_LOAD)))


def _assign_blocks(documents: DataFrame, block_shingles: int) -> DataFrame:
    """Add a `block` column that groups documents by anchor, salting anchors that exceed a block."""
    salt_counts = documents.groupBy("anchor").agg(
        F.ceil(_total_load() / block_shingles).alias("salts")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("salts", F.lit(1)))
    salted = lookup(
        documents, materialize(salt_counts.filter(F.col("salts") > 1)), "anchor", "left"
    )
    return salted.withColumn("block", F.xxhash64("anchor", salt)).drop("salts")


def _postings(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("signature", F.explode("signatures"))


def _find_cross_block_postings(blocks: DataFrame) -> DataFrame:
    """Return postings for signatures that span multiple blocks, with each signature's `hub`."""
    signature_blocks = (
        _postings(blocks)
        .groupBy("signature", "block")
        .agg(F.max("typicality").alias("best"))
    )
    hubs = signature_blocks.groupBy("signature").agg(
        F.max(F.struct("best", "block")).alias("hub"), F.count("*").alias("blocks")
    )
    hubs = materialize(hubs.filter(F.col("blocks") > 1).drop("blocks"))
    postings = _postings(blocks).select(
        "signature", "block", "anchor", "doc_id", "component_id"
    )
    return lookup(postings, hubs, "signature")


def _build_star_tiles(
    postings: DataFrame, blocks: DataFrame, block_shingles: int
) -> DataFrame:
    """Pair each block with one hub, preferably its anchor's. Small blocks share a hub replica."""
    preferred_hub = F.max(F.struct(F.col("signature") == F.col("anchor"), "hub"))[
        "hub"
    ]["block"]
    hubs = (
        postings.groupBy("block").agg(preferred_hub.alias("hub")).filter("hub != block")
    )
    spokes = materialize(
        hubs.join(blocks.groupBy("block").agg(_total_load().alias("load")), "block")
    )
    is_small = F.col("load") * _SMALL_PER_BLOCK <= block_shingles
    salt_count = F.ceil(F.sum("load") / block_shingles).alias("salts")
    salted = lookup(
        spokes, spokes.filter(is_small).groupBy("hub").agg(salt_count), "hub", "left"
    )
    tile_salt = F.when(is_small, F.pmod("block", "salts")).otherwise(F.col("block"))
    return _assign_blocks_to_tiles(salted, F.xxhash64("hub", tile_salt), "hub")


def _assign_blocks_to_tiles(
    block_pairs: DataFrame, tile_id: Column, partner_col: str
) -> DataFrame:
    """Assign both blocks of each pair to its tile, returning distinct (`tile`, `block`) rows."""
    block = F.explode(F.array("block", partner_col)).alias("block")
    return block_pairs.select(tile_id.alias("tile"), block).distinct()


def _find_unresolved_documents(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return documents that still share signatures with another component, and those signatures.

    A document's `anchor` is the smallest component id across those signatures. This packs the
    neighbors of a large component into a few blocks, so the component is not replicated for each
    neighbor. Identical texts are deduplicated within each component.
    """
    component_ranges = postings.groupBy("signature").agg(
        F.min("component_id").alias("least"), F.max("component_id").alias("greatest")
    )
    return (
        lookup(
            postings,
            component_ranges.filter(F.col("least") != F.col("greatest")),
            "signature",
        )
        .groupBy("doc_id", "component_id")
        .agg(
            F.collect_list("signature").alias("signatures"),
            F.min("least").alias("anchor"),
        )
        .join(candidates.select("doc_id", "n_shingles", "text"), "doc_id")
        .dropDuplicates(["component_id", "text"])
    )


def _isolate_large_groups(documents: DataFrame, block_shingles: int) -> DataFrame:
    """Give each large component its own anchor to avoid comparing its blocks with each other."""
    is_large = (_total_load() * _SMALL_PER_BLOCK > block_shingles).alias("is_large")
    flagged = lookup(
        documents, documents.groupBy("component_id").agg(is_large), "component_id"
    )
    anchor = F.when(F.col("is_large"), F.xxhash64("component_id")).otherwise(
        F.col("anchor")
    )
    return flagged.withColumn("anchor", anchor).drop("is_large")


def _build_cross_group_tiles(blocks: DataFrame) -> DataFrame:
    """Build a tile per block pair (including self-pairs) where components share a signature."""
    sole_component = F.when(
        F.min("component_id") == F.max("component_id"), F.min("component_id")
    )
    signature_blocks = (
        _postings(blocks)
        .groupBy("signature", "block")
        .agg(sole_component.alias("group"))
    )
    largest = (
        signature_blocks.groupBy("signature", "group").count().groupBy("signature")
    )
    largest = largest.agg(F.max(F.struct("count", "group"))["group"].alias("largest"))

    def may_differ(left_col: str, right_col: str) -> Column:
        return F.coalesce(F.col(left_col) != F.col(right_col), F.lit(True))

    minority_or_mixed = lookup(signature_blocks, largest, "signature").filter(
        may_differ("group", "largest")
    )
    partners = signature_blocks.withColumnsRenamed(
        {"block": "partner", "group": "partner_group"}
    )
    block_pairs = lookup(partners, minority_or_mixed, "signature").filter(
        may_differ("group", "partner_group")
    )
    return _assign_blocks_to_tiles(
        block_pairs, F.xxhash64(F.sort_array(F.array("block", "partner"))), "partner"
    )


def _merge_in_tiles(visits: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each newly linked `component_id` to the `component` it is merged into."""

    def merge_components(tile: pa.Table) -> pa.Table:
        component_ids = tile["component_id"].to_numpy()
        roots = component_ids.copy()
        for i, j, _ in _find_similar_pairs(tile, roots, similarity):
            roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
        is_merged = np.isin(roots, roots[roots != component_ids])
        return pa.table(
            {"component_id": component_ids[is_merged], "root": roots[is_merged]}
        )

    tiles = visits.select("tile", "block", "component_id", "text").groupBy("tile")
    links = tiles.applyInArrow(merge_components, "component_id BIGINT, root BIGINT")
    return materialize(find_connected_components(links, "component_id", "root"))


def _find_similar_pairs(
    tile: pa.Table, labels: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, int, float]]:
    """Yield the row indices and Jaccard index of each similar pair in a tile.

    Rows are compared across blocks, or within the block if the tile has only one. Pairs with the
    same component label are skipped, and the caller may merge `labels` in place while iterating.
    """
    texts = tile["text"].to_pylist()
    blocks = tile["block"].to_numpy()
    sketches, sizes = zip(
        *map(lru_cache(len(texts))(similarity.sketch_and_size), texts)
    )
    sizes = np.array(sizes)
    get_shingles = lru_cache(2)(similarity.shingles)
    folded = fold(
        sketches, 64 * (int(sizes.max()) * _SKETCH_BITS_PER_SHINGLE // 64 + 1)
    )
    join_sides = blocks if blocks.min() != blocks.max() else np.arange(len(texts))
    for i, text in enumerate(texts):
        candidates = i + np.flatnonzero(
            (labels[i:] != labels[i]) & (join_sides[i:] != join_sides[i])
        )
        max_distances = similarity.pair_allowance(sizes[i] + sizes[candidates])
        for j in candidates[
            hamming_distances(folded[i], folded[candidates]) <= max_distances
        ]:
            if labels[j] != labels[i]:
                jaccard = jaccard_index(get_shingles(text), get_shingles(texts[j]))
                if jaccard >= similarity.threshold:
                    yield i, j, float(jaccard)


def _relabel_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup(rows, merges, "component_id", "left")
    label = F.coalesce("component", "component_id")
    return joined.withColumn("component_id", label).drop("component")
