"""Group near-duplicate documents with HyperMinHash.

1. Exact duplicate texts are collapsed into a single node with one sketch.
2. The compressed registers are split into LSH bands. Nodes that match on a band share a bucket.
3. Within each bucket, the collision-corrected Jaccard estimate links nodes into candidate
   clusters. The threshold is relaxed so that a cluster contains every true match of its nodes.
4. Within each cluster, links are verified on the full shingle sets. Only this step shuffles text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    estimate_jaccard,
    hash_shingles,
    extract_shingles,
    build_sketch,
)
from daybook.llm.support.batches import map_batches
from daybook.llm.support.columns import unique_column_name
from daybook.llm.support.components import component_roots
from daybook.llm.support.joins import enrich_with_lookup, shuffled_join
from daybook.llm.support.repeated_rows import salt_source
from daybook.llm.support.scratch import Scratch, materialize_result
from daybook.llm.support.tiles import LinkPredicate, link_within_groups
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum probability that a pair exactly at the threshold shares no LSH band. The probability
# drops steeply at higher similarities.
MAX_FALSE_NEGATIVE_RATE = 5e-6
# Number of standard deviations an estimate may fall below the threshold and still be verified.
ESTIMATE_TOLERANCE = 6

SKETCHES_PER_TILE = 256
TEXTS_PER_TILE = 256
SHINGLES_PER_TILE = 250_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign near-duplicate groups, linking documents with Jaccard similarity >= `threshold`.

    Similarity is computed on the distinct `shingle_words`-word shingles of the full text. Adds
    these columns, replacing any with the same name: `n_shingles`, `component_id` (the smallest id
    in the connected component) and `kept` (whether `component_id` is the row's own id).

    Texts that are null or contain no words have no shingles and are never linked. `component_id`
    is null only if every id in the group is null. All rows are preserved, and duplicate rows get
    identical values. Empty input produces empty output.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.coalesce(match.n_shingles, F.lit(0)),
            "component_id": _component_id(match, id_column),
            "kept": _component_id(match, id_column).eqNullSafe(F.col(id_column)),
        }

    join_keys = {"digest": _digest(text_column)}
    components = _find_components_by_digest(
        docs, shingle_words, threshold, id_column, text_column
    )
    return enrich_with_lookup(
        docs,
        join_keys,
        components,
        build_output_columns,
        salt_source(id_column),
        shuffled_join,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, preserving the input schema.

    The row with the smallest id is kept. Ties, including between null ids, are broken arbitrarily.
    Texts without words belong to no group and are deduplicated only on exact id and text.
    """
    keep_column = unique_column_name(docs, "kept")
    group_column = unique_column_name(docs, "group")

    def build_output_columns(match: Column) -> dict[str, Column]:
        is_kept = _component_id(match, id_column).eqNullSafe(F.col(id_column))
        return {
            keep_column: is_kept,
            group_column: F.coalesce(match.root.cast("string"), text_column),
        }

    join_keys = {"digest": _digest(text_column)}
    components = _find_components_by_digest(
        docs, shingle_words, threshold, id_column, text_column
    )
    flagged = enrich_with_lookup(
        docs,
        join_keys,
        components,
        build_output_columns,
        salt_source(id_column),
        shuffled_join,
    )
    deduplicated = flagged.filter(F.col(keep_column))
    # Ids are almost always unique, and checking that is much cheaper than shuffling the texts.
    id_counts = docs.select(F.col(id_column).alias("id")).groupBy("id").count()
    if not id_counts.filter(F.col("count") > 1).isEmpty():
        deduplicated = deduplicated.dropDuplicates([id_column, group_column])
    return deduplicated.drop(keep_column, group_column)


def choose_band_width(threshold: float) -> int:
    """Return the largest number of registers per band that satisfies `MAX_FALSE_NEGATIVE_RATE`.

    Wider bands produce fewer false positive candidates.
    """
    widths = range(1, NUM_BUCKETS + 1)
    valid_widths = [
        n
        for n in widths
        if (1 - threshold**n) ** (NUM_BUCKETS // n) <= MAX_FALSE_NEGATIVE_RATE
    ]
    if not (valid_widths and 0 < threshold <= 1):
        raise ValueError(
            f"{NUM_BUCKETS} registers cannot find a similarity of {threshold}"
        )
    return max(valid_widths)


def _find_components_by_digest(
    docs: DataFrame, width: int, threshold: float, id_column: str, text_column: str
) -> DataFrame:
    """Return `n_shingles`, `root` and `component_id` for each `digest` of a text with words."""
    registers_per_band = choose_band_width(threshold)
    texts = docs.select(
        _digest(text_column).alias("digest"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("binary").alias("text"),
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        nodes = scratch.table(_build_sketch_nodes(texts, width), "sketches")
        buckets = _build_lsh_buckets(nodes, registers_per_band, scratch)
        sketches = nodes.select("node", "n_shingles", "registers")
        candidate_links = link_within_groups(
            buckets,
            sketches,
            partial(_make_estimated_jaccard_predicate, threshold),
            scratch,
        )

        clusters = component_roots(candidate_links, scratch).withColumnRenamed(
            "root", "group"
        )
        tile_load = F.greatest(
            F.col("n_shingles") / SHINGLES_PER_TILE, F.lit(1 / TEXTS_PER_TILE)
        )
        node_loads = nodes.select(
            "node", "digest", "id", F.least(tile_load, F.lit(1.0)).alias("load")
        )
        clusters = scratch.table(clusters.join(node_loads, "node"), "clusters")
        candidate_nodes = clusters.select("digest", "node")
        candidate_texts = shuffled_join(
            texts, candidate_nodes, ["digest"], salt_source("id")
        )
        candidate_texts = scratch.table(
            candidate_texts.select("node", "text").dropDuplicates(["node"]), "texts"
        )
        verified_links = link_within_groups(
            clusters,
            candidate_texts,
            partial(_make_exact_jaccard_predicate, width, threshold),
            scratch,
        )

        members = component_roots(verified_links, scratch).join(
            clusters.select("node", "id"), "node"
        )
        members = scratch.table(members, "members")
        min_ids = members.groupBy("root").agg(F.min("id").alias("name"))
        labelled_members = shuffled_join(members.drop("id"), min_ids, ["root"], "node")
        components = nodes.join(labelled_members, "node", "left")
        root = F.coalesce("root", "node").alias("root")
        component_id = F.coalesce("name", "id")
        components = components.select(
            "digest", "n_shingles", root, component_id.alias("component_id")
        )
        return materialize_result(components, "text-groups")


def _digest(text_column: str) -> Column:
    return F.unhex(F.sha2(text_column, 256))


def _component_id(match: Column, id_column: str) -> Column:
    return F.coalesce(match.component_id, id_column)


def _build_sketch_nodes(texts: DataFrame, width: int) -> DataFrame:
    """Return the sketch, smallest `id` and a unique `node` id for each distinct text with words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts, registers = [], []
            for text in batch["text"]:
                hashes = hash_shingles(text.as_py() or b"", width)
                shingle_counts.append(len(hashes))
                registers.append(
                    build_sketch(hashes).tobytes() if len(hashes) else None
                )
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_counts, "int64")
            )
            yield with_counts.append_column(
                "registers", pa.array(registers, pa.binary())
            )

    schema = (
        texts.drop("text").schema.add("n_shingles", "long").add("registers", "binary")
    )
    sketches = map_batches(texts, sketch_batches, schema).filter(
        F.col("n_shingles") > 0
    )
    distinct_sketches = sketches.groupBy("digest", "n_shingles", "registers").agg(
        F.min("id").alias("id")
    )
    return distinct_sketches.withColumn("node", F.monotonically_increasing_id())


def _build_lsh_buckets(
    nodes: DataFrame, registers_per_band: int, scratch: Scratch
) -> DataFrame:
    """Return the members of each multi-node LSH bucket, deduplicating identical buckets."""
    band_bytes = registers_per_band * REGISTER_DTYPE.itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(NUM_BUCKETS // registers_per_band)
    ]
    node_buckets = nodes.select("node", F.explode(F.array(*band_hashes)).alias("group"))
    candidate_buckets = (
        node_buckets.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    members = shuffled_join(
        node_buckets, candidate_buckets.select("group"), ["group"], "node", "semi"
    )
    return scratch.table(
        members.withColumn("load", F.lit(1 / SKETCHES_PER_TILE)), "buckets"
    )


def _make_estimated_jaccard_predicate(
    threshold: float, tile: pa.RecordBatch
) -> LinkPredicate:
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE)
    registers, sizes = registers.reshape(-1, NUM_BUCKETS), tile["n_shingles"].to_numpy()
    relaxed_threshold = threshold - ESTIMATE_TOLERANCE * math.sqrt(
        threshold * (1 - threshold) / NUM_BUCKETS
    )

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        estimates = estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        return estimates >= relaxed_threshold

    return is_similar


def _make_exact_jaccard_predicate(
    width: int, threshold: float, tile: pa.RecordBatch
) -> LinkPredicate:
    """Build a predicate that compares exact Jaccard similarity against `threshold`.

    Shingle sets are stored as integer bitsets, with one bit per distinct shingle in the tile, so
    that intersections are cheap.
    """
    shingle_to_bit = defaultdict(count().__next__)
    bitsets = []
    for text in tile["text"]:
        bit_indices = [
            shingle_to_bit[shingle] for shingle in extract_shingles(text.as_py(), width)
        ]
        bits = np.zeros(len(shingle_to_bit), bool)
        bits[bit_indices] = True
        bitsets.append(int.from_bytes(np.packbits(bits, bitorder="little"), "little"))
    sizes = np.array([bitset.bit_count() for bitset in bitsets])
    min_similarity = Fraction(threshold).limit_denominator()

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        intersection_sizes = np.array(
            [
                (bitsets[row] & bitsets[other]).bit_count()
                for other in candidates.tolist()
            ]
        )
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        return (
            min_similarity.denominator * intersection_sizes
            >= min_similarity.numerator * union_sizes
        )

    return is_similar
