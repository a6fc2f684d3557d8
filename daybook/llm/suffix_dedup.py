"""Deduplicate exact substrings using distributed prefix doubling over a sparse suffix array.

A byte is removed if it lies in a window of `min_length` bytes that also occurs at another position.
Ranking every suffix would shuffle tens of bytes per byte of text in each pass, so the suffix array
is sparse. Each window selects an anchor among its leading bytes based only on its content, so
identical windows select the same anchor and adjacent windows usually share one.

1. Rank the suffixes at the anchors by their first `seed_length` bytes.
2. Run prefix doubling (Manber and Myers, 1993; Dementiev et al., 2008): pair each suffix's rank
   with the rank of the suffix near the end of its compared prefix, then sort and re-rank the pairs
   in Spark. A suffix drops out once it is unique, or once it is still tied after `min_length`
   bytes, which confirms that those bytes are duplicated.
3. Refine the boundaries. Confirmed spans are aligned to anchors rather than to the true ends of a
   repeat, so windows that extend beyond them are compared byte for byte with the other windows
   that have the same seed rank.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.support.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    rebatch_by_key,
)
from daybook.llm.support.columns import (
    ROW_KEY,
    SPANS_SCHEMA,
    bind_once,
    row_key,
    merge_spans,
    unique_column_name,
)
from daybook.llm.support.joins import enrich_with_lookup, find_hot_keys, shuffled_join
from daybook.llm.support.repeated_rows import deduplicate_keyed_texts, salt_source
from daybook.llm.support.scratch import Scratch, materialize_result
from daybook.runtime import register_pickle_by_value, union_all

register_pickle_by_value(__name__)

# Maximum number of same-rank anchors compared in a single task. Windows of larger rank groups fall
# back to a Spark sort.
ANCHORS_PER_TASK = 1 << 16

# `start` is the offset of the anchor's seed, and `ahead` counts the later anchors that start within
# the seed. Windows starting from `first` to `last` share the anchor; their bytes form its context.
_ANCHOR_SCHEMA = "start int, first int, last int, ahead int, seed long, context long"


def find_repeats(
    docs: DataFrame,
    min_length: int = 200,
    seed_length: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Add an `output` column of maximal repeated spans, as half-open UTF-8 byte offsets.

    All occurrences are reported, including the first and overlapping ones, whether they are in the
    same document or different ones. A span never crosses a document boundary. `seed_length`
    defaults to half of `min_length` and affects performance but not the result.

    Null texts and texts shorter than `min_length` bytes have no repeats, and long texts are searched
    in full. IDs may be null or duplicated. A duplicate row counts as another occurrence of its text.
    All rows are preserved, an existing `output` column is overwritten, and empty input produces
    empty output.
    """
    seed_length = seed_length or (min_length + 1) // 2
    if not 0 < seed_length <= min_length:
        raise ValueError("seed_length must lie between 1 and min_length")
    with Scratch(docs.sparkSession, "suffix-dedup") as scratch:
        # Two copies of a row already mark its entire text as repeated, so drop any further copies.
        texts = deduplicate_keyed_texts(docs, id_column, text_column, 2, scratch)
        texts = texts.withColumn("text", F.col("text").cast("binary"))
        texts = texts.filter(F.length("text") >= min_length)
        tied_anchors = _rank_seeds(texts, min_length, seed_length, scratch)
        confirmed_spans = _run_prefix_doubling(
            tied_anchors, min_length, scratch
        ).select(*ROW_KEY, F.inline("spans"))
        anchors = _find_boundary_anchors(
            tied_anchors, confirmed_spans, min_length, scratch
        )
        spans = confirmed_spans.unionByName(
            _find_repeated_windows(texts, anchors, min_length, scratch)
        )
        repeats = materialize_result(_merge_spans_by_row(spans), "repeats")

    def build_outputs(match: Column) -> dict[str, Column]:
        return {output: F.coalesce(match.spans, F.array().cast(SPANS_SCHEMA))}

    join_keys = row_key(id_column, text_column)
    return enrich_with_lookup(
        docs, join_keys, repeats, build_outputs, salt_source(id_column), shuffled_join
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from each text, leaving other columns unchanged.

    A character that partially overlaps a span is removed entirely. Rows whose entire text is removed
    are dropped; texts that were already null or empty are preserved.
    """
    spans_column = unique_column_name(docs, "repeats")
    annotated_docs = find_repeats(
        docs, min_length, None, id_column, text_column, spans_column
    )
    text = F.col(text_column)
    has_no_repeats = F.size(spans_column) == 0
    remaining_text = remove_spans(
        F.when(~has_no_repeats, text), spans_column, whole_characters=True
    ).cast("string")
    deduped_docs = annotated_docs.withColumn(
        text_column, F.when(has_no_repeats, text).otherwise(remaining_text)
    )
    return deduped_docs.filter(has_no_repeats | (text != "")).drop(spans_column)


def remove_spans(
    text: Column, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of `text` outside the sorted, disjoint `spans`, treating null text as empty."""

    def remove_from_text(data: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in row_spans)]
        stops = [*(span["start"] for span in row_spans), len(data)]
        segments = (data[start:stop] for start, stop in zip(starts, stops))
        if whole_characters:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    def remove_from_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        rows = zip(texts, batch_spans.to_pylist())
        return pa.array(
            [
                remove_from_text(data.as_py() or b"", row_spans)
                for data, row_spans in rows
            ],
            pa.binary(),
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(remove_from_batch, "binary").asNondeterministic()(
        text.cast("binary"), spans
    )


def choose_anchors(text: bytes, min_length: int, seed_length: int) -> np.ndarray:
    """Return each window's anchor: the offset near its start with the lowest n-gram hash (minimizer).

    An anchor's seed lies within every window that selects it and extends to the next anchor.
    """
    num_candidates = min(seed_length, min_length - seed_length + 1)
    num_ngrams = len(text) - min_length + num_candidates
    ngrams = np.ndarray(num_ngrams, "<u8", text + bytes(8), strides=1)
    hashes = (ngrams << np.uint64(8 * max(8 - seed_length, 0))) * np.uint64(
        0x9E3779B97F4A7C15
    )
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        num_ngrams, dtype=np.uint64
    )
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    return minimizers.astype(np.int32)


def _rerank_suffixes(suffixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort materialized suffixes by `keys`, drop unique ones, and replace the keys with a `rank`.

    Ranks are only compared for equality, so the `id` of one suffix in the group serves as its rank
    and no global numbering is needed. Hot keys are ranked up front so their rows can be salted
    across partitions.
    """
    hot_keys = find_hot_keys(suffixes, keys, F.min("id").alias("hot_rank"))
    salted = suffixes.join(hot_keys, list(keys), "left")
    key_window = Window.partitionBy(*keys, F.pmod(F.xxhash64("id"), "salts"))
    rank = F.when(F.count("*").over(key_window) > 1, F.min("id").over(key_window))
    non_key_columns = [name for name in suffixes.columns if name not in keys]
    return salted.select(
        *non_key_columns, F.coalesce("hot_rank", rank).alias("rank")
    ).dropna(subset="rank")


def _rank_seeds(
    texts: DataFrame, min_length: int, seed_length: int, scratch: Scratch
) -> DataFrame:
    """Rank the anchors whose seed is not unique. Anchor `id`s are consecutive within a text."""
    schema = f"id_hash long, text_hash long, {_ANCHOR_SCHEMA}"
    anchors = map_batches(
        texts, partial(_extract_anchor_batches, min_length, seed_length), schema
    )
    anchors = anchors.withColumn("id", F.monotonically_increasing_id())
    partner = F.when(F.col("ahead") > 0, F.col("id") + F.col("ahead"))
    prefix_columns = {"stop": F.col("start") + seed_length, "partner": partner}
    with Scratch(texts.sparkSession, "suffix-seeds") as local_scratch:
        tied_anchors = _rerank_suffixes(
            local_scratch.table(anchors, "anchors"), ["seed"]
        )
        return scratch.table(
            tied_anchors.withColumns(prefix_columns).drop("ahead"), "tied-seeds"
        )


def _run_prefix_doubling(
    tied_anchors: DataFrame, min_length: int, scratch: Scratch
) -> DataFrame:
    """For each text, return the `spans` of suffixes that are still tied after `min_length` bytes.

    A suffix's compared prefix runs from `start` to `stop`. Its `partner` is the last suffix starting
    within that prefix, and their two ranks together identify all bytes up to the partner's `stop`.
    """
    is_confirmed = F.col("stop") - F.col("start") >= min_length
    suffixes = tied_anchors.select(*ROW_KEY, "id", "rank", "start", "stop", "partner")
    confirmed_dfs = [suffixes.filter(is_confirmed)]
    with Scratch(tied_anchors.sparkSession, "prefix-doubling") as local_scratch:
        while not (
            pending := suffixes.filter(~is_confirmed & F.col("partner").isNotNull())
        ).isEmpty():
            pairs = pending.alias("a").join(
                suffixes.alias("b"), F.col("a.partner") == F.col("b.id")
            )
            pairs = pairs.select(
                *(f"a.{name}" for name in (*ROW_KEY, "id", "start")),
                "b.stop",
                "b.partner",
                F.col("a.rank").alias("own_rank"),
                (F.col("b.start") - F.col("a.start")).alias("offset"),
                F.col("b.rank").alias("rank_at_offset"),
            )
            pairs = local_scratch.table(pairs, "pairs")
            ranked = _rerank_suffixes(pairs, ["own_rank", "offset", "rank_at_offset"])
            suffixes = local_scratch.table(ranked, "ranks")
            confirmed_dfs.append(suffixes.filter(is_confirmed))
        return scratch.table(_merge_spans_by_row(union_all(confirmed_dfs)), "proven")


def _find_boundary_anchors(
    tied_anchors: DataFrame,
    confirmed_spans: DataFrame,
    min_length: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the `open` anchors, whose context is not fully confirmed, and their match candidates.

    The candidates are one anchor for each other distinct context with the same rank. `crowded`
    flags ranks that have too many anchors for a single task.
    """
    spans = confirmed_spans.select(
        *ROW_KEY, F.col("start").alias("first"), F.col("stop").alias("reach")
    )
    position_columns = [*ROW_KEY, "start", "first", "last"]
    events = tied_anchors.unionByName(spans, allowMissingColumns=True)
    running_window = Window.partitionBy(*ROW_KEY).orderBy("first")
    is_open = (
        F.coalesce(F.max("reach").over(running_window), F.lit(0))
        < F.col("last") + min_length
    )
    anchors = events.withColumn("open", is_open).dropna(subset="rank")
    anchors = anchors.withColumn("open_id", F.when(F.col("open"), F.col("id")))
    anchors = anchors.dropDuplicates(["rank", "context", "open_id"]).select(
        *position_columns, "rank", "open"
    )
    anchors = scratch.table(anchors, "contexts")

    rank_stats = anchors.groupBy("rank").agg(
        F.bool_or("open").alias("needed"),
        (F.count("*") > ANCHORS_PER_TASK).alias("crowded"),
    )
    open_ranks = rank_stats.filter("needed").drop("needed")
    salt_by = F.struct("id_hash", "start")
    return scratch.table(shuffled_join(anchors, open_ranks, ["rank"], salt_by), "edges")


def _find_repeated_windows(
    texts: DataFrame, anchors: DataFrame, min_length: int, scratch: Scratch
) -> DataFrame:
    """Return the spans covered by the repeated windows of the open anchors."""

    def with_context_bytes(text: Column, anchor: Column) -> Column:
        length = anchor["last"] - anchor["first"] + min_length
        return anchor.withField("bytes", F.substring(text, anchor["first"] + 1, length))

    anchor_list = F.collect_list(
        F.struct("rank", "start", "first", "last", "open", "crowded")
    )
    context_list = bind_once(
        F.col("text"),
        lambda text: F.transform("wanted", lambda a: with_context_bytes(text, a)),
    )
    contexts = texts.join(
        anchors.groupBy(*ROW_KEY).agg(anchor_list.alias("wanted")), list(ROW_KEY)
    )
    contexts = scratch.table(
        contexts.select(*ROW_KEY, F.inline(context_list)), "context-bytes"
    )

    contexts_by_rank = (
        contexts.filter(~F.col("crowded"))
        .repartition("rank")
        .sortWithinPartitions("rank")
    )
    schema = "id_hash long, text_hash long, start int, stop int"
    spans = map_batches(
        contexts_by_rank, partial(_compare_contexts, min_length), schema
    )
    if (skewed_contexts := contexts.filter("crowded")).isEmpty():
        return spans

    start = F.col("start")
    windows = skewed_contexts.withColumn(
        "start", F.explode(F.sequence("first", "last"))
    ).select(
        *ROW_KEY,
        "start",
        F.monotonically_increasing_id().alias("id"),
        F.col("rank").alias("seed_rank"),
        F.xxhash64(F.substring("bytes", start - F.col("first") + 1, min_length)).alias(
            "window"
        ),
    )
    repeated_windows = _rerank_suffixes(
        scratch.table(windows, "windows"), ["seed_rank", "window"]
    )
    return spans.union(repeated_windows.select(*ROW_KEY, "start", start + min_length))


def _merge_spans_by_row(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*ROW_KEY).agg(merge_spans("start", "stop").alias("spans"))


def _extract_anchor_batches(
    min_length: int, seed_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        anchors_per_text = [
            _extract_anchors(text.as_py(), min_length, seed_length)
            for text in batch["text"]
        ]
        counts = [len(anchors["start"]) for anchors in anchors_per_text]
        keys = {name: np.repeat(batch[name].to_numpy(), counts) for name in ROW_KEY}
        columns = {
            name: np.concatenate([anchors[name] for anchors in anchors_per_text])
            for name in anchors_per_text[0]
        }
        yield pa.record_batch(keys | columns)


def _extract_anchors(
    text: bytes, min_length: int, seed_length: int
) -> dict[str, np.ndarray]:
    def hash_substrings(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        substrings = map(text.__getitem__, map(slice, starts.tolist(), stops.tolist()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, substrings), np.uint64).view(
            np.int64
        )

    window_anchors = choose_anchors(text, min_length, seed_length)
    change_points = np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1
    bounds = np.concatenate([[0], change_points, [len(window_anchors)]], dtype=np.int32)
    first, last = bounds[:-1], bounds[1:] - 1
    start = window_anchors[first]
    stop = start + seed_length
    num_ahead = np.searchsorted(start, stop, "right") - np.arange(1, len(start) + 1)
    return {
        "start": start,
        "first": first,
        "last": last,
        "ahead": num_ahead.astype(np.int32),
        "seed": hash_substrings(start, stop),
        "context": hash_substrings(first, last + min_length),
    }


def _compare_contexts(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each open anchor, yield the span from its first repeated window to the end of its last.

    Identical windows start at the same distance before their anchors, so each distance is compared
    separately.
    """
    for batch in rebatch_by_key(batches, ["rank"]):
        anchor, first, last = (
            batch[name].to_numpy() for name in ("start", "first", "last")
        )
        data, offsets = flatten_bytes(batch["bytes"])
        windows = sliding_window_view(data, min_length)
        start = np.zeros_like(anchor)
        stop = np.zeros_like(anchor)
        for distance in range((anchor - first).max() + 1):
            window_start = anchor - distance
            rows = np.flatnonzero((first <= window_start) & (window_start <= last))
            window_bytes = windows[
                offsets[rows] + window_start[rows] - first[rows]
            ].ravel()
            texts = unflatten_bytes(window_bytes, np.arange(len(rows) + 1) * min_length)
            codes = texts.dictionary_encode().indices.to_numpy()
            rows = rows[np.bincount(codes)[codes] > 1]
            start[rows], stop[rows] = window_start[rows], np.maximum(
                stop[rows], window_start[rows] + min_length
            )
        spans = {name: batch[name] for name in ROW_KEY} | {"start": start, "stop": stop}
        is_open = batch["open"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(spans).filter(is_open & (stop > 0))
