"""Byte-level BPE encoding and decoding, with texts split at forced boundaries.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so there is always a
token boundary between them. Texts are split at these positions and at the pre-tokenizer's word
boundaries. The resulting fragments are independent, so each batch deduplicates them, applies the
merges with vectorized NumPy operations and concatenates the tokens. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from daybook.llm.support.batches import unflatten_bytes, flatten_bytes, iter_text_chunks
from daybook.llm.support.columns import with_struct_fields
from daybook.llm.word_boundaries import character_kinds, find_word_boundaries
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

_CHUNK_BYTES = 1 << 20
_TEXTS_PER_CHUNK = 256


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Its size depends on the tokenizer file, not on the corpus."""

    tokens: pa.Array  # Token bytes, indexed by token ID.
    byte_ids: np.ndarray  # Token ID of each single byte.
    pairs: pd.Index  # Merge pairs in rank order, encoded as `left << 32 | right`.
    merged_ids: np.ndarray  # Token ID produced by each merge.
    forced: (
        np.ndarray
    )  # True at `first << 8 | second` if no token contains that byte pair.
    specials: dict[bytes, int]
    kinds: np.ndarray  # See `character_kinds`.


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizer.json` file, defaulting to `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    Truncation and padding are ignored. Other settings that would change the IDs raise ValueError.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = tokenizer["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }

    tokens = {
        token_id: bytes(map(char_to_byte.__getitem__, token))
        for token, token_id in token_to_id.items()
    }
    byte_pairs = {
        a << 8 | b for token in tokens.values() for a, b in zip(token, token[1:])
    }
    tokens |= {token_id: content for content, token_id in special_tokens.items()}
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
        ),
        byte_ids=np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pairs=pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            dtype=np.int64,
        ),
        merged_ids=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
        forced=~np.isin(np.arange(1 << 16), list(byte_pairs)),
        specials=special_tokens,
        kinds=character_kinds(),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
    packed: bool = False,
    decoded: str | None = None,
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing `output_column` with the IDs.

    IDs are stored as an array or, if `packed`, as little-endian 32-bit integers that training data
    loaders can memory-map. If `decoded` is set, a column of that name receives the same result as
    `decode`. Decoding in the same pass avoids a second Python worker per core.

    Special tokens are not inserted, but any that appear in the text are encoded to their IDs. Null
    and empty texts produce no IDs, and invalid UTF-8 is replaced with U+FFFD. Merges of equal rank
    are applied left to right. All rows are preserved, including duplicates.
    """
    schema = StructType().add(
        output_column, BinaryType() if packed else ArrayType(IntegerType())
    )
    if decoded:
        schema.add(decoded, StringType())

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
                token_ids = encode_texts(chunk, vocabulary)
                columns = [_pack_token_ids(token_ids) if packed else token_ids]
                if decoded:
                    columns.append(
                        _decode_token_ids(
                            *_flatten_token_ids(token_ids), vocabulary.tokens
                        )
                    )
                yield pa.StructArray.from_arrays(columns, schema.names)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    encode_udf = F.arrow_udf(encode_batches, schema).asNondeterministic()
    return with_struct_fields(docs, encode_udf(F.make_valid_utf8(text_column)))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token IDs, adding or replacing `output_column` with the text.

    IDs may be an array or packed binary. Special tokens are included in the text. Null and unknown
    IDs are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_CHUNK):
                yield _decode_token_ids(
                    *_flatten_token_ids(batch[start : start + _TEXTS_PER_CHUNK]), tokens
                )

    tokens = vocabulary.tokens
    return docs.withColumn(
        output_column, F.arrow_udf(decode_batches, "string")(ids_column)
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode an in-memory array of texts into lists of token IDs."""
    data, offsets = flatten_bytes(texts)
    special_spans = _find_special_token_spans(data, offsets, vocabulary.specials)
    is_boundary = find_word_boundaries(
        data, np.append(offsets, special_spans), vocabulary.kinds
    )
    is_boundary[1:-1] |= vocabulary.forced.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False

    boundaries = np.flatnonzero(is_boundary)
    fragments = unflatten_bytes(data, boundaries).dictionary_encode()
    encoded = _encode_fragments(fragments.dictionary, vocabulary).take(
        fragments.indices
    )
    text_offsets = encoded.offsets.take(np.searchsorted(boundaries, offsets))
    return pa.ListArray.from_arrays(text_offsets, encoded.values)


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: dict[bytes, int]
) -> np.ndarray:
    """Return the (start, stop) spans of special tokens in each text, preferring longer matches."""
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            spans += [
                match.span() for match in pattern.finditer(data.data, start, stop)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _encode_fragments(fragments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = flatten_bytes(fragments)
    is_last = np.zeros(len(data), bool)
    is_last[offsets[1:] - 1] = True
    token_ids = _apply_merges(vocabulary.byte_ids.take(data), is_last, vocabulary)
    for content, token_id in vocabulary.specials.items():
        if (
            index := pc.index(fragments, pa.scalar(content, fragments.type)).as_py()
        ) >= 0:
            token_ids[offsets[index] : offsets[index + 1]] = [token_id] + [-1] * (
                len(content) - 1
            )
    token_starts = np.flatnonzero(token_ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, offsets), token_ids[token_starts]
    )


def _apply_merges(
    symbols: np.ndarray, is_last: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the token ID starting at each byte of the concatenated fragments, or -1 mid-token.

    Each iteration applies every fragment's lowest-rank merge and removes finished fragments.
    """
    no_merge_rank = len(vocabulary.pairs)
    token_ids = np.full(len(symbols), -1, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    ranks = np.full(len(symbols), no_merge_rank, np.int32)
    stale_idx = np.flatnonzero(~is_last)
    while len(symbols):
        pairs = symbols[stale_idx].astype(np.int64) << 32 | symbols[stale_idx + 1]
        pair_ranks = vocabulary.pairs.get_indexer(pairs)
        ranks[stale_idx] = np.where(pair_ranks < 0, no_merge_rank, pair_ranks)

        stops = np.flatnonzero(is_last) + 1
        lengths = np.diff(stops, prepend=0)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, stops - lengths), lengths)
        is_active = min_ranks < no_merge_rank
        token_ids[positions[~is_active]] = symbols[~is_active]

        merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
        # When occurrences overlap, as in "aaaa", merge every other one.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
        )
        merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
        symbols[merge_idx], is_last[merge_idx] = (
            vocabulary.merged_ids[ranks[merge_idx]],
            is_last[merge_idx + 1],
        )
        ranks[merge_idx], is_active[merge_idx + 1] = no_merge_rank, False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[merge_idx] = is_stale[merge_idx - 1] = True

        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        is_last = is_last[active_idx]
        positions = positions[active_idx]
        ranks = ranks[active_idx]
        stale_idx = np.flatnonzero(is_stale[active_idx] & ~is_last)
    return token_ids


def _decode_token_ids(
    ids: np.ndarray, text_offsets: np.ndarray, tokens: pa.Array
) -> pa.Array:
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    data, offsets = flatten_bytes(tokens.take(valid_ids).fill_null(b""))
    byte_strings = unflatten_bytes(data, offsets[text_offsets]).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _pack_token_ids(token_ids: pa.Array) -> pa.Array:
    flat_ids, offsets = _flatten_token_ids(token_ids)
    return unflatten_bytes(flat_ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _flatten_token_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten list or packed rows into an ID array and row offsets, including the end offset."""
    if pa.types.is_nested(rows.type):
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        return rows.flatten().fill_null(-1).to_numpy(), np.append(0, np.cumsum(lengths))
    data, offsets = flatten_bytes(rows.fill_null(b""))
    if (offsets % 4).any():
        raise ValueError("packed token ids take four bytes each")
    return data.view("<u4"), offsets // 4


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Printable non-space characters map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = tokenizer["added_tokens"]
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or tokenizer.get("normalizer"))
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token.get(option)
            for token in added_tokens
            for option in unsupported_token_options
        )
    )
