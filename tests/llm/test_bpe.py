"""Test BPE encoding and decoding against the `tokenizers` library as a reference."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import bpe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import assert_columns_preserved, make_documents_df, generate_text

TEXT_FRAGMENTS = [
    *" '\n\t\xa0\u3000\x1c\x85\x00sdmtS1²é語😀.<|>",
    "re",
    "ve",
    "ll",
    "aa",
    "<|endoftext|>",
]


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(bpe.DEFAULT_VOCABULARY_FILE))


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_reference_for_arbitrary_batches(vocabulary, library, texts):
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == encode_with_reference(library, texts)


def test_encoding_matches_reference_across_unicode_range(vocabulary, library):
    code_points = [cp for cp in range(0, 0x110000, 17) if not 0xD800 <= cp < 0xE000]
    texts = ["".join(f"{chr(cp)}'s {chr(cp)}1" for cp in code_points)]
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == encode_with_reference(library, texts)


def test_forced_boundaries_never_split_tokens_and_cover_most_byte_pairs(vocabulary):
    tokens = set(vocabulary.tokens.to_pylist()) - vocabulary.specials.keys()
    assert not any(
        vocabulary.forced[a << 8 | b] for t in tokens for a, b in zip(t, t[1:])
    )
    assert vocabulary.forced.mean() > 0.9


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    unspaced_text = generate_text(rng, 20_000).replace(" ", "")
    texts = [
        None,
        "",
        "a" * 100_001,
        unspaced_text,
        generate_text(rng, 400_000, "south"),
        "x <|endoftext|>'s",
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded_df = bpe.encode(
        make_documents_df(spark, rows, "token_ids", "decoded", "ids"), vocabulary
    )
    actual = bpe.decode(encoded_df, vocabulary).collect()
    assert len(actual) == len(rows)
    assert [row.token_ids for row in actual] == encode_with_reference(
        library, [row.text or "" for row in actual]
    )
    assert all(row.decoded == (row.text or "") for row in actual)
    assert_columns_preserved(actual, "ids")


def test_decoding_invalid_ids_matches_reference(spark, vocabulary, library):
    partial_char_ids = library.encode("語").ids[:1]
    id_lists = [None, [], [64, None, -5, 10**6, 65], [64, *partial_char_ids, 65]]
    ids_df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>")
    decoded_df = bpe.decode(ids_df, vocabulary, "ids")
    expected = ["", "", "ab", library.decode(id_lists[-1])]
    assert collect_sorted_rows(decoded_df, "n", "decoded") == list(enumerate(expected))


def test_ids_pack_as_little_endian_integers(spark, vocabulary):
    packed_df = bpe.encode(
        make_documents_df(spark, [(1, 'he"'), (2, None)]), vocabulary, packed=True
    )
    assert collect_sorted_rows(
        bpe.decode(packed_df, vocabulary), "doc_id", "token_ids", "decoded"
    ) == [
        (1, b"\2\1\0\0\1\0\0\0", 'he"'),
        (2, b"", ""),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
