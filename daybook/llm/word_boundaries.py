r"""Find the word boundaries used in byte-level BPE pre-tokenization.

The boundaries match the standard regex, but are computed by comparing adjacent characters in NumPy:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from daybook.llm.support.batches import decode_code_points
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Suffixes that form a separate word together with a leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Unicode has no letters, numbers or whitespace beyond its first four planes.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other.

    Regex engines support different Unicode versions, so the table is derived from the engine that
    tokenizer files target.
    """
    char_classes = np.full(_NUM_CLASSIFIED_CODE_POINTS + 1, _OTHER, np.uint8)
    all_chars = (
        "".join(map(chr, range(_NUM_CLASSIFIED_CODE_POINTS)))
        .encode(errors="ignore")
        .decode()
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[list(map(ord, matching_chars))] = char_class
    return char_classes


def find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a per-byte mask of word starts in concatenated UTF-8 texts, plus a trailing `True`.

    `text_offsets` holds the byte offsets of the text boundaries, including 0 and `len(data)`.
    """
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    code_points = decode_code_points(data)
    char_classes = class_table.take(code_points, mode="clip")
    text_starts = np.zeros(len(code_points) + 1, bool)
    text_starts[np.searchsorted(byte_offsets, text_offsets)] = True

    # Split the last whitespace before a word from its run. A plain space becomes the word's prefix.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~text_starts[1:-1]
    )
    word_starts = text_starts.copy()
    word_starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    word_starts[:-2] |= is_last_space

    apostrophes = np.flatnonzero(word_starts[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~text_starts[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        word_starts[matches + 1], word_starts[matches + 1 + len(contraction)] = (
            False,
            True,
        )

    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[byte_offsets[word_starts]] = True
    return boundaries
