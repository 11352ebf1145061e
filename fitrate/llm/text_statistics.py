"""Surface text features that distinguish prose from lists, all-caps text, spam and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from fitrate.llm.arrays import lengths_to_row_indices
from fitrate.llm.words import (
    WHITE_SPACE,
    Words,
    extend_ngrams,
    token_positions,
    split_words,
)

_PUNCTUATION = b".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _PUNCTUATION,
    "exclamations": b"!?",
    "spaces": WHITE_SPACE.replace(b"\n", b""),
    "line_breaks": b"\n",
}
_SHORT_WORD, _LONG_WORD = 3, 20

STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "symbols",
    "short_words",
    "long_words",
    "echoed_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, computed over the full text.

    All but the first two features are square roots of fractions. The square root spreads out the
    small values, which is where most texts differ. Null text is treated as empty.
    """
    words = split_words(texts)
    words_per_text = words.per_text
    text_indices = lengths_to_row_indices(words_per_text)
    positions = token_positions(words_per_text)
    hashes = words.hashes()
    trigrams = extend_ngrams(extend_ngrams(hashes, hashes), hashes)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    word_counts = np.column_stack(
        [
            sum_per_text(words.lengths <= _SHORT_WORD),
            sum_per_text(words.lengths >= _LONG_WORD),
            sum_per_text((hashes == np.roll(hashes, 1)) & (positions > 0)),
            *_count_repeats(hashes, text_indices, len(texts)),
            _count_repeats(
                trigrams[positions > 1], text_indices[positions > 1], len(texts)
            )[0],
        ]
    )
    denominators = np.maximum(words_per_text, 1)
    length_features = np.column_stack(
        [words_per_text, sum_per_text(words.lengths) / denominators]
    )
    fractions = np.hstack(
        [_byte_class_fractions(words), word_counts / denominators[:, None]]
    )
    return np.hstack([np.log1p(length_features), np.sqrt(fractions)])


def _byte_class_fractions(words: Words) -> np.ndarray:
    """Return each text's fraction of bytes per class; the last column is unclassified bytes."""
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    text_lengths = np.diff(words.text_offsets)
    bins = np.repeat(np.arange(len(text_lengths)) * num_classes, text_lengths)
    bins += byte_to_class[words.data[: len(bins)]]
    return (
        np.bincount(bins, minlength=len(text_lengths) * num_classes).reshape(
            -1, num_classes
        )
        / text_lengths[:, None]
    )


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the total number of repeated hashes and the most repeats of any one."""
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << 40 | hashes >> 24, return_counts=True
    )
    repeat_text_indices = (keys[counts > 1] >> 40).astype(np.int64)
    repeats = counts[counts > 1] - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, repeat_text_indices, repeats)
    return np.bincount(repeat_text_indices, repeats, num_texts), max_repeats
