"""Vectorized tokenization and word hashing that avoids allocating a string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitrate.llm.arrays import GOLDEN_RATIO, mix64, lengths_to_offsets, ranges

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_PACKED_BYTES = 40


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges into their concatenated UTF-8 ``data``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each whole word."""
        starts, lengths = self.starts, self.lengths
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_PACKED_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[starts[idx] :][: lengths[idx]]
            )
        return hashes

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        lengths = self.lengths[indices] + 1
        joined = self.data[ranges(self.starts[indices], lengths)]
        joined[np.cumsum(lengths) - 1] = ord(" ")
        return joined.tobytes().decode(errors="replace").split(" ")[:-1]


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-terminated texts as one buffer with 8 padding bytes, and their offsets."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
    data[: offsets[-1]] = np.frombuffer(
        delimited.buffers()[2] or b"", np.uint8, offsets[-1]
    )
    return data, offsets


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    return Words(
        data, offsets, boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]
    )


def split_words(texts: pa.Array, lower_case: bool = False) -> Words:
    """Split on ASCII whitespace, optionally lowercasing A-Z. Null texts are treated as empty."""
    data, offsets = _concat_texts(pc.ascii_lower(texts) if lower_case else texts)
    return _words_from_mask(data, offsets, (data != ord(" ")) & (data - ord("\t") > 4))


def split_terms(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters, marks and digits. Null texts count as empty."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = _concat_texts(normalized)
    return _words_from_mask(
        data, offsets, (data > 127) | (data - ord("a") < 26) | (data - ord("0") < 10)
    )


def extend_ngrams(ngram_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Compute the (n+1)-gram hash ending at each token from the n-gram hashes.

    The caller must discard n-grams that extend past the start of their text.
    """
    return mix64(np.roll(ngram_hashes, 1) * GOLDEN_RATIO + token_hashes)


def token_positions(token_counts: np.ndarray) -> np.ndarray:
    """Return each token's zero-based position within its text."""
    return ranges(np.zeros_like(token_counts), token_counts)
