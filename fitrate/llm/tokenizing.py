"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fitrate.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    find_sorted_indices,
    ranges,
)
from fitrate.llm.batches import Columns, map_slices
from fitrate.llm.tables import select_id_and_text
from fitrate.llm.words import Words, token_positions, split_words

ID_TYPE = np.dtype("<u4")

Encoded = tuple[np.ndarray, np.ndarray]

_MAX_CACHED_WORDS = 2_000_000
_WORD_BATCH_SIZE = 256


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` JSON file and the end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace and splits letters from punctuation. Each
    worker then caches the encoding of each word, which gives the same ids several times faster.
    """

    path: str
    end_id: int = 0
    by_word: bool = False

    @classmethod
    def standard(cls, directory: str | None = None) -> Vocabulary:
        """Return the word-level BPE vocabulary in ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = os.path.join(
            directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
        )
        return cls(path, end_id=0, by_word=True)


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each full text, append the end token, and split every ``max_length`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, its ``start`` token offset within the
    document, its ``length``, and the token ``ids`` as little-endian 32-bit integers. Null or empty
    text yields only the end token. Each input row is treated as a separate document, even if its
    id is null or duplicated.
    """
    if max_length < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    sc = documents.sparkSession.sparkContext
    encoder = sc.broadcast(_Encoder(tokenizer_json, vocabulary.by_word))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, token_counts = encoder.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), vocabulary.end_id)
        token_counts = token_counts + 1
        pieces_per_text = -(-token_counts // max_length)
        text_indices = lengths_to_row_indices(pieces_per_text)
        piece_indices = token_positions(pieces_per_text)
        lengths = np.minimum(
            token_counts[text_indices] - piece_indices * max_length, max_length
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        return [
            batch["doc_id"].take(text_indices),
            piece_indices,
            piece_indices * max_length,
            lengths,
            packed_ids,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_id_and_text(documents), tokenize_batch, schema)


@dataclass
class _Encoder:
    """A tokenizer that is lazily initialized once per worker and reused across a job's tasks."""

    definition: str
    by_word: bool

    @cached_property
    def encode(self) -> Callable[[pa.Array], Encoded]:
        # Spark allocates one core per task, so the tokenizer must not start its own threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        return (
            _CachedWordEncoder(tokenizer).encode
            if self.by_word
            else partial(_encode, tokenizer)
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    """Return the concatenated token ids of all texts and the token count of each text."""
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.array(
        [len(text_ids) for text_ids in ids]
    )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split off a trailing period or comma after a letter, to reduce the distinct word count."""
    last_offsets = words.starts + words.lengths - 1
    follows_letter = (words.data[last_offsets - 1] | 0x20) - ord("a") < 26
    should_split = follows_letter & (
        (words.data[last_offsets] == ord(".")) | (words.data[last_offsets] == ord(","))
    )
    insert_at = np.flatnonzero(should_split) + 1
    starts = np.insert(words.starts, insert_at, last_offsets[should_split])
    return replace(
        words,
        starts=starts,
        lengths=np.insert(words.lengths - should_split, insert_at, 1),
    )


class _CachedWordEncoder:
    """Encodes texts word by word, using a bounded cache of token ids keyed by word hash."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        words = _split_trailing_punctuation(split_words(texts))
        unique_hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        if len(self._keys) > _MAX_CACHED_WORDS:
            self._forget()
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        is_cache_miss = find_sorted_indices(self._keys, unique_hashes) < 0
        self._learn(
            unique_hashes[is_cache_miss], words.spell(word_indices[is_cache_miss])
        )

        cache_indices = find_sorted_indices(self._keys, unique_hashes)
        starts = self._starts[cache_indices][inverse]
        sizes = self._sizes[cache_indices][inverse]
        tokens_per_text = np.diff(
            lengths_to_offsets(sizes)[lengths_to_offsets(words.per_text)]
        )
        return self._ids[ranges(starts, sizes)], tokens_per_text

    def _forget(self) -> None:
        self._keys, self._ids = np.empty(0, np.uint64), np.empty(0, ID_TYPE)
        self._starts, self._sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids: list[int] = []
        starts, sizes = np.empty((2, len(words)), np.int64)
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        for mask, encode_fn in (
            (is_alpha, self._encode_plain),
            (~is_alpha, self._encode_any),
        ):
            token_counts: list[int] = []
            base_offset = len(self._ids) + len(ids)
            for word_batch in batched(compress(words, mask.tolist()), _WORD_BATCH_SIZE):
                batch_ids, ends = encode_fn(word_batch)
                ids += batch_ids
                token_counts += np.diff(ends, prepend=0).tolist()
            starts[mask], sizes[mask] = (
                base_offset + lengths_to_offsets(token_counts)[:-1],
                token_counts,
            )
        insert_at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, insert_at, keys)
        self._starts = np.insert(self._starts, insert_at, starts)
        self._sizes = np.insert(self._sizes, insert_at, sizes)
        self._ids = np.append(self._ids, np.array(ids, ID_TYPE))

    def _encode_plain(self, words: Sequence[str]) -> tuple[list[int], np.ndarray]:
        """Like ``_encode_any``, but skip offset tracking if each word has one end-of-word token."""
        ids = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )[0].ids
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._encode_any(words)

    def _encode_any(self, words: Sequence[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids of ``words`` and the end offset of each word's ids."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        return encoding.ids, np.searchsorted(
            [start for start, _ in encoding.offsets], word_ends
        )
