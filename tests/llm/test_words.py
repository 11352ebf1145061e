"""Test tokenization and token hashing against plain string splitting."""

import pyarrow as pa

from fitrate.llm.batches import slice_batches
from fitrate.llm.words import split_terms, split_words
from tests.llm.corpus import EDGE_CASE_ROWS, words_of

ALL_WORD_LENGTHS_TEXT = " ".join(
    "a" * length + suffix for length in range(60) for suffix in "b\0"
)
TEXTS = [*(text for _, text in EDGE_CASE_ROWS), ALL_WORD_LENGTHS_TEXT]


def test_splits_only_on_ascii_whitespace_and_hashes_full_words():
    words = split_words(pa.array(["skipped", *TEXTS])[1:], lower_case=True)
    expected = [word for text in TEXTS for word in words_of(text)]
    assert words.per_text.tolist() == [len(words_of(text)) for text in TEXTS]
    assert words.spell(list(range(len(expected)))) == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_split_terms_extracts_unicode_alphanumeric_tokens():
    terms = split_terms(pa.array(["“ÉCOLE”, x2—Straße!", None]))
    assert (terms.spell([0, 1, 2]), terms.per_text.tolist()) == (
        ["école", "x2", "straße"],
        [3, 0],
    )


def test_slice_batches_preserves_rows_and_respects_byte_limit():
    batch = pa.record_batch(
        {"text": ["a" * size for size in (10, 5000, 300, 300, 300, 300, 1)]}
    )
    chunks = list(slice_batches([batch, batch.slice(0, 0)], limit=700))
    assert pa.Table.from_batches(chunks).equals(pa.Table.from_batches([batch]))
    assert all(chunk.num_rows == 1 or chunk.nbytes <= 700 for chunk in chunks)
