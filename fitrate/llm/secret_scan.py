"""Detect secrets in text using known regex patterns and a randomness score.

Patterns miss keys that have no recognisable name or prefix, so every long run of key characters is
also scored by two character-level Markov models, one for random strings and one for ordinary
identifiers. A run is reported if it is much more likely under the random-string model.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitrate.llm.arrays import lengths_to_row_indices
from fitrate.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    with_computed_columns,
)
from fitrate.llm.tables import bounded_sample, select_id_and_text

ASSIGNED, ACCESS_KEY, HEXADECIMAL, RANDOM = KINDS = (
    "assign",
    "access",
    "hex",
    "random",
)

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
_PATTERNS = {
    ASSIGNED: (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ACCESS_KEY: (r"AKIA[A-Z0-9]+", 0, 18),
    HEXADECIMAL: (r"[0-9a-f]{16,}", 0, 16),
}
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"

# Common key alphabets: hex, base32, base36, base62, base64 and URL-safe base64.
_ALPHANUMERIC = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
)
# Naming conventions for identifiers and paths, as (separator, case function) pairs.
_NAMING_STYLES = (
    ("", str.lower),
    ("", str.upper),
    ("", str.title),
    ("_", str.lower),
    ("_", str.upper),
    ("-", str.lower),
    ("-", str.title),
    ("/", str.lower),
)
_SAMPLES_PER_DOCUMENT = 32

# A space represents both the start of a string and any character outside these classes.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/_-",
)
_SYMBOLS = "".join(_CHAR_CLASSES)
_ALPHABET_SIZE = len(_SYMBOLS)
# Weights of the trigram, bigram and character-class estimates in a transition probability.
_INTERPOLATION_WEIGHTS = (0.3, 0.3, 0.4)


def _encode_transitions(values: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer id for each character trigram and the index of the value it came from."""
    byte_to_symbol = np.zeros(256, np.int64)
    byte_to_symbol[list(_SYMBOLS.encode())] = range(_ALPHABET_SIZE)
    joined = "".join(f"  {value}" for value in values).encode("ascii", "replace")
    symbols = byte_to_symbol[np.frombuffer(joined, np.uint8)]
    trigram_ids = (
        np.roll(symbols, 2) * _ALPHABET_SIZE + np.roll(symbols, 1)
    ) * _ALPHABET_SIZE + symbols
    row_indices = lengths_to_row_indices(
        np.array([len(value) + 2 for value in values], np.int64)
    )
    return trigram_ids[symbols > 0], row_indices[symbols > 0]


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(char | previous two), interpolating lower-order models to handle unseen words."""

    def smooth(observed: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (observed + prior) / (observed.sum(axis=-1, keepdims=True) + 1)

    classes = lengths_to_row_indices(
        np.array([len(members) for members in _CHAR_CLASSES])
    )
    membership = np.eye(len(_CHAR_CLASSES))[classes]
    bigram_counts = counts.sum(axis=0)
    unigram_counts = bigram_counts.sum(axis=0)
    # Spread half of each class's probability uniformly, since samples may lack some characters.
    uniform = 1 / membership.sum(axis=0)[classes]
    within_class = (
        (unigram_counts + uniform) / ((unigram_counts @ membership)[classes] + 1)
        + uniform
    ) / 2
    class_transitions = smooth(
        membership.T @ bigram_counts @ membership, 1 / len(_CHAR_CLASSES)
    )
    class_probs = class_transitions[np.ix_(classes, classes)] * within_class
    bigram_probs = smooth(bigram_counts, class_probs)
    trigram_probs = smooth(counts, bigram_probs)
    return sum(
        weight * probs
        for weight, probs in zip(
            _INTERPOLATION_WEIGHTS, (trigram_probs, bigram_probs, class_probs)
        )
    )


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log-likelihood ratios of the random-string model to the identifier model."""

    log_ratios: np.ndarray

    def log_likelihood_ratios(self, values: Sequence[str]) -> np.ndarray:
        """Return each value's log-likelihood ratio, in nats, of random string versus identifier."""
        trigram_ids, row_indices = _encode_transitions(values)
        return np.bincount(row_indices, self.log_ratios[trigram_ids], len(values))

    def scan(
        self,
        documents: DataFrame,
        min_evidence: float = 8.0,
        whole_matches: bool = False,
    ) -> DataFrame:
        """Add or replace the ``spans`` column with the secrets detected in each row's full text.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
        log-likelihood ratio ``evidence``. It covers the secret and, with ``whole_matches``, also
        the name it is assigned to. Pattern matches are always reported; a ``random`` span must
        reach ``min_evidence`` and must not be contained in a pattern match. Spans are sorted by
        start, then by ``KINDS`` order. Every row is scanned regardless of its id, and null or
        empty text has no spans.
        """
        schema = "spans array<struct<kind: string, start: long, end: long, evidence: double>>"

        def find_spans(texts: pa.Array) -> Columns:
            return [self._spans(texts, min_evidence, whole_matches)]

        return with_computed_columns(documents, ["text"], find_spans, schema)

    def _spans(
        self, texts: pa.Array, min_evidence: float, whole_matches: bool
    ) -> list[list[tuple]]:
        candidates = [
            (row, kind, *match.span(0 if whole_matches else group), match[group])
            for kind, (pattern, group, min_length) in _PATTERNS.items()
            for row, match in _matches(texts, pattern)
            if len(match[group]) >= min_length
        ]
        candidates += [
            (row, RANDOM, *match.span(), match[0])
            for row, match in _matches(texts, _CANDIDATE_PATTERN)
        ]
        candidates.sort(key=lambda span: (span[0], span[2], KINDS.index(span[1])))

        spans: list[list[tuple]] = [[] for _ in texts]
        max_ends = [0] * len(texts)
        ratios = self.log_likelihood_ratios([span[-1] for span in candidates]).tolist()
        for (row, kind, start, end, _), evidence in zip(candidates, ratios):
            if kind != RANDOM or (evidence >= min_evidence and end > max_ends[row]):
                spans[row].append((kind, start, end, evidence))
                max_ends[row] = max(max_ends[row], end)
        return spans


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering rows with Arrow's faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        for match in compiled.finditer(text):
            yield row, match


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train on the transition counts of labelled ``samples`` (``value``, boolean ``is_secret``).

    Rows with a null in either column are ignored. With no samples the two Markov models are
    identical, so only pattern matches are reported.
    """

    def count_transitions(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(2 * _ALPHABET_SIZE**3, np.int64)
        for batch in batches:
            trigram_ids, row_indices = _encode_transitions(batch["value"].to_pylist())
            is_secret = batch["is_secret"].to_numpy(zero_copy_only=False)
            counts += np.bincount(
                trigram_ids + is_secret[row_indices] * _ALPHABET_SIZE**3,
                minlength=len(counts),
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    valid_df = samples.select("value", col("is_secret").cast("boolean")).dropna()
    partial_counts_df = map_partitions(
        valid_df, count_transitions, "cell long, times long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros(2 * _ALPHABET_SIZE**3)
    counts[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    identifier_probs, secret_probs = map(
        _transition_probabilities,
        counts.reshape(2, _ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE),
    )
    return SecretModel(
        np.log(secret_probs / identifier_probs).ravel().astype(np.float32)
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate synthetic labelled samples from at most ``max_documents`` unlabelled documents.

    Identifiers are built from each document's own words in common naming styles, so the model
    learns the languages of the corpus; a few are placeholders such as ``xxxxxx``. Secrets are
    seeded random strings drawn from common key alphabets.
    """

    def generate_samples(batch: pa.RecordBatch) -> Columns:
        values, labels = [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            rng = random.Random(b"%d:%b" % (seed, text))
            words = re.findall(
                r"\b[A-Za-z][a-z]+\b", text.decode(errors="replace"), re.ASCII
            )
            for _ in range(_SAMPLES_PER_DOCUMENT if words else 0):
                key_chars = rng.choices(
                    rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)
                )
                values += [_random_identifier(words, rng), "".join(key_chars)]
                labels += [False, True]
        return [values, labels]

    sampled_df = bounded_sample(
        select_id_and_text(documents), max_documents, col("doc_id"), seed
    )
    return map_slices(sampled_df, generate_samples, "value string, is_secret boolean")


def _random_identifier(words: Sequence[str], rng: random.Random) -> str:
    if rng.random() < 0.05:
        return rng.choice(_SYMBOLS[1:]) * rng.randint(4, 12)
    separator, apply_case = rng.choice(_NAMING_STYLES)
    parts = [apply_case(word) for word in rng.choices(words, k=rng.randint(2, 5))]
    if rng.random() < 0.2:
        parts.insert(
            rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.randint(1, 4)))
        )
    return separator.join(parts)
