"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitrate.llm import packing_plan, queries
from fitrate.llm.packing import assemble_sequences, pack_documents, pack_pieces
from fitrate.llm.tokenizing import ID_TYPE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    read_sample_documents,
)

TOKENIZER_EDGE_CASES = [
    (50, "It's. <|endoftext|>. ΟΔΟΣ, 12. a.. “b”, . , é."),
    (51, "İstanbul Izmir"),
]
ROWS = (
    [(number, generate_text(number, 3 * number)) for number in range(40)]
    + EDGE_CASE_ROWS
    + TOKENIZER_EDGE_CASES
)


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(Vocabulary.standard().path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, chunk in enumerate(itertools.batched(token_ids, capacity)):
            yield doc_id, chunk_index, chunk_index * capacity, len(chunk), np.array(
                chunk, ID_TYPE
            ).tobytes()


def validate_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("by_word", [True, False])
def test_packed_token_ids_match_tokenizer_output(spark, by_word):
    vocabulary = replace(Vocabulary.standard(), by_word=by_word)
    packed_df = pack_documents(documents(spark, ROWS), vocabulary, capacity=128)
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(expected_chunks(ROWS, 128))
    sequences = validate_sequences(rows, 128)
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in sequences.items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_pricing_knapsack_finds_highest_value_configuration():
    rng = random.Random(2)
    for _ in range(30):
        prices, limits = np.zeros(101), np.zeros(101)
        lengths = rng.sample(range(5, 101), 10)
        prices[lengths] = [length * rng.uniform(0.5, 1) for length in lengths]
        limits[lengths] = [rng.randint(1, 2) for _ in lengths]
        candidates = np.array(
            list(itertools.product(*(range(int(n) + 1) for n in limits[lengths])))
        )
        best_value = (candidates @ prices[lengths])[candidates @ lengths <= 100].max()
        solution = packing_plan.solve_pricing_knapsack(prices, limits)
        assert sum(length * count for length, count in solution) <= 100
        assert all(count <= limits[length] for length, count in solution)
        assert (
            sum(prices[length] * count for length, count in solution) > best_value - 1
        )


def test_linear_program_reaches_optimum_when_best_fit_does_not():
    histogram = {1030: 6 * 10**9, 530: 6 * 10**9, 520: 6 * 10**9, 490: 12 * 10**9}
    plan = packing_plan.plan_sequences(histogram, 2048)
    packed_counts = Counter()
    for configuration, num_sequences in plan.items():
        packed_counts.update(
            {length: count * num_sequences for length, count in configuration}
        )
    assert packed_counts == histogram
    assert sum(plan.values()) == pytest.approx(9 * 10**9, abs=2)

    demand = np.bincount(list(histogram), list(histogram.values()), 2049).astype(
        np.int64
    )
    assert sum(packing_plan.round_solution({}, demand, 0).values()) == 11 * 10**9


def test_packing_is_partition_independent_and_overwrites_existing_offsets(spark):
    rows = [(i, 7 if i % 2 else i % 16 + 1, -1) for i in range(400)]
    chunks_df = create_df(spark, rows, "number long, length int, offset int")
    packed_rows = sorted(pack_pieces(chunks_df, 16).collect())
    assert packed_rows == sorted(pack_pieces(chunks_df.repartition(5), 16).collect())
    assert sum(map(len, validate_sequences(packed_rows, 16).values())) == 400


def test_empty_input_returns_no_chunks_and_oversized_chunk_raises(spark):
    assert pack_documents(documents(spark, []), Vocabulary.standard()).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(create_df(spark, [(17,)], "length int"), 16)


def test_query_is_within_two_sequences_of_lower_bound(spark, data_dir):
    expected = [
        (*chunk_metadata, zlib.crc32(token_ids))
        for *chunk_metadata, token_ids in expected_chunks(
            read_sample_documents(data_dir), 2048
        )
    ]
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert len(validate_sequences(packed_rows, 2048)) <= lower_bound + 2
