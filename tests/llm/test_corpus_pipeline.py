"""End-to-end tests that each pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

from pyspark.sql.functions import col, lit

import corpus_pipeline
from fitrate.llm import queries
from fitrate.llm.batches import SLICE_BYTES
from fitrate.sources.scratch import materialize
from tests.builders import multiset, collect_multiset
from tests.llm import test_jaccard_join, test_line_dedup, test_packing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    words_of,
)


def test_stages_filter_clean_deduplicate_mix_and_pack(spark, data_dir):
    sample = queries.read_table(spark, data_dir, "documents").filter("doc_id < 900")
    docs = sample.unionByName(
        documents(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    docs = docs.withColumn("n_lines", lit("extra"))
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    filtered, cleaned, deduplicated, mixed = (
        [(r.doc_id, r.text) for r in rows] for rows in results[:4]
    )

    labels = (
        queries.read_table(spark, data_dir, "labels").filter("doc_id < 900").collect()
    )
    confusion = Counter(
        (label.quality, label.doc_id in dict(filtered)) for label in labels
    )
    assert (
        confusion[1, False] < 0.02 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )

    expected = test_line_dedup.brute_force(filtered).elements()
    assert multiset(*cleaned) == multiset(*(row[:2] for row in expected))
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert multiset(*deduplicated) == test_jaccard_join.brute_force(cleaned)[2]

    words_before, words_after = (
        sum(len(words_of(t)) for _, t in x) for x in (deduplicated, mixed)
    )
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    assert 1.45 < words_after / words_before < 1.55

    expected_chunks = multiset(
        *(chunk[:4] for chunk in test_packing.expected_chunks(mixed, 2048))
    )
    assert collect_multiset(results[4], "doc_id piece start length") == expected_chunks
    assert test_packing.validate_sequences(results[4], 2048)


def test_document_over_five_megabytes_passes_all_stages_intact(spark, tmp_path):
    create_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    line = generate_text(1, 60).replace("\n", " ")
    rows = [
        (1, "\n".join(f"{number} {line}" for number in range(15_000))),
        (2, "A short one"),
    ]
    assert len(rows[0][1].encode()) > 5 << 20 > SLICE_BYTES
    docs = documents(spark, rows).withColumn("source", col("doc_id").cast("string"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
    mixed = list(collect_multiset(docs, "doc_id text").elements())
    assert set(mixed) == set(rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    expected_chunks = multiset(
        *(chunk[:4] for chunk in test_packing.expected_chunks(mixed, 2048))
    )
    assert collect_multiset(packed, "doc_id piece start length") == expected_chunks


def test_empty_input_produces_empty_output(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
    }
    for name, schema in schemas.items():
        create_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
