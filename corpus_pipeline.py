"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``. All stages but the last
preserve the input columns, including any extra ones. An empty input produces an empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fitrate.llm.jaccard_join import JaccardJoin
from fitrate.llm.line_dedup import deduplicate_lines
from fitrate.llm.mixing import measure_documents
from fitrate.llm.quality import train_quality_model
from fitrate.llm.queries import (
    QUALITY_FOLD,
    build_packing_layout,
    read_table,
    plan_standard_mix,
)
from fitrate.sources.scratch import materialize_and_clean_up


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects.

    Null text is scored as empty text, and duplicate rows get the same result. Unlabelled rows are
    scored like any other; if no row has a label, all rows are kept.
    """
    labels = QUALITY_FOLD.others(read_table(spark, sf_dir, "labels"))
    return train_quality_model(docs, labels).keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document. Rows are retained even if left empty."""
    deduped_df = deduplicate_lines(docs, with_counts=False).withColumn(
        "n_chars", length("text").cast("long")
    )
    return deduped_df.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates; blanks form one group."""
    return JaccardJoin(docs).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard source mix.

    Null or empty text has no words, so it does not count towards its source's target.
    """
    return plan_standard_mix(measure_documents(docs)).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence; a document that appears twice is packed twice.

    Null or empty text produces one chunk containing only the end token.
    """
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
