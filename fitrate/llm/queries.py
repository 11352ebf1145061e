"""Predefined queries that each apply one operator to a full table with the standard settings.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``embeddings.parquet`` (vec_id, embedding, label) and
``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from fitrate.llm import secret_scan
from fitrate.llm.block_max_search import build_block_max_index
from fitrate.llm.decontamination import Decontamination
from fitrate.llm.embeddings import to_fixed_point
from fitrate.llm.jaccard_join import JaccardJoin
from fitrate.llm.language_model import train_language_model
from fitrate.llm.line_dedup import deduplicate_lines
from fitrate.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from fitrate.llm.packing import SEQUENCE_LENGTH, pack_pieces
from fitrate.llm.permutation_index import build_permutation_index
from fitrate.llm.quality import train_quality_model
from fitrate.llm.tables import select_id_and_text
from fitrate.llm.tokenizing import Vocabulary, tokenize_into_pieces
from fitrate.llm.toxicity import train_toxicity_model
from fitrate.llm.vector_codes import train_quantiser
from fitrate.llm.whitening import Whitening, distinct_vectors, fit_whitening
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.sources.filesystem import escape_wildcards
from fitrate.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
EPOCHS, MAX_EPOCHS = 1.5, 2.0


@dataclass(frozen=True)
class HoldoutSplit:
    """A hash-based split that holds out rows where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    @property
    def flag(self) -> Column:
        """Boolean column marking held-out rows. Rows with a null id are always held out."""
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        return coalesce(fold == self.remainder, lit(True)).alias("held_out")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the training rows, i.e. those that are not held out."""
        return df.filter(~self.flag)


LANGUAGE_FOLD = HoldoutSplit(10, 0)
QUALITY_FOLD = HoldoutSplit(3, 1)
TOXICITY_FOLD = HoldoutSplit(5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{escape_wildcards(data_dir)}/{name}.parquet")


def plan_standard_mix(sizes: DataFrame) -> MixPlan:
    """Plan a 1.5-epoch mix with cyclic source weights 5, 2, 1 and at most 2 epochs per source."""
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS
    )


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Return the packed position of each piece, with its token ids replaced by their CRC-32."""
    pieces = tokenize_into_pieces(documents, Vocabulary.standard(), SEQUENCE_LENGTH)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(LANGUAGE_FOLD.others(documents))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        LANGUAGE_FOLD.flag,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in a sequence of at most 2048 tokens."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a regex-match hash."""
    documents = select_id_and_text(read_table(spark, data_dir, "documents"))
    model = secret_scan.train_secret_model(
        secret_scan.generate_training_samples(documents)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    pattern_kinds = [kind for kind in secret_scan.KINDS if kind != secret_scan.RANDOM]
    return model.scan(documents, whole_matches=True).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, training on two thirds of the labels."""
    documents = select_id_and_text(read_table(spark, data_dir, "documents"))
    labels = QUALITY_FOLD.others(read_table(spark, data_dir, "labels"))
    scored_df = train_quality_model(documents, labels).score(documents)
    return scored_df.select("doc_id", QUALITY_FOLD.flag, "score", _predicted_label())


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_permutation_index(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 integer inner products for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_block_max_index(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and duplicate line counts and a hash of the remaining text."""
    deduplicated_df = deduplicate_lines(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard similarity on word 5-grams."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document by the standard mix, with its source's target."""
    sizes = measure_documents(read_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed_df = plan_standard_mix(sizes).with_copies(sizes)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence, training on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = TOXICITY_FOLD.others(read_table(spark, data_dir, "labels"))
    scored_df = train_toxicity_model(documents, labels).score(documents)
    evidence = array_join(col("evidence.example_id").cast("array<string>"), ",")
    return scored_df.select(
        "doc_id",
        TOXICITY_FOLD.flag,
        "score",
        _predicted_label(),
        evidence.alias("evidence"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's first four whitened components, fitted on the distinct vectors.

    Components are first quantised to ``floor(256 * x)``. ``deviation`` is a vector's exact squared
    distance from the mean multiplied by ``n ** 2``, where ``n`` is the number of distinct vectors.
    It is null on 64-bit overflow.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fixed_point_df = to_fixed_point(vectors, 256.0)
    train_df = distinct_vectors(fixed_point_df)
    model = fit_whitening(train_df, components=4)
    whitened_df = model.transform(fixed_point_df).select(
        "vec_id", _deviation(model), "whitened"
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        explained[col("pos")].alias("explained"),
        lit(model.identity_error(train_df)).alias("identity_error"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's eight-part code and quantisation error, with its label's total error."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    quantiser = train_quantiser(vectors)
    encoded_df = materialize(quantiser.encode(vectors), "codes")
    total_error = when(count("error") == count("*"), try_sum("error")).alias(
        "label_error"
    )
    label_errors_df = materialize(
        encoded_df.groupBy("label").agg(total_error), "label-errors"
    )
    serialized_codebooks = ",".join(map(str, quantiser.codebooks.ravel().tolist()))
    return join_with_skew_handling(
        encoded_df, label_errors_df, ["label"], null_safe=["label"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    matched_words = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    item_ids = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return (
        Decontamination(*tables)
        .report()
        .select(
            "doc_id",
            col("n_words").cast("long"),
            matched_words.alias("n_hit"),
            size("item_ids").cast("long").alias("n_items"),
            sha2(item_ids, 256).alias("items_sha256"),
            (matched_words > 0).alias("contaminated"),
        )
    )


def _deviation(model: Whitening) -> Column:
    def squared_difference(value: Column, total: Column) -> Column:
        scaled = try_multiply(coalesce(value, lit(0)), lit(model.count))
        difference = try_subtract(scaled, total.try_cast("long"))
        return try_multiply(difference, difference)

    totals = lit(model.total.tolist()).cast("array<double>")
    squares = zip_with("embedding", totals, squared_difference)
    return aggregate(squares, lit(0).cast("long"), try_add).alias("deviation")


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")
