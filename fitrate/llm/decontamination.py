"""Find benchmark passages in documents with a prefix-filtered set join, using only the DataFrame API.

Each item is split into sliding windows, each represented by its set of word shingles. A document
segment matches if it has the window's length and contains enough of that set. The algorithm follows
Chaudhuri et al. (2006) and Xiao et al. (2008):

1. A single pass over the corpus prefilters its shingles against a bitmap of benchmark shingles.
2. Benchmark shingles are assigned token ids in ascending order of corpus frequency.
3. A segment missing at most ``m`` of a window's shingles must contain one of its ``m + 1`` rarest,
   so only those are joined. Common phrases therefore generate no candidates, however frequent.
4. Length and positional filters prune candidates that cannot reach the required overlap.
5. The remaining candidates are verified on all their shingles, by exact words rather than hashes.

Document text is never shuffled. The bitmap has a fixed maximum size, and the other benchmark tables
are broadcast only if Spark estimates them to be small; otherwise hot shingles are salted.

A-Z is lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    array_sort,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from fitrate.llm.tables import text_or_empty, unique_column_name
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.sources.scratch import materialize

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# The bitmap has at most 2**20 rows of 64 bits, regardless of the size of the benchmark.
_BITMAP_ROW_BITS = 20


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a document segment to a benchmark passage.

    Attributes:
        window: Window size in words. Shorter items, or all items if ``None``, form a single window.
        shingle: Shingle size in words. Shorter windows form a single shingle.
        containment: Minimum fraction of a window's distinct shingles that a segment must contain.
        verbatim: Whether the segment must also equal the window word for word.
    """

    window: int | None = 10
    shingle: int = 3
    containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self) -> None:
        if self.shingle < 1 or (self.window is not None and self.window < 1):
            raise ValueError("window and shingle must be positive")
        if not 0 < self.containment <= 1 or (self.verbatim and self.containment < 1):
            raise ValueError(
                "containment must be above 0 and at most 1, and 1 if verbatim"
            )


class Decontamination:
    """Detects passages of a ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    Null text is treated as empty, and documents or items without words never match. Duplicate
    items count once. An item with a null id still flags its passages but is omitted from
    ``item_ids``. Each document row is evaluated on its own text, even if its id is null or
    duplicated. A text of any length is processed by a single task, using a few times its size in
    memory. Word positions are zero-based, and ``end`` is exclusive.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        matching: MatchSettings = MatchSettings(),
    ) -> None:
        self.documents = documents
        self.benchmark = benchmark
        self.matching = matching

    def matches(self) -> DataFrame:
        """Return doc_id, start, end, item_id and max ``containment`` per matching segment and item."""
        item_matches_df = join_with_skew_handling(
            self._matches, self._items, ["window"]
        )
        by_segment = item_matches_df.groupBy("document", "start", "end", "item_id")
        best_matches_df = by_segment.agg(F.max("containment").alias("containment"))
        return best_matches_df.select(
            "document.doc_id", "start", "end", "item_id", "containment"
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``spans`` and sorted ``item_ids`` for each input row.

        The spans (``start``, ``end``) are the maximal runs of words covered by matching segments.
        """
        windows_df = self._matches.select("document", "window").distinct()
        by_document = join_with_skew_handling(
            windows_df, self._items, ["window"]
        ).groupBy("document")
        item_ids_df = by_document.agg(
            array_sort(collect_set("item_id")).alias("item_ids")
        )
        contaminated_df = materialize(
            self._spans.join(item_ids_df, "document"), "contaminated"
        )
        word_counts_df = self._scanned.filter(col("shingle").isNull()).select(
            "document", "n_words"
        )
        array_cols = (
            coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
        )
        report_df = join_with_skew_handling(
            word_counts_df, contaminated_df, ["document"], "left"
        )
        return report_df.select("document.doc_id", "n_words", *array_cols)

    def item_report(self) -> DataFrame:
        """Return contamination statistics per item, for excluding leaked items from an evaluation.

        Each ``item_id`` gets one row with its number of distinct windows (``n_windows``), matched
        windows (``n_found``) and matching documents (``n_documents``). Items with a null id share
        one row, and documents with the same id and text count once.
        """
        matched_windows_df = (
            self._matches.select("window").distinct().withColumn("found", lit(True))
        )
        item_windows_df = join_with_skew_handling(
            self._items, matched_windows_df, ["window"], "left"
        )
        doc_windows_df = self._matches.select("document", "window").distinct()
        item_docs_df = (
            join_with_skew_handling(doc_windows_df, self._items, ["window"])
            .drop("window")
            .distinct()
        )
        combined_df = self.benchmark.select("item_id")
        for df in (item_windows_df, item_docs_df):
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        return combined_df.groupBy("item_id").agg(
            count("window").alias("n_windows"),
            count("found").alias("n_found"),
            count("document").alias("n_documents"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that contain no benchmark passage, with all their columns."""
        df, spans_col = self._documents_with_spans()
        return df.filter(col(spans_col).isNull()).drop(spans_col)

    def without_passages(self) -> DataFrame:
        """Return all input rows and columns, removing matched words and their trailing separators."""
        df, spans_col = self._documents_with_spans()
        raw_words = regexp_extract_all(
            "text", lit(f"[^{_SEPARATOR_RANGES}]+[{_SEPARATOR_RANGES}]*"), 0
        )
        prefix = regexp_extract("text", f"^[{_SEPARATOR_RANGES}]*", 0)

        def remove_spans(words: Column) -> Column:
            starts = array_prepend(col(spans_col)["end"], 0)
            ends = array_append(col(spans_col)["start"], size(words))
            return flatten(
                zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))
            )

        # Wrap the words in a single-element array so the regex runs once rather than once per span.
        cleaned_text = concat(
            prefix, array_join(transform(array(raw_words), remove_spans)[0], "")
        )
        text = when(col(spans_col).isNull(), col("text")).otherwise(cleaned_text)
        return df.withColumn("text", text).drop(spans_col)

    def _documents_with_spans(self) -> tuple[DataFrame, str]:
        key, spans_col = (
            unique_column_name(self.documents, name) for name in ("document", "spans")
        )
        spans_df = materialize(self._spans.toDF(key, spans_col), "spans")
        keyed_df = self.documents.withColumn(key, _document_key())
        return (
            join_with_skew_handling(keyed_df, spans_df, [key], "left").drop(key),
            spans_col,
        )

    @cached_property
    def _windows(self) -> DataFrame:
        """One row per ``item_id`` and distinct window, with its ``words`` and ``window`` digest."""
        items_df = self.benchmark.select(
            "item_id", _split_words().alias("words")
        ).filter(size("words") > 0)
        n_words = size("words")
        length = least(n_words, lit(self.matching.window))
        sliding_windows = transform(
            F.sequence(lit(1), n_words - length + 1),
            lambda start: F.slice("words", start, length),
        )
        windows_df = items_df.select(
            "item_id", explode(sliding_windows).alias("words")
        ).distinct()
        digest = unhex(sha2(array_join("words", " "), 256))
        return materialize(windows_df.withColumn("window", digest), "windows")

    @property
    def _items(self) -> DataFrame:
        return self._windows.select("window", "item_id")

    @cached_property
    def _widths_and_reach(self) -> tuple[list[int], int]:
        """The shingle widths in use, and the maximum offset between two shingles of a window."""
        width = least(size("words"), lit(self.matching.shingle))
        stats_df = self._windows.agg(collect_set(width), F.max(size("words") - width))
        widths, max_offset = stats_df.first()
        return sorted(widths) or [self.matching.shingle], max_offset or 0

    @cached_property
    def _window_shingles(self) -> DataFrame:
        widths, _ = self._widths_and_reach
        shingles_df = _explode_shingles(
            self._windows.select("window", "words").distinct(), "window", widths
        )
        has_expected_width = col("width") == least(
            "n_words", lit(self.matching.shingle)
        )
        return materialize(shingles_df.filter(has_expected_width), "window-shingles")

    @cached_property
    def _scanned(self) -> DataFrame:
        """Corpus shingles that pass the bitmap filter, plus one null-shingle row per input row."""
        row, mask = _bitmap_position(col("shingle"))
        bitmap_df = self._window_shingles.groupBy(row.alias("row")).agg(
            bit_or(mask).alias("bits")
        )
        words_df = self.documents.select(
            _document_key().alias("document"), _split_words().alias("words")
        )
        shingles_df = _explode_shingles(words_df, "document", self._widths_and_reach[0])
        joined_df = shingles_df.join(broadcast(bitmap_df), row == col("row"), "left")
        passes_filter = col("shingle").isNull() | (col("bits").bitwiseAND(mask) != 0)
        return materialize(
            joined_df.filter(passes_filter).drop("row", "bits"), "corpus-shingles"
        )

    @cached_property
    def _tokens(self) -> DataFrame:
        """Each benchmark ``shingle`` with a ``token`` id assigned by ascending corpus frequency."""
        corpus_counts_df = self._scanned.groupBy("shingle").count()
        counts_df = (
            self._window_shingles.select("shingle")
            .distinct()
            .join(corpus_counts_df, "shingle", "left")
        )
        sorted_df = materialize(counts_df, "shingle-counts").orderBy("count", "shingle")
        token = monotonically_increasing_id().alias("token")
        return materialize(sorted_df.select("shingle", token), "tokens")

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Each window's rarest tokens, with its token ``sequence`` and minimum overlap ``needed``."""
        window_tokens_df = self._window_shingles.join(self._tokens, "shingle")
        sequence = array_sort(collect_list(struct("position", "token")))["token"]
        by_window = window_tokens_df.groupBy("window", col("n_words").alias("length"))
        windows_df = by_window.agg(sequence.alias("sequence"))
        token_set = array_sort(array_distinct("sequence"))
        min_overlap = greatest(
            ceil(size(token_set) * self.matching.containment - 1e-9), lit(1)
        )
        thresholds_df = windows_df.withColumns(
            {"size": size(token_set), "needed": min_overlap.cast("int")}
        )
        prefix = F.slice(token_set, 1, col("size") - col("needed") + 1)
        return materialize(
            thresholds_df.withColumn("token", explode(prefix)), "prefixes"
        )

    def _candidates(self) -> DataFrame:
        """Return candidate occurrences of prefix tokens, with their window and ``nearby`` tokens."""
        _, max_offset = self._widths_and_reach
        min_overlap_df = self._prefixes.groupBy("token").agg(
            F.min("needed").alias("least_needed")
        )
        tokens_df = materialize(
            self._tokens.join(min_overlap_df, "token", "left"), "probing-tokens"
        )
        shingles_df = self._scanned.filter(col("shingle").isNotNull())
        occurrences_df = (
            join_with_skew_handling(shingles_df, tokens_df, ["shingle"])
            .drop("shingle")
            .distinct()
        )

        window_spec = Window.partitionBy("document", "width").orderBy("position")
        nearby = collect_list(struct("position", "token"))
        nearby_df = occurrences_df.withColumn(
            "nearby", nearby.over(window_spec.rangeBetween(-max_offset, max_offset))
        )
        length_filtered_df = nearby_df.filter(size("nearby") >= col("least_needed"))
        # A match is found via its rarest shared token, so all other shared tokens have higher ids.
        suffix_tokens = F.filter(
            array_distinct("nearby.token"), lambda token: token >= col("token")
        )
        max_overlap_df = length_filtered_df.withColumn(
            "most_shared", size(suffix_tokens)
        )
        probes_df = materialize(
            max_overlap_df.filter("most_shared >= least_needed"), "probes"
        )
        return join_with_skew_handling(probes_df, self._prefixes, ["token"]).filter(
            "most_shared >= needed"
        )

    @cached_property
    def _matches(self) -> DataFrame:
        """The verified matching segments: document, start, end, window and containment."""
        position = col("position")
        n_shingles = size("sequence")
        if self.matching.verbatim:
            min_start = max_start = (
                position - array_position("sequence", col("token")).cast("int") + 1
            )
        else:
            min_start = position - n_shingles + 1
            max_start = position
        # A document shorter than the window is treated as a single segment.
        max_start = least(max_start, greatest(col("n_words") - col("length"), lit(0)))
        min_start = greatest(min_start, lit(0))
        in_bounds_df = self._candidates().filter(min_start <= max_start)
        segments_df = in_bounds_df.withColumn(
            "start", explode(F.sequence(min_start, max_start))
        )

        start = col("start")
        segment_tokens = F.filter(
            "nearby", lambda x: x.position.between(start, start + n_shingles - 1)
        )["token"]
        overlap = size(array_intersect(segment_tokens, "sequence"))
        contained_df = segments_df.withColumn("shared", overlap).filter(
            "shared >= needed"
        )
        verified_df = contained_df.filter(
            (segment_tokens == col("sequence")) | (not self.matching.verbatim)
        )
        end = least(start + col("length"), "n_words").alias("end")
        containment = (col("shared") / col("size")).alias("containment")
        return materialize(
            verified_df.select("document", "start", end, "window", containment), "hits"
        )

    @property
    def _spans(self) -> DataFrame:
        """Each contaminated ``document`` with its matching segments merged into ``spans``."""
        window_spec = Window.partitionBy("document").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = self._matches.withColumn("opens", col("start") > prev_max_end)
        numbered_df = flagged_df.withColumn("span", count_if("opens").over(window_spec))
        bounds = struct(F.min("start").alias("start"), F.max("end").alias("end"))
        spans_df = numbered_df.groupBy("document", "span").agg(bounds.alias("bounds"))
        return spans_df.groupBy("document").agg(
            array_sort(collect_list("bounds")).alias("spans")
        )


def _split_words() -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalised = translate(
        text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return array_remove(split(normalised, " "), "")


def _document_key() -> Column:
    """Build a join key from the id and text hash. Null fields within the struct compare equal."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def _explode_shingles(df: DataFrame, key: str, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into shingles, with ``key``, ``n_words``, ``position`` and ``width``.

    Every input row, even one without words, also produces exactly one row with a null shingle.
    """
    n_words = size("words")
    field_names = [f"word_{offset}" for offset in range(max(widths))]
    shifted = (
        F.slice("words", i + 1, n_words).alias(name)
        for i, name in enumerate(field_names)
    )
    ngrams = posexplode_outer(arrays_zip(*shifted)).alias("position", "run")
    # Count the words before exploding, so that the full array is not copied to every output row.
    ngrams_df = df.withColumn("n_words", n_words).select(key, "n_words", ngrams)

    def build_shingle(width: int) -> Column:
        words = (f"run.{name}" for name in field_names[:width])
        return when(col("width") == width, concat_ws(" ", *words))

    is_first = coalesce("position", lit(0)) == 0
    row_widths = when(is_first, lit([0, *widths])).otherwise(lit(list(widths)))
    in_bounds = (col("width") == 0) | (col("position") + col("width") <= col("n_words"))
    exploded_df = ngrams_df.withColumn("width", explode(row_widths)).filter(in_bounds)
    return exploded_df.withColumn(
        "shingle", coalesce(*map(build_shingle, widths))
    ).drop("run")


def _bitmap_position(shingle: Column) -> tuple[Column, Column]:
    """Return a shingle's bitmap row and its bit mask within that row."""
    shingle_hash = xxhash64(shingle)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), shingle_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(shingle_hash, 64 - _BITMAP_ROW_BITS), mask
