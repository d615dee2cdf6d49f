"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each span of words is fingerprinted by its k-gram with the lowest hash. Identical spans select the
same k-gram at the same offset, so there are no false negatives even though only a fraction of the
k-grams is joined. Each match is then extended to the surrounding benchmark windows and verified
word by word, so hash collisions cannot affect the result. Only Spark SQL functions are used.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.corpus import Corpus, Keep, stored, join_doc_results, workspace
from assayline.operators.skew import lookup_join

# Words consist of letters, digits and non-ASCII characters. Separators are listed individually
# because Java matches them with a lookup table, which is much faster than testing ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_POSITION_BITS = 32


def find_contamination(
    docs: DataFrame | Corpus, benchmark: DataFrame, window: int = 13, one_in: int = 20
) -> DataFrame:
    """Compute each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A word is a hit if it is part of a sequence matching ``window`` consecutive words of an item,
    or all of a shorter item, ignoring punctuation and ASCII case. The result has ``n_words``,
    ``n_hit``, the hit ``spans`` (word offsets ``start`` and exclusive ``end``), the sorted
    ``item_ids``, and ``contaminated``, which is true if at least one word in ``one_in`` is a hit.

    See ``Corpus`` for null and duplicate handling. Items without words never match. Items with a
    null ID produce hits but are omitted from ``item_ids``, and duplicate IDs are listed once.
    """
    corpus = Corpus.of(docs)
    with workspace(corpus.spark) as checkpoint:
        windows_df = checkpoint(_build_benchmark_windows(benchmark, window))
        spans = [
            row["span"] for row in windows_df.select("span").distinct().collect()
        ] or [window]
        match_dfs = (
            _find_window_matches(corpus.texts, windows_df, span, window, checkpoint)
            for span in spans
        )
        hits_df = checkpoint(reduce(DataFrame.unionByName, match_dfs))
        passage_items_df = windows_df.select("passage", "item_id").distinct()
        doc_items_df = (
            lookup_join(
                hits_df.select("doc_id", "passage").distinct(),
                passage_items_df,
                ["passage"],
            )
            .groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        )
        results_df = stored(join_doc_results(_merge_hit_spans(hits_df), doc_items_df))

    word_counts_df = corpus.texts.select(
        "doc_id", F.regexp_count("text", F.lit(_WORD_PATTERN)).alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return join_doc_results(word_counts_df, results_df).select(
        "doc_id",
        F.col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    corpus = Corpus.of(docs)
    contamination_df = find_contamination(corpus, benchmark, **options)
    return corpus.without(
        stored(contamination_df.filter("contaminated").select("doc_id"))
    )


def _words(text_col: str) -> Column:
    lowercased = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _choose_ngram_size(span: int) -> int:
    """Choose k large enough that chance matches are rare, yet small enough to allow winnowing."""
    return ceil(0.6 * span)


def _map_sliding_windows(array_col: str, width: int, func) -> Column:
    """Apply ``func(position, elements)`` to each sliding window of ``width`` array elements."""
    column = F.col(array_col)
    first_elements = F.slice(
        column, 1, F.greatest(F.size(column) - width + 1, F.lit(0))
    )
    return F.transform(
        first_elements,
        lambda first, i: func(
            i, [first, *(column[i + offset] for offset in range(1, width))]
        ),
    )


def _compute_fingerprints(words_df: DataFrame, span: int) -> DataFrame:
    """Return one row per ``fingerprint`` of ``words``, with its starting offset in ``place``."""
    ngram_size = _choose_ngram_size(span)

    def pack_hash_and_position(position: Column, hashes: list[Column]) -> Column:
        # With the position in the low bits, the minimum carries its offset and ties go leftmost.
        return F.shiftleft(F.hash(*hashes).cast("long"), _POSITION_BITS).bitwiseOR(
            position
        )

    def select_min_hash(_: Column, ngram_hashes: list[Column]) -> Column:
        return F.least(*ngram_hashes) if len(ngram_hashes) > 1 else ngram_hashes[0]

    position = F.col("minimum").bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    return (
        words_df.withColumn(
            "hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
        .withColumn(
            "grams", _map_sliding_windows("hashes", ngram_size, pack_hash_and_position)
        )
        .withColumn(
            "minima",
            F.array_distinct(
                _map_sliding_windows("grams", span - ngram_size + 1, select_min_hash)
            ),
        )
        # A plain explode would add a filter that recomputes the arrays for every element.
        .withColumn("minimum", F.explode_outer("minima"))
        .filter(F.col("minimum").isNotNull())
        .withColumn("place", position)
        .withColumn(
            "fingerprint", F.xxhash64(F.slice("hashes", F.col("place") + 1, ngram_size))
        )
        .select(*words_df.columns, "place", "fingerprint")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split each item into sliding windows, to be fingerprinted on their first ``span`` words.

    Spans of short items are rounded down to a power of two to limit the number of corpus scans.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    length, span = F.size("words"), F.lit(1)
    for size in [*(1 << power for power in range(1, window.bit_length())), window]:
        span = F.when(length >= size, size).otherwise(span)
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), window).alias("words"))
        .withColumns(
            {"passage": F.array_join("words", " "), "length": length, "span": span}
        )
    )


def _find_window_matches(
    texts_df: DataFrame,
    windows_df: DataFrame,
    span: int,
    max_length: int,
    checkpoint: Keep,
) -> DataFrame:
    """Find every occurrence in ``texts_df`` of a benchmark window with the given ``span``."""
    windows_df = windows_df.filter(F.col("span") == span)
    prefixes_df = windows_df.select("length", F.slice("words", 1, span).alias("words"))
    benchmark_fingerprints_df = checkpoint(
        _compute_fingerprints(prefixes_df, span)
        .select("fingerprint", F.col("place").alias("lead"), "length")
        .distinct()
    )
    context_start = F.greatest(
        F.col("place") - (span - _choose_ngram_size(span)), F.lit(0)
    )
    doc_fingerprints_df = _compute_fingerprints(
        texts_df.select("doc_id", _words("text").alias("words")), span
    ).select(
        "doc_id",
        "fingerprint",
        "place",
        context_start.alias("first"),
        F.slice(
            "words", context_start + 1, F.col("place") - context_start + max_length
        ).alias("around"),
    )
    start = F.col("place") - F.col("lead")
    candidate_words = F.slice(
        "around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length")
    )
    candidates_df = checkpoint(
        lookup_join(doc_fingerprints_df, benchmark_fingerprints_df, ["fingerprint"])
        .filter(start >= 0)
        .select(
            "doc_id",
            start.alias("start"),
            "length",
            F.array_join(candidate_words, " ").alias("passage"),
        )
    )
    passages_df = windows_df.select("passage", "length").distinct()
    return lookup_join(candidates_df, passages_df, ["passage", "length"], "left_semi")


def _merge_hit_spans(hits_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into ``spans`` and count their words."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits_df.select(
            "doc_id", "start", (F.col("start") + F.col("length")).alias("end")
        )
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
