"""Test winnowing-based decontamination against a brute-force n-gram search."""

from collections import defaultdict

from assayline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import collect_by_doc_id, documents, plain_words, build_ngrams

ITEM_SCHEMA = "item_id long, text string, words string"


def test_contamination_matches_brute_force_search(spark, texts):
    items = [
        (1, None),
        (2, " ... "),
        (None, "One, TWO!"),
        (3, "a " * 14),
        (3, "é İ ß x y"),
    ]
    long_docs = [words for words in map(plain_words, texts.values()) if len(words) > 50]
    for index, (words, length) in enumerate(zip(long_docs, [1, 5, 12, 13, 14, 40] * 3)):
        items.append(
            (10 + index, ", ".join(words[-length:] if index % 2 else words[:length]))
        )
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, plain_words(text)) for item_id, text in items):
        for ngram in build_ngrams(words, min(len(words), 13)) if words else []:
            item_ids_by_ngram[ngram].add(item_id)

    benchmark_df = spark.createDataFrame(
        [(*item, "extra") for item in items * 2], ITEM_SCHEMA
    )
    results = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark_df)
    )
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        words, hit_positions, item_ids = plain_words(texts[doc_id]), set(), set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(build_ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            hit_positions
        )
        assert row.contaminated == (0 < len(words) <= 20 * len(hit_positions))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = " ".join(f"q{index}" for index in range(13))
    docs_df = documents(
        spark, {1: item_text + " x" * 247, 2: item_text + " x" * 248, 3: None}
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(7, item_text, None)], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns and collect_by_doc_id(
        clean_df
    ).keys() == {2, 3}
    assert collect_by_doc_id(
        drop_contaminated(docs_df, spark.createDataFrame([], ITEM_SCHEMA))
    ).keys() == {1, 2, 3}
