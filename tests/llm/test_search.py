"""Test pruned BM25 search against exhaustive scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from assayline.llm.search import SearchIndex
from assayline.llm.wand import (
    Bm25,
    Shard,
    TopKCollector,
    build_inverted_index,
    find_term_indices,
)
from assayline.llm.words import Words
from tests.llm.texts import documents, plain_words, generate_words


def run_reference_search(texts: dict, queries: dict, k: int) -> list[tuple]:
    term_freqs = {doc_id: Counter(plain_words(text)) for doc_id, text in texts.items()}
    lengths = {doc_id: counts.total() for doc_id, counts in term_freqs.items()}
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    avg_length = sum(lengths.values()) / max(len(texts), 1)

    def score_term(term: str, doc_id: int) -> float:
        idf = math.log(
            1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        tf = term_freqs[doc_id][term]
        impact = tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths[doc_id] / avg_length))
        return round(idf * 2**18) * round(impact * 2**18) / 2**36

    hits = []
    for query_id, text in queries.items():
        terms = set(plain_words(text))
        scores = {
            d: sum(score_term(term, d) for term in terms & term_freqs[d].keys())
            for d in texts
        }
        top_ids = sorted(filter(scores.get, scores), key=lambda d: (-scores[d], d))[:k]
        hits += [(query_id, rank, d, scores[d]) for rank, d in enumerate(top_ids, 1)]
    return sorted(hits)


def test_results_match_exhaustive_scoring(spark, texts):
    queries = dict(list(texts.items())[::4]) | {-1: "W1, w2!", -2: "unheard", -3: None}
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    hits_df = SearchIndex.build(documents(spark, texts).repartition(7)).search(
        queries_df, k=5
    )
    assert sorted(map(tuple, hits_df.collect())) == run_reference_search(
        texts, queries, 5
    )


def test_sharded_ranking_matches_single_index(spark, as_if_huge_corpus):
    rng = random.Random(3)
    distinct_texts = [
        " ".join(generate_words(rng, rng.randrange(5, 60))) for _ in range(400)
    ]
    texts = dict(enumerate(distinct_texts * 3))
    queries = dict(list(texts.items())[:30])
    docs_df = spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).repartition(12)
    index = SearchIndex.build(docs_df)
    hits_df = index.search(
        docs_df.filter("doc_id < 30").withColumnRenamed("doc_id", "query_id"), k=4
    )
    assert index.shards.count() == 12
    assert sorted(map(tuple, hits_df.collect())) == run_reference_search(
        texts, queries, 4
    )


def test_pruning_skips_full_scoring_of_most_matching_documents():
    rng = random.Random(2)
    texts = dict(enumerate(" ".join(generate_words(rng, 40)) for _ in range(3000)))
    words = Words.of(pa.array(texts.values()))
    lexicon, postings = build_inverted_index(words.hashes(), words.counts)
    doc_lengths = pa.table({"doc_id": list(texts), "length": words.counts})
    shard = Shard(doc_lengths, lexicon, postings, Bm25(), 40)
    query = "w1 w2 w3 w50 w90"
    term_indices = find_term_indices(shard.terms, Words.of(pa.array([query])).hashes())
    expected = run_reference_search(texts, {0: query}, 5)

    top_k = TopKCollector(5, 0.9 * expected[-1][3])
    num_scored = shard.search(
        term_indices,
        Bm25().weights(np.asarray(lexicon["size"])[term_indices], 3000),
        top_k,
    )
    assert top_k.doc_ids.tolist() == [doc_id for _, _, doc_id, _ in expected]
    assert top_k.scores.tolist() == pytest.approx([score for *_, score in expected])
    assert num_scored < 100
