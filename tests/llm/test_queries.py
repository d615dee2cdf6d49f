"""Test the built-in queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayline.llm import __main__ as command_line
from assayline.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.test_near_duplicates import compute_reference_components
from tests.llm.test_search import run_reference_search
from tests.llm.texts import generate_edge_case_texts, collect_by_doc_id, documents


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def sample(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.deduplicated_passages, queries_sql.DEDUPLICATED_PASSAGES),
    ],
    ids=["contamination", "passages"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_language_model_trains_on_all_but_held_out_documents(spark, folder, sample):
    rows = collect_by_doc_id(queries.katz_scores(spark, folder))
    assert {n: row.held_out for n, row in rows.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in sample
    }
    train_rows = [row for row in rows.values() if not row.held_out]
    assert {row.train_tokens for row in rows.values()} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(
        row.n_known == row.n_tokens and row.score > row.base_score for row in train_rows
    )


def test_shards_are_nearly_equal_in_size(spark, data_dir):
    sizes = Counter()
    for row in queries.shard_assignment(spark, f"{data_dir}/sf0.01").collect():
        sizes[row.shard] += row.size
    assert sizes.keys() == set(range(24)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )


def test_cli_writes_query_result(spark, folder, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["shard_assignment", folder, f"{tmp_path}/shards"])
    assert (
        collect_by_doc_id(spark.read.parquet(f"{tmp_path}/shards")).keys()
        == sample.keys()
    )


def test_packing_overhead_is_below_two_percent(spark, data_dir):
    rows = queries.packed_sequences(spark, f"{data_dir}/sf0.01").collect()
    assert (
        len({row.sequence_id for row in rows})
        < 1.02 * sum(row.length for row in rows) / 2048
    )


def test_similarity_search_uses_every_hundredth_document_as_query(
    spark, folder, sample
):
    query_texts = {doc_id: text for doc_id, text in sample.items() if doc_id % 100 == 0}
    hits = queries.most_similar_documents(spark, folder).collect()
    assert sorted(map(tuple, hits)) == run_reference_search(sample, query_texts, 10)


def test_near_duplicate_classes_match_all_pairs(spark, folder, sample):
    rows = collect_by_doc_id(queries.near_duplicate_classes(spark, folder))
    assert {
        doc_id: row[1:] for doc_id, row in rows.items()
    } == compute_reference_components(sample, 3, 90)


def test_deduplicated_lines_are_unique(spark, folder):
    texts = [row.text for row in queries.deduplicated_lines(spark, folder).collect()]
    lines = [line for text in texts for line in text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines)) > 0


def test_detects_toxicity_in_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 4 == 0
    scores_df = queries.train_toxicity_chain(
        docs_df, labels_df.filter(~held_out)
    ).score(docs_df.filter(held_out))
    labelled_rows = scores_df.join(labels_df, "doc_id").collect()
    confusion = Counter((bool(row.toxic), row.p_toxic > 0.5) for row in labelled_rows)
    assert confusion[True, True] > 0.9 * (
        confusion[True, True] + confusion[True, False]
    )
    assert confusion[False, True] < 0.005 * confusion[False, False]


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    def make_words(suffix: str, count: int = 60) -> list[str]:
        return [f"{i}{suffix}" for i in range(count)]

    # The insult "grubl" is made up for this test.
    texts = {
        n: " ".join(make_words(f"d{n}") + ["grubl"] * (n % 10 == 9)) for n in range(100)
    }
    halves = make_words("d1")[:30], make_words("d1")[30:]
    texts |= {
        100: texts[0],
        101: "\n".join(map(" ".join, halves)),
        102: " ".join(make_words("quiz")),
    }
    labels = [(n, 1, int(n % 10 == 9)) for n in range(80)]
    tables = {
        "documents": documents(spark, texts),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, texts[102])], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    docs_df = tables["documents"]
    remaining_ids = set(texts)
    expected_removals = [set(range(9, 100, 10)), {100}, {101}, {102}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, expected_removals):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids = remaining_ids - removed_ids
        assert collect_by_doc_id(docs_df).keys() == remaining_ids
        assert docs_df.columns == tables["documents"].columns
    assert (
        collect_by_doc_id(
            corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        ).keys()
        == remaining_ids
    )


@pytest.mark.parametrize(
    "texts", [generate_edge_case_texts(), {}], ids=["awkward", "empty"]
)
def test_pipeline_handles_edge_case_documents(spark, folder, texts, tmp_path):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert (
        {doc_id for doc_id, text in texts.items() if not text}
        <= packed_ids
        <= texts.keys()
    )
    assert len(packed_ids) == len({texts[doc_id] for doc_id in packed_ids})
