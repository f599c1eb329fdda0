"""Tests for the built-in queries and the pipeline on edge-case rows, empty tables and the sample corpus."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marginlens.llm import queries
from marginlens.sources.tables import read_table, store
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.test_executor_loss import simulate_executor_loss

QUERIES = [
    queries.curriculum_mix,
    queries.benchmark_leaks,
    queries.fertility_rules,
    queries.personal_data,
    queries.toxicity_scores,
    queries.minimax_shards,
    queries.repeated_strings,
    queries.quality_scores,
    queries.warc_round_trip,
    queries.near_duplicates,
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    docs = make_edge_case_documents(spark)
    tables = {
        "documents": docs,
        "pages": docs.selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html", "lang AS digest"
        ),
        "labels": docs.selectExpr(
            "doc_id",
            "doc_id % 2 AS quality",
            "int(source = 'a') AS toxic",
            "lang AS label",
        ),
        "benchmark": docs.filter("doc_id < 5 OR lang IS NULL").selectExpr(
            "doc_id AS item_id", "text", "lang AS item"
        ),
    }
    path = tmp_path_factory.mktemp(request.param)
    for name, df in tables.items():
        df.limit(100 if request.param == "odd" else 0).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(spark, folder, query):
    expected = Counter(
        row.doc_id for row in read_table(spark, folder, "documents").collect()
    )
    assert Counter(row[0] for row in query(spark, folder).collect()) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_input_columns_and_values(spark, folder, name, stage):
    docs = read_table(spark, folder, "documents")
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert {row[:4] for row in rows} <= set(make_edge_case_rows()) and bool(
        rows
    ) != docs.isEmpty()
    if name == "sharding":
        assert len(rows) == docs.count() and result.columns[-3:] == [
            "size",
            "shard",
            "slot",
        ]
    else:
        assert result.dtypes == docs.dtypes and all(
            row[4:] == CONFLICTING_COLUMNS for row in rows
        )


def test_stage_outputs_match_operator_results(spark, shop, tmp_path):
    docs = read_table(spark, shop, "documents")
    doc_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, shop), str(tmp_path / name))
        doc_ids[name] = Counter(pq.read_table(tmp_path / name)["doc_id"].to_pylist())

    assert (
        doc_ids["quality_rules"].keys()
        == collect_by_id(queries.fertility_rules(spark, shop).filter("kept")).keys()
    )
    fingerprints = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_id(queries.near_duplicates(spark, shop)).items()
    }
    assert doc_ids["near_dedup"] < doc_ids["quality_rules"]
    assert (
        len({fingerprints[doc_id] for doc_id in doc_ids["near_dedup"]})
        == doc_ids["near_dedup"].total()
    )
    leaked_ids = collect_by_id(
        queries.benchmark_leaks(spark, shop).filter("contaminated")
    ).keys()
    assert (
        leaked_ids & doc_ids["near_dedup"].keys()
        and doc_ids["decontamination"].keys()
        == doc_ids["near_dedup"].keys() - leaked_ids
    )
    assert (
        doc_ids["mixing"].keys() < doc_ids["decontamination"].keys()
        and 1 < max(doc_ids["mixing"].values()) <= 3
    )
    assert doc_ids["sharding"] == doc_ids["mixing"]

    assert (
        corpus_pipeline.main(["--data", shop, "--out", str(tmp_path / "shards")]) == 0
    )
    shards = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    assert [row.doc_id for row in shards.collect()] == list(
        doc_ids["mixing"].elements()
    )


@pytest.mark.parametrize(
    "query", [queries.curriculum_mix, queries.minimax_shards, queries.repeated_strings]
)
def test_result_is_unchanged_after_losing_all_executors(spark, shop, query):
    result = query(spark, shop)
    expected = collect_by_id(result)
    simulate_executor_loss(spark)
    assert collect_by_id(result) == expected


def test_repeated_passage_threshold_counts_bytes_not_words(spark, tmp_path):
    # Two synthetic 80-word passages, 399 and 400 bytes long.
    short_text, long_text = (
        " ".join(f"{letter}{i:03}" for i in range(80)) for letter in "ab"
    )
    long_text += "."
    texts = [
        f"<{short_text}>",
        f"[{short_text}]",
        f"é{long_text}>",
        f"[{long_text}]",
        None,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.repeated_strings(spark, str(tmp_path)).orderBy("doc_id").collect()
    counts = [(row.n_bytes, row.n_removed, row.n_spans) for row in rows]
    assert counts == [(401, 0, 0), (401, 0, 0), (403, 400, 1), (402, 400, 1), (0, 0, 0)]
    expected_texts = [*texts[:2], "é>", "[]", ""]
    assert [row.kept_sha256 for row in rows] == [
        sha256(text.encode()).hexdigest() for text in expected_texts
    ]


def test_held_out_labels_have_no_effect(spark, shop, tmp_path):
    read_table(spark, shop, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    held_out = "crc32(binary(string(doc_id))) % 5 = 0"
    flipped = [
        f"if({held_out}, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    ]
    read_table(spark, shop, "labels").selectExpr("doc_id", *flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for query in (queries.toxicity_scores, queries.quality_scores):
        assert collect_by_id(query(spark, str(tmp_path))) == collect_by_id(
            query(spark, shop)
        )
