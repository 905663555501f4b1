from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendmart.llm import jobs, quality
from lendmart.runtime import create_local_dataframe, materialize
from tests.llm.corpus import make_edge_case_documents, generate_prose
from tests.support import data_dir, collect_sorted_tuples


def test_each_stage_retains_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_prose(rng, 12) for _ in range(200)]
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in texts[:60]]
    injected_texts = [
        *low_quality_texts,
        *texts[:10],
        *(f"{text} One more sentence." for text in texts[10:20]),
    ]
    rows = [
        (n, text, "en", "big" if n % 5 else "small", len(text))
        for n, text in enumerate([*texts, *injected_texts])
    ]
    docs = create_local_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    labels_df = docs.selectExpr(
        "doc_id", "int(doc_id NOT BETWEEN 200 AND 259) AS quality"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ]
    assert ids_by_stage["quality"] == [*range(200), *range(260, 280)]
    assert ids_by_stage["exact_dedup"] == [*range(10, 200), *range(260, 280)]
    assert ids_by_stage["near_dedup"] == [*range(10, 200), *range(260, 270)]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
        and ids_by_stage["bpe"] == ids_by_stage["mixing"]
    )
    source_counts = dict(collect_sorted_tuples(docs.groupBy("source").count()))
    assert source_counts["small"] == 40 and source_counts["big"] == pytest.approx(
        80, abs=8
    )
    assert docs.filter(
        (F.col("n_tokens") > 0) & F.col("decoded").endswith(".</w>")
    ).count() == len(ids_by_stage["bpe"])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, stage):
    docs = make_edge_case_documents(spark).limit(0)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir("sf0.001"))
    assert result_df.isEmpty() and (result_df.dtypes == docs.dtypes or stage == "bpe")


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("exact_dedup", [1, 2, 3, 4, 4, 6, 7, 8]),
        ("near_dedup", [None, None, 0, 3, 4, 4, 5, 5, 7, 8]),
        # Two sources have four rows and one has five, so each contributes one block of four.
        ("mixing", [None, 0, 1, 2, 3, 4, 4, 5, 5, 6, 7, 8]),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, stage, ids):
    docs = make_edge_case_documents(spark)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir("sf0.001"))
    rows = collect_sorted_tuples(result_df)
    assert (
        result_df.dtypes == docs.dtypes
        and [row[0] for row in rows] == ids
        and set(rows) <= set(collect_sorted_tuples(docs))
    )


def test_quality_stage_filters_edge_case_rows_by_text_score(spark):
    docs = make_edge_case_documents(spark)
    model = jobs.sampled_quality_model(spark, data_dir("sf0.001"))
    rows = collect_sorted_tuples(docs)
    probabilities = model.chances(
        np.array([quality.compute_text_statistics(row[1] or "") for row in rows])
    )
    result_df = corpus_pipeline.keep_good_quality(spark, docs, data_dir("sf0.001"))
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(result_df) == [
        row
        for row, probability in zip(rows, probabilities)
        if probability >= quality.QUALITY_THRESHOLD
    ]


def test_tokenize_stage_retains_edge_case_rows_and_overwrites_conflicting_columns(
    spark,
):
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["token_ids", "Decoded", "n_tokens"], F.lit("mine"))
    )
    result_df = corpus_pipeline.tokenize(spark, docs, data_dir("sf0.001"))
    assert sorted(map(str.lower, result_df.columns)) == sorted(
        name.lower() for name in docs.columns if name != "text"
    )
    rows = collect_sorted_tuples(result_df, "doc_id", "n_tokens", "decoded")
    assert [row[:1] for row in rows] == collect_sorted_tuples(docs, "doc_id")
    assert rows[2:6] == [(0, 0, ""), (1, 0, ""), (2, 0, ""), (3, 1, "7</w>")]


def test_end_to_end_run_retains_most_of_corpus(spark):
    result_df = corpus_pipeline.run(spark, data_dir("sf0.001"))
    input_df = jobs.table(spark, data_dir("sf0.001"), "documents")
    assert (
        120
        < result_df.count()
        == result_df.join(input_df, "doc_id").select("text").distinct().count()
        < 190
    )
