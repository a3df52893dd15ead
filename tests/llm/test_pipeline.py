"""End-to-end tests that run the pipeline stages in order, writing Parquet between stages."""

import pytest

import corpus_pipeline
from salestrata.llm import simhash
from salestrata.llm.queries import read_table
from salestrata.llm.support import jobs
from salestrata.llm.support.components import connected_components
from salestrata.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import physical_plan


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def stage_results(
    spark, docs_df, data_dir: str, first_stage: int = 0
) -> dict[str, list]:
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[first_stage:]:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(spark, folder):
    corpus_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    high_quality_rows = (
        corpus_df.join(labels_df.filter("quality = 1"), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    unique_texts = list(dict.fromkeys(row.text for row in high_quality_rows))
    word_pool = [word for text in unique_texts for word in split_words(text)]
    # Sample every seventh word of high-quality documents to build similar synthetic texts.
    synthetic_texts = [" ".join(word_pool[start::7][:300]) for start in range(5)]
    passage = " ".join(synthetic_texts[0].split()[100:160])
    benchmark_item = read_table(spark, folder, "benchmark").first().text
    texts = {
        1: synthetic_texts[0],
        2: synthetic_texts[1].replace(" ", "$$$ "),
        3: synthetic_texts[0],
        4: f"{synthetic_texts[2]} before {passage} after",
        5: f"{synthetic_texts[3]}\n{benchmark_item}",
        6: synthetic_texts[4],
        7: None,
    }
    rows = [
        (doc_id, text, "en", "made up", len(text or ""))
        for doc_id, text in texts.items()
    ]
    results = stage_results(
        spark, spark.createDataFrame(rows, corpus_df.schema), folder
    )

    assert {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    } == {
        "quality_rules": [1, 3, 4, 5, 6],
        "simhash_near_dedup": [1, 4, 5, 6],
        "substring_dedup": [1, 4, 5, 6],
        "benchmark_decontamination": [1, 4, 6],
        "packing": [1, 4, 6],
    }
    texts[4] = f"{synthetic_texts[2]} before  after"
    for row in results["benchmark_decontamination"]:
        assert (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))


def test_later_stages_handle_edge_cases_without_quality_filter(spark, folder):
    rows = [*make_edge_case_rows(), (1, generate_text(60, seed=1))]
    packed = stage_results(
        spark, make_documents_df(spark, rows), folder, first_stage=1
    )["packing"]
    # The empty and whitespace-only texts are near duplicates of the null text.
    assert {row.doc_id for row in packed} == {doc_id for doc_id, _ in rows} - {
        9001,
        9002,
    }


def test_near_duplicate_edges_are_built_without_broadcast(spark, folder, monkeypatch):
    plans = []

    def spy_connected_components(edges_df):
        plans.append(physical_plan(edges_df))
        return connected_components(edges_df)

    monkeypatch.setattr(simhash, "connected_components", spy_connected_components)
    docs_df = make_documents_df(
        spark, [(n, generate_text(60, seed=n % 2)) for n in range(4)]
    )
    deduped_df = corpus_pipeline.simhash_near_dedup(spark, docs_df, folder)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1]
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_near_dedup_does_not_broadcast_per_document_rows(spark, folder, monkeypatch):
    plans, original_store = [], jobs.store

    def spy_store(df, path=None):
        plans.append(physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(jobs, "store", spy_store)
    docs_df = spark.range(41_000).selectExpr(
        "id AS doc_id", "concat('w', id % 40000) AS text"
    )
    deduped_df = corpus_pipeline.simhash_near_dedup(spark, docs_df, folder)
    assert "component_id" in plans[-1] and "Broadcast" not in plans[-1]
    assert "Broadcast" not in physical_plan(deduped_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(40_000))


def test_empty_input_returns_no_batches(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
