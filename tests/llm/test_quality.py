import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from salestrata.llm import quality
from salestrata.llm.logistic import platt_scaling
from salestrata.llm.queries import read_table
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"
ZERO_WEIGHT_MODEL = quality.QualityModel(np.zeros(16), 0.0)


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    repeated_text = generate_text(15, seed=1)
    line = generate_text(30, seed=2)
    texts = [
        generate_text(49, seed=3),
        generate_text(50, seed=3),
        f"{repeated_text} {generate_text(30, seed=4)} {repeated_text}",
        f"{repeated_text} {generate_text(29, seed=4)} {repeated_text}",
        f"a\n\n \n \na\na \n{line}\n{line}\r\n{line}",
        "a a a a <b> #1 $2 50% *&|",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = quality.assess_quality(
        make_documents_df(spark, rows), ZERO_WEIGHT_MODEL
    ).collect()
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert [row[-1] for row in expected[:4]] == [True, False, False, True]
    assert all(row.kept != row.base_failed for row in actual)


def test_classifier_is_accurate_and_calibrated_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(
        docs_df, labels_df.filter(col("doc_id") % 3 > 0)
    )
    holdout_df = labels_df.filter(col("doc_id") % 3 == 0)
    scored_df = (
        quality.assess_quality(docs_df, model)
        .join(holdout_df, "doc_id")
        .filter(~col("base_failed"))
    )
    rows = scored_df.collect()
    for label in (0, 1):
        assert (
            np.mean([row.kept == label for row in rows if row.quality == label]) >= 0.9
        )
    assert (
        np.mean([(row.quality_probability - row.quality) ** 2 for row in rows]) < 0.03
    )


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    is_positive = rng.random(20_000) < 1 / (1 + np.exp(1 - 0.5 * margins))
    assert platt_scaling(margins, is_positive) == pytest.approx((0.5, -1), abs=0.06)


def test_training_handles_edge_case_rows_and_labels(spark):
    # The low-quality documents are synthetic.
    low_quality_rows = [
        (n, generate_text(60, seed=n).replace(" ", "$$$ ")) for n in range(20)
    ]
    high_quality_rows = [(n, generate_text(60, seed=n)) for n in range(20, 40)]
    labels = [(n, n // 20) for n in range(40) if n % 4] + [
        (1, 1),
        (None, 0),
        (4, None),
        (777, 1),
    ]
    labels += [(doc_id, 1) for doc_id, _ in make_edge_case_rows()]
    model = quality.train_quality_model(
        make_documents_df(
            spark, low_quality_rows + high_quality_rows + make_edge_case_rows()
        ),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    docs_df = make_documents_df(spark, low_quality_rows + high_quality_rows)
    # Raise the symbol threshold so that only the classifier can reject low-quality documents.
    filtered_df = quality.drop_low_quality(
        docs_df, model, quality.Thresholds(max_symbols_per_word=10)
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(20, 40))
    assert "Exchange" not in physical_plan(filtered_df)


def test_drops_text_with_more_symbols_than_words_regardless_of_classifier(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(60, seed=n) + "#" * n) for n in (60, 61)]
    )
    assert [
        row.doc_id
        for row in quality.drop_low_quality(docs_df, ZERO_WEIGHT_MODEL).collect()
    ] == [60]


def test_falls_back_to_rules_with_single_class_labels(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(60, seed=1)), (2, "short")])
    model = quality.train_quality_model(
        docs_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert [
        row.doc_id for row in quality.drop_low_quality(docs_df, model).collect()
    ] == [1]


def test_empty_input_returns_no_rows(spark):
    model = quality.train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.assess_quality(make_documents_df(spark, []), model).isEmpty()
