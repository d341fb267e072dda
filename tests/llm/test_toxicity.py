import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from ledgerloom.llm.queries import read_table, toxicity_scores
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, prose

LABEL_DDL = "doc_id long, toxic int"
IDENTITY_TERMS = ["muslim", "gay", "women", "immigrants"]


def collect_scores(docs, model):
    return np.array(
        [row.score for row in score_toxicity(docs, model).sort("doc_id").collect()]
    )


def test_logistic_solver_converges_to_minimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 5)) * [1, 30, 1, 0.1, 1]
    delta = np.array([[2.0, 0, -2.0, 0, 0]])
    targets = rng.random(200)
    sample_weights = rng.random(200) * 5
    l2_penalty = np.full(5, 0.3)
    examples, differences = (
        SparseRows(*np.nonzero(mat), mat[mat != 0], len(mat)) for mat in (dense, delta)
    )
    weights = fit_logistic(examples, targets, sample_weights, l2_penalty, differences)
    errors = sample_weights * (sigmoid(dense @ weights) - targets)
    assert (
        dense.T @ errors + l2_penalty * weights + delta.T @ delta @ weights
        == pytest.approx(np.zeros(5), abs=0.5)
    )


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(spark):
    # Synthetic data: nonsense words stand in for insults, and identity terms almost always co-occur with them.
    rng = random.Random(0)
    insults = [f"grr{letter}" for letter in "abcdefgh"]

    def make_text(seed, *words):
        return " ".join([prose(seed, 12), *words])

    toxic = [
        make_text(n, rng.choice(IDENTITY_TERMS), rng.choice(insults))
        for n in range(200)
    ]
    clean = [
        make_text(n, *rng.sample(IDENTITY_TERMS, n % 100 == 0)) for n in range(200, 600)
    ]
    docs = documents(spark, toxic + clean)
    labels = create_df(spark, [(n, int(n < 200)) for n in range(600)], LABEL_DDL)
    baseline = train_toxicity(docs, labels, counterfactual_penalty=0)
    debiased = train_toxicity(docs, labels)

    mentions = documents(
        spark,
        [
            make_text(1000 + n, IDENTITY_TERMS[n % 4], "and", IDENTITY_TERMS[n % 3])
            for n in range(40)
        ],
    )
    attacks = documents(spark, [make_text(2000 + n, insults[n % 8]) for n in range(40)])
    assert (collect_scores(mentions, baseline) >= 0.7).mean() > 0.5
    assert (
        collect_scores(mentions, debiased).max() < 0.1
        and collect_scores(attacks, debiased).min() > 0.7
    )


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, medium_extract, tmp_path
):
    labels = read_table(spark, medium_extract, "labels")
    scored = toxicity_scores(spark, medium_extract)
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    toxic, clean = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (
        (toxic[:, None] > clean).mean() > 0.9
        and (toxic >= 0.7).mean() > 0.6
        and (clean >= 0.7).mean() < 0.02
    )

    flipped = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, medium_extract, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_scores = dict(
        toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(
        dict(scored.select("doc_id", "score").collect())
    )


def test_edge_case_rows_get_valid_scores(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": F.lit("x"), "toxic": F.lit(1), "text_hash": F.lit(0)}
    )
    labels = create_df(
        spark,
        [(0, 0), (1, 1), (3, None), (None, 1), (4, 0), (4, 1), (9, 0), (77, 1)],
        LABEL_DDL,
    )
    scores = collect_scores(
        docs.union(docs), train_toxicity(docs.union(docs), labels, max_examples=3)
    )
    assert (
        len(scores) == 2 * len(EDGE_CASE_TEXTS)
        and ((0 <= scores) & (scores <= 1)).all()
        and len(set(scores[:6])) == 1
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = train_toxicity(documents(spark, []), create_df(spark, [], LABEL_DDL))
    assert collect_scores(documents(spark, ["anything", None]), model).tolist() == [
        0.5,
        0.5,
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []
