"""Test the factorization machine's scoring formula, pairwise interactions and edge cases.

The toxic texts are synthetic and use nonsense words.
"""

import random
from itertools import combinations

import numpy as np
import pytest

from panelkit.llm.toxicity import FactorizationMachine, ToxicityModel, TrainingConfig
from tests.builders import table, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    features = rng.random((5, 6))
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    interactions = sum(
        factors[i] @ factors[j] * features[:, i] * features[:, j]
        for i, j in combinations(range(6), 2)
    )
    actual = FactorizationMachine(
        np.arange(6), np.array([-1.0]), weights, factors
    ).score(features)
    assert actual == pytest.approx(
        1 / (1 + np.exp(1 - features @ weights - interactions))
    )


def test_learns_interactions_when_no_single_word_is_predictive(spark):
    # Each insult is toxic when paired with one group and harmless with the other.
    insults = ["grotty", "snarfish"]
    groups = ["blorgs", "quaxians"]
    rng = random.Random(0)
    texts, labels = [], []
    for n in range(800):
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        texts.append(
            (
                n,
                f"{generate_text(n, 8)} {insults[insult_idx].upper()}, {generate_text(-n, 12)} “{groups[group_idx]}”!",
            )
        )
        labels.append((n, int(insult_idx == group_idx)))
    docs = documents(spark, texts)

    def compute_held_out_accuracy(config):
        model = ToxicityModel.fit(
            docs, table(spark, LABEL_SCHEMA, labels[:600]), config
        )
        return (
            len(
                set(collect_sorted(model.predict(docs), "doc_id", "predicted"))
                & set(labels[600:])
            )
            / 200
        )

    assert compute_held_out_accuracy(TrainingConfig()) >= 0.97
    assert compute_held_out_accuracy(TrainingConfig(factors=0)) <= 0.8


def test_caps_training_sample_scores_full_text_and_handles_edge_cases(
    spark, stored_steps
):
    texts = [(n, generate_text(n, 40) + " grotty" * (n % 4 == 0)) for n in range(300)]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] * 2
    labels += [(None, 1), (1, None), (777, 1), (9001, 0), (9009, 0)]
    docs = documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            (500, dict(EDGE_CASE_TEXTS)[9008] + " grotty" * 1000),
        ],
    )
    model = ToxicityModel.fit(
        docs,
        table(spark, LABEL_SCHEMA, labels),
        TrainingConfig(max_rows=200, max_terms=64),
    )
    assert stored_steps[0][1].count() == 200 and len(model.machine.terms) <= 64

    predictions = model.predict(docs).collect()
    assert len(predictions) == 301 + len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.predicted} == {
        *range(0, 300, 4),
        500,
    }
    assert len({row.score for row in predictions if not (row.text or "").strip()}) == 1
    assert_extra_columns_preserved(predictions)


def test_predicts_non_toxic_when_trained_without_labels(spark):
    model = ToxicityModel.fit(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert model.predict(documents(spark, [])).collect() == []
    assert collect_sorted(
        model.predict(documents(spark, [(1, "word"), (2, None)])), "predicted"
    ) == [(0,), (0,)]
