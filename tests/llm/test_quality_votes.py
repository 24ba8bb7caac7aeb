"""What the quality rules learn of themselves from made-up votes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewatch.llm.quality import fit_votes, judge_quality


def p_good(spark, model, votes):
    row = spark.range(1).select(model.p_good([F.lit(int(v)) for v in votes]).alias("p")).first()
    return row["p"]


def votes(rnd, accused, wrong):
    """Votes of five rules on 20,000 texts. A tenth has defects, seen by one rule or
    two; rule 4 also accuses a share of all texts without reason."""
    table = np.ones((20_000, 5))
    for text in range(2000):
        table[text, rnd.integers(4, size=rnd.integers(1, 3))] = -1
    table[rnd.random(len(table)) < wrong, 4] = -1
    table[rnd.random(table.shape) < accused] = 0
    return np.unique(table, axis=0, return_counts=True)


@pytest.mark.parametrize("wrong, believed", [(0.03, True), (0.4, False)])
def test_a_rule_that_often_accuses_good_text_loses_its_weight(spark, wrong, believed):
    patterns, counts = votes(np.random.default_rng(1), 0.1, wrong)
    model = fit_votes(patterns, counts.astype(float))
    assert p_good(spark, model, [1, 1, 1, 1, 1]) > 0.9
    assert p_good(spark, model, [-1, 1, 1, 1, 1]) < 0.5
    assert (p_good(spark, model, [1, 1, 1, 1, -1]) < 0.5) == believed
    assert p_good(spark, model, [-1, 1, 1, -1, -1]) < 0.1


def test_posterior_by_hand(spark):
    patterns, counts = votes(np.random.default_rng(2), 0.2, 0.05)
    model = fit_votes(patterns, counts.astype(float))
    assert model.share.sum() == pytest.approx(1)
    for pattern in patterns[::9]:
        likelihood = model.share.copy()
        for rule, vote in enumerate(pattern):
            says = model.says_bad[rule]
            likelihood *= says if vote == -1 else 1 - says if vote == 1 else 1
        assert p_good(spark, model, pattern) == pytest.approx(likelihood[-1] / likelihood.sum())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, good string")
    assert judge_quality(docs, ["doc_id"]).count() == 0
