"""Exact ROC AUC is computed in a single pass when scores are partitioned into blocks."""

import numpy as np
import pytest

from millwright.operators import series
from millwright.operators.metrics import evaluate


def test_multi_block_auc_does_not_materialize_block_totals(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(
        series, "materialize", lambda _: pytest.fail("a second pass was made")
    )
    scored = spark.range(900).selectExpr(
        "pmod(hash(id), 400) / 400 AS score", "int(pmod(hash(id, 1), 5) = 0) AS label"
    )
    scores, labels = np.array(scored.collect()).T
    pairwise_signs = np.sign(scores[labels == 1, None] - scores[labels == 0])
    metrics = evaluate(scored).first()
    assert metrics.roc_auc == pytest.approx((pairwise_signs.mean() + 1) / 2, abs=1e-12)
    assert (metrics.tp, metrics.fn) == (
        labels[scores > 0.5].sum(),
        labels[scores <= 0.5].sum(),
    )
