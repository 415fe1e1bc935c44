"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

from rarewatch.plans import frozen_model, labels


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frozen_scoring_adds_no_exchange(spark, sf001):
    p = plan(frozen_model.score_batch_frozen(spark, sf001))
    assert "Exchange" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_label_filters_reach_the_scan(spark, sf001):
    p = plan(labels.known_threat_filter(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    assert "label" in pushed
