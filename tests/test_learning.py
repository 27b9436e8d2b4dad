"""Quality of the learned models on held-out April 2026 readings."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from spindlewise.operators import bayes
from spindlewise.operators.classifier import area_under_roc, score, train_classifier
from spindlewise.plans import inputs
from tests.conftest import data_dir

def april():
    return F.lit("2026-04-01 00:00:00").cast("timestamp_ntz")


def test_network_trained_on_earlier_readings_ranks_april_overheats(spark):
    states = inputs.labelled_states(spark, data_dir()).persist()
    net, trace = bayes.fit_network(bayes.collect_patterns(bayes.evidence_patterns(states.filter(F.col("ts") < april()))))
    assert all(b >= a - 1e-6 for a, b in zip(trace, trace[1:]))
    scored = bayes.with_posteriors(states.filter(F.col("ts") >= april()), net)
    assert area_under_roc(scored.select("overheat", "p_overheat")) >= 0.85


def test_network_fit_is_within_tolerance_of_restarts(spark):
    patterns = bayes.collect_patterns(bayes.evidence_patterns(inputs.labelled_states(spark, data_dir())))
    n = sum(p[-1] for p in patterns)
    net, _ = bayes.fit_network(patterns)
    best = max(bayes.log_likelihood(bayes.run_em(bayes.random_network(np.random.default_rng(s)),
                                                 patterns)[0], patterns) for s in range(10))
    assert bayes.log_likelihood(net, patterns) / n >= best / n - 0.002


def test_classifier_beats_base_rate(spark):
    data = inputs.labelled(spark, data_dir())
    train, test = data.filter(F.col("ts") < april()), data.filter(F.col("ts") >= april())
    model = train_classifier(train)
    scored = score(model, test).select("overheat", "p_overheat").persist()
    assert area_under_roc(scored) >= 0.88
    rate = train.agg(F.avg("overheat")).first()[0]
    eps = 1e-12
    p = F.least(F.greatest(F.col("p_overheat"), F.lit(eps)), F.lit(1 - eps))
    loss = scored.agg(F.avg(-(F.col("overheat") * F.log(p) + (1 - F.col("overheat")) * F.log(1 - p)))).first()[0]
    base = scored.agg(F.avg(-(F.col("overheat") * F.lit(math.log(rate))
                              + (1 - F.col("overheat")) * F.lit(math.log(1 - rate))))).first()[0]
    assert loss <= base
