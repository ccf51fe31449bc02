"""The penalised logistic fit against a dense fit of the same objective, on made-up records."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialframe.operators.design import Design
from trialframe.operators.logistic import fit_penalised


def dense_fit(x, y, penalty):
    """Newton's method on the whole matrix; the first column is the free intercept."""
    b, weights = np.zeros(x.shape[1]), np.r_[0, np.full(x.shape[1] - 1, penalty)]
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(weights)
        b = b + np.linalg.solve(curve, x.T @ (y - p) - weights * b)
    return b, np.sqrt(np.linalg.inv(curve).diagonal())


def made_up(n, seed=1, effect=1.5):
    """(day, site, dose, hit) with a known effect of the dose on the log-odds."""
    draw = np.random.default_rng(seed)
    day, site, dose = draw.integers(1, 3, n), draw.integers(0, 300, n), draw.normal(size=n)
    hit = draw.random(n) < 1 / (1 + np.exp(1 - effect * dose + 0.5 * (site < 10)))
    return [tuple(r) for r in zip(day.tolist(), site.tolist(), dose.tolist(), hit.astype(int).tolist())]


SCHEMA = "day int, site int, dose double, hit int"


@pytest.mark.parametrize("penalty", [1.0, 4.0])
def test_fit_equals_dense_fit_on_any_partitioning(spark, penalty):
    rows = made_up(3000)
    df = spark.createDataFrame(rows, SCHEMA)
    design = Design({"dose": F.col("dose")}, {"site": (F.col("site"), range(1, 300))})
    day, site, dose, hit = (np.array(c) for c in zip(*rows))
    terms = np.c_[dose, site[:, None] == np.arange(1, 300)]
    b, errors = dense_fit(np.c_[np.ones(len(rows)), terms * (day == 1)[:, None], terms * (day == 2)[:, None]], hit, penalty)
    scores = []
    for parts in (1, 7):
        fit = fit_penalised(df.repartition(parts), design, F.col("hit"), penalty, F.col("day"))
        assert np.allclose(np.r_[fit.intercept, fit.coefficients[1], fit.coefficients[2]], b, atol=1e-7)
        assert np.allclose(np.r_[fit.errors[1], fit.errors[2]], errors[1:], atol=1e-7)
        scores.append(sorted(r[0] for r in df.select(fit.logit(design, F.col("day"))).collect()))
    assert np.allclose(*scores, atol=1e-8)


def test_known_effect_is_recovered(spark):
    fit = fit_penalised(spark.createDataFrame(made_up(20_000), SCHEMA), Design({"dose": F.col("dose")}, {}), F.col("hit"))
    assert abs(fit.coefficients[0][0] - 1.5) < 3 * fit.errors[0][0] < 0.2


def test_separated_and_odd_records(spark):
    design = Design({"dose": F.col("dose")}, {"site": (F.col("site"), [1, 2])})
    separated = [(1, 1, 2.0, 1), (1, 1, 3.0, 1), (1, 2, -2.0, 0), (1, None, -3.0, 0), (1, 9, None, 1), (1, 1, 1.0, None)]
    df = spark.createDataFrame(separated, SCHEMA)
    fit = fit_penalised(df, design, F.col("hit"))
    logits = [r[0] for r in df.select(fit.logit(design)).collect()]
    assert logits[4] is None and all(abs(x) < 10 for x in logits if x is not None)
    assert min(logits[:2]) > 0 > max(logits[2:4])
    assert fit_penalised(df.where("hit = 1"), design, F.col("hit")) is None
    assert fit_penalised(df.limit(0), design, F.col("hit")) is None
