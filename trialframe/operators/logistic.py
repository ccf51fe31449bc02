"""Penalised logistic regression by Newton's method, with derivatives summed over all rows by Spark.

The penalty is half of ``penalty`` times the sum of squared coefficients, as from a normal prior
with that precision. It keeps every coefficient finite, also when the terms separate
both outcomes completely, and its weight fades as rows are added. The intercept is free.

Terms may have coefficients of their own in each block of rows, such as each trial day. A block's
rows touch no other block's coefficients, so the second derivatives are summed per block and
joined on Spark's driver. What reaches the driver grows with the number of terms only.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.operators.design import Design
from trialframe.session import ship_package

MAX_STEPS = 100
#: The fit ends when no coefficient moves by more than this.
TOLERANCE = 1e-9


@dataclass
class PenalisedFit:
    """Coefficients by block, each with its standard error."""

    intercept: float
    coefficients: dict[int, np.ndarray]
    errors: dict[int, np.ndarray]

    def logit(self, design: Design, block: Column | None = None) -> Column:
        """The log-odds of a row; NULL for a block that the fit has not seen."""
        n = len(design.numbers)

        def summed(b: np.ndarray) -> Column:
            products = F.zip_with(design.values(), F.lit(b[:n].tolist()).cast("array<double>"), lambda x, c: x * c)
            levels = F.transform(design.places(), lambda place: F.get(F.lit(b.tolist()), place))
            return F.aggregate(F.concat(products, levels), F.lit(self.intercept), lambda total, x: total + x)

        if block is None:
            return summed(self.coefficients[0])
        found = F.lit(None).cast("double")
        for name, b in self.coefficients.items():
            found = F.when(block == name, summed(b)).otherwise(found)
        return found


def _block_sums(rows: DataFrame, n_terms: int, intercept: float, coefficients: dict[int, np.ndarray] | None) -> dict[int, np.ndarray]:
    """For each block, one array: weighted products of all pairs of (1, terms), their products with the
    residual, the log-likelihood and the number of rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            names, y = batch["block"].to_numpy(), batch["y"].to_numpy()
            terms = np.zeros((len(y), 1 + n_terms))
            terms[:, 0] = 1
            numbers = batch["numbers"].flatten().to_numpy().reshape(len(y), -1)
            terms[:, 1:1 + numbers.shape[1]] = numbers
            terms[pc.list_parent_indices(batch["places"]).to_numpy(), 1 + batch["places"].flatten().to_numpy()] = 1
            for name in np.unique(names).tolist():
                x, hit = terms[names == name], y[names == name]
                logit = x @ np.r_[intercept, coefficients[name]] if coefficients else np.zeros(len(x))
                p = 1 / (1 + np.exp(-np.clip(logit, -700, 700)))
                likelihood = (hit * logit - np.logaddexp(0, logit)).sum()
                products = (x * (p * (1 - p))[:, None]).T @ x
                found = np.concatenate([products.ravel(), x.T @ (hit - p), [likelihood, len(x)]])
                sums[name] = sums.get(name, 0) + found
        if sums:
            yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()), "sums": [s.tolist() for s in sums.values()]})

    parts = rows.mapInArrow(partial, "block int, sums array<double>")
    total = parts.groupBy("block").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    return {r.block: np.array(r.sums) for r in total.collect()}


def _joined(sums: dict[int, np.ndarray], blocks: list[int], k: int) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Second derivatives, gradient, log-likelihood and number of rows over the intercept and all blocks' terms."""
    curve, slope = np.zeros((1 + k * len(blocks),) * 2), np.zeros(1 + k * len(blocks))
    for i, name in enumerate(blocks):
        products, gradient = sums[name][: (k + 1) ** 2].reshape(k + 1, k + 1), sums[name][(k + 1) ** 2:-2]
        at = np.r_[0, 1 + k * i + np.arange(k)]
        curve[np.ix_(at, at)] += products
        slope[at] += gradient
    return curve, slope, *(sum(s[i] for s in sums.values()) for i in (-2, -1))


def fit_penalised(df: DataFrame, design: Design, label: Column, penalty: float | None = None, block: Column | None = None) -> PenalisedFit | None:
    """The penalised fit of a 0/1 label; None if all labels are equal.

    By default the penalty is the sum of the terms' variances. Then the prior spreads the log-odds
    of the rows by about one unit, however many terms there are. Rows with a NULL label or
    number are left out.
    """
    ship_package(df.sparkSession)
    block = F.lit(0) if block is None else block
    rows = df.select(block.cast("int").alias("block"), design.values().alias("numbers"), design.places().alias("places"), label.cast("double").alias("y"))
    rows = rows.dropna().where(~F.exists("numbers", F.isnull)).persist(StorageLevel.MEMORY_AND_DISK)
    k = len(design.terms)
    try:
        sums = _block_sums(rows, k, 0.0, None)
        if not sums:
            return None
        blocks = sorted(sums)
        curve, slope, _, n = _joined(sums, blocks, k)
        share = slope[0] / n + 0.5  # every chance is a half before the first step
        if not 0 < round(share * n) < n:
            return None
        if penalty is None:
            mean, square = 4 * curve[0, 1:] / n, 4 * curve.diagonal()[1:] / n
            penalty = float((square - mean**2).sum())
        weights = np.r_[0, np.full(len(slope) - 1, penalty)]
        at, step, best = np.r_[np.log(share / (1 - share)), np.zeros(len(slope) - 1)], np.zeros(len(slope)), -np.inf
        places = {name: slice(1 + k * i, 1 + k * (i + 1)) for i, name in enumerate(blocks)}
        for _ in range(MAX_STEPS):
            sums = _block_sums(rows, k, float(at[0]), {name: at[place] for name, place in places.items()})
            curve, slope, value, _ = _joined(sums, blocks, k)
            value -= (weights * at**2).sum() / 2
            if value < best - 1e-9 * abs(best):
                step /= 2  # too far: go back half of the way
                at = at - step
                continue
            best, curve = value, curve + np.diag(weights)
            step = np.linalg.solve(curve, slope - weights * at)
            if np.abs(step).max() <= TOLERANCE:
                break
            at = at + step
        else:
            warnings.warn(f"the penalised model did not converge in {MAX_STEPS} steps", stacklevel=2)
        errors = np.sqrt(np.linalg.inv(curve).diagonal())
        return PenalisedFit(float(at[0]), {b: at[p] for b, p in places.items()}, {b: errors[p] for b, p in places.items()})
    finally:
        rows.unpersist()
