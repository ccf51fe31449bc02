"""Propensity scores, weights, common support and score strata.

The logistic model is fitted with Spark ML (distributed gradient aggregation); scores are
read from the model's output vectors with ``vector_to_array``, never a Python UDF.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.operators.ranking import interpolated_quantiles


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    intercept: bool = True,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> DataFrame:
    """Unpenalised maximum-likelihood logistic regression; adds ``propensity`` and ``logit``.

    Rows with a NULL feature or label are left out. With only one class of label there is no
    model; all rows are then returned with NULL scores. A fit that stops at ``max_iter`` before
    it converges gives a warning. Features are not standardised, so
    the fit is the plain MLE and does not depend on row order or partitioning.
    """
    features = list(features)
    complete = df.dropna(subset=features + [label])
    classes = complete.agg(F.countDistinct(label)).first()[0]
    if classes < 2:
        return complete.withColumns(
            {"propensity": F.lit(None).cast("double"), "logit": F.lit(None).cast("double")}
        )
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(complete)
    # every optimiser iteration scans the training rows: keep them materialised
    assembled = assembled.withColumn("_label", F.col(label).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=intercept,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    ).fit(assembled)
    if model.summary.totalIterations >= max_iter:
        warnings.warn(f"the propensity model did not converge in {max_iter} iterations", stacklevel=2)
    scored = model.transform(assembled)
    return scored.withColumns(
        {
            "propensity": vector_to_array("probability")[1],
            "logit": vector_to_array("rawPrediction")[1],
        }
    ).drop("_features", "_label", "rawPrediction", "probability", "prediction")


def cell_scores(records: DataFrame, cell: Sequence[str], treatment: str = "treatment") -> DataFrame:
    """Saturated-model score: p = treated share of each cell, logit = ln(p / (1 - p)).

    Cells where every record is treated or none is are dropped. The per-cell table is
    tiny and is broadcast back to the records.
    """
    cell = list(cell)
    shares = records.groupBy(*cell).agg(F.avg(F.col(treatment).cast("double")).alias("p"))
    shares = shares.filter((F.col("p") > 0) & (F.col("p") < 1)).withColumn("logit", F.log(F.col("p") / (1 - F.col("p"))))
    return records.join(F.broadcast(shares), cell)


def iptw(scored: DataFrame, p: str = "p", treatment: str = "treatment") -> DataFrame:
    """IPTW = 1/q, stabilised SW = arm mean of q / q, ATT weight, with q = P(own arm)."""
    q = F.when(F.col(treatment) == 1, F.col(p)).otherwise(1 - F.col(p))
    with_q = scored.withColumn("_q", q)
    arm_mean = with_q.groupBy(treatment).agg(F.avg("_q").alias("_mean_q"))
    out = with_q.join(F.broadcast(arm_mean), treatment)
    out = out.filter((F.col(p) > 0) & (F.col(p) < 1))
    return out.withColumns(
        {
            "iptw": 1 / F.col("_q"),
            "sw": F.col("_mean_q") / F.col("_q"),
            "iptw_att": F.when(F.col(treatment) == 1, F.lit(1.0)).otherwise(F.col(p) / (1 - F.col(p))),
        }
    ).drop("_q", "_mean_q")


def common_support(scored: DataFrame, score: str = "logit", treatment: str = "treatment") -> DataFrame:
    """The score range shared by both arms, and how many records fall inside it.

    The bounds are scalar subqueries over a two-row per-arm aggregate.
    """
    arms = scored.groupBy(treatment).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    lower = arms.select(F.max("_lo")).scalar()
    upper = arms.select(F.min("_hi")).scalar()
    inside = F.coalesce(F.col(score).between(lower, upper), F.lit(False))
    return scored.agg(
        lower.alias("lower"),
        upper.alias("upper"),
        F.count(F.when(inside, 1)).alias("inside"),
        F.count(F.when(~inside, 1)).alias("outside"),
    )


def score_strata(scored: DataFrame, n: int = 15, score: str = "logit", key: str = "person_id") -> DataFrame:
    """Stratum = 1 + number of interpolated k/n quantile edges strictly below the score."""
    edges = [e for e in interpolated_quantiles(scored, score, key, [Fraction(k, n) for k in range(1, n)]) if e is not None]
    stratum = F.lit(1)
    for e in edges:
        stratum = stratum + F.when(F.col(score) > F.lit(e), 1).otherwise(0)
    return scored.withColumn("stratum", stratum.cast("int"))


def stratum_weights(strata: DataFrame, treatment: str = "treatment") -> DataFrame:
    """Treated weight 1; untreated weight n_treated / n_untreated of the stratum (0 if none)."""
    sizes = strata.groupBy("stratum").agg(
        F.count(F.when(F.col(treatment) == 1, 1)).alias("_n1"),
        F.count(F.when(F.col(treatment) == 0, 1)).alias("_n0"),
    )
    out = strata.join(F.broadcast(sizes), "stratum")
    weight = F.when(F.col(treatment) == 1, F.lit(1.0)).otherwise(
        F.when(F.col("_n1") == 0, F.lit(0.0)).otherwise(F.col("_n1") / F.col("_n0"))
    )
    return out.withColumn("weight", weight).drop("_n1", "_n0")
