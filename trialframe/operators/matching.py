"""Greedy 1:1 nearest-neighbour matching on a score, within a caliper, without replacement.

Greedy matching is sequential, but its choices depend only on scores: all records with
the same exact-match keys and the same score are interchangeable except for the
``person_id`` tie rule, which fixes the order in which they are used. So the greedy pass
runs on *blocks* (exact keys, score, arm) with their counts, and the resulting segments
("treated ranks a..a+k of block X take control ranks b..b+k of block Y") are joined back
to the records by their exact rank inside each block.

Each exact stratum is cut into parts that cannot compete for controls: at gaps wider than the
caliper, and at controls that no treated record can come to use, since it would have to pass by
them, still free, to reach another. Such controls exist wherever they outnumber the treated nearby,
so a large stratum falls into many small parts. Neighbouring parts share a pandas call up to
``TASK_SCORES`` scores. Only a stretch in which treated records outnumber their controls can be larger.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from trialframe.operators.ranking import exact_positions, running
from trialframe.plans.persist import persist_result
from trialframe.session import ship_package


def _segments_schema(exact: list[str], exact_types) -> StructType:
    fields = [StructField(c, t) for c, t in zip(exact, exact_types)]
    fields += [
        StructField("t_score", DoubleType()),
        StructField("c_score", DoubleType()),
        StructField("t_from", LongType()),
        StructField("c_from", LongType()),
        StructField("n", LongType()),
    ]
    return StructType(fields)


def _find(parent: list[int], i: int) -> int:
    """Root of ``i`` in a skip-pointer forest, compressing the path on the way."""
    root = i
    while parent[root] != root:
        root = parent[root]
    while parent[i] != root:
        parent[i], i = root, parent[i]
    return root


def greedy_blocks(blocks: pd.DataFrame, exact: list[str], caliper: float) -> pd.DataFrame:
    """Greedy matching on score blocks of one exact stratum, or of one stretch of it.

    ``blocks`` has the exact keys, ``score``, ``arm`` and ``count``. Treated blocks are
    taken in descending score; each treated record takes the nearest unused control
    within the caliper. Within a block, records are used in ascending key order, which is
    the tie rule. When two control blocks are equally near, the smaller next key decides. It is read
    from ``keys``, the sorted keys of each control block; without that column, such a tie ends
    the pass with a row whose ``n`` is -1.

    Control blocks are kept sorted by score; the nearest unused one is found by bisection
    and two skip-pointer forests (next unused block to the left and to the right), so a
    stratum with B blocks costs O(B log B) rather than O(B^2).
    """
    keys = {c: blocks[c].iloc[0] for c in exact}
    scored = blocks[blocks["score"].notna()]
    treated = scored[scored["arm"] == 1].sort_values("score", ascending=False)
    controls = scored[scored["arm"] == 0].sort_values("score")
    c_scores = controls["score"].astype("float64").to_numpy()
    c_left = controls["count"].astype("int64").tolist()
    c_keys = controls["keys"].tolist() if "keys" in controls else None
    c_used = [0] * len(c_left)
    n = len(c_left)
    # right[i]: first unused block at or after i (n = none); left[i + 1]: last unused block
    # at or before i (0 = none), both shifted so the sentinels need no special case.
    right = list(range(n + 1))
    left = list(range(n + 1))
    cols = exact + ["t_score", "c_score", "t_from", "c_from", "n"]
    out = []
    for t_score, t_count in zip(treated["score"].tolist(), treated["count"].astype("int64").tolist()):
        taken = 0
        pos = int(np.searchsorted(c_scores, t_score, side="left"))
        while taken < t_count:
            r = _find(right, pos)
            l_shift = _find(left, pos)
            best, best_d, tied = -1, None, False
            if l_shift > 0:
                best, best_d = l_shift - 1, t_score - c_scores[l_shift - 1]
            if r < n:
                d = c_scores[r] - t_score
                tied = d == best_d <= caliper
                if tied and c_keys is None:
                    return pd.DataFrame([{**keys, "t_score": t_score, "c_score": t_score, "t_from": 0, "c_from": 0, "n": -1}], columns=cols)
                if best_d is None or d < best_d or tied and c_keys[r][c_used[r]] < c_keys[best][c_used[best]]:
                    best, best_d = r, d
            if best < 0 or not best_d <= caliper:
                break
            k = 1 if tied else min(t_count - taken, c_left[best])
            out.append({**keys, "t_score": t_score, "c_score": float(c_scores[best]), "t_from": taken, "c_from": c_used[best], "n": k})
            taken += k
            c_used[best] += k
            c_left[best] -= k
            if c_left[best] == 0:
                right[best] = best + 1
                left[best + 1] = best
    return pd.DataFrame(out, columns=cols)


#: Pieces of a caliper's width into which scores are dealt while strata are cut.
CELLS = 16
#: Distinct scores from which on the next part of a stratum gets a pandas call of its own.
TASK_SCORES = 20_000


def independent_parts(scores: DataFrame, exact: list[str], kept: list[DataFrame]) -> DataFrame:
    """Adds ``_part`` to rows (exact keys, score, treated, controls, _caliper), one for each score with its
    counts: treated records and controls of different parts of a stratum never meet. Parts are named
    by the number of scores before them.

    Between two controls a and b, at most as many controls are used as there are treated records
    between the neighbours of both. With running counts of treated records and controls by score,
    the excess of the former over any stretch around a control is a difference of two
    running values; where even the largest excess leaves the control free, the stratum is cut.
    """
    has_control = F.col("controls") > 0

    def kept_rows(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    width = F.col("_caliper") / CELLS
    cells = scores.dropna(subset=[*exact, "score"]).withColumn("_cell", F.when(width > 0, F.floor(F.col("score") / width)).otherwise(0))
    cells = cells.repartition(*exact, "_cell")  # all windows below use this one shuffle
    counted = running(kept_rows(cells), exact, "_cell", "score", _t=("sum", F.col("treated"), "before"),
                      _c=("sum", F.col("controls"), "before"), _place=("sum", F.lit(1), "before"))
    excess = F.col("_t") - F.col("_c")
    counted = kept_rows(counted.withColumns({
        "_below": F.when(has_control, excess + F.col("treated") - F.col("controls")), "_above": F.when(has_control, excess),
        "_all": excess + F.col("treated") - F.col("controls"),
    }))
    bounded = running(
        counted, exact, "_cell", "score", _least=("min", F.col("_below"), "before"), _most=("max", F.col("_above"), "after"),
        _end=("max", F.struct("score", "_all"), "after"), _last=("max", F.col("score"), "before"),
    )
    end = F.coalesce("_end._all", "_all")
    free = has_control & (F.greatest("_most", end) - F.least("_least", F.lit(0)) <= -F.col("controls"))
    gap = F.col("score") - F.col("_last") > F.col("_caliper")
    cut = kept_rows(bounded.withColumn("_cut", F.when(free | gap, F.col("_place"))))
    numbered = running(cut, exact, "_cell", "score", _part=("max", F.col("_cut"), "before"))
    return numbered.select(*scores.columns, F.coalesce("_cut", "_part", F.lit(0)).alias("_part"))


def match_nearest(
    records: DataFrame,
    exact: Sequence[str] = ("data_partner_id",),
    score: str = "logit",
    treatment: str = "treatment",
    key: str = "person_id",
    caliper_sd: float = 0.1,
) -> DataFrame:
    """Matched rows: (key, treatment, subclass = the treated key, distance = own score,
    weights = 1, exact keys). The caliper is ``caliper_sd`` times the sample SD of the
    score over all records. The pairs are written to the shared folder."""
    exact = list(exact)
    ship_package(records.sparkSession)
    recs = records.select(key, treatment, score, *exact)
    spread = recs.agg(F.stddev_samp(score)).first()[0]
    caliper = -1.0 if spread is None else spread * caliper_sd  # one record has no partner
    arm, kept = F.col(treatment), []
    scores = recs.groupBy(*exact, F.col(score).alias("score")).agg(
        F.count_if(arm == 1).alias("treated"), F.count_if(arm == 0).alias("controls")
    ).withColumn("_caliper", F.lit(caliper))
    group = [*exact, "_part"]
    parts = independent_parts(scores, exact, kept)
    parts = parts.withColumn("_part", F.floor(F.col("_part") / TASK_SCORES)).persist(StorageLevel.MEMORY_AND_DISK)
    kept.append(parts)
    schema = _segments_schema(group, [parts.schema[c].dataType for c in group])

    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = [pdf.assign(arm=a, count=pdf[c])[pdf[c] > 0] for a, c in ((1, "treated"), (0, "controls"))]
        return greedy_blocks(pd.concat(blocks), group, caliper)

    found = persist_result(recs.sparkSession, parts.groupBy(*group).applyInPandas(plan, schema), "match-segments")
    tied = found.where("n < 0").select(*group)
    segments = found.where("n > 0")
    if not tied.isEmpty():
        # equally near controls on both sides: their keys decide, of which a part needs as many as it has treated records
        again = parts.join(tied, group)
        needed = again.groupBy(*group).agg(F.sum("treated").cast("int").alias("_n"))
        keys = recs.where(arm == 0).join(again.join(needed, group).withColumnRenamed("score", score), [*exact, score])
        keys = keys.groupBy(*group, F.col(score).alias("score")).agg(F.slice(F.sort_array(F.collect_list(key)), F.lit(1), F.first("_n")).alias("keys"))
        again = again.join(keys, [*group, "score"], "left")
        segments = segments.unionByName(again.groupBy(*group).applyInPandas(plan, schema))
    ranked = exact_positions(recs, [key], [*exact, score, treatment], kept=kept)
    t = ranked.filter(F.col(treatment) == 1).alias("t")
    seg = segments.alias("s")
    conds = [F.col(f"t.{c}") == F.col(f"s.{c}") for c in exact]
    conds += [
        F.col(f"t.{score}") == F.col("s.t_score"),
        F.col("t._pos") >= F.col("s.t_from"),
        F.col("t._pos") < F.col("s.t_from") + F.col("s.n"),
    ]
    pairs_t = t.join(seg, conds).select(
        *[F.col(f"t.{c}").alias(c) for c in exact],
        F.col(f"t.{key}").alias("subclass"),
        F.col(f"t.{score}").alias("t_distance"),
        F.col("s.c_score").alias("c_score"),
        (F.col("s.c_from") + F.col("t._pos") - F.col("s.t_from")).alias("c_pos"),
    )
    c = ranked.filter(F.col(treatment) == 0).select(
        *exact, F.col(score).alias("c_score"), F.col("_pos").alias("c_pos"), F.col(key).alias("c_key")
    )
    pairs = pairs_t.join(c, [*exact, "c_score", "c_pos"])
    treated_rows = pairs.select(
        F.col("subclass").alias(key), F.lit(1).alias(treatment), "subclass", F.col("t_distance").alias("distance"), *exact
    )
    control_rows = pairs.select(
        F.col("c_key").alias(key), F.lit(0).alias(treatment), "subclass", F.col("c_score").alias("distance"), *exact
    )
    matched = treated_rows.unionByName(control_rows).withColumn("weights", F.lit(1.0))
    written = persist_result(recs.sparkSession, matched.select(key, treatment, "subclass", "distance", "weights", *exact), "matched-pairs")
    for df in kept:
        df.unpersist()
    return written
