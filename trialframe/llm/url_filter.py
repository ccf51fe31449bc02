"""Judges URLs by rules for hosts and paths, and those that no rule fits by how they are written.

Two character language models are counted, one from the URLs that rules allow and one from those
that rules block. In each, the chance of a character given the ones before it is that of the longest
known context, smoothed step by step towards shorter ones. A URL is scored by the difference
of its log-likelihoods per character. A fifth of the ruled URLs takes no part in the counts;
the score from which on a URL is allowed is the one that tells those apart best.

Every distinct host and path counts once, however many pages share it. The models are tables,
built from counts of character windows, and grow with the variety of the URLs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.llm.workspace import free_name, settled

#: Characters of context at most.
ORDER = 4
#: Stands before and after each URL.
EDGE = "\n"
#: Chance of any character without a context or a count.
UNSEEN = 1 / 256
#: Scores are summed as whole millionths, so that they do not depend on the order of rows.
UNIT = 1_000_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in small letters, and the path; both empty without a "://"."""
    parts = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], CAPITALS, SMALL), parts[1]


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules "host/path" that fits the host or a domain above it, and the path's beginning."""
    def fits(rule: str) -> Column:
        domain, start = rule.split("/", 1)
        return F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(f"/{start}")

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join with a table that has one row for each key, and in ``count`` how often ``rows`` has it.

    The keys that each have over a thousandth of all rows, fewer than a thousand, are joined by
    broadcast, so that no task gets all rows of a frequent key.
    """
    frequent = F.col(count) > table.agg(F.sum(count) / 1000).scalar()
    often, seldom = (F.broadcast(table.where(frequent)), table.where(~frequent))
    others = rows.join(often.select(*keys), keys, "left_anti").join(seldom, keys)
    return rows.join(often, keys).unionByName(others)


def window_scores(counts: DataFrame) -> DataFrame:
    """Adds ``weight``, the log of how much likelier a window's last character is in allowed URLs, to
    (window, allowed, blocked, ...), where a window holds ORDER + 1 characters."""
    grams = [counts.select("window", "allowed", "blocked")]
    for _ in range(ORDER):
        shorter = F.expr("substring(window, 2)").alias("window")
        grams.insert(0, grams[0].groupBy(shorter).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    known = None
    for size, level in enumerate(grams):
        if known is None:
            level = level.withColumns({"p_allowed": F.lit(UNSEEN), "p_blocked": F.lit(UNSEEN)})
        else:
            # a window has as many longer ones as there are characters, so no key is frequent
            level = level.withColumn("shorter", F.expr("substring(window, 2)")).join(known, "shorter")
        context = Window.partitionBy(F.substring("window", 1, size))
        chances = {}
        for kind in ("allowed", "blocked"):
            seen, kinds = F.sum(kind).over(context), F.count(F.when(F.col(kind) > 0, 1)).over(context)
            shorter = F.col(f"p_{kind}")
            chances[f"p_{kind}"] = F.when(seen > 0, (F.col(kind) + kinds * shorter) / (seen + kinds)).otherwise(shorter)
        level = level.select("window", *[p.alias(name) for name, p in chances.items()])
        known = level.withColumnRenamed("window", "shorter")
    weight = F.round(F.log(F.col("p_allowed") / F.col("p_blocked")) * UNIT).cast("long")
    return counts.join(level.select("window", weight.alias("weight")), "window")


def score_urls(urls: DataFrame) -> DataFrame:
    """(host, path, n, allowed, url_score) for the rows of (host, path, n, allowed, learnt) that are not learnt from.

    ``allowed`` is NULL where it is not known. ``n`` is kept.
    """
    numbered = settled(urls.withColumn("id", F.monotonically_increasing_id()), "urls")
    edged = F.concat(F.lit(EDGE * ORDER), "host", "path", F.lit(EDGE))
    places = F.sequence(F.lit(1), F.length("host") + F.length("path") + 1)
    windows = numbered.withColumn("edged", edged).select(
        "id", "allowed", "learnt", F.explode(F.transform(places, lambda i: F.substring(F.col("edged"), i, F.lit(ORDER + 1)))).alias("window"))
    counts = windows.groupBy("window").agg(
        F.count(F.when(F.col("learnt") & F.col("allowed"), 1)).alias("allowed"),
        F.count(F.when(F.col("learnt") & ~F.col("allowed"), 1)).alias("blocked"),
        F.count(F.when(~F.col("learnt"), 1)).alias("n_scored"),
    )
    weights = settled(window_scores(settled(counts, "url-windows")), "url-model").where("n_scored > 0").select("window", "n_scored", "weight")
    placed = join_counted(windows.where(~F.col("learnt")).select("id", "window"), weights, ["window"], "n_scored")
    scores = placed.groupBy("id").agg((F.sum("weight") / F.count("*") / UNIT).alias("url_score"))
    return numbered.join(scores, "id").select("host", "path", "n", "allowed", "url_score")


def least_allowed(scored: DataFrame) -> Column:
    """The score that tells allowed from blocked URLs best: halfway between the lowest score still above it
    and the next one below. 0 without either kind."""
    steps = scored.where(F.col("allowed").isNotNull()).groupBy(F.floor(F.col("url_score") * 1000).alias("step")).agg(
        F.count(F.when(F.col("allowed"), 1)).alias("good"), F.count(F.when(~F.col("allowed"), 1)).alias("bad"))
    # scores are logs of ratios of chances, so there are some ten thousand steps at most
    whole = Window.partitionBy()
    downwards = whole.orderBy(F.desc("step"))
    above = [F.try_divide(F.sum(kind).over(downwards), F.sum(kind).over(whole)) for kind in ("good", "bad")]
    gap = F.col("step") - F.coalesce(F.lead("step").over(downwards), F.col("step"))
    cuts = steps.select("step", (above[0] - above[1]).alias("gain"), gap.alias("gap")).where("gain is not null")
    best = cuts.agg(F.max(F.struct("gain", "gap", "step")).alias("best")).select((F.col("best.step") - F.col("best.gap") / 2) / 1000)
    return F.coalesce(best.scalar(), F.lit(0.0))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``url_score`` to pages.

    ``rules`` names the verdict, "allow" or "block", of each rule "host/path"; a rule fits its host and all
    subdomains where the URL's path starts with the rule's, and the longest one decides. Without
    one the verdict is the language models', and only then ``url_score`` is set. A NULL URL has an empty
    host and path and is judged like any other. Long URLs are read in full, and repeated rows
    get equal verdicts. Columns with these five names are replaced, all others are kept.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.withColumns({"host": host, "path": path})
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    allowed = [r for r, verdict in rules.items() if verdict == "allow"]
    parsed = parsed.withColumn("verdict", F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(allowed), "allow").otherwise("block")))
    urls = parsed.groupBy("host", "path").agg(F.count("*").alias("n"), (F.first("verdict") == "allow").alias("allowed"))
    kept_out = F.crc32(F.concat("host", "path").cast("binary")) % 5 == 0
    scored = settled(score_urls(urls.withColumn("learnt", F.col("allowed").isNotNull() & ~kept_out)), "url-scores")
    count = free_name(parsed, "n")
    unruled = scored.where(F.col("allowed").isNull()).select("host", "path", "url_score", F.col("n").alias(count))
    judged = join_counted(parsed.where(F.col("rule").isNull()).drop("url_score"), unruled, ["host", "path"], count).drop(count)
    judged = judged.withColumn("verdict", F.when(F.col("url_score") >= least_allowed(scored), "allow").otherwise("block"))
    ruled = parsed.where(F.col("rule").isNotNull()).withColumn("url_score", F.lit(None).cast("double"))
    return ruled.unionByName(judged)
