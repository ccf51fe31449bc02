"""Finds and redacts personal data with DataFrame expressions alone.

Mail addresses, IP addresses, card numbers and phone numbers are found by their format and
checked by their rules. For what has no such rule (passwords, access tokens, national ids,
account numbers), generators propose every long mixed token, number group and assignment;
their spans may overlap. Boosted trees score each candidate by its format and the text before
it, and a threshold, calibrated to a wanted precision on held-out examples, selects what is
redacted. The trees become SQL expressions, so that texts are never shuffled. A text may be of
any length and hold any number of matches.
"""

from __future__ import annotations

from functools import reduce
from random import Random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.spans import add_disjoint, cut, pieces, running
from trialframe.llm.trees import probability_sql
from trialframe.llm.workspace import free_name, settled

#: Where a search may begin, so that long runs are read once: after a character that cannot
#: belong to the match, or where the match before it ended.
_MAIL_CHARS = "A-Za-z0-9._%+-"
#: Formats whose matches are then checked. Possessive groups keep long texts off the stack.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL_CHARS}]))[{_MAIL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A number, perhaps with points or hyphens inside.
_GROUP = r"[0-9]++(?:[.-][0-9]++)*+(?![A-Za-z0-9-])"
#: Generators of candidates, in order of preference where they overlap.
GENERATORS = {
    "assignment": r"(?i)(?<![a-z])(?:password|passwd|pwd|secret|token|api_?key)\x20?[=:]\x20?[\"']?[^\s\"']{4,}+",
    "token": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{12,}+(?![A-Za-z0-9_/+=-])",
    # blanks join short groups only, as in "1234 5678 90"; a longer number stands by itself
    "number": rf"(?<![A-Za-z0-9.-])(?:(?=[0-9]{{7}}){_GROUP}|{_GROUP}(?:\x20(?![0-9]{{7}}){_GROUP})*+)",
}
#: Digits that a number needs to be a candidate.
MIN_DIGITS = 7
#: What stands between the members of a list. They share the text before its first one as their context.
LIST_JOINT = r"^[\s,;]{0,3}(?:(?:and|or|und|oder|et|ou|y|o)\s)?$"
#: Code points before a candidate that may hold a hint.
CONTEXT = 32
#: Labelled examples made for training, boosting rounds, and precision wanted of the threshold.
TRAINING_EXAMPLES = 3000
BOOSTING_ROUNDS = 10
MIN_PRECISION = 0.99
_SPANS = "array<struct<kind: string, start: int, end: int>>"
_MATCHES = "array<struct<start: int, end: int, value: string, listed: boolean>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    length = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), F.least(length, F.lit(19))), F.lit(0), add)
    return length.between(16, 19) & (total % 10 == 0)


RULES = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern``: array of (start, end, value, listed), in code points. A match
    is listed if only a comma, a blank or the like parts it from what stands before it."""
    def lengths(gap: Column, value: Column) -> Column:
        end = F.length(gap) + F.length(value)
        return F.struct(end.alias("end"), value.alias("value"), gap.rlike(LIST_JOINT).alias("listed"))

    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lengths)
    placed = running(F.filter(steps, lambda m: m["value"].isNotNull()), lambda earlier, m: m.withField("end", earlier["end"] + m["end"]))
    return F.transform(placed, lambda m: F.struct(
        (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"), m["listed"].alias("listed")
    ))


def with_context(found: Column, parts: Column) -> Column:
    """Matches as (start, end, value, before), where ``before`` is the text before the match or its list."""
    firsts = F.transform(found, lambda m, i: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        F.when((i > 0) & m["listed"], 0).otherwise(m["start"]).alias("first"),
    ))
    placed = running(firsts, lambda earlier, m: m.withField("first", F.greatest(earlier["first"], m["first"])))
    return F.transform(placed, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        cut(parts, F.greatest(m["first"] - CONTEXT, F.lit(0)), m["first"]).alias("before"),
    ))


def base_spans(text: Column) -> dict[str, Column]:
    """Spans (kind, start, end) of each kind that has a fixed format and rule."""
    needed = {"email": "@", "ip": "[0-9][.]", "card": "[0-9]", "phone": "[+][0-9]"}

    def spans(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: RULES[kind](m["value"]))
        named = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(text.rlike(needed[kind]), named).otherwise(F.expr(f"cast(array() as {_SPANS})"))

    return {kind: spans(kind) for kind in PATTERNS}


def features_sql(value: str, before: str) -> str:
    """SQL for the array of features of a candidate: its format, and hints in the text before it."""

    def count(pattern: str) -> str:
        return f"length({value}) - length(regexp_replace({value}, r'{pattern}', ''))"

    def says(words: str) -> str:
        # up to two short words may stand between, as in "account no. 1" or "passport number is 1"
        gap = r"[^\p{L}\p{N}]{1,4}"
        return rf"int(rlike(concat({before}, {value}), r'(?i)(?:^|[^a-z])(?:{words})[a-z_]*{gap}(?:\p{{L}}{{1,7}}{gap}){{0,2}}[^\s]*$'))"

    changes = f"size(split({value}, r'(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])', -1)) - 1"
    columns = (
        f"length({value})", f"({count('[0-9]')}) / length({value})", f"({count('[A-Z]')}) / length({value})",
        count("[^A-Za-z0-9]"), changes, f"size(array_distinct(split({value}, '')))",
        says("password|passwd|pwd|secret|token|key|auth"), says("ssn|iban|passport|account|tax|insurance"),
        says("version|isbn|issn|order|page|build|part|model|price|year|date"),
    )
    return f"array({', '.join(f'double({c})' for c in columns)})"


def labelled_examples(n: int = TRAINING_EXAMPLES, seed: int = 17) -> list[tuple[str, str, int]]:
    """Made-up candidates (value, text before, label): secrets and ids, and look-alikes such
    as order numbers, dates, versions, book numbers and words with a number."""
    draw = Random(seed)
    digits, hexes, lower = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    upper = lower.upper() + digits

    def some(characters: str, least: int, most: int | None = None) -> str:
        return "".join(draw.choices(characters, k=draw.randint(least, most or least)))

    def groups(joint: str, *sizes: int) -> str:
        return joint.join(some(digits, size) for size in sizes)

    kinds = [
        lambda: ("password=" + some(hexes, 8, 24), "the ", 1),
        lambda: ("secret: " + some(upper + lower, 8, 24), "and ", 1),
        lambda: (some(hexes, 24, 64), 'token = "', 1),
        lambda: (some(upper + lower, 20, 48), "api key ", 1),
        lambda: ("AKIA" + some(upper, 16), "of ", 1),
        lambda: (some(upper + lower, 24, 48), "the ", 1),
        lambda: (groups("-", 3, 2, 4), "ssn ", 1),
        lambda: (some(digits, 8, 12), "account no. ", 1),
        lambda: ("DE" + some(digits, 20), "iban ", 1),
        lambda: (some(digits, 7, 16), "order ", 0),
        lambda: (some(digits, 7, 16), "the ", 0),
        lambda: (groups("-", 4, 2, 2), "on ", 0),
        lambda: (groups("-", 3, 1, 4, 4, 1), "isbn ", 0),
        lambda: (groups(".", 2, 2, 2, 2), "version ", 0),
        lambda: (some(lower, 9, 18) + some(digits, 2), "the ", 0),
        lambda: (f"{some(lower, 6)}-{some(lower, 7)}-{some(digits, 4)}", "see ", 0),
        lambda: (f"{some(lower, 7)}/{some(digits, 4)}/{some(lower, 8)}", "at ", 0),
        lambda: (f"{some('ABCDEF', 4)}-{some(digits, 8)}", "part ", 0),
    ]
    return [kinds[i % len(kinds)]() for i in range(n)]


class SpanSelector:
    """Trees and threshold that decide which candidates are personal data."""

    def __init__(self, spark: SparkSession, examples: int = TRAINING_EXAMPLES, min_precision: float = MIN_PRECISION):
        rows = spark.createDataFrame(labelled_examples(examples), "value string, before string, label int")
        rows = rows.select("value", "label", F.expr(features_sql("value", "before")).alias("x")).coalesce(1)
        rows = settled(rows, "personal-data-examples").withColumn("held_out", F.expr("pmod(xxhash64(value), 4) = 0"))
        training = rows.where("not held_out").select("label", array_to_vector("x").alias("features"))
        self.model = GBTClassifier(maxIter=BOOSTING_ROUNDS, maxDepth=3, seed=7).fit(training)
        scored = rows.where("held_out").select("label", F.expr(f"floor(100 * {probability_sql(self.model, 'x')})").alias("score"))
        counts = sorted(scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect(), reverse=True)
        self.threshold, hits, total = 1.01, 0, 0
        for score, positive, n in counts:
            hits, total = hits + positive, total + n
            if hits >= min_precision * total:
                self.threshold = score / 100

    def with_spans(self, docs: DataFrame, column: str) -> DataFrame:
        """Adds the selected candidates of ``text`` as (kind, start, end); of overlapping ones,
        that of the first generator."""
        text = F.coalesce("text", F.lit(""))
        score = probability_sql(self.model, "x")
        chosen = f"exists(array({features_sql('m.value', 'm.before')}), x -> {score} >= {self.threshold!r}D)"
        enough = {"number": f"length(regexp_replace(m.value, '[^0-9]', '')) >= {MIN_DIGITS} and "}
        names = {kind: free_name(docs, f"found_{kind}") for kind in GENERATORS}
        parts = free_name(docs, "pieces")
        docs = docs.withColumn(parts, pieces(text))
        for kind, pattern in GENERATORS.items():
            found = F.when(text.rlike("[0-9=:]"), matches(text, pattern)).otherwise(F.expr(f"cast(array() as {_MATCHES})"))
            docs = docs.withColumn(names[kind], with_context(found, F.col(parts)))
        spans = [
            F.expr(
                f"transform(filter({names[kind]}, m -> {enough.get(kind, '')}{chosen}), "
                f"m -> struct('{kind}' as kind, m.start as start, m.end as end))"
            )
            for kind in GENERATORS
        ]
        return docs.withColumn(column, reduce(add_disjoint, spans)).drop(parts, *names.values())


def find_personal_data(
    docs: DataFrame, selector: SpanSelector | None = None, base: str = "base_spans", every: str = "spans"
) -> DataFrame:
    """Adds the columns ``base_spans`` and ``spans`` (or other names) to documents: arrays of (kind, start, end) in code
    points, end exclusive, ordered by kind and start. ``spans`` holds the base spans, which
    may overlap, and the selected candidates that overlap none of them.

    A NULL text counts as empty and has no spans. Columns of these names are replaced.
    """
    selector = selector or SpanSelector(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn(base, F.concat(*base_spans(text).values()))
    more = free_name(found, "more")
    found = selector.with_spans(found, more)
    return found.withColumn(every, add_disjoint(F.col(base), F.col(more))).drop(more)


def redact(docs: DataFrame, selector: SpanSelector | None = None) -> DataFrame:
    """The documents with every span of ``text`` replaced by its kind, such as ``[EMAIL]``,
    and ``n_chars`` (where there is such a column) set to the new length.

    Of overlapping spans, the first is named and the rest of the others is removed with it.
    Texts without spans, NULL ones included, stay as they are.
    """
    columns = docs.columns
    spans = free_name(docs, "spans")
    found = find_personal_data(docs, selector, free_name(docs, "base_spans"), spans)
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    parts, reach = free_name(found, "pieces"), free_name(found, "reach")
    # each span with the furthest end up to it
    reached = running(ordered, lambda earlier, s: s.withField("end", F.greatest(earlier["end"], s["end"])))
    found = found.withColumns({parts: pieces(F.col("text")), reach: reached})

    def replaced(s: Column, i: Column) -> Column:
        at = F.when(i > 0, F.col(reach)[i - 1]["end"]).otherwise(0)
        return F.when(s["start"] >= at, F.concat(cut(F.col(parts), at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

    rest = cut(F.col(parts), F.element_at(reach, -1)["end"], F.length("text"))
    cleaned = F.concat(F.array_join(F.transform(reach, replaced), ""), rest)
    found = found.withColumn("text", F.when(F.size(spans) > 0, cleaned).otherwise(F.col("text")))
    if "n_chars" in columns:
        changed = F.when(F.size(spans) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed)
    return found.select(columns)
