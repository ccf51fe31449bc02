"""Finds and removes documents that hold benchmark items, also with other numbers or names.

Texts become templates: numbers, the units that follow them and names turn into typed
placeholders; other words are lower-cased and punctuation is dropped. Names are words with a
capital inside a sentence, and the same words where they begin one. All five-word template
windows of the documents are hash-joined with those of the benchmark. Windows with names also
take part with the names as plain words, so that copies in other case are found. Windows of nothing
but open values match only where the values are the same.

Matches of one item that keep their distance in the document, or shift it by the few words by which a
value is longer, belong together. They count as a leak when they cover at least 0.8 of the item's
windows, each counted once, and when wherever the item repeats a value, the document repeats the
value that stands for it.

Each character of a script without spaces counts as a word. An item with fewer than five words
matches only texts that consist of it alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.llm.workspace import settled

WINDOW = 5
MIN_SHARE = 0.8
#: Words by which longer or shorter values may shift the rest of an item within a document.
MAX_SHIFT = 10
#: Benchmark windows up to which their table, about 100 bytes a row, is sent to all
#: executors; a larger one is joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Units that belong to the number before them.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
    "meters metres miles dollars euros percent usd eur gbp"
).split()
#: Characters of scripts written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Marks in a canonical text: before a number, a name, a unit; a point within a number; and,
#: until names are known, before a capital that may only begin a sentence.
NUMBER, NAME, UNIT, POINT, CAPITAL = "\x01", "\x02", "\x03", "\x04", "\x05"


def _names_at_starts(text: Column) -> Column:
    """Marks words after CAPITAL as names where the text has them as names elsewhere."""
    words = F.split(text, " ")

    def marked(mark: str) -> Column:
        return F.transform(F.filter(words, lambda w: w.startswith(mark)), lambda w: F.substring(w, 2, 1_000_000))

    def resolved(known: Column) -> Column:
        return F.array_join(F.transform(words, lambda w: F.when(
            w.startswith(CAPITAL) & F.array_contains(known, F.translate(w, CAPITAL, "")), F.translate(w, CAPITAL, NAME)
        ).otherwise(w)), " ")

    # a lambda's argument, so that the names are looked up once a text
    known = F.array(F.array_intersect(marked(NAME), marked(CAPITAL)))
    named = F.transform(known, lambda k: F.when(F.size(k) > 0, resolved(k)).otherwise(text))[0]
    return F.translate(F.when(text.contains(NAME) & text.contains(CAPITAL), named).otherwise(text), CAPITAL, "")


def canonical(table: DataFrame, key: str) -> DataFrame:
    """Rows (key, valued): words joined by blanks, with a mark before each value that a template leaves open.

    Each step is a projection of its own, since steps that use a text more than once would
    otherwise repeat all steps before them.
    """
    text = F.coalesce("text", F.lit(""))
    has_digits = text.rlike("[0-9]")
    text = F.translate(text, NUMBER + NAME + UNIT + POINT + CAPITAL, "     ")
    text = F.when(has_digits, F.regexp_replace(text, "(?<=[0-9])[.,:/](?=[0-9])", POINT)).otherwise(text)
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?<![0-9] )(?=\p{Lu}\p{Ll})", CAPITAL)
    text = F.regexp_replace(text, rf"(?<=[\p{{L}},] ){CAPITAL}", NAME)
    texts = table.select(key, has_digits.alias("has_digits"), F.lower(text).alias("valued"))

    text = F.col("valued")
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    texts = texts.withColumn("valued", F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}\x01-\x05]+", " ")))
    texts = texts.withColumn("valued", _names_at_starts(text))
    marked = F.regexp_replace(text, rf"(?<=[0-9] )(?=(?:{'|'.join(UNITS)})(?: |$))", UNIT)
    marked = F.regexp_replace(marked, r"(?<![^ ])(?=[0-9][0-9\x04]*(?: |$))", NUMBER)
    return texts.select(key, F.when(F.col("has_digits"), marked).otherwise(text).alias("valued"))


def template_windows(table: DataFrame, key: str, window: int = WINDOW) -> DataFrame:
    """Rows (key, n_windows, place, template, slots): the hash of every template window and the
    values in its slots; windows with names have a second row, where names are plain words. A text
    with fewer words has one shorter window, a text without words none."""
    texts = canonical(table, key)
    has_slots, has_names = F.col("valued").rlike(r"[\x01-\x03]"), F.col("valued").contains(NAME)

    def bare(valued: Column) -> Column:
        return F.split(F.regexp_replace(valued, r"([\x01-\x03])[^ ]*", "$1"), " ")

    unnamed = F.translate("valued", NAME, "")
    words = texts.select(
        key, F.when(has_slots, bare(F.col("valued"))).otherwise(F.split("valued", " ")).alias("words"),
        F.when(has_slots, F.split("valued", " ")).alias("values"),
        F.when(has_names, bare(unnamed)).alias("plain_words"), F.when(has_names, F.split(unnamed, " ")).alias("plain_values"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    no_slots = F.lit(None).cast("array<string>")

    def placed_window(i: Column, words: str, values: str | None) -> Column:
        slots = no_slots if values is None else F.filter(
            F.slice(values, i, window), lambda w: F.substring(w, 1, 1).isin(NUMBER, NAME, UNIT)
        )
        return F.struct(i.alias("place"), F.xxhash64(F.slice(words, i, window)).alias("template"), slots.alias("slots"))

    templates = F.transform(starts, lambda i: placed_window(i, "words", "values"))
    with_names = F.filter(starts, lambda i: F.array_contains(F.slice("words", i, window), NAME))
    windows = (
        F.when(F.col("words")[0] == "", None)
        .when(F.col("values").isNull(), F.transform(starts, lambda i: placed_window(i, "words", None)))
        .when(F.col("plain_words").isNull(), templates)
        .otherwise(F.concat(templates, F.transform(with_names, lambda i: placed_window(i, "plain_words", "plain_values"))))
    )
    # the plain explode would first compute all windows once more, to see whether there are any
    placed = words.select(key, F.size("words").alias("n_words"), F.explode_outer(windows).alias("w"))
    n_windows = F.greatest(F.lit(1), F.col("n_words") - window + 1).alias("n_windows")
    return placed.where("w is not null").select(key, n_windows, (F.col("w.place") - 1).alias("place"), "w.template", "w.slots")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """Rows (doc_id, item_id, share, first_word): each benchmark item that a document holds,
    the share of its windows found there, and the word of the document where it begins.

    Empty tables, and texts that are NULL or have no words, give no rows.
    """
    items = settled(template_windows(benchmark.select("item_id", "text"), "item_id", window), "benchmark-windows")
    items = items.select(
        "item_id", "template", F.col("n_windows").alias("item_windows"), F.col("place").alias("item_place"),
        F.col("slots").alias("item_slots"), F.coalesce(F.size("slots") == window, F.lit(False)).alias("open"),
    )
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    met = template_windows(docs.select("doc_id", "text"), "doc_id", window).drop("n_windows").join(items, "template")
    # a window of nothing but values says nothing unless they are the same
    met = met.where(~F.col("open") | (F.col("slots") == F.col("item_slots")))
    # one pair (item's value, document's value) for each slot of the aligned windows
    pairs = F.coalesce(
        F.zip_with("item_slots", "slots", lambda a, b: F.struct(a.alias("item"), b.alias("doc"))),
        F.expr("cast(array() as array<struct<item: string, doc: string>>)"),
    )
    aligned = met.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("first_word")).agg(
        F.collect_set("item_place").alias("found"), F.first("item_windows").alias("item_windows"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    agree = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))
    # each of the item's windows counts once, however often the document repeats it
    near = Window.partitionBy("doc_id", "item_id").orderBy("first_word").rangeBetween(0, MAX_SHIFT)
    share = F.size(F.array_distinct(F.flatten(F.collect_list("found").over(near)))) / F.col("item_windows")
    chains = aligned.where(agree).select("doc_id", "item_id", "first_word", share.alias("share")).where(F.col("share") >= min_share)
    best = chains.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", (-F.col("first_word")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", "best.share", (-F.col("best.back")).alias("first_word"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark, window, min_share)
    return docs.join(settled(leaks.select("doc_id").distinct(), "leaking-documents"), "doc_id", "left_anti").select(docs.columns)
