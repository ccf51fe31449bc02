import re
from random import Random

import pytest
from pyspark.sql import functions as F

from trialframe.llm import decontamination, personal_data, repeated_lines, toxicity
from trialframe.llm.quality import score_quality, train_quality_model
from trialframe.llm.spans import add_disjoint

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def selector(spark):
    return personal_data.SpanSelector(spark)


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(c) * 2, 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_a_scan_with_plain_patterns(texts, selector):
    # made-up addresses and numbers, with edge cases of each format
    samples = [
        "é mail a.b@c.d_e@f.gh and x@y, +1 (555) 010-9999.", "1.2.3.4.5.6.7.8 256.1.1.1 007.1.1.1 1.2.3", "", None, "a" * 50_000,
        "4111 1111 1111 1111 4111-1111-1111-1112", "+1 23 +1234567890123456 +49 30 1234567", "a@b.c" * 300, "1." * 5000 + "9",
    ]
    found = personal_data.find_personal_data(texts(list(enumerate(samples))), selector)
    for row in found.select("doc_id", "text", "base_spans").collect():
        text = row.text or ""
        wanted = [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s) for s in row.base_spans] == wanted, text[:60]


def test_redaction_hides_base_spans_and_secrets_only(texts, selector):
    # made-up address and password
    docs = texts([(1, "Write to jo@example.org, password=9f8e7d6c5b4a3f2e1d now."), (2, "Version 12.5 of 2024-01-02."), (3, None)])
    rows = {r.doc_id: r for r in personal_data.redact(docs, selector).collect()}
    assert rows[1].text == "Write to [EMAIL], [ASSIGNMENT] now." and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == "Version 12.5 of 2024-01-02." and rows[3].text is None and rows[3].spans == "x"


def test_long_secrets_are_redacted_to_their_end(texts, selector):
    # made-up secrets
    long = "9f8E7d6c5B4a3f2e1dQz" * 40
    rows = {r.doc_id: r.text for r in personal_data.redact(texts([(1, f"the {long} end"), (2, f"the password={long} end")]), selector).collect()}
    assert rows == {1: "the [TOKEN] end", 2: "the [ASSIGNMENT] end"}


def test_plain_numbers_are_redacted_after_a_hint(texts, selector):
    # made-up account and passport numbers
    docs = texts([(1, "My account no. 12345678 is new."), (2, "Her passport number is 123456789."), (3, "We counted the 12345678 stars.")])
    rows = {r.doc_id: r.text for r in personal_data.redact(docs, selector).collect()}
    assert "12345678" not in rows[1] and "123456789" not in rows[2] and rows[3] == "We counted the 12345678 stars."


def test_every_number_of_a_list_is_redacted(texts, selector):
    # made-up account numbers
    numbers = [str(12345678 + 7654321 * i) for i in range(10)]
    docs = texts([(1, "account numbers " + " ".join(numbers) + " end"), (2, "account no. " + ", ".join(numbers) + " end"), (3, "pages " + " ".join(numbers))])
    rows = {r.doc_id: r.text for r in personal_data.redact(docs, selector).collect()}
    assert rows == {
        1: "account numbers " + " ".join(["[NUMBER]"] * 10) + " end", 2: "account no. " + ", ".join(["[NUMBER]"] * 10) + " end",
        3: "pages " + " ".join(numbers),
    }


def test_disjoint_spans_equal_a_direct_comparison(spark):
    draw = Random(5)

    def some(kind, n):
        return [(kind, start, start + draw.randint(1, 6)) for start in (draw.randrange(60) for _ in range(n))]

    rows = [(some("a", draw.randrange(9)), some("b", draw.randrange(9))) for _ in range(200)]
    kind = "array<struct<kind: string, start: int, end: int>>"
    found = spark.createDataFrame(rows, f"x {kind}, y {kind}").select("x", "y", add_disjoint(F.col("x"), F.col("y")).alias("both"))
    for row in found.collect():
        assert row.both == row.x + [m for m in row.y if not any(s.start < m.end and m.start < s.end for s in row.x)]


def test_texts_with_very_many_addresses(spark, texts, selector):
    # made-up addresses, far apart and deep inside a long text
    n = 60_000
    text = " ".join(f"é{i} jo{i}@example.org" for i in range(n))
    row = personal_data.redact(texts([(1, text)]), selector).first()
    assert row.text == " ".join(f"é{i} [EMAIL]" for i in range(n))


def test_benchmark_items_are_found_with_other_numbers_and_names(spark, texts):
    item = "a train with Anna leaves at 12.5 km from town and Anna waits 30 minutes for the next train home"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    docs = texts([
        (1, "Some words before. " + item + " and after."),
        (2, item.replace("Anna", "Berta").replace("12.5", "7").replace("30", "45")),
        (3, item.replace("with Anna", "with Berta")),  # one name became two
        (4, "nothing of that kind is written in here at all"), (5, None), (6, ""),
    ])
    leaks = decontamination.benchmark_leaks(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(1, 1), (2, 1)]
    assert sorted(r.doc_id for r in decontamination.remove_leaks(docs, benchmark).collect()) == [3, 4, 5, 6]


@pytest.mark.parametrize("item", ["小明有5个苹果，又买了3个。", "東京の人口は何人ですか"])
def test_benchmark_items_without_spaces_are_found_in_longer_texts(spark, texts, item):
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = texts([(1, f"今天我们学习数学{item}请回答问题"), (2, "今天我们学习数学请回答问题")])
    assert [r.doc_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()] == [1]


def test_benchmark_names_are_found_at_sentence_starts_and_in_other_case(spark, texts):
    apples = "Anna has 5 apples. Anna buys 3 more. How many apples has Anna?"
    nouns = "Der Hund und die Katze sehen im Garten den Vogel und das Haus mit dem Baum"
    benchmark = spark.createDataFrame([(1, apples), (2, nouns), (3, nouns.lower().replace("hund", "esel"))], "item_id long, text string")
    docs = texts([
        (1, apples.replace("Anna", "Berta").replace("5", "8")), (2, "before " + apples.lower()), (3, nouns.lower()),
        (4, "Once more. " + nouns.replace("Hund", "Esel")), (5, "We met Der and Anna. " + nouns + " and " + apples),
    ])
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert {(1, 1), (2, 1), (3, 2), (4, 2), (4, 3), (5, 1), (5, 2)} <= found


def test_repeated_windows_and_plain_numbers_are_no_leak(spark, texts):
    counted = "Write down " + " ".join(str(n) for n in range(3, 14))
    benchmark = spark.createDataFrame([(1, "how many apples are left in the red basket"), (2, counted)], "item_id long, text string")
    docs = texts([
        (1, "how many apples are left " * 5), (2, " ".join(str(n * n) for n in range(40, 90))), (3, "now " + counted + " please"),
        (4, "so how many apples are left in the red basket " * 2), (4, "so how many apples are left in the red basket " * 2),
    ])
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.first_word) for r in found) == [(3, 2, 1.0, 1), (4, 1, 1.0, 1)]


def test_repeated_passages_go_and_short_lines_stay(texts):
    passage = " ".join(f"word{i}" for i in range(60))
    half = passage.split("word30")
    docs = texts([
        (1, f"All rights reserved.\n{passage}\nend"), (2, f"All rights reserved.\nbegin\n{passage.upper()}\nfin"),
        (3, f"other\n{half[0]}\nword30{half[1]}"), (4, f"new\n{half[0]}\nword30{half[1]}\nlast"), (5, None), (6, ""),
    ])
    rows = {r.doc_id: r for r in repeated_lines.remove_repeats(docs).collect()}
    assert rows[1].removed == [] and rows[3].text == "other\n" and rows[5].text is None and rows[6].text == ""
    assert rows[2].text == "All rights reserved.\nbegin\nfin"
    start, end, kept = rows[2].removed[0]
    assert (docs.where("doc_id = 2").first().text[start:end], kept) == (passage.upper(), 1)
    assert rows[4].text == "new\nlast" and [r.kept_doc_id for r in rows[4].removed] == [1]


def test_a_passage_that_begins_and_ends_within_lines_goes(texts):
    passage = " ".join(f"Sentence {i} has exactly six words." for i in range(9))
    docs = texts([(1, f"One beginning. {passage} One finish."), (2, f"Other start. {passage} Other end.\nlast"), (3, f"Third. {passage}\nlast")])
    rows = {r.doc_id: r for r in repeated_lines.remove_repeats(docs).collect()}
    assert rows[1].removed == [] and rows[2].text == "Other start. Other end.\nlast" and rows[3].text == "Third. \nlast"
    assert {r.kept_doc_id for r in rows[2].removed} == {1}


@pytest.mark.parametrize("clause", ["今天天气很好我们去公园散步吧，", "วันนี้อากาศดีมากเราไปเดินเล่นกัน "])
def test_passages_without_spaces_between_words_go(texts, clause):
    passage = "".join(f"{i}{clause}" for i in range(6))
    docs = texts([(1, f"one\n{passage}\nend"), (2, f"two\n{passage}\nfin"), (3, f"three\n{clause}"), (4, f"four\n{clause}")])
    rows = {r.doc_id: r for r in repeated_lines.remove_repeats(docs).collect()}
    assert rows[2].text.split() == ["two", "fin"] and not rows[1].removed and not rows[4].removed


def test_short_repeats_side_by_side_are_no_passage(texts):
    parts = [" ".join(f"{name}{i}" for i in range(30)) + "." for name in "abc"]
    docs = texts([(1, f"{parts[0]}\nx\n{parts[1]}"), (2, f"{parts[0]}\n{parts[1]}"), (3, " ".join([parts[2]] * 6))])
    rows = {r.doc_id: r for r in repeated_lines.remove_repeats(docs).collect()}
    assert rows[2].removed == [] and rows[3].text == " ".join([parts[2]] * 2) + " "


def test_classifiers_separate_held_out_texts(spark, texts):
    # made-up texts: every fourth is shouted and repeats itself, every third insults its reader
    words = "the river runs slowly past old mills and green fields where people walk".split()

    def text(i):
        plain = [words[(i * k + k) % len(words)] for k in range(1, 30)]
        plain += ["you", "idiot"] if i % 3 == 0 else ["you", "friend"]
        return " ".join(plain) if i % 4 else "BUY!! NOW!! " * 15

    docs = texts([(i, text(i)) for i in range(400)] + [(400, None), (401, "")])
    training = docs.where("doc_id < 300").select("doc_id", "text", (F.col("doc_id") % 4 > 0).cast("int").alias("label"))
    scored = score_quality(docs, train_quality_model(training)).where("doc_id >= 300").collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 4 > 0) for r in scored if r.doc_id < 400)
    assert all(0 <= r.quality_score <= 1 for r in scored)

    insults = training.withColumn("label", ((F.col("doc_id") % 3 == 0) & (F.col("doc_id") % 4 > 0)).cast("int"))
    model = toxicity.train_toxicity_model(insults)
    kept = {r.doc_id for r in toxicity.remove_toxic(docs, model).collect()}
    assert kept == {i for i in range(402) if i >= 400 or i % 3 or i % 4 == 0}


def test_classifiers_without_labels_give_one_score(spark, texts):
    empty = texts([]).selectExpr("doc_id", "text", "1 as label")
    docs = texts([(1, "some text"), (2, None)])
    assert {r.quality_score for r in score_quality(docs, train_quality_model(empty)).collect()} == {0.5}
    assert {r.toxicity_score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_model(empty)).collect()} == {0.0}
