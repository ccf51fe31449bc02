import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trialframe.llm import bpe, personal_data, sharding, simhash, sketch
from trialframe.llm.components import components
from trialframe.llm.web_archive import read_archives, write_archives


def groups_by_brute_force(prints):
    """Smallest id reachable over links of at most four bits."""
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in prints.items():
        for j, b in prints.items():
            if i < j and (a ^ b).bit_count() <= 4:
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: top(i) for i in prints}


def test_all_links_within_four_bits_are_found(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for bits in range(1, 7):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = {(r.a, r.b) for r in simhash.linked_fingerprints(spark.createDataFrame(signed, "simhash long")).collect()}
    wanted = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert found == wanted


def test_groups_equal_brute_force(texts):
    draw = random.Random(8)
    base = [draw.choice("abcdefghij") * 3 + str(i % 37) for i in range(400)]
    rows = [(1, None), (2, ""), (3, "one two"), (4, "ONE two"), (5, " ".join(base)), (5, " ".join(base))]
    for i in range(6, 40):
        words = list(base) if i % 2 else [draw.choice(base) for _ in range(300)]
        for _ in range(i % 5):
            words[draw.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))
    found = simhash.near_duplicate_groups(texts(rows)).collect()
    wanted = groups_by_brute_force({i: simhash.fingerprint(t) for i, t in rows})
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, wanted[i]) for i, _ in rows)
    kept = [r.doc_id for r in simhash.keep_one_per_group(texts(rows)).collect()]
    assert set(kept) == set(wanted.values())
    assert simhash.near_duplicate_groups(texts([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 91), (91, 90), (7, 7)], "left long, right long")
    assert {(r.node, r.component) for r in components(links).collect()} == {*((i, 1) for i in range(1, 41)), (90, 90), (91, 90)}


@pytest.mark.parametrize("n", [0, 5, 1003])
def test_shards_are_even_and_slots_have_no_gap(texts, n):
    placed = sharding.assign_shards(texts([(i * 7, None if i % 50 == 0 else "é" * (i % 91)) for i in range(n)]), 16).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == n and max(sizes.values(), default=0) - min((sizes[s] for s in range(16)), default=0) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(sizes[s])) for s in sizes)


def test_sources_with_a_long_common_beginning_are_told_apart(spark):
    sources = [f"https://example.org/archive/{i:02d}" for i in range(32)]
    rows = spark.createDataFrame([(s, None if i else "") for s in sources for i in range(5)], "source string, lang string")
    levels = sharding.text_levels(rows.select("source", F.coalesce("lang", F.lit("")).alias("lang")), ["source", "lang"], 160)
    placed = {(r.source, r.level, r.other) for r in rows.fillna("").select("source", levels["source"].alias("level"), levels["lang"].alias("other")).collect()}
    assert placed == {(s, i // 2, 0) for i, s in enumerate(sources)}


def test_curve_visits_neighbouring_cells():
    cells = sharding.hilbert_cells(3)
    assert len({c[:3] for c in cells}) == 512
    assert all(sum(abs(p - q) for p, q in zip(a[:3], b[:3])) == 1 for a, b in zip(cells, cells[1:]))


def test_archives_give_back_every_page(spark):
    long = "<p>" + "text é " * 300
    pages = [(1, "http://a.example/ b\r\n", long), (2, None, long), (3, "http://c.example", "short"), (4, "u", "short"), (5, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = {r.page_id: r for r in read_archives(write_archives(table)).collect()}
    assert {i: r.record_type for i, r in rows.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert rows[1].refers_to == 2 and rows[1].payload is None and rows[1].payload_bytes == len(long.encode())
    assert all(rows[i].payload == (html or "").encode() for i, _, html in pages if i != 1)
    assert read_archives(write_archives(table.limit(0))).count() == 0


def test_sketches_estimate_containment_and_merge():
    draw, one = random.Random(2), sketch.Sketcher()
    words = [f"w{draw.randrange(10**6)}" for _ in range(20_000)]
    whole, part = one.sketch(" ".join(words)), one.sketch(" ".join(words[3000:5000]))
    assert sketch.containment(whole, part) > 0.97
    assert abs(sketch.containment(one.sketch(" ".join(words[:4000])), one.sketch(" ".join(words[2000:6000]))) - 0.5) < 0.06
    assert sketch.containment(one.sketch(""), one.sketch(" ")) == 1 and sketch.containment(one.sketch(""), whole) == 0
    assert sketch.from_text(sketch.to_text(whole)).tolist() == whole.tolist()


@pytest.mark.parametrize("ids", [[], [4], [1, 2], [*range(0, 400, 3), 10**12]])
def test_next_document_is_the_next_smaller_id(texts, ids):
    rows = sketch.with_next_document(texts([(i, f"t{i}") for i in ids]), ["text"]).collect()
    down = sorted(ids, reverse=True)
    assert {r.doc_id: r.next_text for r in rows} == {i: f"t{j}" for i, j in zip(down, down[1:] + down[:1])}
    assert len(rows) == len(ids)


def test_repeated_pages_get_a_record_each(spark):
    same, other = "x" * 1500, "y" * 1500
    rows = [(1, "u", same), (1, "u", same), (2, "u", same), (1, "u", other), (3, "u", other[:900]), (4, "u", other[:900])]
    found = read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (1, 1500, "response", None), (1, 1500, "revisit", 2), (1, 1500, "revisit", 2), (2, 1500, "response", None),
        (3, 900, "response", None), (4, 900, "response", None)]


def test_helper_columns_leave_the_callers_alone(spark, texts):
    names = ["features", "toxicity", "tokens", "base_spans", "more", "found_token", "slot"]
    docs = texts([(1, "mail jo@example.org now"), (2, None)]).withColumns({n: F.lit(n) for n in names})
    redacted = personal_data.redact(docs)
    coded = bpe.encode_and_decode(redacted)
    assert [tuple(r[n] for n in names) for r in coded.collect()] == [tuple(names)] * 2
    assert {r.text for r in redacted.collect()} == {"mail [EMAIL] now", None}


def test_equal_rows_are_near_duplicates_and_share_a_shard(spark, texts):
    words = [f"word{i}" for i in range(40)]
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[::-1])), (4, None), (4, None)]
    docs = texts(rows)
    assert sorted((r.doc_id, r.text) for r in simhash.keep_one_per_group(docs).collect()) == [(1, rows[0][1]), (3, rows[3][1]), (4, None)]
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "shards")
    sharding.write_shards(docs, folder, 2)
    written = spark.read.parquet(folder)
    assert sorted((r.doc_id, r.text or "") for r in written.collect()) == sorted((i, t or "") for i, t in rows)
    assert written.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
