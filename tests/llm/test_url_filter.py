import math
import zlib
from collections import Counter

from trialframe.llm.url_filter import EDGE, ORDER, UNSEEN, judge_urls

RULES = {"shop/": "block", "good.shop/en/": "allow", "news.org/": "allow", "news.org/ads/": "block"}


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "kept", 3) for i, u in enumerate(urls)], "page_id long, url string, n string, path int")
    found = judge_urls(pages, RULES)
    assert sorted(found.columns) == ["host", "n", "page_id", "path", "rule", "url", "url_score", "verdict"]
    rows = sorted(found.collect(), key=lambda r: r.page_id)
    assert [r.page_id for r in rows] == list(range(len(urls))) and {r.n for r in rows} <= {"kept"}
    return rows


def test_rules(spark):
    expected = {
        "http://SHOP/x": ("shop", "/x", "shop/", "block"),
        "https://a.good.shop/en/1?q=/de/#t": ("a.good.shop", "/en/1", "good.shop/en/", "allow"),
        "https://good.shop/EN/1": ("good.shop", "/EN/1", "shop/", "block"),
        "x://news.org/ads/1": ("news.org", "/ads/1", "news.org/ads/", "block"),
        "x://w.news.org/://shop/": ("w.news.org", "/://shop/", "news.org/", "allow"),
    }
    unruled = {"http://shop": ("shop", ""), "http://fakenews.org/": ("fakenews.org", "/"), "shop/x": ("", ""), "http://É.x?/en": ("É.x", ""), None: ("", ""), "": ("", "")}
    rows = judged(spark, [*expected, *unruled])
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:5]] == [*expected.values()]
    assert [(r.host, r.path) for r in rows[5:]] == [*unruled.values()]
    assert all(r.rule is None and r.verdict in ("allow", "block") and r.url_score is not None for r in rows[5:])
    assert rows[7].url_score == rows[9].url_score == rows[10].url_score
    assert judged(spark, []) == []


def likelihood(text, known):
    """Log-likelihood per character, with counts looked up one by one."""
    edged = [EDGE * ORDER + t + EDGE for t in known]
    grams = Counter(e[i - k:i + 1] for e in edged for i in range(ORDER, len(e)) for k in range(ORDER + 1))
    total, text = 0, EDGE * ORDER + text + EDGE
    for i in range(ORDER, len(text)):
        chance = UNSEEN
        for k in range(ORDER + 1):
            after = [n for g, n in grams.items() if len(g) == k + 1 and g[:-1] == text[i - k:i]]
            if after:
                chance = (grams[text[i - k:i + 1]] + len(after) * chance) / (sum(after) + len(after))
        total += math.log(chance)
    return total / (len(text) - ORDER)


def test_scores_equal_a_direct_computation_and_tell_urls_apart(spark):
    good = [f"news.org/story/{i}/report" for i in range(40)]
    bad = [f"w{i}.shop/cheap/pills{i}" for i in range(40)]
    new = ["paper.net/story/77/report", "other.net/cheap/pills", "q"]
    # one page makes up a third of all rows, and one URL has a very common stretch
    rows = judged(spark, [f"http://{u}" for u in good + bad + new] + [f"http://{new[0]}"] * 40 + ["http://" + "ab" * 3000])
    learnt = [[u for u in urls if zlib.crc32(u.encode()) % 5] for urls in (good, bad)]
    for row, text in zip(rows[80:83], new):
        assert abs(row.url_score - (likelihood(text, learnt[0]) - likelihood(text, learnt[1]))) < 1e-5
    assert [r.verdict for r in rows[80:82]] == ["allow", "block"]
    assert {r.verdict for r in rows[83:123]} == {"allow"}
