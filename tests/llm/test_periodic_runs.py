import random

import numpy as np
import pytest

from trialframe.llm.periodic_runs import collapse_runs, find_runs


def every_run(words, min_length, min_periods):
    """Compares the words with themselves at each distance in turn."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(min_length, min_periods * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (1, 3)])
def test_runs_equal_a_direct_search(limits):
    draw = random.Random(5)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 6)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert [*map(tuple, find_runs(np.array(words, np.int64), *limits).tolist())] == every_run(words, *limits)


def test_odd_texts_and_clashing_columns(texts):
    long = "so it goes " * 30_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "go on go on"), (5, "on and on and on and on and\non stop"), (5, "la " * 6), (5, "la " * 6), (6, long)]
    docs = texts(rows).withColumnRenamed("spans", "found").withColumnRenamed("source", "runs")
    result = collapse_runs(docs)
    assert sorted(result.columns) == sorted([*docs.columns, "collapsed"])
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.found) for r in result.collect())
    assert got == [
        (1, [], "", "x"), (2, [], "", "x"), (3, [], "", "x"), (4, [], "go on go on", "x"),
        (5, [(0, 6, 1)], "la", "x"), (5, [(0, 6, 1)], "la", "x"), (5, [(0, 9, 2)], "on and stop", "x"),
        (6, [(0, 90_000, 3)], "so it goes", "x"),
    ]
    assert collapse_runs(texts([])).count() == 0
