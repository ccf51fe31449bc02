import random

from trialframe.llm.repeated_lines import MIN_WORDS, remove_repeats


def repeated_words(texts):
    """Words covered by a run of MIN_WORDS that an earlier document holds as well, by direct search."""
    seen, found = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.lower().split()
        runs = [tuple(words[i:i + MIN_WORDS]) for i in range(len(words) - MIN_WORDS + 1)]
        found[doc_id] = sorted({i + k for i, run in enumerate(runs) if run in seen for k in range(MIN_WORDS)})
        seen.update(runs)
    return found


def test_removed_words_equal_a_direct_search(texts):
    draw = random.Random(4)

    def fresh(n):
        return [f"w{draw.randrange(5000)}" for _ in range(n)]

    passages = [fresh(n) for n in (30, 45, 49, 50, 51, 60, 75, 120, 300)]
    made = {}
    for doc_id in range(150):
        words = fresh(draw.randrange(80))
        for passage in draw.sample(passages, draw.randrange(3)):
            words += passage + fresh(draw.randint(1, 40))
        made[doc_id] = "".join(w.upper() + draw.choice([" ", "\n", ", ", "  "]) if draw.random() < 0.1 else w + " " for w in words).replace(",", "")
    rows = {r.doc_id: r for r in remove_repeats(texts([*made.items(), (900, None)])).collect()}
    for doc_id, wanted in repeated_words(made).items():
        text, at, found = made[doc_id], 0, []
        for n, word in enumerate(text.split()):
            at = text.index(word, at)
            if any(s.start <= at < s.end for s in rows[doc_id].removed):
                found.append(n)
            at += len(word)
        assert found == wanted, doc_id
        assert len(rows[doc_id].text.split()) == len(text.split()) - len(wanted)
    assert any(r.removed for r in rows.values()) and rows[900].text is None


def test_repeated_ids_and_clashing_columns(texts):
    passage = " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"other{i}" for i in range(90))
    docs = texts([(1, passage), (2, f"a {passage} b"), (2, other), (2, other), (3, "")]).withColumnRenamed("spans", "units").withColumnRenamed("source", "result")
    found = remove_repeats(docs)
    assert sorted(found.columns) == sorted([*docs.columns, "removed"])
    assert sorted((r.doc_id, r.text, r.units) for r in found.collect()) == [(1, passage, "x"), (2, "a b", "x"), (2, other, "x"), (2, other, "x"), (3, "", "x")]
    assert remove_repeats(texts([])).count() == 0
