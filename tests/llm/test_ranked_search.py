"""Ranked search against scoring every document for every item."""

import math
import random
import re

import pytest

from quarry.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def every_score(docs, items, k):
    terms = [TERM.findall((t or "").translate(LOWER)) for _, t in docs]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    out = []
    for item, text in items:
        scored = []
        wanted = TERM.findall((text or "").translate(LOWER))
        df = {t: sum(t in d for d in terms) for t in wanted}
        for (doc, _), own in zip(docs, terms):
            score = 0
            for t in wanted:
                tf = own.count(t)
                if tf:
                    m = 100 - 75 + (75 * len(own) * n) // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("cells", "group", "block"), [(1 << 23, 16, 1 << 20), (4000, 3, 400)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, cells, group, block):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "GROUP", group)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["Grüße", "ÄB", "x-y", "don't"]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.1)), 63)] for _ in range(n))
    docs = [(k, text(draw.randint(1, 60))) for k in range(300)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, text(20_000)), (5, docs[5][1]), (500, docs[5][1]), (None, docs[5][1])]
    items = [(k, text(draw.randint(1, 12))) for k in range(40)] + [(50, None), (51, ""), (52, "w1 w1 w1 W1"), (53, "nowhere"), (54, docs[5][1])]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = ranked_search.best_documents(frame, asked).collect()
    assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got) == every_score(docs, items, 10)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []
    assert [r.doc_id for r in ranked_search.best_documents(docs, items).collect()] == [1]
