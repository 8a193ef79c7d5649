"""The dataset manifest against a plain tree built in memory."""

import hashlib

import pytest

from quarry.llm import manifest


def node(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests, fanout):
    """All levels of a tree from its leaves."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([node(*levels[-1][k:k + fanout]) for k in range(0, len(levels[-1]), fanout)])
    return levels


def siblings(levels, place, fanout):
    out = []
    for level in levels[:-1]:
        first = place // fanout * fanout
        out += [d for k, d in enumerate(level[first:first + fanout], first) if k != place]
        place //= fanout
    return out


def leaf(*values):
    return node("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows, fanout):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees[lang] = own, tree([leaf(*r[:5]) for r in own], fanout)
    top = tree([trees[x][1][-1][0] for x in langs], fanout)
    root, out = top[-1][0], []
    for at, lang in enumerate(langs):
        own, levels = trees[lang]
        for k, r in enumerate(own):
            proof = siblings(levels, k, fanout) + siblings(top, at, fanout)
            out.append((r[0], levels[0][k], levels[-1][0], root, node(*proof), r[3] == r[5]))
    return out


@pytest.mark.parametrize(("fanout", "width"), [(2, 4), (2, 1024), (3, 9), (5, 4)])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, fanout, width):
    monkeypatch.setattr(manifest, "WIDTH", width)  # small pages, so that a proof passes several
    texts = ["", None, "grün", "x" * 5000, "same", "a:b-1"]
    rows = [(k, None if k % 5 == 0 else "s", "en" if k % 3 else None, k, texts[k % 6], k + (k % 7 == 0)) for k in range(1, 60)]
    rows += [(100, "s", "lone", 4, "one leaf", 4), (7, "s", "en", 1, "repeated id", 1), (None, None, "de", None, None, None), (None, None, "de", None, None, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, seen long, digest string")
    got = manifest.audit(docs, {"n_chars": "seen"}, fanout).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=str) == sorted(expected(rows, fanout), key=str)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_no_documents_have_no_manifest(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.audit(empty, {}).collect() == []


def test_one_document_is_its_own_root(spark):
    one = spark.createDataFrame([(1, "s", "en", 2, "ab")], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest.audit(one, {}).first()
    assert row.leaf == row.subroot == row.root == leaf(1, "s", "en", 2, "ab") and row.proof_sha256 == node("") and row.verified
