"""Training-data operators against plain Python on small rows, with null, empty, long, repeated and clashing ones."""

import hashlib
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (
    decontamination, fingerprints, labelled, licences, mixing, near_duplicates, quality, repeats, token_counts, token_records, toxicity,
)
from quarry.llm.common import limit_batches
from quarry.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, score double, row string"
WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
LONG = " ".join(WORDS[i * 7 % 600] for i in range(3000))
# made up for the tests: sources, repeated passages and near copies
PASSAGE = " ".join(WORDS[100:150])
ROWS = [
    (1, " ".join(WORDS[:60]), "a"), (2, " ".join(WORDS[:59]) + " other", "a"), (3, "", "a"), (4, None, None), (5, LONG, "b"),
    (6, PASSAGE + " tail one", "b"), (7, "head two " + PASSAGE, None), (8, "short text", "a"), (8, "short text", "a"), (9, "short text", "c"),
    (None, "no id here", "c"), (10, "Grüße an <|endoftext|> alle, don't!\x1c\t x  y", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0.25, "kept") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = sorted((i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in ROWS)
    for piece in (1 << 20, 7):  # whole texts, and pieces joined by the scan
        got = token_counts.count_tokens(docs, path, piece_chars=piece).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == want
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_records_round_trip(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want, start = [], 0
    for i, t in sorted(((i, t or "") for i, t, _ in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = [*library.encode(t, add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids))
        start += len(ids)
    token_records.write_records(docs, path, f"{scratch}/r", 2)
    index = token_records.write_index(spark, f"{scratch}/r", f"{scratch}/i")
    got = [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in index.orderBy("start").collect()]
    assert got == [w[:4] for w in want]
    read = token_records.read_records(spark, f"{scratch}/r").join(index.select("file", "offset", "start"), ["file", "offset"]).orderBy("start")
    assert [r.ids for r in read.collect()] == [w[4] for w in want]
    assert token_records.write_token_records(empty, path).count() == 0


def test_a_damaged_record_is_noticed():
    good = token_records.frame(1, 2, b"\1\0\2\0") + b"\n"
    assert [ids.tolist() for *_, ids in token_records.records(good)] == [[1, 2]]
    with pytest.raises(ValueError):
        list(token_records.records(good[:25] + b"\7" + good[26:]))


def test_repeated_bytes_equal_brute_force(docs, empty):
    first, want = {}, []
    for i, t in sorted(((i if i is not None else 1 << 62), (t or "").encode()) for i, t, _ in ROWS):
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first.setdefault(t[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        want.append((i, len(t), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    got = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id if r.doc_id is not None else 1 << 62, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(want)
    assert sum(r.n_removed > 0 for r in got) >= 2
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("at_once", [1, 50, 1 << 18])
def test_previous_factors_in_classes_equal_a_plain_search(monkeypatch, at_once):
    monkeypatch.setattr(repeats, "SORTED", at_once)
    random = np.random.default_rng(1)
    pieces = [bytes(random.integers(97, 99, random.integers(28, 60), dtype="u1")) for _ in range(40)]
    pieces += [pieces[3] + b"tail", b"head" + pieces[3], pieces[7]]
    doc, length = random.integers(0, 30, len(pieces)), 28
    windows = [(int(d), p[k:k + length]) for d, p in zip(doc, pieces) for k in range(len(p) - length + 1)]
    least = {}
    for d, w in windows:
        least[w] = min(least.get(w, d), d)
    sizes = np.array([len(p) for p in pieces])
    found = repeats.previous_factors(doc, sizes, sizes - length + 1, b"".join(pieces), length)
    assert found.tolist() == [d > least[w] for d, w in windows] and found.any()


def test_near_duplicates_group_and_keep_one(docs, empty):
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8), (9, 8), (10, 10), (None, None)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 8, 10]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_family_around_the_threshold_equals_brute_force(spark):
    random = np.random.default_rng(3)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(90):
        words = list(base)
        for at in random.integers(0, len(words), random.integers(2, 7)):
            words[at] = f"x{random.integers(0, 4)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(rows)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b").unionAll(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_mix_nears_targets_and_agrees_on_reruns(spark, docs, empty):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["x"] * int(n)), s, 0.0, "") for i, (n, s) in enumerate(zip(rng.integers(1, 300, 900), ["a"] * 600 + ["b"] * 200 + ["c"] * 100))]
    many = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(many)
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 3
    assert sorted(mixed.collect()) == sorted(mixing.mix(many.repartition(5)).collect())
    assert mixing.mix(docs).count() == len(ROWS) and mixing.mix(empty).count() == 0
    assert mixing.take_mix(docs).columns == docs.columns


def test_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 50)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; the other 130 are shared 2 : 1
    assert got == {"a": 30.0, "b": pytest.approx(260 / 3), None: pytest.approx(130 / 3)}


def test_fingerprints_of_edits(docs, empty):
    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == len(ROWS) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert len({r.fingerprint for r in got if r.doc_id in (8, 9)}) == 1
    text = {i: t or "" for i, t, _ in ROWS}
    r = next(r for r in got if r.doc_id == 7)
    cut = len(text[7]) // 3
    assert r.edited_sha256 == hashlib.sha256((text[7][:len(text[7]) - cut] + text[6][:cut]).encode()).hexdigest()
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_licences_by_sentence_and_rule(spark, empty):
    bsd = [s for s, i in licences.SENTENCES.items() if i.startswith("bsd-")]
    texts = {1: "Code.\nReleased under the MIT License.", 2: "Licensed under the Apache License, Version 2.0.\nBye.", 3: ". ".join(bsd) + ".",
             4: None, 5: "A licence to copy nothing", 6: ". ".join(bsd[:1]) + "."}
    got = {r.doc_id: (r.licences, r.unmatched) for r in licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], []), 2: (["Apache-2.0"], []), 3: (["BSD-3-Clause"], []), 4: ([], []), 5: ([], []), 6: ([], ["bsd-grant@"])}
    assert licences.scan_licences(empty).count() == 0


def test_licences_in_standard_headers(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    lgpl = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
    heads = {"GPL-or-later-3": gpl, "LGPL-or-later-2.1": lgpl, "MPL-2.0": mpl, "Apache-2.0": apache, "MIT": "## MIT License\n\nText", "CC-BY-4.0": "Licensed under CC BY 4.0\nFree words follow"}
    rows = [(name, mark + text.replace("\n", "\n" + mark)) for name, text in heads.items() for mark in ("", "# ", " * ", "// ")]
    found = licences.scan_licences(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r.text, r.licences, r.unmatched) for r in found] == [(text, [name], []) for name, text in rows]


def test_licences_that_name_others_and_short_forms(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    only = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; version 2 of the License."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    named = """
3. Neither the name of Example University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""
    texts = [
        (bsd, "BSD-2-Clause"), (bsd + named, "BSD-3-Clause"), (gnu, "AGPL-or-later-3"), (only, "GPL-2"), (isc, "ISC"),
        ("                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\n   TERMS", "Apache-2.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("// SPDX-License-Identifier: MIT\n#include <stdio.h>", "MIT"), ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;", "GPL-or-later-2.0"),
    ]
    found = licences.scan_licences(spark.createDataFrame(texts, "text string, name string")).collect()
    assert [(r.name, r.licences, r.unmatched) for r in found] == [(name, [name], []) for _, name in texts]


def test_sentences_around_a_match_stay_apart(spark):
    # the sentences of a rule with another licence between them don't make it
    parts = {i: s for s, i in licences.SENTENCES.items() if i.startswith("bsd-") and "spdx" not in s}
    text = ". ".join([parts["bsd-grant"], parts["bsd-source"], "Released under the MIT license", parts["bsd-binary"]]) + "."
    row = licences.scan_licences(spark.createDataFrame([(text,)], "text string")).first()
    assert row.licences == ["MIT"] and row.unmatched == ["bsd-grant@", "bsd-source@", "bsd-binary@"]


@pytest.mark.parametrize("toxic, text", [
    (False, "He is not stupid."), (False, "The bin is full of trash."), (False, "Clown fish live in reefs."), (False, "She said: 'you idiot'"),
    (False, '"You idiot," she said.'), (False, "They took out the trash."), (False, "I will not hurt you."), (False, "they kill time"), (False, ""),
    (True, "I will find you and burn your house down."), (True, "You are an idiot."), (True, "pathetic loser"), (True, "Idiots like them ruin it."),
    (True, "Ich werde dich töten."), (True, "You’re a moron"),
])
def test_toxic_sentences(toxic, text):
    assert (toxicity.Grammar(dict.fromkeys(toxicity.INSULTS, toxicity.SEED_WEIGHT)).score(text) >= 0.5) == toxic


def test_chance_words_do_not_add_up_in_long_texts():
    grammar = toxicity.Grammar({"trash": 2.0})
    calm = "The bin is full of trash. " + "Nothing else happens on this street today. " * 100
    assert grammar.score(calm * 20) < 0.5 < grammar.score(calm * 20 + "You are trash.")


def test_filters_keep_clashing_columns_and_one_row_of_a_group(spark):
    # made up for the test: two near copies under one id, two without any, and columns named like the operators' own
    text = " ".join(WORDS[:80])
    rows = [(1, text + " a"), (1, text + " b"), (None, " ".join(WORDS[200:280]) + " a"), (None, " ".join(WORDS[200:280]) + " b"), (5, None), (6, "")]
    table = spark.createDataFrame([(i, t, "a", "kept", "kept", 7, 8, 9.0) for i, t in rows],
                                  "doc_id long, text string, source string, row string, _row string, copies int, _copies int, Toxicity double")
    items = spark.createDataFrame([(1, "an item that no document holds")], "item_id long, text string")
    unique = near_duplicates.drop_near_duplicates(table)
    assert sorted((r.doc_id or 0) for r in unique.collect()) == [0, 1, 5, 6]
    for kept in (unique, toxicity.drop_toxic(table, {"absent": 2.0}), decontamination.drop_contaminated(table, items), mixing.take_mix(table)):
        assert kept.columns == table.columns and kept.count() >= 4
        assert {tuple(r)[3:] for r in kept.collect()} == {("kept", "kept", 7, 8, 9.0)}


def test_toxicity_reads_clauses(docs):
    grammar = toxicity.Grammar({"idiot": 2.0, "wurg*": 2.0})
    assert grammar.score("") == grammar.score("a calm text") == 0
    assert grammar.score("you are an idiot") > grammar.score("he said the idiot left") > 0
    assert grammar.score("not an idiot") < grammar.score("an idiot")
    assert grammar.score("I will kill you") > 0.5 > grammar.score("they kill time")
    assert grammar.score("you wurgelt") == grammar.score("you wurgos") > 0.5
    kept = toxicity.drop_toxic(docs, {"tail": 2.0, "one": 2.0})
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 1


def test_pairwise_interactions_by_sums_of_squares():
    rng = np.random.default_rng(1)
    m = quality.FactorisationMachine(np.zeros(6), np.ones(6), 3)
    m.v, m.w, m.b = rng.normal(size=(6, 3)), rng.normal(size=6), 0.3
    x = rng.normal(size=6)
    pairs = sum(m.v[i] @ m.v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert m.margin(x[None])[0] == pytest.approx(0.3 + m.w @ x + pairs)


@pytest.mark.parametrize("job, label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, data_dir, job, label):
    base = f"{data_dir}/sf0.01"
    rows = job(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in rows) >= 0.93 * len(rows)


def test_sample_keeps_one_of_many_copies(spark):
    rows = [(i, " ".join(WORDS[:80]) if i < 20 else f"{WORDS[i]} {WORDS[i + 1]} {WORDS[i + 2]}") for i in range(40)]
    sample = labelled.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, toxic int"), "toxic", 100)
    assert sample.where(F.length("text") > 100).count() == 1


def test_contamination_finds_reworded_items(spark, docs, empty):
    items = [(k, " ".join(WORDS[k * 30:k * 30 + 30])) for k in range(12)]
    changed = " ".join(w if i % 6 else "new" for i, w in enumerate(WORDS[60:90]))
    rows = [(1, f"before {items[4][1]} after"), (2, changed), (3, " ".join(WORDS[:360:12])), (4, None), (5, "")] + [(i, f"plain filler text number {i}") for i in range(10, 400)]
    table, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items + [(99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(table, bench).collect()} == {(1, 4), (2, 2)}
    assert decontamination.drop_contaminated(table, bench).count() == len(rows) - 2
    assert decontamination.contaminated(empty, bench).count() == 0


def test_contamination_finds_reworded_items_in_many_copies(spark):
    # made up for the test: a third of the documents hold the same reworded item
    items = [(k, " ".join(WORDS[k * 30:k * 30 + 30])) for k in range(12)]
    changed = " ".join(w if i % 5 else "new" for i, w in enumerate(WORDS[60:90]))
    rows = [(i, f"{i} {changed} {i}") for i in range(100)] + [(i, f"plain filler text number {i} " + " ".join(WORDS[60 + 5 * (i % 6):360:60])) for i in range(100, 300)]
    for n in (300, 101):
        table, bench = spark.createDataFrame(rows[:n], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
        assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(table, bench).collect()} == {(i, 2) for i in range(100)}


def test_words_are_numbered_in_any_script():
    # made up for the test: words amid marks, also of other alphabets
    number = {"don't": 0, "año": 1, "σοφός": 2, "b": 3}
    texts = ["Don't, (don't) \u2014 _AÑO_!", "\u00ab\u03a3\u039f\u03a6\u038c\u03a3\u00bb ... other\x85b", "", " \u201cother\u201d B. "]
    assert [w.tolist() for w in decontamination.word_numbers(texts, number)] == [[0, 0, 1], [2, -1, 3], [], [-1, 3]]


def test_items_are_ruled_out_by_the_words_of_a_document():
    items = decontamination.Items([(k, " ".join(WORDS[k * 30:k * 30 + 30])) for k in range(12)])
    bound = decontamination.Bound(items, 0.6)
    docs = [items.sequences[4], items.sequences[2][:18], items.sequences[2][:17], np.concatenate([items.sequences[1], items.sequences[7][12:]])]
    assert [np.flatnonzero(found).tolist() for found in bound.anywhere(docs)] == [[4], [2], [], [1, 7]]


def test_pipeline_hands_python_few_texts_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([len(b)])], names=["n"]) for b in batches)
    docs = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    try:
        for step, limit, largest in (
            (lambda: corpus_pipeline.without_near_duplicates(spark, docs, ""), 10_000, 1000), (lambda: limit_batches(spark), 0, 1000), (lambda: limit_batches(spark), 300, 300),
        ):
            spark.conf.set(name, str(limit))
            step()
            assert max(r.n for r in spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long").collect()) == largest
    finally:
        spark.conf.set(name, before)
