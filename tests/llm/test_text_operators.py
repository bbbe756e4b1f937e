"""Operators on documents against brute force, round trips and held-out labels, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlens.llm import exact, licences, masked_lm, near, packing, pieces, quality, rollup
from transitlens.llm.encoding import WordEncoder
from transitlens.llm.shingles import shingle_sets
from transitlens.tables import read_table

DOCS = "doc_id long, text string, lang string, kept string"


def words(seed: int, count: int) -> list[str]:
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, count)]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null, empty and very long texts, repeated rows, copies, and a column that results also have."""
    base = words(1, 300)
    edited = [*base[:150], "other", *base[151:]]
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, " ".join(base)), (5, " ".join(base)), (6, " ".join(edited)), (6, " ".join(edited)),
        (7, " ".join(words(2, 30_000))), (8, "one two"), (9, "<|endoftext|> ΑΣ. It's 12.5 é…"), (10, "Released under the MIT License."),
    ]
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_and_the_persistent_index(spark, odd, none):
    index = exact.new_index_name()
    found = {r["doc_id"]: r for r in exact.deduplicate(odd, index, "a").collect()}
    assert found[1]["keep_id"] == 2 and found[1]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[4]["keep_id"] == 5 and not found[4]["kept"] and found[5]["kept"] and found[5]["group_size"] == 2
    before = spark.table(index).count()
    again = exact.deduplicate(odd, index, "a")
    assert spark.table(index).count() == before and again.where("kept").count() == exact.deduplicate(odd, index, "a").where("kept").count()
    later = {r["doc_id"]: r for r in exact.deduplicate(spark.createDataFrame([(20, "one two"), (21, "new")], "doc_id long, text string"), index, "b").collect()}
    assert later[20]["keep_id"] == 8 and not later[20]["kept"] and later[21]["kept"]
    left = exact.remaining(odd, exact.deduplicate(odd, exact.new_index_name(), "c"))
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 5, 6, 7, 8, 9, 10] and left.columns == odd.columns
    assert exact.deduplicate(none, exact.new_index_name(), "d").isEmpty()


def test_near_duplicates_on_odd_rows(odd, none):
    found = {r["doc_id"]: r["class_id"] for r in near.near_duplicates(odd).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9, 10: 10}
    assert near.near_duplicates(none).isEmpty() and near.one_of_each_class(odd).columns == odd.columns


def test_near_duplicates_against_all_pairs(spark):
    """A group whose members are alike in part only, so that no member is close to all."""
    base, random = words(3, 200), np.random.default_rng(4)
    texts = []
    for _ in range(120):
        text = list(base)
        for at in random.integers(0, 200, random.integers(0, 9)):
            text[at] = f"x{random.integers(1 << 30)}"
        texts.append(" ".join(text))
    elements, ends = shingle_sets(pa.array(texts))
    sets = [set(elements[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
    root = list(range(120))
    for _ in range(120):
        new = [min(root[j] for j in range(120) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in range(120)]
        if new == root:
            break
        root = new
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(root))


def test_shingles_ignore_typography_and_case():
    """Made-up copies that differ in quotes, dashes, spaces and capitals only."""
    plain = "\"it's late\" - said the élève of the école - and 𠀀 went ... home at ten o'clock, οδος ça"
    typeset = "“It’s late” — said\u00a0the ÉLÈVE of the École – and 𠀀 went … home at\u2009ten o’clock, ΟΔΟΣ Ça"
    elements, ends = shingle_sets(pa.array([plain, typeset, plain.replace("élève", "eleve"), plain.replace("𠀀", "𠀁")]))
    sets = [elements[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    assert sets[0] == sets[1] and len(sets[0]) == 15 and sets[0] != sets[2] and sets[0] != sets[3]


def test_signatures_estimate_weighted_similarity():
    random = np.random.default_rng(5)
    a = random.integers(0, 1 << 63, 1000, np.uint64)
    b = np.append(a[:600], random.integers(0, 1 << 63, 400, np.uint64))
    agree = [np.mean(np.equal(*near.dart_signatures(np.append(a, b), np.array([0, 1000, 2000]), 2048)))]
    assert abs(agree[0] - 600 / 1400) < 0.05


def test_word_encoder_equals_the_tokenizer(odd):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = [r["text"] for r in odd.collect()] + ["it's 'sam I'LL  go\t\n ", "É.Ñ! ×. a≠b", "x" * 5000, "\x00a\x1cb\x85c."]
    ids, ends = WordEncoder(packing.default_tokenizer()).encode(pa.array(texts))
    for text, a, b in zip(texts, ends[:-1], ends[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_loses_no_token(odd, none):
    cut = packing.token_pieces(odd, packing.default_tokenizer()).cache()
    placed = packing.pack(cut)
    full = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(placed).collect()}
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    assert all(len(ids) <= packing.SEQUENCE_TOKENS for ids in full.values())
    assert sum(map(len, full.values())) == sum(r["length"] for r in cut.collect())
    for r in placed.collect():
        own = full[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        want = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 1][r["start"]:r["start"] + packing.SEQUENCE_TOKENS]
        assert own.tolist() == want and r["ids_crc32"] == zlib.crc32(own.tobytes())
    assert packing.pack_documents(none).isEmpty()


def test_best_fit_like_one_by_one():
    random = np.random.default_rng(6)
    lengths = sorted(random.integers(1, 101, 3000).tolist(), reverse=True)
    gaps: list[int] = []
    for n in lengths:
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is None:
            gaps.append(100 - n)
        else:
            gaps[gaps.index(fit)] = fit - n
    runs = packing.best_fit(dict(collections.Counter(lengths)), 100)
    assert max(r.sequence + (r.count - 1) // r.each for r in runs) + 1 == len(gaps)


def test_sentencepiece_parity_and_round_trip(odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    rows = pieces.encode_documents(odd, path).collect()
    assert len(rows) == 11 and all(r["parity"] and r["round_trip"] for r in rows)
    with open(path, "rb") as f:
        whole = pieces.build_tokenizer(pieces.read_model(f.read()))
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    for r in rows:
        assert r["n_tokens"] == len(r["ids"]) and whole.decode(r["ids"], skip_special_tokens=False) == texts[r["doc_id"]]
    assert pieces.encode_documents(none, path).isEmpty()


def test_quality_on_held_out_labels(spark, small_dir, odd, none):
    medium = small_dir.replace("sf0.001", "sf0.01")
    scored = quality.document_quality(spark, medium).join(read_table(spark, medium, "labels"), "doc_id").where("held_out").toPandas()
    good, bad = scored[scored["quality"] == 1]["score"].to_numpy(), scored[scored["quality"] == 0]["score"].to_numpy()
    assert (good[:, None] > bad).mean() > 0.97 and (good >= quality.KEEP_SCORE).mean() > 0.98
    model = quality.fit_on_labelled(spark, read_table(spark, medium, "documents"), medium)
    scores = [r[0] for r in odd.select(quality.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)
    unlabelled = quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in odd.select(quality.quality_score(F.col("text"), unlabelled)).collect()} == {0.5}


def test_marginals_against_all_labelings():
    random = np.random.default_rng(8)
    model = quality.LineModel(random.normal(size=3), random.normal(size=(2, 2)))
    inputs, ends = random.normal(size=(5, 3)), np.array([0, 1, 5])
    found, _ = quality.marginals(model, inputs, ends)
    for a, b in zip(ends[:-1], ends[1:]):
        n, weight = b - a, collections.defaultdict(float)
        for code in range(1 << n):
            labels = [code >> k & 1 for k in range(n)]
            score = sum(inputs[a + k] @ model.weights * y for k, y in enumerate(labels)) + sum(model.pairs[x, y] for x, y in zip(labels, labels[1:]))
            for k, y in enumerate(labels):
                weight[k, y] += np.exp(score)
        assert np.allclose(found[a:b], [weight[k, 1] / (weight[k, 0] + weight[k, 1]) for k in range(n)])


def test_likelihoods_prefer_order(spark, odd, none):
    """Made-up sentences of a fixed order, and the same words shuffled."""
    random = np.random.default_rng(9)
    ordered = ["the cat sat on a mat and the dog ran to a man . " * 20 for _ in range(300)]
    mixed = [" ".join(random.permutation(t.split())) for t in ordered[:10]]
    docs = spark.createDataFrame(list(enumerate(ordered + mixed)), "doc_id long, text string").repartition(2)
    found = [r["mean_log_likelihood"] for r in masked_lm.score_documents(docs).orderBy("doc_id").collect()]
    assert min(found[:300]) > max(found[300:]) + 0.5
    rows = {r["doc_id"]: r for r in masked_lm.score_documents(odd).collect()}
    assert rows[1]["log_likelihood"] == 0 and rows[1]["mean_log_likelihood"] is None and rows[7]["log_likelihood"] < 0
    assert masked_lm.score_documents(none).isEmpty()


def test_likelihoods_tell_equally_frequent_words_apart(spark):
    """Made-up texts of words in a fixed order, all equally frequent, and the same with neighbours by frequency exchanged."""
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    vocabulary = sorted(tokenizer.get_vocab().items(), key=lambda item: item[1])
    whole = [t.removesuffix("</w>") for t, _ in vocabulary if t.endswith("</w>") and t[:-4].isalpha() and t.isascii() and len(t) > 7][:200]
    order = np.random.default_rng(3).permutation(200)
    exchanged = np.where(np.random.default_rng(4).random(200) < 0.5, order, order ^ 1)
    texts = [" ".join(whole[i] for i in np.tile(order, 4)) for _ in range(600)] + [" ".join(whole[i] for i in np.tile(exchanged, 4))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = [r["mean_log_likelihood"] for r in masked_lm.score_documents(docs).orderBy("doc_id").collect()]
    assert min(found[:600]) > found[600] + 0.5


def test_training_covers_every_place_once():
    ranks = np.arange(1000)
    padded, place = masked_lm._windows(ranks, np.array([0, 8, 8, 300, 1000]), 1000)
    learnt = [masked_lm.training_runs(padded, 1000, turn, masked_lm.ROUNDS)[:, masked_lm.SIDE:-masked_lm.SIDE].ravel() for turn in range(masked_lm.ROUNDS)]
    learnt = np.concatenate(learnt)
    assert sorted(learnt[learnt < 1000]) == ranks.tolist()


def test_token_totals_equal_a_recount(spark, odd):
    doc = F.struct(F.lit("s").alias("source"), "lang", "text")
    log, tokenizer = exact.new_index_name(), packing.default_tokenizer()
    inserts = odd.select(F.lit(None).cast("struct<source string, lang string, text string>").alias("before"), doc.alias("after"))
    later = odd.where("doc_id in (4, 7)").select(doc.alias("before"), F.when(F.col("doc_id") == 4, F.struct(F.lit("s").alias("source"), F.lit("fr").alias("lang"), F.lit("one two").alias("text"))).alias("after"))
    assert rollup.commit(inserts, log, "1", tokenizer, "v") and rollup.commit(later, log, "2", tokenizer, "v")
    assert not rollup.commit(inserts, log, "1", tokenizer, "v")
    found = {r["lang"]: (r["documents"], r["tokens"]) for r in rollup.totals(spark, log).collect()}
    kept = odd.where("doc_id not in (4, 7)").agg(F.sum(rollup.token_count(F.col("text"), tokenizer))).first()[0]
    assert found == {"en": (9, kept), "fr": (1, 2)}


def test_licences_are_found_and_inherited(spark, none):
    """Made-up files of a source tree."""
    prose = " ".join(words(10, 50))
    files = [
        ("a/LICENSE", "Released under the MIT License.\n"), ("a/b/c/x.py", prose), ("a/b/COPYING.txt", f"{prose}\nLicensed under the Apache License, Version 2.0."),
        ("a/y.py", f"{prose}\nThis work is licensed under the GNU General Public License, version 3.\n{prose}"), ("a/z.py", None), ("d/e.py", ""), (None, prose),
    ]
    rows = licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    found = {r["path"]: (r["licence"], r["from_path"]) for r in rows}
    assert len(rows) == 7 and found["a/b/c/x.py"] == ("Apache-2.0", "a/b/COPYING.txt") and found["a/z.py"] == ("MIT", "a/LICENSE")
    assert found["a/y.py"] == ("GPL-3.0", "a/y.py") and found["d/e.py"] == found[None] == (None, None)
    assert licences.file_licences(none.select(F.col("lang").alias("path"), "text")).isEmpty()


def test_licence_titles_headers_tags_and_texts(spark):
    """Made-up files with the customary forms of licences, among prose."""
    prose = "\n".join(" ".join(words(n, 12)) for n in range(200))
    header = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n"
    granted = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    files = {
        "a/LICENSE": ("MIT License\n\nCopyright (c) 2020 Somebody\n", "MIT"), "a/x.py": (prose, "MIT"), "b": (granted, "MIT"), "c": (header + prose, "GPL-3.0"),
        "d": ("// SPDX-License-Identifier: MIT\n" + prose, "MIT"), "e": ("   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n", "GPL-3.0"),
        "f": ("GNU GENERAL PUBLIC LICENSE", "GPL"), "g": (f"{prose} Released under the MIT License. {prose}", "MIT"), "h": (prose, None),
    }
    rows = licences.file_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in rows} == {p: name for p, (_, name) in files.items()}
