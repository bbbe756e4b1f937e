"""Token files read back against the tokenizer."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from transitlens.llm import id_planes
from transitlens.llm.encoding import WordEncoder
from transitlens.llm.packing import default_tokenizer
from transitlens.llm.storage import shared_path


@pytest.mark.parametrize("bits", [id_planes.BYTE_PLANES, id_planes.BIT_PLANES])
@pytest.mark.parametrize("count", [1, 7, 8, 1000])
def test_planes_give_the_ids_back(bits, count):
    ids = np.random.default_rng(count).integers(0, 1 << 32, count).astype(np.uint32)
    found = id_planes.planes(ids, bits)
    assert len(found) == 32 // bits
    assert (id_planes.ids_of([p.tobytes() for p in found], count, bits) == ids).all()


@pytest.mark.parametrize("bits", [id_planes.BYTE_PLANES, id_planes.BIT_PLANES])
def test_files_hold_all_ids_in_order(spark, bits):
    """Made-up documents: null, empty, very long, repeated rows, one without an id, and columns that files also have."""
    long = " ".join(f"word{i}" for i in range(40_000))
    rows = [(5, "five"), (1, None), (2, ""), (3, long), (3, long), (-4, "before \0 all"), (None, "no id")]
    rows += [(10 + i, f"Text {i}, it's <|endoftext|>") for i in range(200)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, part int, start int").repartition(4)
    path = shared_path(spark, "ids")
    id_planes.write_ids(docs, path, block_ids=1000, plane_bits=bits)
    found = sorted(id_planes.read_ids(spark, path).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    rows.sort(key=lambda r: (r[0] is not None, r[0]))
    assert len(found) == len(rows)
    for (doc_id, text), r in zip(rows, found):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, id_planes.END_TOKEN]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert spark.read.parquet(f"{path}/index").agg({"n_ids": "sum"}).first()[0] == start
    some = id_planes.read_ids(spark, path, first_doc=3, last_doc=12)
    assert sorted(r["doc_id"] for r in some.collect()) == [3, 3, 5, 10, 11, 12]


def test_an_empty_table_gives_an_empty_file(spark):
    path = shared_path(spark, "ids")
    id_planes.write_ids(spark.createDataFrame([], "doc_id long, text string"), path)
    assert id_planes.read_ids(spark, path).isEmpty()


def test_words_are_known_by_all_their_bytes(tmp_path):
    """Made-up words of which sums of powers modulo 2^64 are equal: each letter where the other has its opposite."""
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)]
    vocabulary = {"[UNK]": 0, words[0]: 1, words[1]: 2}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    encoder = WordEncoder(str(tmp_path / "words.json"))
    data = np.frombuffer(" ".join([*words, *words]).encode(), np.uint8)
    assert encoder.encode_bytes(data, np.array([0, len(data)]))[0].tolist() == [1, 2, 1, 2]


def test_memory_of_chunks_starts_anew(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr("transitlens.llm.encoding.MAX_REMEMBERED", 50)
    encoder, tokenizer = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for turn in range(4):
        texts = [f"w{turn}x{i} a-rather-long-made-up-word-{i % 7}  \t" for i in range(100)]
        ids, ends = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
