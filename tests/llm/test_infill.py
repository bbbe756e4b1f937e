"""Fill-in-the-middle texts against string slicing, and restored exactly."""

from __future__ import annotations

import hashlib
import re

import pytest

from transitlens.llm import infill

DOCS = "doc_id long, text string, form string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: null, empty, one line, line breaks alone, sentinels within, other scripts, very long, repeated rows."""
    odd = [None, "", "one line", "\n\n\n", "a <P> b\nc", "é\nλ\n漢字 🚌\nend", "x" * 300_000 + "\n" + "y\n" * 50_000, "<\nP>\n<S\n>M>"]
    rows = list(enumerate(odd)) + [(3, "\n\n\n"), (None, "a\nb\nc")]
    return rows + [(100 + i, "".join(f"line {k}\n" for k in range(i)) + "tail") for i in range(60)]


def test_rearranged_like_slices_and_restored(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS).repartition(3)
    made = infill.infill_documents(docs)
    found = sorted(map(tuple, made.select("doc_id", "text", "form", infill.restored_text("text", "form")).collect()), key=repr)
    expected = []
    for doc_id, text in texts:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, _, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        if not text or "<P>" in text:
            expected.append((doc_id, text, "plain", text))
        elif order % 100 < 50:
            expected.append((doc_id, f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", text))
        else:
            expected.append((doc_id, f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", text))
    assert found == sorted(expected, key=repr)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}


def test_shares_and_other_sentinels(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    assert infill.infill_documents(docs, percent=0).where("form <> 'plain'").isEmpty()
    marks = infill.Sentinels("<|prefix|>", "<|suffix|>", "<|middle|>")
    made = infill.infill_documents(docs, spm_percent=0, sentinels=marks).where("form <> 'plain'")
    assert made.where("form <> 'psm' or not startswith(text, '<|prefix|>')").isEmpty()
    assert infill.infill_documents(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        infill.infill_documents(docs, sentinels=infill.Sentinels("ab", "bc", "d"))


def test_rotation_exchanges_neighbours():
    buffer = bytearray(b"..abcXY..")
    infill.rotate(buffer, 2, 5, 7)
    assert buffer == b"..XYabc.."
