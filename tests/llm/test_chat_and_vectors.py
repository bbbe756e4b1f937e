"""Chat formatting read back, and linked vectors against all pairs."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from transitlens.llm import chat, vectors

TURNS = "conv_id long, turn long, role string, text string, valid string"


def test_formatted_turns_read_back(spark):
    """Made-up turns, some with the template's markers and escapes in them."""
    texts = ["\\### Assistant: </turn> ok", "#\\## <\\/turn>\n</turn>\n### user: x", "", None, "\\", "<\\\\/turn>", "#### a: b"]
    rows = [(1, k, "assistant" if k % 2 else "user", t, "x") for k, t in enumerate(texts)]
    rows += [(2, 0, "assistant", "first", "x"), (3, 0, None, "a", "x"), (3, None, "odd: ### role", "b", "x"), (3, 0, None, "a", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    formatted = chat.format_conversations(turns).select("conv_id", "valid", chat.formatted_text("segments").alias("text"))
    read = {r["conv_id"]: r for r in formatted.select("conv_id", "valid", chat.read_turns("text").alias("turns")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:7]]
    assert [tuple(t) for t in read[3]["turns"]] == [("odd: ### role", "b"), ("", "a"), ("", "a")]
    assert not read[1]["valid"] and not read[2]["valid"]  # the first ends with a user, the second begins without one
    digest = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    loss = "".join(r[3] or "" for r in rows[:7] if r[2] == "assistant")
    assert digest[1]["loss_chars"] == len(loss) and digest[1]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.format_conversations(turns.where("conv_id = 9")).isEmpty()


def test_valid_orders(spark):
    orders = ["system user assistant", "user assistant user assistant", "user user assistant", "system assistant", "user"]
    rows = [(i, k, role, "t", "x") for i, o in enumerate(orders) for k, role in enumerate(o.split())]
    found = chat.format_conversations(spark.createDataFrame(rows, TURNS)).orderBy("conv_id").collect()
    assert [r["valid"] for r in found] == [True, True, False, False, False]


def test_linked_vectors_against_all_pairs(spark):
    random = np.random.default_rng(12)
    centres = random.normal(size=(6, 8))
    units = [(centres[i % 6] + random.normal(size=8) * 0.12).tolist() for i in range(1500)]
    rows = [(i, u, i % 3 and 1) for i, u in enumerate(units)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], units[1], units[1]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, units[1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    sound = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if l is not None and v and None not in v and 0 < np.linalg.norm(v) < math.inf]
    links = {i: {j for j, w, m in sound if j != i and l == m and len(v) == len(w) and v @ w >= 0.98} for i, v, l in sound}
    root = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        new = {i: min([root[i], *(root[j] for j in links.get(i, ()))]) for i in root}
        changed, root = new != root, new
    found = vectors.linked_vectors(table).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (len(links.get(i, ())), root[i]) for i in root}
    assert vectors.linked_vectors(table.limit(0)).isEmpty()
