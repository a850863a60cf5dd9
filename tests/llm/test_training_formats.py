"""Whitening, chat formatting and infilling against plain versions, over small tables made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from leakguard.llm import chat, infilling, packing, whitening
from leakguard.session import local_session


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="leakguard-tests")


@pytest.mark.parametrize("eigenvalues", [[1], [5, 5, 5, 5, 5, 1, 1], [9, 4, 1e-3, 1e-3 - 1e-9, 1e-5], [3, 0, 0], [1] * 20, [2, 1.999, 1.998, 1.997, 1.996, 1.995, 0]])
def test_components_of_a_covariance(eigenvalues):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(eigenvalues),) * 2))
    covariance = turn @ np.diag(eigenvalues) @ turn.T
    covariance = (covariance + covariance.T) / 2
    found, vectors = whitening.leading_components(covariance, 4)
    assert found == pytest.approx([e for e in eigenvalues[:4] if e], rel=1e-9)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)), abs=1e-12)
    assert covariance @ vectors == pytest.approx(vectors * found, abs=1e-13 * sum(eigenvalues))


SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((150, 6)) * [3, 2, 1, 0.5, 0.1, 0.1]).astype(np.float32).tolist()
    odd = [None, [], [1.0], [1.0] * 5 + [math.nan], [math.inf] * 6, [None] + [1.0] * 5]
    rows = [(i, v, "clash", 1) for i, v in enumerate(vectors + vectors[:1] * 60 + odd)]
    got = whitening.whitening_listing(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    x = {i: [math.floor(256 * c) for c in v] for i, v, *_ in rows[:210]}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, k) for i in x for k in (1, 2, 3, 4)}
    signs = {}
    for r in got:
        k = -r["component"]
        expected = (np.array(x[r["vec_id"]]) - sums / n) @ directions[:, k] / math.sqrt(variances[k])
        sign = signs.setdefault(k, math.copysign(1, expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert r["deviation"] == sum((n * c - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], sums, strict=True))
        assert (r["n"], r["explained"]) == (n, pytest.approx(variances[k] / variances.sum()))
        assert r["identity_error"] < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    table = spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whitening_listing(table).count() == 0


# The turns are made up for this test; some hold the template's control strings, whole, in part or escaped.
SAYINGS = ["", None, "hello", "<|im_end|>", "<|im_start|>assistant<|im_sep|>ok", "<\\|im_end|>", "ends with <", "\\|im_end|>", "| <", "\n\n  é😀 ", "<|endoftext|>", "x" * 300]


def conversations() -> list[tuple]:
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|im_sep|>"]), rng.choice(SAYINGS), "clash") for c in range(12) for t in range(rng.randint(1, 9))]
    rows += [(20, t, "assistant", said, "clash") for t, said in enumerate(SAYINGS)]
    rows += [(None, 0, "user", "no id", ""), (None, 1, "assistant", "none", "")]
    rows += [(21, 3, "assistant", "again", "")] * 3 + [(22, None, "assistant", "first", ""), (22, 1, "user", "second", "")]
    return rows


@pytest.mark.parametrize("turns_per_part", [1000, 3])
def test_conversations_are_read_back_from_tokens_and_mask(spark, monkeypatch, turns_per_part):
    monkeypatch.setattr(chat, "TURNS_PER_PART", turns_per_part)
    monkeypatch.setattr(chat, "BLOCK_CHARS", 400)
    rows = conversations()
    expected = {}
    for conv_id in {r[0] for r in rows}:
        turns = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        expected[conv_id] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string").repartition(5)
    got = chat.conversation_digests(table, packing.ranks_path()).collect()
    assert len(got) == len(expected)
    assert {r["conv_id"]: tuple(r)[1:5] for r in got} == expected
    assert all(r["formatted_chars"] > r["loss_chars"] for r in got)
    assert chat.conversation_digests(table.limit(0), packing.ranks_path()).count() == 0


def test_escaped_texts_hold_no_control_string():
    rng = random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choices("<|\\a", k=rng.randint(0, 8)))
        assert "<|" not in chat.escaped(text) and chat.unescaped(chat.escaped(text)) == text


def test_documents_are_rearranged_and_restored(spark):
    rng = random.Random(8)
    texts = [None, "", "a", "has <S> inside", "<P", "M><"] + ["".join(rng.choices("ab <PSM>é😀\n", k=rng.randint(1, 60))) for _ in range(300)] + ["long é " * 30_000]
    rows = [(i, text, "clash", -1) for i, text in enumerate(texts)] + [(None, "no id", "", 0), (7, texts[7], "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    made = {r["doc_id"]: r for r in infilling.fill_in_middle(table).collect()}
    for r in infilling.infilling_listing(table).collect():
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        h = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[8 * k : 8 * k + 8], 16) for k in range(4))
        first, last = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        a, b, c = text[:first], text[first:last], text[last:]
        form = "spm" if h4 % 100 < 20 else "psm"
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
            form = "plain"
        output = {"plain": text, "psm": f"<P>{a}<S>{c}<M>{b}", "spm": f"<S>{c}<P>{a}<M>{b}"}[form]
        cuts = (None, None) if form == "plain" else (len(a), len(b))
        digests = tuple(hashlib.sha256(t.encode()).hexdigest() for t in (output, text))
        assert tuple(r)[1:] == (len(text), form, *cuts, *digests)
        assert made[r["doc_id"]]["output"] == output
    assert {r["form"] for r in made.values()} == {"plain", "psm", "spm"}
    assert infilling.infilling_listing(table.limit(0)).count() == 0
