"""The whole corpus pipeline over a small table made up for this test."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from leakguard.session import local_session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="leakguard-tests")


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n)]


def test_each_stage_drops_what_it_should_and_all_else_is_packed(spark, tmp_path):
    rng = random.Random(21)
    own = [words(rng, rng.randint(60, 200)) for _ in range(30)]
    near = [*own[0][:-1], "changed"]
    texts = [" ".join(w) for w in own] + [" ".join(own[1]).upper(), " ".join(near), "too short", None, ""]
    rows = [(i, text, None, "ab"[i % 2], len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left[name] = {r["doc_id"] for r in docs.collect()}
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    assert left["quality"] == set(range(32))
    assert left["exact copies"] == set(range(32)) - {1}
    assert len(left["near copies"] & {0, 31}) == 1 and left["near copies"] | {0, 31} == left["exact copies"]

    pieces, ends = corpus_pipeline.run(spark, str(tmp_path)).collect(), defaultdict(int)
    assert {p["doc_id"] for p in pieces} <= left["near copies"]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 1024
    for doc_id in {p["doc_id"] for p in pieces}:
        mine = [p for p in pieces if p["doc_id"] == doc_id]
        assert sum(p["length"] for p in mine) % mine[0]["doc_tokens"] == 0
