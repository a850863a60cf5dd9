"""Corpus operators against brute-force versions, over small tables made up for these tests."""

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leakguard.llm import (
    exact_dedup,
    html_text,
    licenses,
    mixing,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    sharding,
)
from leakguard.llm.license_texts import FULL_TEXTS, long_texts
from leakguard.session import local_session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="leakguard-tests")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, a shared passage, repeats within a text, and a long text."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 110)
    near = [" ".join(w if i != 10 * k else "changed" for i, w in enumerate(base.split())) for k in range(4)]
    shared = [sentence(rng, 30) + passage + sentence(rng, 30) for _ in range(3)]
    loops = ["a" * 900, "ab " * 300, sentence(rng, 25) + " x" * 40, (sentence(rng, 30) + "\n") * 3]
    own = [sentence(rng, rng.randint(1, 90)) for _ in range(20)]
    return [None, "", " \n", "One two", "one TWO", base, base, base.upper(), *near, *shared, *loops, *own, sentence(rng, 9000)]


@pytest.fixture(scope="module")
def rows():
    sources = ["b", "a", None, "", "c"]
    return [(i, t, None, sources[i % 5], None, 7, "clash") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_smallest_capacity_and_cuts_match_every_partition():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 7))]
        shards = rng.randint(1, 4)
        splits = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cut, len(sizes)])) for cut in splits)
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert sharding.smallest_capacity(sizes, shards) == best
        assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in itertools.pairwise(cuts)) <= best


def test_shards_hold_equal_texts_together_without_gaps(docs, rows, empty):
    listed = {r["doc_id"]: r for r in sharding.shard_listing(docs, 4).collect()}
    shards, slots = defaultdict(set), defaultdict(list)
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        assert (listed[doc_id]["size"], listed[doc_id]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        shards[text or ""].add(listed[doc_id]["shard"])
        slots[listed[doc_id]["shard"]].append(listed[doc_id]["slot"])
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_listing(empty, 4).count() == 0


def test_copies_too_large_for_a_shard_are_spread(spark):
    rng = random.Random(3)
    texts = ["the same text again " * 5] * 400 + [sentence(rng, 20) for _ in range(800)] + ["a pair"] * 2
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes, pair = Counter(), set()
    for r in sharding.shard_listing(table, 8).collect():
        sizes[r["shard"]] += r["size"]
        if texts[r["doc_id"]] == "a pair":
            pair.add(r["shard"])
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 8
    assert len(pair) == 1


def test_exact_copies_keep_the_largest_id_and_the_index_remembers(spark, docs, rows, empty):
    index = exact_dedup.new_index(spark)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    for _ in range(2):  # adding a batch again changes nothing
        assert {r[0]: tuple(r[1:]) for r in exact_dedup.copies_listing(docs, index).collect()} == expected
    assert index.rows().count() == len(groups)
    later = spark.createDataFrame([(1000, "ONE two"), (1001, "new"), (1001, "new"), (None, "new"), (None, "other")], "doc_id long, text string")
    kept = exact_dedup.drop_exact_copies(later, index)
    assert sorted(kept.collect(), key=str) == [(1001, "new"), (None, "other")]
    assert exact_dedup.drop_exact_copies(empty, index).count() == 0


def test_mix_meets_every_target(docs, rows, empty):
    listed = {r["doc_id"]: r for r in mixing.mix_listing(docs).collect()}
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    by_source = defaultdict(list)
    for i, _, _, source, *_ in rows:
        by_source[source].append(i)
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    own = {s: sum(sizes[i] for i in by_source[s]) for s in order}
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, held = {}, set()
    while True:  # share out what is left until no source is above its limit
        left = sum(own.values()) - sum(3 * own[s] for s in held)
        free = [s for s in order if s not in held]
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free} | {s: 3 * own[s] for s in held}
        above = {s for s in free if target[s] > 3 * own[s]}
        if not above:
            break
        held |= above
    for s in order:
        assert abs(sum(listed[i]["taken"] for i in by_source[s]) - target[s]) <= 1
        for i in by_source[s]:
            assert listed[i]["size"] == sizes[i] and listed[i]["target"] == pytest.approx(target[s])
            assert listed[i]["taken"] <= 3 * sizes[i]
    assert mixing.mix_listing(empty).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_mix_and_near_copies_tell_texts_with_one_id_apart(spark):
    rng = random.Random(9)
    base = sentence(rng, 200)
    rows = [(0, base), (1, base + " end"), (1, sentence(rng, 150)), (1, sentence(rng, 150)), (None, sentence(rng, 150)), (None, sentence(rng, 150))]
    table = spark.createDataFrame([(i, text, "one") for i, text in rows], "doc_id long, text string, source string")
    left = near_duplicates.drop_near_copies(table)
    assert sorted(r["text"] for r in left.collect()) == sorted(text for k, (_, text) in enumerate(rows) if k != 1)
    assert Counter(r["text"] for r in mixing.mixed_documents(table).collect()) == Counter(text for _, text in rows)
    assert mixing.mixed_documents(table.unionByName(table)).count() == 2 * len(rows)


def test_repeated_passages_go_byte_by_byte(docs, rows, empty, monkeypatch):
    seen = Counter()
    for _, text, *_ in rows:
        data = (text or "").encode()
        seen.update(data[k : k + 400] for k in range(len(data) - 399))
    expected = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 399):
            if seen[data[k : k + 400]] > 1:
                gone[k : k + 400] = b"\x01" * 400
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(kept).hexdigest())
    for most in (5_000, 2):  # with one shard, and with anchors split over shards
        monkeypatch.setattr(passages, "SHARD_PASSAGES", most)
        assert {r[0]: tuple(r[1:]) for r in passages.repeats_listing(docs).collect()} == expected
    assert passages.repeats_listing(empty).count() == 0


def test_near_copies_form_components(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    first = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((first[a], first[b]), reverse=True)
            first = {i: new if c == old else c for i, c in first.items()}
    got = {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {i: (len(s), first[i]) for i, s in sets.items()}
    assert near_duplicates.drop_near_copies(docs).count() == len(set(first.values()))
    assert near_duplicates.near_duplicate_components(empty).count() == 0


def test_links_close_to_the_limit_are_found(spark):
    rng = random.Random(11)
    base, shared = [sentence(rng, 1) + str(i) for i in range(90)], [sentence(rng, 8) for _ in range(12)]
    texts = []
    for _ in range(70):  # similarities from 0.6 to 0.95, so that groups of linked documents border on each other
        words = list(base)
        for at in rng.sample(range(90), rng.randint(0, 3)):
            words[at] = rng.choice("xyz")
        texts.append(" ".join(words))
    texts += [" ".join(rng.sample(shared, 6)) for _ in range(60)]
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in map(str.split, texts)]
    first = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((first[a], first[b]), reverse=True)
            first = [new if c == old else c for c in first]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_components(table).collect()} == dict(enumerate(first))
    assert len(set(first)) > 5


def test_texts_that_share_sentences_form_no_pairs_across_groups(spark, monkeypatch):
    rng, seen, verify = random.Random(12), [], near_duplicates.verified
    sentences = [sentence(rng, 12) for _ in range(40)]
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, sets: seen.append(pairs.distinct().count()) or verify(pairs, sets))
    for n in (150, 300):
        table = spark.createDataFrame([(i, " ".join(rng.sample(sentences, 20))) for i in range(n)], "doc_id long, text string")
        assert near_duplicates.near_duplicate_components(table).where("component_id <> doc_id").count() == 0
    assert seen[1] == seen[3] == 0 < seen[0]


def test_personal_data_and_the_words_that_give_it_away(spark, empty):
    # Addresses, numbers and names are made up for this test.
    texts = [f"Call Zorkblatt at zed@mail.example {i}" for i in range(3)]
    texts += ["a@b.c_x@y.z é😀 1.2.3.4.5.6.7.8 +1 (212) 555-0100 x 4111 1111 1111 1111 or 4111 1111 1111 1112", None, "", "1.2.3.256 +1 2"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = {r["doc_id"]: r for r in pii.personal_data_listing(table).collect()}
    assert listed[3]["spans"] == "email:0:5,email:5:11,ip:15:22,ip:23:30,card:51:70,phone:31:48"
    assert [listed[i]["spans"] for i in (4, 5, 6)] == ["", "", ""]
    assert "removed:5:14" in listed[0]["spans"]
    assert "Zorkblatt" not in pii.sanitise(table).where("doc_id = 0").first()["text"]
    assert pii.personal_data_listing(empty).count() == 0


def test_base_spans_match_plain_patterns(spark):
    # Texts are random strings of the characters that addresses and numbers are made of.
    rng = random.Random(17)
    pieces = ["a", "b-c", ".", "@", "_", "%", "é", "😀", " ", "  ", "-", "(", ")", "+", "+1", "\n", "4111 1111 1111 1111", "12", "255", "256", "3.", "0"]
    pieces += ["1.2.3.4", "10.0.255.", "x@y.z", "+1 (212) 555-01", "+44 20", "5555"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(1500)]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind: str, found: str) -> bool:
        digits = [int(d) for d in re.findall("[0-9]", found)]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    listed = {r["doc_id"]: r for r in pii.personal_data_listing(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    total = Counter()
    for i, text in enumerate(texts):
        spans = [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text) if passes(kind, m[0])]
        counts = Counter(kind for kind, *_ in spans)
        total += counts
        assert [listed[i][f"n_{kind}"] for kind in patterns] == [counts[kind] for kind in patterns], text
        assert listed[i]["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest(), text
    assert min(total[kind] for kind in patterns) > 20


def test_a_telling_word_is_marked_in_every_text(spark):
    # Addresses and names are made up for this test.
    texts = [f"Call Zorkblatt at zed@mail.example {i}" for i in range(3)]
    texts += ["Seen: ZORKBLATT, and zorkblatt again", "no Zorkblatts but Zorkblatt", "call at noon", "at a call"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = {r["doc_id"]: r["spans"] for r in pii.personal_data_listing(table).collect()}
    assert "generalised:5:14" in listed[0]
    assert listed[3] == "generalised:6:15,generalised:21:30"
    clean = [r["text"] for r in pii.sanitise(table).collect()]
    assert not any(re.search(r"zorkblatt\b", text, re.IGNORECASE) for text in clean)


def test_a_name_far_from_the_address_in_its_signature_counts(spark):
    # Addresses and names are made up for this test.
    signature = "Zorkblatt Quux\nHead of the department for sales and service 24 7\nSome Firm of Long Name, 12 Main Street, Town\nzed@mail.example"
    texts = [f"Hello {i}\n\n{signature}" for i in range(3)] + ["Hello department", "Hello all"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = {r["doc_id"]: r["spans"].split(",") for r in pii.personal_data_listing(table).collect()}
    assert "removed:9:18" in listed[0]
    assert listed[4] == [""]


def test_quality_measures(docs, rows, empty):
    listed = {r["doc_id"]: r for r in quality.quality_listing(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        r = listed[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_dup_lines"], r["base_failed"]) == (len(lines) - len(set(lines)), failed)
        assert not (failed and r["kept"])
    assert quality.good_documents(docs).count() == sum(r["kept"] for r in listed.values())
    assert quality.quality_listing(empty).count() == quality.good_documents(empty).count() == 0


def test_packed_pieces_hold_every_token_once(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, packing.ranks_path()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + p["length"]])
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += p["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert len(by_sequence) <= sum(p["length"] for p in pieces) / 1024 + 3
    assert packing.pack_documents(empty, packing.ranks_path()).count() == 0


def test_licenses_by_canonical_form(spark, empty):
    mit = FULL_TEXTS["MIT"][2]
    texts = ["Copyright (c) 2020 A. Author\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence"), "x\nLicensed under CC-BY 4.0\ny", None, mit + " but"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["license_id"], r["notices"]) for r in licenses.find_licenses(table).collect()}
    assert found == {0: ("MIT", []), 1: (None, ["CC-BY-4.0"]), 2: (None, []), 3: (None, [])}
    assert licenses.find_licenses(empty).count() == 0


def test_whole_texts_of_long_licenses(spark):
    texts = dict(long_texts())
    apache = texts["Apache-2.0"]
    rows = [(k, texts[k].upper()) for k in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0")] + [("Apache-2.0", apache)]
    table = spark.createDataFrame(rows, "doc_id string, text string")
    assert {r["doc_id"]: r["license_id"] for r in licenses.find_licenses(table).collect()} == {k: k for k, _ in rows}


def test_copyright_lines_go_whatever_the_holder(spark):
    # The holders are made up for this test.
    mit = FULL_TEXTS["MIT"][2]
    heads = ["Copyright (c) Some Corporation.", "Copyright Some.js contributors. All rights reserved.", "(c) Some Firm", "© Some Firm\n© 2020 Other"]
    many = ", ".join(f"Firm Number {chr(65 + k)}" for k in range(12)) + " and contributors"
    heads += [f"Copyright {many}", f"Copyright (c) {many}", f"(c) {many}"]
    texts = [f"{head}\n\n{mit}" for head in heads]
    texts += ["\n\n".join(textwrap.fill(part, width) for part in mit.split("\n\n")) for width in range(30, 100)]
    texts += ["\n\n".join(textwrap.fill(part, width) for part in FULL_TEXTS["BSD-3-Clause"][1].split("\n\n")) for width in range(30, 100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["license_id"] for r in licenses.find_licenses(table).orderBy("doc_id").collect()]
    assert found == ["MIT"] * 77 + ["BSD-3-Clause"] * 70


def test_page_layout():
    page = """<head><title>t</title></head><h1>Head &amp; co</h1><p>One<p>Two <b>bold</b><br>next
      <ul><li>a<li>b<ol><li>c<li>d</ol></ul><table><tr><th>Name<th>Age<tr><td>Bo<td>12</table>
      <div hidden>no</div><i style="display:none">no</i><script>no</script><pre>x\n  y</pre>end"""
    assert html_text.page_text(page).split("\n") == [
        "Head & co", "", "One", "", "Two bold", "next", "", "- a", "- b", " 1. c", " 2. d", "",
        "Name  Age", "Bo    12", "", "x", "  y", "", "end",
    ]


def test_cells_of_several_lines_stay_in_their_columns():
    page = """<table><tr><th>Name<th>Address<th>Age<tr><td>Bo<td>1 Road<br>Town<td>12<tr><td colspan=2000>all
      <tr><td>Al<td>2 Way<td>7</table>"""
    assert html_text.page_text(page).split("\n") == [
        "Name  Address  Age", "Bo    1 Road   12", "      Town", "all", "Al    2 Way    7",
    ]


def test_cells_with_blocks_are_read_one_by_one():
    page = "<ul><li><table><tr><td><p>a<p>b<td>c<ol><li>d<li>e</ol></table><li>z</ul>"
    assert html_text.page_text(page).split("\n") == ["- a", "", "  b", "  c", "  1. d", "  2. e", "", "- z"]


def test_tables_align_at_any_depth_and_width():
    inner = "<tr><td>x<td>y<tr><td>long<td>z"
    assert html_text.page_text("<table><tr><td>" * 12 + f"<table>{inner}</table>") == "x     y\nlong  z"
    wide = html_text.page_text("<table>" + "".join(f"<tr><td>{'w' * n}<td>{'v' * 300}<td>end" for n in (500, 480)))
    assert [line.index("end") for line in wide.split("\n")] == [804, 804]


def test_deep_tables_keep_all_their_text():
    text = html_text.page_text("".join(f"<table><td>{k}" for k in range(20_000)))
    assert text.split() == [str(k) for k in range(20_000)]


def test_pages_table(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    table = spark.createDataFrame([(1, "u", "<p>One</p>", 7, "x"), (1, "u", "<p>One</p>", 7, "x"), (2, None, None, None, None), (None, "v", "", 0, "")], schema)
    expected = [(None, "v", "", 0), (1, "u", "One", 3), (1, "u", "One", 3), (2, None, None, None)]
    assert [tuple(r) for r in html_text.extract_text(table).orderBy(F.col("page_id").asc_nulls_first()).collect()] == expected
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [("", ""), ("<", "<"), ("<a", ""), ("<!--x", ""), ("<td>x</td></table>", "x"), ("<table><table><td>x", "x"), ("</p>x", "x"), ("<div>" * 5000 + "x", "x")],
)
def test_broken_pages_keep_their_text(page, text):
    assert html_text.page_text(page) == text


def test_good_documents_of_a_bad_host_are_rejected(spark):
    # Hosts and texts are made up for this test: one host has hardly anything but scraps.
    rng = random.Random(13)
    rows = [(sentence(rng, 40), f"good{n % 8}") for n in range(160)] + [("too short", "bad")] * 97 + [(sentence(rng, 40), "bad") for _ in range(3)]
    rows.append((sentence(rng, 40) + " #*$ <>", None))
    table = spark.createDataFrame([(i, text, source) for i, (text, source) in enumerate(rows)], "doc_id long, text string, source string")
    listed = {r["doc_id"]: r for r in quality.quality_listing(table).collect()}
    assert {i for i, r in listed.items() if r["kept"]} == {*range(160), 260}
    assert [listed[i]["base_failed"] for i in (257, 258, 259)] == [False] * 3
    assert listed[260]["n_symbols"] == 5
    assert {r["doc_id"] for r in quality.good_documents(table).collect()} == {*range(160), 260}
