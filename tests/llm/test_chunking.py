"""Chunk fingerprints: boundaries, resistance to shifts, and successors by hand."""

import hashlib
import random

from seriesflow.llm.chunking import (GEAR, LARGEST, SMALLEST, as_text, chunk_ends, chunk_set, compare_with_edits,
                                     containment, fingerprint_texts, from_text)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijé", k=rng.randrange(2, 9))) for _ in range(words))


def test_chunks_cover_the_text_within_their_sizes():
    data = prose(1, 900).encode()
    ends = chunk_ends(data)
    sizes = [b - a for a, b in zip([0, *ends], ends)]
    assert ends[-1] == len(data) and all(SMALLEST <= s <= LARGEST for s in sizes[:-1])
    assert 25 < sum(sizes) / len(sizes) < 70
    assert chunk_ends(b"") == [] and chunk_ends(b"abc") == [3] and chunk_ends(b"x" * 1000)[-1] == 1000
    at = ends[3] - 1
    rolling = 0
    for byte in data[:at + 1]:
        rolling = (rolling << 1) + int(GEAR[byte]) & 0xFFFFFFFF
    assert rolling < 1 << 28 or sizes[3] == LARGEST


def test_insertions_change_few_chunks():
    text = prose(2, 500)
    moved = "A new opening line. " + text[:1500] + " inserted " + text[1500:]
    assert containment(chunk_set(text), chunk_set(moved)) > 0.9
    assert containment(chunk_set(text), chunk_set(prose(3, 500))) < 0.05
    assert (from_text(as_text(chunk_set(text))) == chunk_set(text)).all()
    assert containment(chunk_set(""), chunk_set(None)) == 1 and containment(chunk_set(""), chunk_set("a")) == 0


def test_each_document_meets_its_successor(spark):
    texts = {i * 7 - 30: prose(i, i % 40 * 5) for i in range(90)} | {12: "", 13: None, 14: "é"}
    ids = sorted(texts)
    rows = [(i, texts[i], "clash") for i in random.Random(0).sample(ids, len(ids))]
    found = {r.doc_id: r for r in compare_with_edits(
        spark.createDataFrame(rows, "doc_id long, text string, part string")).collect()}
    assert sorted(found) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, follower = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + follower[:half]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == as_text(chunk_set(text)) and row.edited_fingerprint == as_text(chunk_set(edited))
        assert row.near_next == containment(chunk_set(text), chunk_set(follower))


def test_odd_rows(spark):
    rows = [(None, "a b c"), (3, "same"), (3, "same"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_chars) for r in compare_with_edits(docs).collect()) == [(0, 5), (1, 0), (3, 4), (3, 4)]
    assert compare_with_edits(docs.limit(0)).count() == 0
    assert compare_with_edits(docs.where("doc_id = 1")).first().near_next == 1
    assert [r.fingerprint == "" for r in fingerprint_texts(docs.orderBy("doc_id")).collect()] == [False, True, False, False]
