"""Removal of repeated passages against a search of all earlier documents."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seriesflow.llm import repeats
from seriesflow.llm.repeats import remove_repeats
from seriesflow.llm.run_index import RunIndex


def without_repeats(docs, span):
    """``{doc_id: (n_bytes, n_removed, n_spans, kept)}`` for ``docs`` as ``{doc_id: bytes}``."""
    found, seen = {}, set()
    for doc, data in sorted(docs.items()):
        gone = [False] * len(data)
        runs = [data[i:i + span] for i in range(len(data) - span + 1)]
        for i, run in enumerate(runs):
            if run in seen:
                gone[i:i + span] = [True] * span
        seen |= set(runs)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return found


def made_up_texts(seed, count=60):
    """Texts that copy stretches of each other, change single letters, or repeat one letter."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abcdeé ", k=n))
    texts = []
    for _ in range(count):
        parts = [letters(rng.choice([0, 10, 80]))]
        for source in rng.sample(texts, min(len(texts), rng.choice([0, 1, 3]))):
            start = rng.randrange(len(source) + 1)
            parts += [source[start:start + rng.choice([49, 50, 51, 200])], letters(rng.choice([0, 1, 30]))]
        texts.append("".join(parts) + " " * rng.choice([0, 0, 0, 60, 400]))
    return texts


@pytest.mark.parametrize("span", [3, 5, 8])
def test_index_names_the_first_passage(span):
    rng = random.Random(span)
    for letters in (b"a", b"ab", b"ab\x00\xff"):
        passages = [bytes(rng.choices(letters, k=rng.randint(0, 20))) for _ in range(30)]
        index = RunIndex(b"".join(passages), np.array([len(p) for p in passages]), span)
        owners = index.first_owners()
        for start, passage in zip(index.starts, passages):
            for i in range(len(passage)):
                run = passage[i:i + span]
                want = next(j for j, p in enumerate(passages) if run in p) if len(run) == span else -1
                assert owners[start + i] == want


@pytest.mark.parametrize("seed, file_bytes, crowd", [(1, 32_000_000, 1_000_000), (2, 2_000, 1_000_000), (3, 2_000, 4)])
def test_equals_a_search_of_all_earlier_documents(spark, monkeypatch, seed, file_bytes, crowd):
    monkeypatch.setattr(repeats, "INDEX_BYTES", 3_000)
    texts = dict(enumerate(made_up_texts(seed)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, file_bytes=file_bytes, crowd=crowd).collect()}
    want = without_repeats({doc: text.encode() for doc, text in texts.items()}, 50)
    assert got == want
    assert 0 < sum(w[1] for w in want.values()) < sum(w[0] for w in want.values())


def test_passages_need_only_the_anchors_that_others_have(tmp_path):
    text = "".join(random.Random(7).choices("abcdefgh ", k=2_000))
    pq.write_table(pa.table({"doc_id": [1, 2], "text": [text, "x" + text[500:700]]}), tmp_path / "texts.parquet")
    path = f"file://{tmp_path}/texts.parquet"
    anchors, codes = repeats.list_anchors(path, 50)
    shared = codes >= 64
    assert 0 < shared.sum() < len(anchors) / 2
    found = repeats.Passages(path, 50, anchors[shared], np.ones(shared.sum(), np.uint8), 4)
    assert set(found.key.tolist()) == set(anchors[shared].tolist())
    assert not repeats.Passages(path, 50, anchors[:0], codes[:0], 4).texts


def test_crowded_anchors_are_split():
    anchors = np.arange(3, dtype=np.uint64)
    judged = repeats.judge_anchors([(anchors, np.array([0, 64 + 20, 0], np.uint8)), (anchors[:1], np.array([0], np.uint8))])
    assert [j.tolist() for j in judged] == [[1, 2, 0], [1]]


def test_odd_rows(spark):
    text = "A passage of more than fifty bytes, which two documents share."
    rows = [(2, text), (2, text), (None, text[:55]), (3, None), (4, ""), (5, "y" * 300_000), (6, "y" * 60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, len(r.kept)) for r in remove_repeats(docs).collect()), key=repr)
    assert got == sorted([(2, 62, 55, 1, 7), (2, 62, 55, 1, 7), (None, 55, 0, 0, 55), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0),
                          (5, 300_000, 0, 0, 300_000), (6, 60, 60, 1, 0)], key=repr)
    assert remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(docs, span=8)
