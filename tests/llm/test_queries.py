"""The corpus jobs on a few documents written for the tests: folds, thresholds, digests and column types."""

import hashlib
import zlib

import pytest

from seriesflow.llm import queries

WORDS = {"en": "the cat and the dog went to the house with all that they had", "de": "die katze und der hund gingen in das haus mit allem was sie hatten"}
PASSAGE = "one two three four five six seven eight nine ten eleven"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """200 short documents; every fifth is toxic by a word made up for the test."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = []
    for i in range(200):
        lang = "en" if i % 2 else "de"
        text = f"{WORDS[lang]} {i}. " + ("zorgle people again. " if i % 5 == 0 else "") + (PASSAGE if i % 50 == 7 else "")
        docs.append((i, text if i != 199 else None, lang))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write("documents", docs, "doc_id long, text string, lang string")
    write("labels", [(i, i % 2, int(i % 5 == 0)) for i in range(150)], "doc_id long, quality int, toxic int")
    write("benchmark", [("b2", PASSAGE), ("a1", PASSAGE.upper()), ("c3", "nothing of this stands in any document here at all")], "item_id string, text string")
    write("pages", [(3, "u", "é" * 60), (1, "v", "é" * 60), (2, "w", "short"), (4, None, "short"), (5, "x", None)], "page_id long, url string, html string")
    return folder


def fold(doc, folds):
    return zlib.crc32(str(doc).encode()) % folds


@pytest.mark.parametrize("job, folds, held", [(queries.toxic_documents, 3, 1), (queries.document_quality, 4, 2)])
def test_scores(spark, base, job, folds, held):
    found = job(spark, base)
    assert dict(found.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(200))
    assert all(r.held_out == (fold(r.doc_id, folds) == held) and r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in rows)
    if job is queries.toxic_documents:
        assert {r.doc_id for r in rows if r.predicted} == {i for i in range(200) if i % 5 == 0}


def test_languages(spark, base):
    found = queries.document_languages(spark, base)
    assert dict(found.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}
    assert {(r.doc_id, r.held_out, r.lang_pred) for r in found.collect()} == {
        (i, fold(i, 5) == 0, "und" if i == 199 else "en" if i % 2 else "de") for i in range(200)}


def test_benchmark_passages(spark, base):
    rows = {r.doc_id: r for r in queries.benchmark_passages(spark, base).collect()}
    for i, r in rows.items():
        hit = i % 50 == 7
        items = "a1,b2" if hit else ""
        assert (r.n_hit, r.n_items, r.contaminated) == (11 * hit, 2 * hit, hit)
        assert r.items_sha256 == hashlib.sha256(items.encode()).hexdigest()


def test_pages(spark, base):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in queries.archived_pages(spark, base).collect()} == {
        (1, 120, digest("é" * 60), "response", None), (3, 120, digest("é" * 60), "revisit", 1),
        (2, 5, digest("short"), "response", None), (4, 5, digest("short"), "response", None), (5, 0, digest(""), "response", None)}


def test_likelihoods(spark, base):
    rows = queries.document_likelihoods(spark, base).collect()
    texts = {r.doc_id: (r.text or "").lower().split() for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    learnt = [w for i, words in texts.items() if fold(i, 7) != 2 for w in [*words, None]]
    for r in rows:
        own = [*texts[r.doc_id], None]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(r.doc_id, 7) == 2, len(own), sum(w in set(learnt) for w in own), len(learnt))


def test_repeated_passages(spark, base):
    rows = {r.doc_id: r for r in queries.repeated_passages(spark, base).collect()}
    assert (rows[0].n_removed, rows[199].n_bytes, rows[199].kept_sha256) == (0, 0, hashlib.sha256(b"").hexdigest())
    assert rows[3].n_removed == len(WORDS["en"]) + 1 and rows[3].n_spans == 1
    assert rows[3].kept_sha256 == hashlib.sha256(b"3. ").hexdigest()


def test_other_jobs_return_every_document(spark, base):
    near = {r.doc_id: r for r in queries.near_duplicate_documents(spark, base).collect()}
    assert sorted(near) == list(range(200)) and near[199].fingerprint == "0" * 16
    chunks = {r.doc_id: r for r in queries.document_chunks(spark, base).collect()}
    assert chunks[199].n_chars == 0 and chunks[198].edited_sha256 and len(chunks) == 200
    packed = queries.packed_documents(spark, base).collect()
    assert {r.doc_id for r in packed} == set(range(200)) and len({r.sequence_id for r in packed}) == -(-sum(r.length for r in packed) // 2048)
    assert {r.licence for r in queries.document_licences(spark, base).collect()} == {"unknown"}
