"""Packing: the same ids as the tokenizers library, gapless sequences, and few of them."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesflow.llm.packing import best_fit, cross, document_encoder, evolve, load_encoding, pack, pack_documents

TEXTS = ["The cat's  sat \n\n on  1234 mats!", "É a b  \t", "<|endoftext|> don't", "", " ", "日本語 😀 x" * 3, "a" * 500,
         "tab\tand\r\nline", "…—“quoted”—…", "a <|endoftext|> b", "a\n <|endoftext|><|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_ids_are_those_of_the_tokenizers_library(vocabulary, tokenizer):
    with open(vocabulary, encoding="utf-8") as file:
        encoding = load_encoding(file.read())
    for text in TEXTS:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def check_bins(sizes, capacity, bins):
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(0 < sum(sizes[i] for i in b) <= capacity for b in bins)


def test_very_long_white_space_is_encoded(vocabulary, tokenizer):
    with open(vocabulary, encoding="utf-8") as file:
        encode = document_encoder(file.read())
    for text in (" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "plain"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_genetic_steps_keep_solutions_valid_and_improve_them():
    rng = random.Random(5)
    sizes = [rng.randrange(200, 500) for _ in range(240)]
    order = sorted(range(240), key=lambda i: -sizes[i])
    plain = best_fit(sizes, 1000, order, [])
    other = best_fit(sizes, 1000, rng.sample(order, 240), [])
    for bins in (plain, other, cross(sizes, 1000, plain, other, rng)):
        check_bins(sizes, 1000, bins)
    best = evolve(sizes, 1000, [other], 1)
    check_bins(sizes, 1000, best)
    assert len(best) <= len(plain)


def test_evolution_beats_plain_best_fit_and_keeps_elites():
    rng, plain, evolved = random.Random(8), 0, 0
    for seed in range(20):
        full = [[a, b, 100 - a - b] for a, b in ((rng.randrange(20, 45), rng.randrange(20, 45)) for _ in range(12))]
        sizes = [size for members in full for size in members]
        plain += len(best_fit(sizes, 100, sorted(range(36), key=lambda i: -sizes[i]), []))
        evolved += len(evolve(sizes, 100, [], seed))
        assert len(evolve(sizes, 100, [[[i, i + 1, i + 2] for i in range(0, 36, 3)]], seed)) == 12
    assert 240 <= evolved < plain


def test_districts_are_packed_nearly_as_well_as_one(spark):
    rng = random.Random(2)
    sizes = [rng.randrange(1, 700) for _ in range(900)]
    items = spark.createDataFrame(list(enumerate(sizes)), "item long, size long")
    rows = pack(items, 1000, district=100).collect()
    assert sorted(r.item for r in rows) == list(range(900))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, sizes[r.item]))
    for members in sequences.values():
        at = 0
        for offset, size in sorted(members):
            assert offset == at
            at += size
        assert at <= 1000
    assert len(sequences) <= sum(sizes) / 1000 * 1.03 + 1


def test_documents_come_back_from_their_pieces(spark, vocabulary, tokenizer):
    docs = [(i, t, "clash") for i, t in enumerate([*TEXTS, "word " * 5000, None])] + [(3, "", "clash"), (None, "x", "clash")]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, item string"), vocabulary).collect()
    for doc, text, _ in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        own = own[:1] if doc == 3 else own
        assert sum(p[2] for p in own) == len(ids) and all(p[2] == 2048 for p in own[1:])
        assert all(crc == zlib.crc32(ids[start:start + length].tobytes()) for _, start, length, crc in own)
    assert sum(r.doc_id == 3 for r in rows) == 2
    assert pack_documents(spark.createDataFrame(docs, "doc_id long, text string, item string").limit(0), vocabulary).count() == 0
