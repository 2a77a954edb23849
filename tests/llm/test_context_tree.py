"""Context-tree weighting: the recursion by hand, proper probabilities, and the word model by brute force."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from seriesflow.llm import context_tree
from seriesflow.llm.context_tree import (DEPTH, Table, encode, grams, log10_chances, score_texts, summed, weigh_long,
                                         weigh_short)


class Trained:
    def __init__(self, texts, depth=DEPTH):
        self.found = np.unique(grams([encode(t) for t in texts], depth), return_counts=True)
        self.shape = min(depth, 3), depth

    def log10(self, asked):
        keys, counts = summed(np.r_[self.found[0], asked], np.r_[self.found[1], np.zeros(len(asked), int)])
        chances, shorter = weigh_long(keys, counts, *self.shape)
        scores = log10_chances(keys, chances, weigh_short(*shorter, self.shape[0]), *self.shape)
        return scores[np.searchsorted(keys, asked)]


def test_table_finds_what_it_holds():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 5000).astype(np.uint64))
    table = Table.of(keys[::2], np.arange(len(keys[::2])))
    found = table.find(keys)
    assert (found[::2] == np.arange(len(keys[::2]))).all() and np.isnan(found[1::2]).all()


def test_chances_follow_the_weighting_recursion():
    texts, depth = ["abab abba", "abba", "baab"], 2
    model = Trained(texts, depth)
    counts = defaultdict(lambda: [0, 0])
    for text in texts:
        data = b"\n" * depth + encode(text)
        for i in range(depth, len(data)):
            for k in range(8):
                for d in range(depth + 1):
                    counts[data[i - d:i], (data[i] | 256) >> 8 - k][data[i] >> 7 - k & 1] += 1
    kt = lambda a, b: math.exp(math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1)) / math.pi

    @cache
    def weighted(context, bits):
        alone = kt(*counts[context, bits])
        if len(context) == depth:
            return alone
        below = [c for c, u in list(counts) if u == bits and len(c) == len(context) + 1 and c.endswith(context)]
        return (alone + math.prod(weighted(c, bits) for c in set(below))) / 2

    def chance(context, bits, d):
        zeros, ones = counts[context[depth - d:], bits]
        own = (ones + .5) / (zeros + ones + 1)
        if d == depth or (context[depth - d - 1:], bits) not in counts:
            return own
        stop = kt(zeros, ones) / 2 / weighted(context[depth - d:], bits)
        return stop * own + (1 - stop) * chance(context, bits, d + 1)

    for context, byte in ((b"ab", ord("b")), (b"ba", ord("a")), (b"\n\n", ord("a")), (b"ab", ord("z")), (b"zz", ord("a"))):
        want = 0
        for k in range(8):
            p = chance(context, (byte | 256) >> 8 - k, 0) if (b"", (byte | 256) >> 8 - k) in counts else .5
            want += math.log10(p if byte >> 7 - k & 1 else 1 - p)
        key = np.array([context[1] << 16 | context[0] << 8 | byte], dtype=np.uint64)
        assert math.isclose(model.log10(key)[0], want, abs_tol=1e-4)


def test_probabilities_of_all_bytes_sum_to_one():
    model = Trained(["the cat sat on the mat"] * 3 + ["another line"])
    for text in ("the c", "zzzzz", "é"):
        context = grams([encode(text)])[-1:] >> np.uint64(8) << np.uint64(8)
        assert math.isclose((10 ** model.log10(context | np.arange(256, dtype=np.uint64))).sum(), 1, abs_tol=1e-5)


def test_word_model_by_brute_force_and_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "FREQUENT_SHARE", 0.01)
    rng = random.Random(4)
    parts = ["ka", "lo", "mi", "ten", "ras", "vo"]
    prose = lambda: " ".join("".join(rng.choices(parts, k=rng.randrange(2, 6))) for _ in range(40))
    rows = [(i, prose()) for i in range(150)] + [(200, None), (201, ""), (202, "Zzz  qqq\n"), (None, "ka"), (None, "ka")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    found = score_texts(docs, docs.where("doc_id < 100")).collect()
    counts = Counter(w for i, t in rows if i is not None and i < 100 for w in [*t.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    want = sorted(((i or -1, len(w), sum(x in counts for x in w), round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 6))
                   for i, t in rows for w in [[*(t or "").lower().split(), None]]))
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == [
        (a, b, c, d) for a, b, c, d in want]
    assert {r.train_tokens for r in found} == {n}
    score = {r.doc_id: r.score / r.n_tokens for r in found}
    assert max(score[i] for i in range(100, 150)) < 0 and min(score[i] for i in range(100, 150)) > score[202]
    assert score_texts(docs.limit(0), docs.limit(0)).count() == 0
    assert all(r.score < 0 for r in score_texts(docs, docs.limit(0)).collect())


def test_a_context_seen_once_counts_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "FREQUENT_CONTEXTS", 1e-5)
    rng = random.Random(6)
    filler = [" ".join("".join(rng.choices("aeioun", k=4)) for _ in range(60_000)) for _ in range(10)]
    learnt, asked = [*filler, "Qwyxzvk"], ["qwyxzvk", "qwyvzxk", "aeio nuae"]
    docs = spark.createDataFrame(list(enumerate(learnt + asked)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs.where("doc_id > 10"), docs.where("doc_id < 11")).collect()}
    model = Trained(learnt)
    for i, text in enumerate(asked, 11):
        assert math.isclose(found[i], model.log10(np.unique(grams([encode(text)]))).sum(), abs_tol=1e-3), text
