"""Spelling variants against all pairs compared one by one."""

import random

import pytest

from seriesflow.llm.variants import group_variants, near_pairs, near_words


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed, letters="abé", count=400, shortest=4, longest=9):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(shortest, longest))) for _ in range(count)})


@pytest.mark.parametrize("letters", ["abé", "abcdefghij", "a"])
def test_both_halves_find_every_near_word(letters):
    words = made_up_words(1, letters)
    found = {(words[a], words[b]) for side in (True, False) for own, near in near_words(words, side)
             for a, b in zip(own, near)}
    assert found == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_an_exact_half_has_no_error():
    words = ["abcdef", "abXdef", "abcdXf", "abcdefg", "bcdef"]
    from_left = {(words[a], words[b]) for own, near in near_words(words, True) for a, b in zip(own, near)}
    assert ("abcdef", "abcdXf") in from_left and ("abcdef", "abXdef") not in from_left


@pytest.mark.parametrize("max_group", [20_000, 3])
def test_pairs_over_all_parts(spark, max_group):
    words = made_up_words(2, "abc", 300, 6, 8)
    pairs = near_pairs(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), 3, max_group)
    assert {(r.word, r.near) for r in pairs.collect()} == {(a, b) for a in words for b in words if one_apart(a, b)}


def variants_by_hand(counts, ratio=5):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v.encode()), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    def last(w):
        return w if form[w] is None else last(form[w])
    return {(w, form[w], last(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def test_groups_equal_those_by_hand(spark):
    rng = random.Random(3)
    counts = {w: rng.choice([4, 5, 6, 25, 30, 150, 700]) for w in made_up_words(3, "abc", 150, 5, 7)}
    table = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr(
        "explode(array_repeat(word, n)) AS word", "1 AS form")
    got = {tuple(r) for r in group_variants(table).collect()}
    assert got == variants_by_hand({w: n for w, n in counts.items() if n >= 5 and len(w) >= 6})
    assert any(r[2] not in (r[0], r[1]) for r in got)


def test_odd_words(spark):
    table = spark.createDataFrame([(None,)] * 9 + [("",)] * 9 + [("x" * 5000,)] * 30 + [("x" * 4999,)] * 5, "word string")
    got = {(len(r.word), r.n, r.n_near, r.form_n) for r in group_variants(table).collect()}
    assert got == {(5000, 30, 1, None), (4999, 5, 1, 30)}
    assert group_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_variants(table, ratio=1)
