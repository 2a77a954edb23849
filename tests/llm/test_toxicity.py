"""Toxicity: the automaton against plain edit distance, contexts, and held-out accuracy on made-up texts."""

import random

from seriesflow.llm.toxicity import Lexicon, choose_terms, fit_lexicon, score_toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms = ["grumble", "snark", "blorp"]
    lexicon, rng = Lexicon(dict.fromkeys(terms, False)), random.Random(1)
    words = {t for t in terms}
    for t in terms * 150:
        i, letter = rng.randrange(len(t) + 1), rng.choice("abrs")
        words |= {t[:i] + letter + t[i:], t[:i] + t[i + 1:], t[:i] + letter + t[i + 1:], t[:i] + letter + letter + t[i:]}
    for word in sorted(words):
        near = min(edits(word, t) for t in terms)
        want = near if near == 0 or near == 1 and len(word) >= 5 else None
        assert lexicon.distance(word) == want, word


def test_stems_match_words_that_continue_them():
    lexicon = Lexicon({"snarko": True, "blorp": False})
    assert [lexicon.distance(w) for w in ("snarkology", "snarkxlogy", "blorpen", "blorps")] == [0, 1, None, 1]
    assert choose_terms({"snar": 30, "snark": 29, "snarka": 9, "snarko": 9, "blor": 6, "blorp": 6}) == {
        "snark": True, "blorp": False}


def test_quotation_is_told_from_use():
    lexicon = Lexicon({"blorp": False})
    assert lexicon.matches('He is a blorp.', {}) == [(0, False)]
    assert lexicon.matches('The sign read "blorp" in red.', {}) == [(0, True)]
    assert lexicon.matches('They said blorp twice', {}) == [(0, True)]


def test_learns_from_labels_and_handles_odd_rows(spark):
    rng = random.Random(7)
    plain = [f"w{rng.randrange(10**6)}x" for _ in range(60)] + "the of and to in it".split() * 5
    rows = []
    for i in range(600):  # made-up texts: one in four has a made-up insult
        words, toxic = rng.choices(plain, k=30), int(i % 4 == 0)
        if toxic:
            words.insert(rng.randrange(30), rng.choice(["blorpish", "snarkling"]))
        rows.append((i, " ".join(words), toxic, "clash"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    lexicon = fit_lexicon(table.where("doc_id < 400"))
    assert lexicon.terms == {"blorpish": False, "snarkling": False}
    scored = score_toxicity(table, lexicon).where("doc_id >= 400").collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in scored)
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "blorpish"), (2, "x " * 200_000)], "doc_id long, text string")
    assert [r.toxicity >= 0.7 for r in score_toxicity(odd, lexicon).collect()] == [False, False, True, False]
    none = fit_lexicon(table.limit(0))
    assert not none.terms and score_toxicity(odd, none).where("toxicity < 0.7").count() == 4


def test_quotations_in_clean_texts_leave_the_term_and_lower_the_worth_of_quotes(spark):
    rng, rows = random.Random(3), []
    for i in range(9000):  # made-up texts and insults; one in three is toxic, a few clean ones quote an insult
        words = [f"w{rng.randrange(3000)}x" for _ in range(12)]
        if i % 3 == 0:
            words.insert(6, "snarkling" if i % 720 == 0 else "blorpish")
        elif i % 60 == 1:
            words.insert(6, '"blorpish"')
        rows.append((" ".join(words), int(i % 3 == 0)))
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.terms == {"blorpish": False, "snarkling": False}
    assert lexicon.score("you blorpish thing", {}) >= 0.7 and lexicon.score("a snarkling", {}) >= 0.7
    assert lexicon.score('the sign read "blorpish" in red', {}) < 0.3


def test_short_and_long_terms_are_learnt(spark):
    rng, rows = random.Random(5), []
    insults = ["zub", "vo", "grumblesnarkification", "snagrel", "snabbot"]  # made up
    for i in range(3000):
        words = [f"w{rng.randrange(3000)}x" for _ in range(12)] + ["zu", "of", "subject"]
        if i % 3 == 0:
            words.insert(rng.randrange(12), insults[i // 3 % 5])
        rows.append((" ".join(words), int(i % 3 == 0)))
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.terms == {"zub": False, "vo": False, "grumblesnarkific": True, "snagrel": False, "snabbot": False}
    assert all(lexicon.score(f"you {w} there", {}) >= 0.7 for w in insults)
    assert all(lexicon.score(f"you {w} there", {}) < 0.3 for w in ("zubs", "zu", "vox", "subject"))
