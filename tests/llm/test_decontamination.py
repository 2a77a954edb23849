"""Benchmark passages: hits against a word-by-word search."""

import re

from seriesflow.llm.decontamination import drop_contaminated, find_passages, group_hashes, winnow

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window=10):
    sought = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            sought.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for run, names in sought.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    found |= names
        out.append((doc, len(w), len(hit), sorted(found - {"None"})))
    return sorted(out, key=repr)


def test_hits_equal_a_search_word_by_word(spark):
    run = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, f"Start {run.upper()} end"), (2, "one two three four five six seven eight nine"), (3, None), (4, ""),
            (5, f"{run}; {run}"), (5, f"{run}; {run}"), (5, "another text under the same id"), (None, f"x {run}"),
            (6, "É one two three four five six seven eight nine é"), (7, "só curto aqui"), (8, "same " * 40),
            (9, "!!! ..."), (10, "É É É É É É É É É É é"), (11, "ΑΣ.β γ δ ε ζ η θ ι κ")]
    items = [("a", run), ("b", f"zero {run}"), ("b", f"zero {run}"), ("c", "Curto, aqui"), ("d", None), ("e", "..."),
             ("f", "same " * 11), ("h", "ΑΣ β γ δ ε ζ η θ ι κ"), ("g", "é é é é é é é é é é"), (None, "three four five six seven eight nine ten eleven twelve")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_passages(table, benchmark)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == by_hand(docs, items)
    clean = drop_contaminated(table, benchmark)
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r[0] for r in by_hand(docs, items) if not r[2])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in find_passages(docs, none).collect()] == [(1, 2, 0, [])]
    assert find_passages(docs.where("doc_id > 1"), none).count() == 0


def test_group_hashes_cover_their_words_only(spark):
    rows = [("a b c d e f g".split(),), ("a b c x e f g".split(),)]
    table = spark.createDataFrame(rows, "words array<string>")
    one, other = (r.hashes for r in group_hashes(table, 3).collect())
    assert [a == b for a, b in zip(one, other)] == [True, False, False, False, True, True, True]
    prints = winnow(table, 6, 3).collect()
    assert 1 < len(prints) <= 4
