"""Language identification: n-grams by hand, distances, and accuracy on short texts."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from seriesflow.llm import language
from seriesflow.llm.language import BITS, fit_profiles, identify_language, ngrams

TEXTS = {
    "en": "the cat sat on the mat and then it went to the house of the king with all that they had",
    "fr": "le chat est sur le tapis et puis il est parti dans la maison du roi avec tout ce que nous avions",
    "de": "die katze sitzt auf der matte und dann ging sie in das haus des königs mit allem was wir hatten",
}


def test_ngrams_are_those_within_padded_words():
    text = "Aß, a9b 𐐷a"
    want = Counter()
    for word in ["aß", "a", "b", "𐐷a".lower()]:
        padded = f" {word} "
        want.update(word)
        want.update(padded[i:i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
    grams, counts = ngrams(text)
    read = lambda g: "".join(chr(g >> s & (1 << BITS) - 1) for s in (2 * BITS, BITS, 0)).lstrip("\0")
    assert {read(int(g)): int(n) for g, n in zip(grams, counts)} == dict(want)


def test_texts_go_to_their_language_and_odd_rows_are_defined(spark):
    rows = [(t, lang) for lang, t in TEXTS.items()] + [(None, "en"), ("nobody knows", None)]
    profiles = fit_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert set(profiles) == set(TEXTS)
    docs = [("the king and the house", "en"), ("dans la maison", "fr"), ("das haus und die matte", "de"),
            (None, "und"), ("", "und"), ("123 ... !", "und"), ("the cat " * 50_000, "en"), ("the king and the house", "en")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "text string, want string, lang_pred string")
    found = identify_language(table, profiles).collect()
    assert [r.lang_pred for r in found] == [r.want for r in found]
    assert all(0 <= r.lang_score <= 1 and (r.lang_score == 0) == (r.want == "und") for r in found)
    assert identify_language(table.limit(0), profiles).count() == 0
    assert {r.lang_pred for r in identify_language(table, {}).collect()} == {"und"}


def test_distance_tells_unknown_scripts(spark):
    profiles = fit_profiles(spark.createDataFrame(list(TEXTS.items()), "lang string, text string"))
    table = spark.createDataFrame([("Ελληνικά",), ("to",), ("der",), ("7",)], "text string")
    far = [r.far for r in identify_language(table, profiles, distance_col="far").collect()]
    assert far[0] == far[3] == 1 and far[1] < 1 and far[2] < 1


def test_counting_ngrams_takes_little_memory():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefg hij", k=2_000)) for _ in range(2_000)]
    batch = pa.record_batch({"text": texts, "lang": ["x", "y"] * 1_000})
    tracemalloc.start()
    found = Counter()
    for part in language.count_ngrams(iter([batch])):
        for lang, gram, n in zip(*(c.to_pylist() for c in part.columns)):
            found[lang, gram] += n
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["x", ord("a")] == sum(t.count("a") for t in texts[::2])
    assert peak < 100_000_000
