"""Identify languages by rank-order profiles of character n-grams.

A profile lists a text's most frequent n-grams, most frequent first.  A text goes to
the language whose profile is nearest by out-of-place distance: the sum of how far
each of the text's n-grams stands from its rank in the language's profile, where a
missing one counts as far as can be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.common import bounded_sample, unused_name

UNKNOWN = "und"
PROFILE_LENGTH = 400
SPACE = 32
#: Bits of a code point; an n-gram of up to three letters fits one number.
BITS = 21
CHARS_AT_ONCE = 500_000
#: Whether each code point is a letter; none is beyond the last.
LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x32400)), dtype=bool)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters as numbers, and their counts.

    Case is ignored and everything but letters separates words.  N-grams may begin or
    end with the space beside a word but don't cross it.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.r_[SPACE, np.where(LETTERS[np.minimum(points, len(LETTERS) - 1)], points, SPACE), SPACE].astype(np.uint64)
    space = points == SPACE
    keep = ~(space & np.r_[False, space[:-1]])
    points, space = points[keep], space[keep]
    pairs = points[:-1] << np.uint64(BITS) | points[1:]
    grams = np.concatenate([points[~space], pairs,
                            (pairs[:-1] << np.uint64(BITS) | points[2:])[~space[1:-1]]])
    return np.unique(grams, return_counts=True) if len(points) > 1 else (grams[:0], grams[:0])


def _most_frequent(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller number."""
    return grams[np.argsort(-counts.astype(np.int64), kind="stable")[:length]]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` for batches of ``(text, lang)``; a language has several counts of an n-gram to add up.

    Texts are counted together until they have ``CHARS_AT_ONCE`` characters, as each takes about a hundred bytes.
    """
    def counted(lang: str, texts: list[str]) -> pa.RecordBatch:
        grams, counts = ngrams("\n".join(texts))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                           pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])

    for batch in batches:
        waiting: dict[str, list[str]] = {}
        chars: dict[str, int] = {}
        for text, lang in zip(*batch.columns):
            text, lang = text.as_py(), lang.as_py()
            waiting.setdefault(lang, []).append(text)
            chars[lang] = chars.get(lang, 0) + len(text)
            if chars[lang] >= CHARS_AT_ONCE:
                yield counted(lang, waiting.pop(lang))
                del chars[lang]
        for lang, texts in waiting.items():
            yield counted(lang, texts)


def fit_profiles(labelled: DataFrame, max_rows: int = 20_000, length: int = PROFILE_LENGTH,
                 text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """The profile of every language in ``labelled``, from about ``max_rows`` of its rows.

    Rows without text or language are ignored.
    """
    sample = bounded_sample(labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
                            .where("text IS NOT NULL AND lang IS NOT NULL"), max_rows, "text")

    counted = sample.mapInArrow(count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles: dict[str, list[int]] = {}
    for row in sorted(counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length).collect(),
                      key=lambda r: r["rank"]):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def distances(text: str | None, index: dict[str, tuple[np.ndarray, np.ndarray]], length: int) -> dict[str, float]:
    """Mean out-of-place distance per n-gram, from 0 to 1, to each language; empty if the text has no letter."""
    own = _most_frequent(*ngrams(text), length)
    if not len(own):
        return {}
    found = {}
    for lang, (grams, ranks) in index.items():
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        apart = np.where(grams[at] == own, np.abs(ranks[at] - np.arange(len(own))), length)
        found[lang] = float(apart.mean()) / length
    return found


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "lang_score",
                      distance_col: str | None = None) -> DataFrame:
    """``docs`` with the nearest language and a confidence from 0 to 1 (columns of these names are replaced).

    With ``distance_col`` the distance to that language is added too: 1 if the text shares nothing with it.

    The confidence compares the nearest language with the next: 0.5 for a tie, more
    the further apart they are.  Ties go to the first language by name.  A text
    that is null or has no letter is ``und`` with confidence 0, as is every text if there are
    no profiles.  Repeated rows come back as often as they came in.
    """
    length = max(map(len, profiles.values()), default=0)
    index = {}
    for lang in sorted(profiles):
        grams = np.array(profiles[lang], dtype=np.uint64)
        order = np.argsort(grams)
        index[lang] = (grams[order], order)

    def identify(texts: pa.Array) -> pa.Array:
        names, scores, nearest = [], [], []
        for text in texts:
            near = sorted(distances(text.as_py(), index, length).items(), key=lambda x: x[1])
            best, after = (near[0][1], near[1][1]) if len(near) > 1 else (0.0, 1.0)
            names.append(near[0][0] if near else UNKNOWN)
            scores.append((after / (best + after) if best + after else 0.5) if near else 0.0)
            nearest.append(near[0][1] if near else 1.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(nearest, pa.float64())], names=["lang", "score", "distance"])

    named, held = F.arrow_udf(identify, "lang string, score double, distance double")(F.col(text_col)), unused_name(docs, "_language")
    added = {lang_col: "lang", score_col: "score"} | ({distance_col: "distance"} if distance_col else {})
    return docs.withColumn(held, named).withColumns(
        {name: F.col(held)[part] for name, part in added.items()}).drop(held)
