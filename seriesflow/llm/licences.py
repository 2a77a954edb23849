"""Find licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over words and word pairs tells licence families and
ordinary text apart.  It learns from notice texts, whole and damaged, and from passages
of the corpus.  How sure it must be is set by corpus passages that it didn't learn from.

A paragraph reaches to the next blank line, so wrapped notices are read whole.  Within it,
the classifier judges each passage around words that only notices use; so one paragraph
can hold several notices and other text.  A prediction counts only if the passage also
holds most of a notice of that family, words that tell it from its relatives, and no other version.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import bounded_sample

UNKNOWN = "unknown"
#: Public notices by SPDX-style family name.  GPL and BSD without a number stand for notices that don't name their version.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License", "Licensed under the Apache License, Version 2.0"],
    "BSD": ["Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license"],
    "CC0-1.0": ["licensed under CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights"],
    "EPL-2.0": ["licensed under the Eclipse Public License, version 2.0",
                "made available under the terms of the Eclipse Public License 2.0"],
    "GPL": ["licensed under the GNU General Public License",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "MPL-2.0": ["licensed under the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["Released under the Unlicense", "This is free and unencumbered software released into the public domain"],
    "Zlib": ["Released under the zlib License",
             "In no event will the authors be held liable for any damages arising from the use of this software"],
    "proprietary": ["All rights reserved"],
}
for _family, _kind, _version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                 ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    NOTICES[_family] = [f"licensed under the GNU {_kind}General Public License, version {_version}",
                        f"under the terms of the GNU {_kind}General Public License as published by the Free Software "
                        f"Foundation, either version {_version} of the License, or (at your option) any later version"]
CC_TERMS = {"by": "Attribution", "nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
for _code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
    NOTICES[f"CC-{_code.upper()}-4.0"] = [
        f"Licensed under CC {_code} 4.0",
        f"licensed under a Creative Commons {'-'.join(CC_TERMS[c] for c in _code.split('-'))} 4.0 International License"]
for _family in NOTICES:
    if _family not in ("BSD", "GPL", "proprietary"):
        NOTICES[_family].append(f"SPDX-License-Identifier: {_family}")

WORD = re.compile(r"\d+(?:\.\d+)*(?!\w)|\w+")
BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
#: Short forms that stand for words of the notices.
SHORT = re.compile(r"\bcc[ -](by(?:[ -](?:nc|sa|nd))*)\b|\b([al]?)gpl(?:([ -]?v?)(?=\d)|\b)|\bv\.? ?(?=\d)|\blicense,? (?=\d)|(?<=\d)\.0\b")
GNU = {"": "gnu general public license", "l": "gnu lesser general public license", "a": "gnu affero general public license"}
#: Part of a notice's word pairs that a passage must hold.
CONFIRMED = 0.6
#: Most words between two telling pairs of one passage, and words taken in on either side of it.
GAP, MARGIN = 8, 4
#: Words of a passage of ordinary text to learn from.
PIECE = 40
#: Part of the ordinary passages that may look like a licence before the comparison with notices.
MISTAKEN = 0.01


def _in_full(short: re.Match) -> str:
    if short[1]:
        return "creative commons " + " ".join(CC_TERMS[c].lower() for c in re.split("[ -]", short[1]))
    if short[2] is not None:
        return GNU[short[2]] + (" version " if short[3] is not None else "")
    return {"v": "version ", "l": "license version ", ".": ""}[short[0][0]]


def words_of(text: str) -> list[str]:
    """The words of a text, lower-cased, with short names of licences written out and ``2.0`` as ``2``."""
    return WORD.findall(SHORT.sub(_in_full, text.lower()))


def pairs_of(words: list[str]) -> set[str]:
    return set(map(" ".join, zip(words, words[1:])))


def features(words: list[str]) -> list[str]:
    """Words and word pairs, each once."""
    return sorted({*words, *pairs_of(words)})


def numbers_in(pairs: Iterable[str]) -> dict[str, set[str]]:
    """The numbers that follow each word, such as ``version``."""
    found: dict[str, set[str]] = {}
    for word, number in (p.split(" ") for p in pairs):
        if number[0].isdigit():
            found.setdefault(word, set()).add(number)
    return found


class Notices:
    """Word pairs of each family's notices, and those that tell a notice from similar ones of other families."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        self.pairs = {family: [pairs_of(words_of(n)) for n in own] for family, own in notices.items()}
        self.numbers = {family: numbers_in(set().union(*own)) for family, own in self.pairs.items()}
        self.telling = {family: [[n - other for rival, others in self.pairs.items() if rival != family
                                  for other in others if n - other and 2 * len(n & other) >= len(n)] for n in own]
                        for family, own in self.pairs.items()}

    def resembles(self, held: set[str]) -> bool:
        """Whether the pairs of a passage hold most of any notice."""
        return any(len(n & held) >= CONFIRMED * len(n) for own in self.pairs.values() for n in own)

    def confirms(self, family: str, held: set[str]) -> bool:
        """Whether they hold most of a notice of ``family``, what tells it from its relatives, and no other version."""
        named = numbers_in(held)
        if any(word in named and named[word].isdisjoint(own) for word, own in self.numbers[family].items()):
            return False
        return any(len(n & held) >= CONFIRMED * len(n) and not any(held.isdisjoint(t) for t in telling)
                   for n, telling in zip(self.pairs[family], self.telling[family]))


@dataclass
class LicenceModel:
    """Weights of each family by feature, the intercepts, the pairs that notices use, and the least probability that counts."""

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    cues: frozenset[tuple[str, str]]
    least: float = 0.5
    notices: Notices = field(default_factory=lambda: Notices(NOTICES))

    def probabilities(self, words: list[str]) -> list[float]:
        """The probability of each family for a passage."""
        totals = list(self.intercepts)
        for feature in features(words):
            for i, weight in enumerate(self.weights.get(feature, ())):
                totals[i] += weight
        top = max(totals)
        powers = [math.exp(t - top) for t in totals]
        return [p / sum(powers) for p in powers]

    def licence(self, words: list[str]) -> tuple[str, float] | None:
        """The likeliest family of a passage with its probability, if it is sure enough and confirmed."""
        chances = self.probabilities(words)
        sure = max(chances)
        family = self.families[chances.index(sure)]
        if family == UNKNOWN or sure < self.least or not self.notices.confirms(family, pairs_of(words)):
            return None
        return family, sure

    def passages(self, words: list[str]) -> Iterator[list[str]]:
        """The parts of a paragraph around pairs that notices use."""
        start = last = None
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in self.cues:
                if start is not None and at - last > GAP:
                    yield words[max(0, start - MARGIN):last + 2 + MARGIN]
                    start = None
                start, last = at if start is None else start, at
        if start is not None:
            yield words[max(0, start - MARGIN):last + 2 + MARGIN]

    def scan(self, text: str | None) -> list[tuple[int, str, float]]:
        """``(paragraph, family, probability)`` for each notice; paragraphs are numbered from 0, blank ones left out."""
        paragraphs = (p for p in BLANK_LINE.split(text or "") if p and not p.isspace())
        found = ((i, self.licence(words)) for i, p in enumerate(paragraphs) for words in self.passages(words_of(p)))
        return [(i, *licence) for i, licence in found if licence]


def _damaged(notice: str, keep: set[str], rng: random.Random) -> list[str]:
    """The words of a notice with up to two lost, none of ``keep``, and ordinary ones around it."""
    words = words_of(notice)
    for _ in range(rng.randrange(3) if len(words) > 4 else 0):
        if spare := [i for i, w in enumerate(words) if w not in keep]:
            words.pop(rng.choice(spare))
    around = ["this", "text", "is", "copyright", "2020", "the", "authors", "see", "file", "and"]
    return [*rng.sample(around, rng.randrange(4)), *words, *rng.sample(around, rng.randrange(3))]


def _ordinary_passages(docs: DataFrame, max_rows: int) -> list[list[str]]:
    """The words of about ``max_rows`` passages from anywhere in about as many of the texts, in a fixed order."""

    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([[" ".join(words[i:i + PIECE]) for p in BLANK_LINE.split(t.as_py()) for words in [words_of(p)]
                          for i in range(0, len(words), PIECE)] for t in texts], pa.list_(pa.string()))

    texts = bounded_sample(docs, max_rows, "text")
    pieces = texts.select(F.explode(F.arrow_udf(cut, "array<string>")("text")).alias("piece"))
    return [r.piece.split(" ") for r in bounded_sample(pieces, max_rows, "piece").orderBy("piece").collect()]


def fit_licences(docs: DataFrame, max_rows: int = 2_000, copies: int = 30, text_col: str = "text") -> LicenceModel:
    """Learn from ``copies`` of each notice and from about ``max_rows`` passages of the documents.

    Passages that hold most of a notice don't serve as ordinary ones.  Null texts are ignored.
    """
    spark, rng, known = docs.sparkSession, random.Random(11), Notices(NOTICES)
    passages = _ordinary_passages(docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL"), max_rows)
    ordinary = [words for words in passages if not known.resembles(pairs_of(words))]
    often = Counter(pair for words in ordinary for pair in pairs_of(words))
    cues = frozenset(tuple(pair.split(" ")) for own in known.pairs.values() for pairs in own for pair in pairs
                     if often[pair] <= max(2, len(ordinary) / 20))
    families = [UNKNOWN, *NOTICES]
    rows = [(0.0, features(words)) for words in [*ordinary[::2], ["this", "text"], ["see", "the", "file"]]]
    for family, own in NOTICES.items():
        for notice, telling in zip(own, known.telling[family]):
            keep = {word for pairs in telling for pair in pairs for word in pair.split(" ")}
            rows += [(float(families.index(family)), features(_damaged(notice, keep, rng))) for _ in range(copies)]
    table = spark.createDataFrame(rows, "label double, features array<string>").coalesce(1)
    counter = CountVectorizer(inputCol="features", outputCol="vector", minDF=3, vocabSize=20_000, binary=True).fit(table)
    vectors = counter.transform(table).persist()
    model = LogisticRegression(featuresCol="vector", family="multinomial", elasticNetParam=1.0, regParam=0.0003,
                               standardization=False, maxIter=80).fit(vectors)
    vectors.unpersist()
    matrix = model.coefficientMatrix.toArray()
    weights = {word: matrix[:, i].tolist() for i, word in enumerate(counter.vocabulary) if matrix[:, i].any()}
    found = LicenceModel(families, weights, model.interceptVector.toArray().tolist(), cues)
    unseen = sorted(max(found.probabilities(words)[1:]) for words in ordinary[1::2])
    found.least = max([0.5, *unseen[:math.ceil(len(unseen) * (1 - MISTAKEN))][-1:]])
    return found


def scan_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, licence, score, notices)`` per document.

    ``notices`` lists every notice with its paragraph, family and probability;
    ``licence`` is the surest of them, the first on ties, or ``unknown`` with score 0.
    Null and empty texts are unknown.  Repeated rows come back as often as they came in.  Other columns are ignored.
    """

    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("score", pa.float64())]))
        return pa.array([[dict(zip(("paragraph", "family", "score"), n)) for n in model.scan(t.as_py())] for t in texts], kind)

    found = F.arrow_udf(scan, "array<struct<paragraph:int,family:string,score:double>>")(F.col(text_col))
    surest = F.try_element_at(F.array_sort("notices", lambda a, b: F.when(a["score"] > b["score"], -1).when(
        a["score"] < b["score"], 1).otherwise(a["paragraph"] - b["paragraph"])), F.lit(1))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("notices")).withColumn("top", surest).select(
        "doc_id", F.coalesce("top.family", F.lit(UNKNOWN)).alias("licence"),
        F.coalesce("top.score", F.lit(0.0)).alias("score"), "notices")
