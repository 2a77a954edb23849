"""Group spelling variants: tie each rare word to a far more frequent one that differs in one letter.

The search uses a bidirectional FM-index: one index reads the words of a vocabulary from
the left, one from the right.  A word that differs in one letter agrees in its left or its
right half, so each search matches one half exactly, as an interval of ranked suffixes,
and extends it across the other half with one letter inserted, deleted or replaced.

The vocabulary grows with the corpus, so it is dealt out: words that agree in a half agree in
its outer letters too, and meet in the part of the index that these letters name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import partitions, stored
from seriesflow.llm.suffixes import suffix_order

#: Words that one task indexes, on average.
PART_WORDS = 50_000
#: Groups with equal outer letters beyond this size are dealt out once more, by their whole words less a letter.
MAX_GROUP = 20_000
#: Words searched at once.
BATCH = 20_000
DELIMITER = 1


class WordIndex:
    """FM-index of a list of distinct words, which reads each word from its first letter on."""

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        self.codes = codes.astype(np.int64) + DELIMITER + 1
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Searching backwards adds letters in front, so the text holds the words from right to left.
        text = np.full(len(letters) + len(words) + 1, DELIMITER, dtype=np.int64)
        text[np.arange(len(letters)) + np.repeat(np.arange(len(words)), self.lengths) + 1] = self.codes
        text = text[::-1]
        order = suffix_order(text, int(self.lengths.max(initial=0)) + 3)[0]
        self.size = len(text)
        self.before = text[order - 1]
        by_symbol = np.argsort(self.before, kind="stable")
        self.ranked = self.before[by_symbol] * self.size + by_symbol
        # Which word starts after the delimiter that a row begins with, seen from the right.
        self.word_of_row = len(words) - np.cumsum(text == DELIMITER)[order]

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals after one more symbol; empty where it doesn't follow."""
        return (np.searchsorted(self.ranked, symbol * self.size + low),
                np.searchsorted(self.ranked, symbol * self.size + high))

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(place in low, letter)`` for the letters that may follow each interval."""
        width = high - low
        wide = np.flatnonzero(width > len(self.alphabet))
        narrow = np.flatnonzero(width <= len(self.alphabet))
        count = width[narrow]
        rows = np.arange(count.sum()) + np.repeat(low[narrow] - np.cumsum(count) + count, count)
        span = len(self.alphabet) + DELIMITER + 1
        seen = np.unique(np.repeat(narrow, count) * span + self.before[rows])
        place = np.r_[seen // span, np.repeat(wide, len(self.alphabet))]
        letter = np.r_[seen % span, np.tile(np.arange(len(self.alphabet)) + DELIMITER + 1, len(wide))]
        return place[letter > DELIMITER], letter[letter > DELIMITER]

    def one_error(self, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, word)`` that differ in one letter, none of the first ``exact`` letters of the query."""
        query = queries
        low, high = self.extend(np.zeros_like(query), np.full_like(query, self.size), DELIMITER)
        late = np.empty((3, 0), dtype=np.int64)     # query, low, high of searches that have used their error
        found = []
        for at in range(int(self.lengths[queries].max(initial=0)) + 1):
            open_ = np.flatnonzero(exact[query] <= at)
            place, letter = self.next_letters(low[open_], high[open_])
            place = open_[place]
            changed = np.stack([query[place], *self.extend(low[place], high[place], letter)])
            changed, letter = changed[:, changed[1] < changed[2]], letter[changed[1] < changed[2]]
            late = np.c_[late, changed]             # a letter more than the query has
            ended = self.lengths[late[0]] == at
            start, stop = self.extend(late[1, ended], late[2, ended], DELIMITER)
            found.append(np.stack([late[0, ended], start])[:, start < stop])
            going = self.lengths[query] > at
            late = late[:, ~ended]
            own = self.codes[self.starts[late[0]] + at]
            late = np.stack([late[0], *self.extend(late[1], late[2], own)])
            within = self.lengths[changed[0]] > at
            changed, letter = changed[:, within], letter[within]
            replaced = changed[:, letter != self.codes[self.starts[changed[0]] + at]]
            dropped = np.stack([query, low, high])[:, going & (exact[query] <= at)]
            late = np.c_[late[:, late[1] < late[2]], replaced, dropped]
            query, low, high = query[going], low[going], high[going]
            low, high = self.extend(low, high, self.codes[self.starts[query] + at])
        query, row = np.concatenate(found, axis=1)
        pairs = np.unique(query * len(self.lengths) + self.word_of_row[row])
        return pairs // len(self.lengths), pairs % len(self.lengths)


def near_words(words: list[str], from_left: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words`` (distinct) that differ in one letter and agree in the left (or right) half."""
    index = WordIndex(words if from_left else [w[::-1] for w in words])
    half = index.lengths // 2 if from_left else index.lengths - index.lengths // 2
    for start in range(0, len(words), BATCH):
        yield index.one_error(np.arange(start, min(start + BATCH, len(words))), half)


def _less_a_letter(word: Column) -> Column:
    """A word and all that is left of it without one of its letters."""
    return F.array_distinct(F.concat(F.array(word), F.transform(
        F.sequence(F.lit(1), F.char_length(word)),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))))


def near_pairs(vocabulary: DataFrame, outer: int, max_group: int = MAX_GROUP) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``vocabulary (word, n)`` that differ in exactly one letter.

    Words must be distinct and have at least ``2 * outer`` letters.  Pairs may repeat.
    """
    keyed = vocabulary.select("word", "n", F.explode(F.array(
        F.struct(F.lit(True).alias("from_left"), F.left("word", F.lit(outer)).alias("key")),
        F.struct(F.lit(False).alias("from_left"), F.right("word", F.lit(outer)).alias("key")))).alias("part")
    ).select("word", "n", "part.*")
    large = keyed.groupBy("from_left", "key").count().where(F.col("count") > max_group).withColumnRenamed("count", "members")
    dealt = keyed.join(large, ["from_left", "key"], "left").select(
        "word", "n", "from_left", F.explode(F.when(F.col("members").isNull(), F.array("key"))
                                            .otherwise(_less_a_letter(F.col("word")))).alias("key"))
    spark = vocabulary.sparkSession
    parts = max(partitions(spark), 2 * vocabulary.count() // PART_WORDS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: tuple[dict[str, int], dict[str, int]] = {}, {}
        for batch in batches:
            for word, n, from_left in zip(*(batch.column(i).to_pylist() for i in range(3))):
                sides[from_left][word] = n
        for from_left, counts in enumerate(sides):
            words, n = pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())
            for own, near in near_words(list(counts), bool(from_left)) if counts else ():
                yield pa.RecordBatch.from_arrays([words.take(pa.array(own)), words.take(pa.array(near)),
                                                  n.take(pa.array(near))], names=["word", "near", "near_n"])

    return (dealt.repartition(parts, "from_left", "key").select("word", "n", "from_left")
            .mapInArrow(search, "word string, near string, near_n long"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: the last word that following forms leads to.

    Each pass doubles how far a word looks ahead.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("via"), F.col("root").alias("next"))
        ahead = stored(links.join(further, links.root == further.via, "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return links


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                   word_col: str = "word") -> DataFrame:
    """Tie each word to its more frequent spelling: ``(word, form, root, n, n_near, form_n)``.

    ``words`` has a row for each occurrence.  Words of at least ``min_length`` letters
    (code points) and ``min_count`` occurrences are compared.  ``form`` is the most frequent
    word that differs in exactly one letter (ties: the smallest), if it occurs at least
    ``ratio`` times as often; else null.  ``root`` is where following forms ends, the word
    itself if it has none.  ``n_near`` counts all words that differ in one letter.

    Null words are left out.  Upper and lower case differ.  An empty table gives an empty
    result, and other columns are ignored.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("ratio and min_length must be at least 2")
    counted = words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= min_length).groupBy("word").count()
    vocabulary = stored(counted.where(F.col("count") >= min_count).withColumnRenamed("count", "n"), "vocabulary")
    best = (near_pairs(vocabulary, min_length // 2).distinct().groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    fits = -F.col("best.order") >= F.col("n") * ratio
    judged = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, -F.col("best.order")).alias("form_n")), "variants")
    roots = _last_forms(judged.where("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
