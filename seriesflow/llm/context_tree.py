"""Score texts with context-tree weighting over bytes.

Every byte is eight binary decisions.  For each decision, given the bits before it in
its byte, a tree of contexts (the last byte, the last two, and so on) holds
Krichevsky-Trofimov estimates.  Context-tree weighting mixes the estimates of all
depths: a node's weight says how well it predicted the corpus by itself, compared with
the deeper contexts below it.

Texts are scored as their words, A-Z lower-cased, with single spaces between them and
an end mark, so probabilities are over sequences of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.common import stored

END = b"\n"
#: Bytes of context. A number holds them and the byte they precede, the latest context first.
DEPTH = 5
#: Contexts that end in the same so many bytes are weighed together in one task; the shorter ones follow in the driver.
ENDING = 3
#: Contexts with a larger share of the training bytes are looked up in every task; the others are joined.
FREQUENT_CONTEXTS = 1e-7
#: Words with a larger share of the training tokens are looked up in every task; the others are joined.
FREQUENT_SHARE = 2e-7
#: Bytes worked on at once.
BLOCK = 1 << 21
MIX, FREE = np.uint64(0x9E3779B97F4A7C15), np.uint64(2**64 - 1)


def encode(text: str | None) -> bytes:
    """A text's words as the bytes that are scored."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + END


def grams(texts: list[bytes], depth: int = DEPTH) -> np.ndarray:
    """Each byte with its context, as one number: the latest context byte is highest, the byte itself lowest.

    What precedes a text counts as end marks.
    """
    pad = END * depth
    data = np.frombuffer(pad + pad.join(texts), dtype=np.uint8).astype(np.uint64)
    found = data[depth:].copy()
    for back in range(1, depth + 1):
        found |= data[depth - back:len(data) - back] << np.uint64(8 * (depth + 1 - back))
    real = np.ones(len(found), dtype=bool)
    gaps = np.cumsum([len(t) + depth for t in texts])[:-1] - depth
    for i in range(depth):
        real[gaps + i] = False
    return found[real]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


@dataclass
class Table:
    """A read-only hash table from numbers to floats that looks up whole arrays."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        """Distinct ``keys``, none of them ``FREE``, with their values."""
        size = 1 << max(4, int(1.5 * len(keys)).bit_length())
        table = cls(np.full(size, FREE), np.zeros(size, dtype=np.float32))
        left, slots = np.arange(len(keys)), table._slots(keys)
        while len(left):
            placed = np.zeros(len(left), dtype=bool)
            placed[np.unique(slots, return_index=True)[1]] = True
            placed &= table.keys[slots] == FREE
            table.keys[slots[placed]] = keys[left[placed]]
            table.values[slots[placed]] = values[left[placed]]
            left, slots = left[~placed], slots[~placed] + 1 & size - 1
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MIX) >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``; NaN where there is none."""
        slots = self._slots(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.values[slots], np.float32(np.nan))
        left = np.flatnonzero((there != keys) & (there != FREE))
        slots = slots[left]
        while len(left):
            slots = slots + 1 & len(self.keys) - 1
            there = self.keys[slots]
            hit = there == keys[left]
            found[left[hit]] = self.values[slots[hit]]
            more = ~hit & (there != FREE)
            left, slots = left[more], slots[more]
        return found


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of such counts in any order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for positive numbers, by Stirling's series from x + 6 on."""
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(shift)


def _mix(ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, steps: int,
         unseen: float) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Weigh the estimates of decisions in contexts of one length and in those up to ``steps`` bytes shorter.

    ``below`` is what longer contexts make of the same counts, as a natural logarithm; None if there are none.
    Returns the shortest contexts as ``(ids, zeros, ones, below)``, ready for a next call,
    and for each of ``ids`` ``(mixed, rest, chance)``: the chance of a 1 as far as settled, the weight left to longer
    contexts, and the chance if there is no longer one.  A context without counts leaves the
    decision to the next shorter one, and the shortest to ``unseen``.
    """
    levels, up = [], None
    for step in range(steps + 1):
        alone = estimate(zeros, ones)
        both = alone if below is None else np.logaddexp(alone, below) - math.log(2)
        weight = np.ones(len(ids)) if below is None else np.exp(alone - math.log(2) - both)
        ids, up, *shorter = _shorten(ids, zeros, ones, both) if step < steps else (ids, None, zeros, ones, both)
        levels.append((up, weight, zeros, ones))
        zeros, ones, below = shorter
    mixed, rest, chance = np.zeros(len(ids)), np.ones(len(ids)), np.full(len(ids), unseen)
    for up, weight, n0, n1 in reversed(levels):
        if up is not None:
            mixed, rest, chance = mixed[up], rest[up], chance[up]
        own = (n1 + 0.5) / (n0 + n1 + 1)
        chance = np.where(n0 + n1 > 0, mixed + rest * own, chance)
        mixed, rest = mixed + rest * weight * own, rest * (1 - weight)
    return (ids, zeros, ones, below), (mixed, rest, chance)


def _shorten(ids: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same decisions in contexts one byte shorter, where each of ``ids`` went, and the sums of ``values``."""
    shorter, up = np.unique(ids >> np.uint64(16) << np.uint64(8) | ids & np.uint64(255), return_inverse=True)
    return shorter, up, *(np.bincount(up, v, len(shorter)) for v in values)


def _decision(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of each byte's ``k``-th decision (its context, and the bits before it after a 1), and if it is a 1."""
    bits = (keys & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - k)
    return keys >> np.uint64(8) << np.uint64(8) | bits, (keys >> np.uint64(7 - k) & np.uint64(1)).astype(bool)


def weigh_long(keys: np.ndarray, counts: np.ndarray, ending: int = ENDING,
               depth: int = DEPTH) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Weigh the contexts of at least ``ending`` bytes.

    ``keys`` are distinct, as ``grams`` gives them, and hold all that share an ending; a count may be 0.
    Returns the chances of each byte's eight bits, NaN where no such context was seen, and
    ``(ids, zeros, ones, below)`` of the decisions in the next shorter contexts.
    """
    chances, shorter = np.empty((len(keys), 8), dtype=np.float32), []
    for k in range(8):
        node, one = _decision(keys, k)
        ids, of = np.unique(node, return_inverse=True)
        zeros, ones = (np.bincount(of, np.where(one == bit, counts, 0), len(ids)) for bit in (False, True))
        top, (_, _, chance) = _mix(ids, zeros, ones, None, depth - ending, np.nan)
        chances[:, k] = np.where(one, chance[of], 1 - chance[of])
        ids, _, *sums = _shorten(*top)
        shorter.append((ids, *sums))
    return chances, tuple(map(np.concatenate, zip(*shorter)))


def weigh_short(ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray,
                ending: int = ENDING) -> tuple[np.ndarray, ...]:
    """Weigh the contexts shorter than ``ending`` bytes: ``(ids, mixed, rest, chance)``, ids in order."""
    order = np.argsort(ids)
    ids = ids[order]
    return ids, *_mix(ids, zeros[order], ones[order], below[order], ending - 1, 0.5)[1]


def log10_chances(keys: np.ndarray, chances: np.ndarray, short: tuple[np.ndarray, ...], ending: int = ENDING,
                  depth: int = DEPTH) -> np.ndarray:
    """log10 probability of each byte after its context, from what ``weigh_long`` and ``weigh_short`` found."""
    ids, mixed, rest, chance = short
    score = np.zeros(len(keys))
    for k in range(8):
        node, one = _decision(keys, k)
        at = np.searchsorted(ids, node >> np.uint64(8 * (depth - ending + 2)) << np.uint64(8) | node & np.uint64(255))
        deep = np.where(one, mixed[at], 1 - mixed[at] - rest[at]) + rest[at] * chances[:, k]
        score += np.log10(np.where(np.isnan(deep), np.where(one, chance[at], 1 - chance[at]), deep))
    return score


def _blocks(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Texts in groups of about ``BLOCK`` bytes; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BLOCK:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_in_tasks(texts: DataFrame, keys_of, name: str) -> DataFrame:
    """``(key, n)``: how often each number of ``keys_of(texts)`` occurs in ``texts (text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in _blocks(encode(t.as_py()) for batch in batches for t in batch.column(0)):
            keys, counts = np.unique(keys_of(group), return_counts=True)
            held.append((keys, counts))
            size += len(keys)
            if size > 2 * BLOCK:
                held = [summed(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))]
                if len(held[0][0]) > BLOCK:
                    yield as_batch(*held.pop())
                size = sum(len(k) for k, _ in held)
        if held:
            yield as_batch(*summed(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held])))

    def as_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                                          names=["key", "n"])

    return stored(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), name)


def word_hashes(texts: list[bytes]) -> np.ndarray:
    """A 64-bit hash for every word of encoded texts, and for the end of each."""
    return np.fromiter((h for t in texts for h in map(xxhash.xxh64_intdigest, [*t.split(), END])), dtype=np.uint64)


def weigh_contexts(counts: DataFrame) -> DataFrame:
    """``counts (key, n)`` of bytes with their contexts, with the log10 probability of each: ``key, n, score``.

    Keys are distinct.  Those with ``n`` 0 are scored by the contexts that the others have.  Contexts with the
    same ending are weighed in one task.  The driver gets only sums over contexts shorter than ``ENDING`` bytes,
    whose number the alphabet bounds.
    """
    ending = np.uint64(8 * (DEPTH - ENDING + 1))
    kinds = {"key": pa.int64(), "n": pa.int64(), "chances": pa.list_(pa.float32()), "zeros": pa.float64(),
             "ones": pa.float64(), "below": pa.float64()}

    def as_batch(**columns: pa.Array) -> pa.RecordBatch:
        size = len(columns["key"])
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, k)) for c, k in kinds.items()], names=list(kinds))

    def weighed(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        chances, (ids, zeros, ones, below) = weigh_long(keys, n)
        yield as_batch(key=pa.array(keys.view(np.int64)), n=pa.array(n), chances=pa.ListArray.from_arrays(
            pa.array(np.arange(0, 8 * len(keys) + 1, 8, dtype=np.int32)), pa.array(chances.ravel())))
        yield as_batch(key=pa.array(ids.view(np.int64)), zeros=pa.array(zeros), ones=pa.array(ones), below=pa.array(below))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, enough = [], 0, BLOCK // 8
        for batch in batches:
            held.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size >= enough:
                keys, n = map(np.concatenate, zip(*held))
                end = np.searchsorted(keys >> ending, keys[-1] >> ending)  # the last ending may go on
                if end:
                    yield from weighed(keys[:end], n[:end])
                held, size = [(keys[end:], n[end:])], len(keys) - end
                enough = max(BLOCK // 8, 2 * size)
        if size:
            yield from weighed(*map(np.concatenate, zip(*held)))

    endings = counts.select("key", "n").repartition(F.shiftrightunsigned("key", int(ending))).sortWithinPartitions("key")
    found = stored(endings.mapInArrow(
        weigh, "key long, n long, chances array<float>, zeros double, ones double, below double"), "weighed-contexts")
    sums = found.where("chances IS NULL").groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    ids, *values = (c.to_numpy() for c in sums.columns)
    short = counts.sparkSession.sparkContext.broadcast(weigh_short(ids.view(np.uint64), *values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = batch.column(2).flatten().to_numpy().reshape(-1, 8)
            scores = log10_chances(batch.column(0).to_numpy().view(np.uint64), chances, short.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=["key", "n", "score"])

    return found.where("chances IS NOT NULL").select("key", "n", "chances").mapInArrow(score, "key long, n long, score double")


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` under a model of ``training``, next to a plain word model.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.  Tokens are
    words and one end for each text; known ones occur in training.  ``base_score`` is the
    sum of log10 word frequencies with one added to each count; ``score`` is the tree
    model's log10 probability.  Null counts as empty: just the end.  Repeated rows
    come back as often as they came in.  Other columns are ignored.
    """
    learnt = training.select(F.col(text_col).alias("text"))
    contexts = count_in_tasks(learnt, grams, "byte-contexts")
    enough = FREQUENT_CONTEXTS * (contexts.agg(F.sum("n")).first()[0] or 0)
    common = weigh_contexts(contexts).where(F.col("n") >= enough).select("key", "score").toArrow()
    known = Table.of(common["key"].to_numpy().view(np.uint64), common["score"].to_numpy())
    words = count_in_tasks(learnt, word_hashes, "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = FREQUENT_SHARE * tokens
    frequent = words.where(F.col("n") >= least).toArrow()
    lookup = Table.of(frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(
        [(t.keys, t.values) for t in (known, lookup)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = (Table(*t) for t in shared.value)
        for batch in batches:
            columns = [[], [], [], [], [], [], []]
            for group in _blocks(encode(t.as_py()) for t in batch.column(1)):
                ends = np.cumsum([len(t) for t in group])
                keys = grams(group)
                scores = np.concatenate([known.find(k) for k in _cut(keys)]).astype(float)
                rare = np.isnan(scores)
                hashes = word_hashes(group)
                counts = often.find(hashes).astype(float)
                lengths = [t.count(b" ") + 1 + (len(t) > 1) for t in group]
                at = np.r_[0, np.cumsum(lengths)]
                missing = np.isnan(counts)
                columns[0] += np.add.reduceat(np.where(rare, 0, scores), np.r_[0, ends[:-1]]).tolist()
                columns[1] += lengths
                columns[2] += np.add.reduceat(~missing, at[:-1], dtype=np.int64).tolist()
                columns[3] += np.add.reduceat(np.log10(np.where(missing, 0, counts) + 1), at[:-1]).tolist()
                columns[4] += [hashes[a:b][missing[a:b]].view(np.int64) for a, b in zip(at, at[1:])]
                columns[5] += [len(t) for t in group]
                columns[6] += [keys[a:b][rare[a:b]].view(np.int64) for a, b in zip(np.r_[0, ends], ends)]
            kinds = [pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", "common", "n_tokens", "n_often", "often", "seldom", "n_bytes", "rare"])

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = stored(named.mapInArrow(
        score, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, common double, n_tokens long, n_often long, "
               "often double, seldom array<long>, n_bytes long, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
        "scored-texts")
    seldom = (scored.select("row", F.explode("seldom").alias("key")).join(words.where(F.col("n") < least), "key")
              .groupBy("row").agg(F.count("*").alias("n_seldom"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    rare = scored.select("row", F.explode("rare").alias("key"))
    asked = contexts.unionByName(rare.select("key", F.lit(0).cast("long").alias("n")).distinct())
    weighed = weigh_contexts(asked.groupBy("key").agg(F.sum("n").alias("n")))
    rare = rare.join(weighed.select("key", "score"), "key").groupBy("row").agg(F.sum("score").alias("uncommon"))
    share = math.log10(tokens + distinct + 1)
    scored = scored.join(rare, "row", "left").withColumn(
        "score", F.col("common") + F.coalesce("uncommon", F.lit(0.0)))
    return scored.join(seldom, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_often") + F.coalesce("n_seldom", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("often") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


def _cut(keys: np.ndarray) -> list[np.ndarray]:
    return [keys[i:i + BLOCK] for i in range(0, len(keys), BLOCK)]
