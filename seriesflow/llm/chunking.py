"""Fingerprint texts by content-defined chunks, so that shared passages show wherever they stand.

A rolling gear hash over the bytes of a text decides where chunks end.  The ends depend
only on the bytes just before them: after an insertion or deletion the chunks fall back
into step.  The test for an end is strict up to the normal chunk size and lenient
beyond it, which keeps sizes near that size.  A text's fingerprint is the set of its
chunks' digests with their lengths.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.common import partitions, stored

#: A random-looking number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], dtype=np.uint32)
SMALLEST, NORMAL, LARGEST = 16, 32, 128
#: An end needs this many leading zero bits: 1 place in 64 before the normal size, 1 in 16 after.
STRICT, LENIENT = 6, 4
DIGITS = 10


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; the last ends with it."""
    rolling = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    lenient = np.flatnonzero(rolling < 1 << 32 - LENIENT)
    strict = (lenient[rolling[lenient] < 1 << 32 - STRICT] + 1).tolist()
    lenient = (lenient + 1).tolist()
    ends, start = [], 0
    while len(data) - start > SMALLEST:
        at = bisect_left(strict, start + SMALLEST)
        if at < len(strict) and strict[at] < start + NORMAL:
            start = strict[at]
        else:
            at = bisect_left(lenient, start + NORMAL)
            start = min(lenient[at] if at < len(lenient) else len(data), start + LARGEST, len(data))
        ends.append(start)
    return ends if start == len(data) else [*ends, len(data)]


def chunk_set(text: str | None) -> np.ndarray:
    """A text's chunks as sorted distinct numbers: a 32-bit digest, then 8 bits of length."""
    data = (text or "").encode("utf-8", "surrogatepass")
    start, found = 0, []
    for end in chunk_ends(data):
        found.append(xxhash.xxh32_intdigest(data[start:end]) << 8 | end - start)
        start = end
    return np.unique(np.array(found, dtype=np.uint64))


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as text: ten hexadecimal digits for each chunk."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    """The chunks of a fingerprint made by ``as_text``."""
    return np.array([int(fingerprint[i:i + DIGITS], 16) for i in range(0, len(fingerprint), DIGITS)], dtype=np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Length of the chunks that two texts share, as a part of the smaller one's; 1 for two empty texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = np.intersect1d(a, b, assume_unique=True)
    length = lambda chunks: int((chunks & np.uint64(255)).sum())
    return length(shared) / min(length(a), length(b))


def fingerprint_texts(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the chunk fingerprint of each text as ``name`` (replaced if it exists).

    Null and empty texts have an empty fingerprint; equal texts have equal ones.
    """

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([as_text(chunk_set(t.as_py())) for t in texts], pa.string())

    return docs.withColumn(name, F.arrow_udf(compute, "string")(F.col(text_col)))


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs (doc_id, text)`` into ranges of ``doc_id``, each followed by the first row of the next.

    Adds ``part`` and ``guest``.  Every partition is sorted by part, then order; the last row of a
    part is the guest that follows it (after the last part: the first row of all).
    """
    spark = docs.sparkSession
    count = partitions(spark)
    bounds = np.array(docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count))

    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, np.nan_to_num(ids.to_numpy(zero_copy_only=False).astype(float),
                                                              nan=-np.inf)), pa.int32())

    dealt = docs.withColumn("part", F.arrow_udf(place, "int")("doc_id"))
    firsts = stored(dealt.groupBy("part").agg(F.min(F.struct("doc_id")).alias("first")), "part-firsts")
    opening = (dealt.join(firsts.withColumnRenamed("part", "own"),
                          (F.col("part") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
               .groupBy("part").agg(F.min(F.struct("doc_id", "text")).alias("row")))
    # One row for each part: small enough for a window without partitions.
    around = Window.orderBy("part")
    whole = Window.partitionBy()
    guests = opening.select("row.*", F.coalesce(F.lag("part").over(around), F.max("part").over(whole)).alias("part"),
                            F.lit(True).alias("guest"))
    return (dealt.withColumn("guest", F.lit(False)).unionByName(guests)
            .repartitionById(count, F.col("part")).sortWithinPartitions("part", "guest", "doc_id", "text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, whose second half is the beginning of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next``
    (containment with the edited text and with the next document).  Documents follow
    each other by id, which must be a number; null ids come first and repeated ids
    follow by text.  Null texts count as empty.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for doc, text, part, guest in zip(*(batch.column(n) for n in ("doc_id", "text", "part", "guest"))):
                row = (doc.as_py(), text := text.as_py(), chunk_set(text), part.as_py(), guest.as_py())
                if before and not before[4] and before[3] == row[3]:
                    rows.append(one(before, row))
                before = row
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names=names)

    def one(row: tuple, after: tuple) -> tuple:
        doc, text, chunks = row[:3]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[1][:half]
        changed = chunk_set(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        return (doc, len(text), digest, as_text(chunks), as_text(changed),
                containment(chunks, changed), containment(chunks, after[2]))

    return in_order_with_next(source).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
