"""Find and remove long passages that an earlier document has too, byte by byte.

A match is ``span`` bytes long or longer.  Looking for matches everywhere would compare
all texts with all others, so passages are brought together first.  Each run of ``span`` bytes
is named by the smallest hash among its short groups of bytes, its anchor; equal runs have
equal anchors.  Neighbouring runs mostly share theirs and travel as one passage.

1. Texts are written as files of a bounded size.  A task for each file lists its anchors.
2. Anchors are dealt to buckets, which send each file back those that other documents have.
3. Each file sends the passages of these anchors, equal ones once, to the anchor's bucket.  There
   a run-length index (``run_index``) names the first document with each run of ``span`` bytes.
4. Each file marks what earlier documents have, and gives back the rest.

Texts themselves are written once and never shuffled.  A passage that very many documents
share goes to its bucket once for each file.  If an anchor is too common, each of its runs
goes to a bucket of its own, so no bucket grows with a common phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.common import partitions
from seriesflow.llm.run_index import RunIndex
from seriesflow.session import fresh_folder
from seriesflow.sources.storage import open_storage, qualified

GRAM = 16
FILE_BYTES = 32_000_000
#: Text for each bucket, and the bytes of passages that one index holds.
BUCKET_BYTES, INDEX_BYTES = 128_000_000, 300_000
#: An anchor with this many places in the corpus is split.
CROWD = 1_000_000
#: Runs of ``span`` bytes that travel as one passage, so that a bit for each fits in a number.
MAX_RUNS = 64
#: Few enough that the hashes of these texts stay in a core's cache.
ROWS_AT_ONCE = 32
NO_ID = np.iinfo(np.int64).min
BYTE_HASHES = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(256)], dtype=np.uint64)
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
MESSAGE = "kind int, bucket int, file int, numbers binary, codes binary, joined binary"
MESSAGE_FIELDS = [("kind", pa.int32()), ("bucket", pa.int32()), ("file", pa.int32()), ("numbers", pa.binary()),
                  ("codes", pa.binary()), ("joined", pa.binary())]
JUDGED, COMPARED = 1, 2


class Texts(NamedTuple):
    """Some documents: ids, joined bytes, and where each text starts and ends."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def read_texts(path: str) -> Iterator[Texts]:
    """The documents of a file ``(doc_id long, text string)``, some at a time."""
    system, inside = open_storage(path)
    with system.open_input_file(inside) as file:
        for batch in pq.ParquetFile(file).iter_batches(ROWS_AT_ONCE):
            ids, texts = batch.column(0).fill_null(NO_ID), batch.column(1).fill_null("")
            bounds = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
            yield Texts(ids.to_numpy(zero_copy_only=False), data, (bounds - bounds[0]).astype(np.int64))


def anchored_runs(texts: Texts, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, counts, anchors, documents)`` of the passages: ``counts`` runs of ``span`` bytes with one anchor."""
    if len(texts.data) < span:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.int64))
    hashes, width = BYTE_HASHES[texts.data], 1
    while width < GRAM:
        hashes, width = hashes[:-width] * (FACTOR + np.uint64(2 * width)) + hashes[width:], 2 * width
    hashes = (hashes ^ hashes >> np.uint64(32)) * MIXER
    covered, total = 1, span - GRAM + 1
    while covered < total:
        step = min(covered, total - covered)
        hashes, covered = np.minimum(hashes[:-step], hashes[step:]), covered + step
    document = np.repeat(np.arange(len(texts.ids)), np.diff(texts.bounds))
    whole = document[:len(hashes)] == document[span - 1:]
    opens = np.r_[True, (hashes[1:] != hashes[:-1]) | (whole[1:] != whole[:-1]) | (document[1:len(hashes)] != document[:len(hashes) - 1])]
    starts = np.flatnonzero(opens)
    counts = np.diff(np.r_[starts, len(hashes)])
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    if counts.max(initial=0) > MAX_RUNS:
        starts, counts = cut_runs(starts, counts, MAX_RUNS)
    return starts, counts, hashes[starts], document[starts]


def cut_runs(starts: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The same runs in passages of at most ``most``."""
    pieces = -(-counts // most)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(starts, pieces) + most * place, np.minimum(np.repeat(counts, pieces) - most * place, most)


def list_anchors(path: str, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct anchors of a file, and a code each: the binary logarithm of its places, plus 64 if
    more than one document has it."""
    found = [(anchors, texts.ids[documents]) for texts in read_texts(path)
             for _, _, anchors, documents in [anchored_runs(texts, span)]]
    if not sum(len(f[0]) for f in found):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint8)
    anchors, ids = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(anchors)
    anchors, ids = anchors[order], ids[order]
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    places = np.log2(np.diff(np.r_[first, len(anchors)])).astype(np.uint8)
    several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    return anchors[first], places + np.uint8(64) * several


def judge_anchors(rows: list[tuple[np.ndarray, np.ndarray]], crowd: int = CROWD) -> list[np.ndarray]:
    """For the anchors that each file listed: 0 if only one document has it, 1 if several, 2 if it is crowded."""
    anchors, codes = (np.concatenate(c) for c in zip(*rows))
    order = np.argsort(anchors)
    first = np.flatnonzero(np.r_[True, anchors[order][1:] != anchors[order][:-1]])
    files = np.diff(np.r_[first, len(anchors)])
    shared = (files > 1) | (np.maximum.reduceat(codes[order], first) >= 64)
    crowded = np.add.reduceat(np.exp2(codes[order].astype(float) % 64), first) >= crowd
    judged = np.empty(len(anchors), dtype=np.uint8)
    judged[order] = np.repeat(shared * (1 + crowded), files)
    return np.split(judged, np.cumsum([len(r[0]) for r in rows])[:-1])


class Passages:
    """The passages of a file whose anchors other documents have; equal ones are one entry.

    ``anchors`` are those, sorted, and ``judged`` what :func:`judge_anchors` says of each.
    ``texts``, ``key`` and ``first`` (the smallest id) describe the entries.  ``places`` holds, for each
    ``Texts`` of the file, where passages start, how many runs they have, their entries and ids.
    """

    def __init__(self, path: str, span: int, anchors: np.ndarray, judged: np.ndarray, buckets: int) -> None:
        entries: dict[bytes, int] = {}
        self.places, keys = [], []
        for texts in read_texts(path):
            starts, counts, own, documents = anchored_runs(texts, span)
            place = np.minimum(np.searchsorted(anchors, own), len(anchors) - 1)
            code = np.where(anchors[place] == own, judged[place], 0) if len(anchors) else np.zeros(len(own), np.uint8)
            data = texts.data.tobytes()
            single, _ = cut_runs(starts[code == 2], counts[code == 2], 1)
            at = np.r_[starts[code == 1], single]
            runs = np.r_[counts[code == 1], np.ones(len(single), dtype=np.int64)]
            entry = np.array([entries.setdefault(data[a:b], len(entries))
                              for a, b in zip(at.tolist(), (at + runs + span - 1).tolist())], dtype=np.int64)
            keys.append(np.r_[own[code == 1], np.array([xxhash.xxh64_intdigest(data[a:a + span]) for a in single.tolist()], np.uint64)])
            document = np.r_[documents[code == 1], np.repeat(documents[code == 2], counts[code == 2])]
            self.places.append((at, runs, entry, texts.ids[document]))
        self.texts = list(entries)
        self.first = np.full(len(entries), np.iinfo(np.int64).max)
        self.key = np.zeros(len(entries), dtype=np.uint64)
        for (_, _, entry, ids), key in zip(self.places, keys):
            self.key[entry] = key
            np.minimum.at(self.first, entry, ids)
        self.bucket = bucket_of(self.key, buckets)

    def by_bucket(self) -> Iterator[tuple[int, np.ndarray]]:
        """The entries of each bucket, in order."""
        order = np.argsort(self.bucket, kind="stable")
        cuts = np.flatnonzero(np.r_[True, self.bucket[order][1:] != self.bucket[order][:-1]]) if len(order) else []
        for members in np.split(order, cuts[1:]) if len(order) else ():
            yield int(self.bucket[members[0]]), members


def bucket_of(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return (anchors >> np.uint64(20)) % np.uint64(buckets)


def compare_passages(texts: list[bytes], firsts: np.ndarray, span: int) -> np.ndarray:
    """For each passage a bit for each of its runs: set if a document before its first one has that run."""
    order = np.argsort(firsts, kind="stable").tolist()
    known: dict[bytes, int] = {}
    which = np.empty(len(texts), dtype=np.int64)
    which[order] = [known.setdefault(texts[i], len(known)) for i in order]
    owner_ids = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(owner_ids, which, firsts)
    index = RunIndex(b"".join(known), np.array([len(t) for t in known]), span)
    owners = index.first_owners()
    starts, runs = index.starts[which], index.lengths[which] - span + 1
    bits = np.zeros(len(texts), dtype=np.uint64)
    for at in range(int(runs.max())):
        has = np.flatnonzero(runs > at)
        earlier = owner_ids[owners[starts[has] + at]] < firsts[has]
        bits[has] |= earlier.astype(np.uint64) << np.uint64(at)
    return bits


def repeated_bytes(length: int, span: int, places: tuple, bits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which of ``length`` bytes stand in a run that an earlier document has."""
    at, runs, entry, ids = places
    later = ids > first[entry]
    begins, ends = [at[later]], [(at + runs + span - 1)[later]]
    for i in range(int(runs[~later].max(initial=0))):
        hit = at[~later & (bits[entry] >> np.uint64(i) & np.uint64(1)).astype(bool)] + i
        begins.append(hit)
        ends.append(hit + span)
    change = (np.bincount(np.concatenate(begins), minlength=length + 1)
              - np.bincount(np.concatenate(ends), minlength=length + 1))
    return np.cumsum(change[:-1]) > 0


def _batch(rows: list[tuple], fields: list[tuple] = MESSAGE_FIELDS) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> dict[int, list[dict]]:
    rows = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            rows[row[key]].append(row)
    return rows


def remove_repeats(docs: DataFrame, span: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   file_bytes: int = FILE_BYTES, crowd: int = CROWD) -> DataFrame:
    """Each text without the bytes that stand in a run of ``span`` bytes which a document with a smaller id has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the other bytes
    of the text in UTF-8 joined together.  Texts are compared as they came in, not as they are left.

    Ids must be whole numbers.  Null texts are empty; a null id comes before all others.  Rows with
    the same id don't remove each other's text, and each comes back.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    if span < GRAM:
        raise ValueError(f"span must be at least {GRAM}")
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    count, size = source.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    folder = qualified(spark, fresh_folder(spark, "texts"))
    source.write.option("maxRecordsPerFile", max(1, int(count * file_bytes / max(size, 1)))).parquet(folder)
    buckets = max(partitions(spark), size // BUCKET_BYTES)
    # One row for each file: small enough for a window without partitions.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
             .select((F.row_number().over(Window.orderBy("path")) - 1).alias("file"), "path"))
    tasks = max(1, files.count())

    def each_file(work: Callable[[str, int, list[dict]], Iterator[pa.RecordBatch]], schema: str,
                  received: DataFrame | None = None) -> DataFrame:
        """Run ``work`` on the path of each file and the messages for it."""
        rows = files.selectExpr("0 AS kind", "0 AS bucket", "file", "CAST(NULL AS BINARY) AS numbers",
                                "CAST(NULL AS BINARY) AS codes", "CAST(path AS BINARY) AS joined")
        rows = rows.unionByName(received) if received is not None else rows

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file, messages in _grouped(batches, "file").items():
                path, = (m["joined"].decode() for m in messages if m["kind"] == 0)
                yield from work(path, file, messages)

        return rows.repartitionById(tasks, F.col("file")).mapInArrow(run, schema)

    def send_anchors(path: str, file: int, _: list[dict]) -> Iterator[pa.RecordBatch]:
        anchors, codes = list_anchors(path, span)
        bucket = bucket_of(anchors, buckets)
        yield _batch([(0, b, file, anchors[bucket == b].tobytes(), codes[bucket == b].tobytes(), None)
                      for b in np.unique(bucket).tolist()])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _grouped(batches, "bucket").items():
            judged = judge_anchors([(np.frombuffer(r["numbers"], np.uint64), np.frombuffer(r["codes"], np.uint8)) for r in rows], crowd)
            yield _batch([(JUDGED, bucket, r["file"], np.frombuffer(r["numbers"], np.uint64)[j > 0].tobytes(), j[j > 0].tobytes(), None)
                          for r, j in zip(rows, judged)])

    def passages_of(path: str, messages: list[dict]) -> Passages:
        found = [m for m in messages if m["kind"] == JUDGED]
        anchors = np.frombuffer(b"".join(m["numbers"] for m in found), np.uint64)
        judged = np.frombuffer(b"".join(m["codes"] for m in found), np.uint8)
        order = np.argsort(anchors)
        return Passages(path, span, anchors[order], judged[order], buckets)

    def send_passages(path: str, file: int, messages: list[dict]) -> Iterator[pa.RecordBatch]:
        found = passages_of(path, messages)
        for bucket, members in found.by_bucket():
            texts = [found.texts[i] for i in members.tolist()]
            numbers = np.stack([found.first[members], found.key[members].view(np.int64)])
            yield _batch([(0, bucket, file, numbers.tobytes(), np.array([len(t) for t in texts], np.int32).tobytes(), b"".join(texts))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _grouped(batches, "bucket").items():
            texts: list[bytes] = []
            for r in rows:
                ends = np.cumsum(np.frombuffer(r["codes"], np.int32), dtype=np.int64)
                texts += [r["joined"][a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
            firsts, keys = np.concatenate([np.frombuffer(r["numbers"], np.int64).reshape(2, -1) for r in rows], axis=1)
            parts = 1 + sum(map(len, set(texts))) // INDEX_BYTES
            part = (keys.view(np.uint64) >> np.uint64(40)) % np.uint64(parts)
            bits = np.zeros(len(texts), dtype=np.uint64)
            order = np.argsort(part, kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                bits[members] = compare_passages([texts[i] for i in members.tolist()], firsts[members], span)
            for r, own in zip(rows, np.split(bits, np.cumsum([len(r["codes"]) // 4 for r in rows])[:-1])):
                yield _batch([(COMPARED, bucket, r["file"], own.tobytes(), None, None)])

    def give_back(path: str, file: int, messages: list[dict]) -> Iterator[pa.RecordBatch]:
        found = passages_of(path, messages)
        compared = {m["bucket"]: np.frombuffer(m["numbers"], np.uint64) for m in messages if m["kind"] == COMPARED}
        bits = np.zeros(len(found.texts), dtype=np.uint64)
        for bucket, members in found.by_bucket():
            bits[members] = compared[bucket]
        for i, texts in enumerate(read_texts(path)):
            gone = repeated_bytes(len(texts.data), span, found.places[i], bits, found.first)
            rows = []
            for doc, start, end in zip(texts.ids.tolist(), texts.bounds.tolist(), texts.bounds[1:].tolist()):
                own = gone[start:end]
                rows.append((None if doc == NO_ID else doc, end - start, int(own.sum()), int(own[:1].sum() + (own[1:] > own[:-1]).sum()),
                             texts.data[start:end][~own].tobytes()))
            yield _batch(rows, [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                ("n_spans", pa.int64()), ("kept", pa.binary())])

    def stored_messages(df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_folder(spark, purpose)
        df.write.parquet(path)
        return spark.read.schema(MESSAGE).parquet(path)

    to_buckets = lambda df: df.repartitionById(buckets, F.col("bucket"))
    judged = stored_messages(to_buckets(each_file(send_anchors, MESSAGE)).mapInArrow(judge, MESSAGE), "anchors")
    compared = stored_messages(to_buckets(each_file(send_passages, MESSAGE, judged)).mapInArrow(compare, MESSAGE), "passages")
    return each_file(give_back, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", judged.unionByName(compared))
