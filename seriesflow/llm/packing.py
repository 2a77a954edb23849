"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into whole sequences and a rest.  Rests and
short documents are packed by a grouping genetic algorithm: a solution is a set of
bins, and crossover moves whole well-filled bins from one parent into another, drops
the bins that then hold a document twice, and puts displaced documents where they fit
best.

Documents are dealt at random into districts of bounded size.  Several islands work
on each district, and pass their best solutions on between epochs.  Bins that stay
poorly filled are opened again, and their documents meet in fewer districts.
"""

from __future__ import annotations

import json
import random
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import stored

#: How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0
DISTRICT = 4_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 24, 6
#: Every island has a task of its own, up to so many tasks; beyond it they share them evenly.
MAX_TASKS = 20_000
#: Bins with more free room than this part of a sequence are opened again.
LOOSE = 1 / 64

Bins = list[list[int]]


def load_encoding(vocabulary: str):
    """A fast encoder for the byte-level vocabulary in the text of a ``tokenizers`` JSON file.

    Gives the ids that the ``tokenizers`` library gives, if it encodes with
    ``allowed_special="all"``: the name of a special token in a text is that token.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def document_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids.

    The fast encoder gives up on very long runs of white space; the ``tokenizers`` library encodes such texts.
    """
    from tokenizers import Tokenizer

    encoding, patient = load_encoding(vocabulary), []

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            if not patient:
                patient.append(Tokenizer.from_str(vocabulary))
            return patient[0].encode(text, add_special_tokens=False).ids

    return encode


def cut_documents(docs: DataFrame, vocabulary_path: str, capacity: int) -> DataFrame:
    """``docs (doc_id, text)`` as pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's ids and a separator.  Only longer ones are cut; their
    first piece takes what whole sequences leave over.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = document_encoder(shared.value)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(SEPARATOR)
                packed = memoryview(np.array(ids, dtype="<u4").tobytes())
                start, end, piece = 0, len(ids) % capacity or min(capacity, len(ids)), 0
                while start < len(ids):
                    rows.append((at, piece, start, end - start, zlib.crc32(packed[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *map(pa.array, columns[2:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int, items: list[int], bins: Bins) -> Bins:
    """Add ``items``, in this order, to copies of ``bins``: each where it leaves the least room."""
    bins = [list(b) for b in bins]
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has the room r

    def offer(number: int, room: int) -> None:
        nonlocal rooms
        by_room.setdefault(room, []).append(number)
        rooms |= 1 << room

    for number, members in enumerate(bins):
        offer(number, capacity - sum(sizes[i] for i in members))
    for item in items:
        fitting = rooms >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        offer(number, room - sizes[item])
    return bins


def cross(sizes: list[int], capacity: int, one: Bins, other: Bins, rng: random.Random) -> Bins:
    """Inject some of the fuller half of ``other``'s bins into ``one``; best-fit whatever that displaces."""
    fill = lambda members: sum(sizes[i] for i in members)
    fuller = sorted(other, key=fill, reverse=True)[:len(other) // 2 + 1]
    injected = [b for b in fuller if rng.random() < 0.5]
    moved = {i for b in injected for i in b}
    kept = [b for b in one if moved.isdisjoint(b)]
    # The emptiest bins are opened too: they are what a better solution does without.
    kept.sort(key=fill, reverse=True)
    kept = kept[:len(kept) - rng.randrange(1, 4)] if len(kept) > 3 else kept
    held = moved.union(*kept) if kept else moved
    displaced = sorted((i for i in range(len(sizes)) if i not in held), key=lambda i: -sizes[i] * rng.uniform(0.6, 1.0))
    return best_fit(sizes, capacity, displaced, injected + kept)


def evolve(sizes: list[int], capacity: int, elites: list[Bins], seed: int) -> Bins:
    """The best packing an island finds, starting from ``elites`` that came from others."""
    rng, least = random.Random(seed), -(-sum(sizes) // capacity)
    worth = lambda bins: (-len(bins), sum(sum(sizes[i] for i in b) ** 2 for b in bins))
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    best = max([*elites, best_fit(sizes, capacity, order, [])], key=worth)
    if len(best) <= least:
        return best
    crowd = [best, *elites][:POPULATION]
    while len(crowd) < POPULATION:
        shaken = sorted(order, key=lambda i: -sizes[i] * rng.uniform(0.8, 1.0))
        crowd.append(best_fit(sizes, capacity, shaken, []))
    for _ in range(GENERATIONS):
        one, other = rng.sample(crowd, 2)
        child = cross(sizes, capacity, one, other, rng)
        worst = min(range(len(crowd)), key=lambda i: worth(crowd[i]))
        if worth(child) > worth(crowd[worst]):
            crowd[worst] = child
        if len(child) <= least:
            break
    return max(crowd, key=worth)


def _as_bins(plan: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(plan) + 1)]
    for item, number in enumerate(plan):
        bins[number].append(item)
    return bins


def _run_islands(districts: DataFrame, count: int, capacity: int) -> DataFrame:
    """``districts (district, sizes)`` with ``plan``: each item's bin number in the best solution of any island.

    ``count`` is the number of districts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans, spare = [], []
            for district, island, sizes, elites in zip(*(c.to_pylist() for c in batch.columns)):
                bins = evolve(sizes, capacity, [_as_bins(e) for e in elites], hash((district, island, len(elites))))
                plan = [0] * len(sizes)
                for number, members in enumerate(bins):
                    for item in members:
                        plan[item] = number
                plans.append(plan)
                spare.append(len(bins) + sum(sizes) // -capacity)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plans, pa.list_(pa.int32())),
                                              pa.array(spare, pa.int32())], names=["district", "plan", "spare"])

    solved = None
    for _ in range(EPOCHS):
        elites = districts.withColumn("elites", F.array().cast("array<array<int>>")) if solved is None else (
            districts.join(solved.where("spare > 0").groupBy("district").agg(F.collect_list("plan").alias("elites")),
                           "district"))
        islands = elites.select("district", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                                "sizes", "elites")
        # Little data but much work: left to itself, Spark would merge these partitions.
        own = F.pmod(F.col("district") * ISLANDS + F.col("island"), F.lit(MAX_TASKS)).cast("int")
        found = islands.repartitionById(min(MAX_TASKS, count * ISLANDS), own).mapInArrow(
            work, "district long, plan array<int>, spare int")
        solved = stored(found if solved is None else found.unionByName(solved), "packing-elites")
        if solved.groupBy("district").agg(F.min("spare").alias("spare")).where("spare > 0").isEmpty():
            break
    best = solved.groupBy("district").agg(F.min_by("plan", "spare").alias("plan"))
    return districts.join(best, "district")


def pack(items: DataFrame, capacity: int, district: int = DISTRICT) -> DataFrame:
    """``items (item, size)`` with their place: ``(item, sequence_id, offset)``; sizes are 1 to ``capacity``.

    ``item`` must be distinct.  Sequence ids are distinct numbers from 0 without further meaning.
    """
    placed, level, left = None, 0, items
    while True:
        count = left.count()
        districts = -(-count // district)
        dealt = left.groupBy(F.pmod(F.xxhash64("item", F.lit(level)), F.lit(max(1, districts))).alias("district")).agg(
            F.sort_array(F.collect_list(F.struct("item", "size"))).alias("items")).select(
            "district", F.col("items.item").alias("item"), F.col("items.size").cast("array<int>").alias("sizes"))
        plans = _run_islands(stored(dealt, "packing-districts"), max(1, districts), capacity)
        rows = plans.select("district", F.explode(F.arrays_zip("item", F.col("sizes").alias("size"), F.col("plan").alias("bin")))
                            .alias("r")).select("district", "r.*")
        bins = rows.groupBy("district", "bin").agg(F.sum("size").alias("fill"),
                                                   F.sort_array(F.collect_list(F.struct("item", "size"))).alias("members"))
        bins = stored(bins, "packed-sequences")
        loose = bins.where(F.col("fill") < int(capacity * (1 - LOOSE)))
        again = loose.select(F.explode("members").alias("m")).select("m.item", "m.size")
        finished = districts <= 1 or again.count() > count // 2
        done = bins if finished else bins.join(loose.select("district", "bin"), ["district", "bin"], "left_anti")
        numbered = done.select(
            (F.lit(level << 56) + F.shiftleft(F.col("district"), 20) + F.col("bin")).alias("sequence_id"),
            F.posexplode("members").alias("at", "m"), "members").select(
            "m.item", "sequence_id", F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("long"),
                                                 lambda total, m: total + m["size"]).alias("offset"))
        placed = numbered if placed is None else placed.unionByName(numbered)
        if finished:
            return placed
        left, level = again, level + 1


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in training sequences of at most ``capacity`` ids.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Null texts count as empty: just the separator.  Repeated rows are packed as often
    as they come; null ids stay null.  Other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(cut_documents(named, vocabulary_path, capacity).withColumn(
        "item", F.monotonically_increasing_id()), "pieces")
    partial = pieces.where(F.col("length") < capacity)
    whole = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("item"), "offset": F.lit(0).cast("long")})
    places = pack(partial.select("item", F.col("length").alias("size")), capacity)
    return partial.join(places, "item").select(whole.columns).unionByName(whole).drop("item")
