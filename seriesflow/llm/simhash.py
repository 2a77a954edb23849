"""SimHash near-duplicates: fingerprints, and links between those that differ in a few bits.

A fingerprint takes a majority vote, bit by bit, over the hashes of a text's word
shingles.  Fingerprints within ``radius`` bits are linked, and documents joined by
links form a group.

The search is exact.  Cutting 64 bits into ``radius + shared`` blocks, two
fingerprints within the radius agree on at least ``shared`` whole blocks, so each
distinct fingerprint goes to one shard for every choice of ``shared`` blocks.  Each
shard builds a BK-tree (children keyed by their Hamming distance to the parent) and
searches it along the edges that the radius allows.  The trees are built where the
shuffle puts their shard; they grow with the corpus, so they are not broadcast.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import stored
from seriesflow.llm.components import connected_components

HASH_SEED = 42
#: Shards of a common size hold fewer fingerprints than this; more blocks are shared beyond it.
USUAL_SHARD = 64
#: A shard beyond this many fingerprints is cut into parts, and the parts are searched in pairs.
MAX_SHARD = 20_000


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no word.

    Only A-Z are lower-cased and only ASCII white space separates words.  A text of
    fewer than ``shingle`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = ([b" ".join(words)] if len(words) < shingle
             else map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=HASH_SEED), grams))
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, bits)`` per document: a hash that tells texts apart, and the fingerprint as a signed number."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values.view(np.int64))],
                                             names=["doc_id", "text_hash", "bits"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(compute, f"doc_id {kind}, text_hash long, bits long")


def link_shard(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all of ``values`` (distinct) connected by steps of ``radius`` bits or fewer.

    Values enter a BK-tree one by one; each first follows the edges within the
    radius to its neighbours.  A subtree that lies wholly in the group that the new
    value has already joined is passed over, which keeps tight groups cheap.
    Returns ``(value, representative)`` for every value that isn't its own.
    """
    group = list(range(len(values)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    children: list[dict[int, int]] = [{} for _ in values]
    whole = [True] * len(values)
    for new in range(1, len(values)):
        value, stack = values[new], [0]
        while stack:
            node = stack.pop()
            if whole[node] and find(node) == find(new):
                continue
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                group[find(new)] = find(node)
            stack += [child for edge, child in children[node].items() if abs(edge - distance) <= radius]
        node = 0
        while True:
            whole[node] = whole[node] and find(node) == find(new)
            distance = (values[node] ^ value).bit_count()
            if distance not in children[node]:
                children[node][distance] = new
                break
            node = children[node][distance]
    return [(v, values[find(i)]) for i, v in enumerate(values) if find(i) != i]


def shared_blocks(count: int, radius: int) -> int:
    """How many whole blocks a shard's fingerprints share, so that shards of even data stay small."""
    shared = 1
    while count >> (64 * shared // (radius + shared)) > USUAL_SHARD and shared < 4:
        shared += 1
    return shared


def block_masks(radius: int, shared: int) -> list[int]:
    """One mask, as a signed number, for each choice of ``shared`` of the ``radius + shared`` blocks."""
    cuts = [64 * i // (radius + shared) for i in range(radius + shared + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(distinct: DataFrame, radius: int, max_shard: int = MAX_SHARD) -> DataFrame:
    """Links ``(a, b)`` between the fingerprints of ``distinct (bits)`` that join every group."""
    masks = block_masks(radius, shared_blocks(distinct.count(), radius))
    keyed = distinct.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)])).alias("shard")).select("bits", "shard.*")
    large = (keyed.groupBy("choice", "key").count().where(F.col("count") > max_shard)
             .select("choice", "key", F.ceil(F.col("count") / max_shard).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    dealt = keyed.join(large, ["choice", "key"], "left").select(
        "bits", "choice", "key", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                                           .otherwise(pairs)).alias("pair"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []
        found: list[tuple[int, int]] = []
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            keys = np.stack([c.astype(np.int64) for c in columns[1:]])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]) if len(columns[0]) else []
            bits = columns[0].view(np.uint64).tolist()
            for start, end in itertools.pairwise([*starts, len(bits)]):
                key = tuple(keys[:, start].tolist())
                if key != shard:
                    found += link_shard(members, radius) if len(members) > 1 else []
                    shard, members = key, []
                members += bits[start:end]
            if found:
                yield as_links(found)
                found = []
        found = link_shard(members, radius) if len(members) > 1 else []
        if found:
            yield as_links(found)

    def as_links(found: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(found, dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return (dealt.repartition("choice", "key", "pair").sortWithinPartitions("choice", "key", "pair")
            .mapInArrow(search, "a long, b long"))


def _grouped(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every document, and ``(bits, root)``: the group of every fingerprint."""
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(marked.select("bits").distinct(), "distinct-fingerprints")
    reached = connected_components(near_links(distinct, radius))
    roots = distinct.join(reached, distinct.bits == reached.node, "left").select(
        "bits", F.coalesce("component", "bits").alias("root"))
    return marked, stored(roots, "fingerprint-groups")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: every document with its near-duplicate group.

    ``component_id`` is the smallest id reachable by links of ``radius`` bits or
    fewer.  Null and empty texts have the fingerprint zero and are linked like any
    other.  Repeated rows come back as often as they came in; a null id stays null,
    and a group without any id has a null ``component_id``.  An empty table gives
    an empty result.  Other columns of ``docs`` are ignored.
    """
    marked, roots = _grouped(docs, shingle, radius, id_col, text_col)
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).join(roots, "bits")
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = roots.join(smallest, "root").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    A row without id stays only if no row of its group has one.  Of rows that repeat
    both id and text one stays.
    """
    marked, roots = _grouped(docs, shingle, radius, id_col, text_col)
    rooted = marked.join(roots, "bits")
    own = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = rooted.groupBy("root").agg(F.min(own).alias("kept"))
    surplus = stored(rooted.join(kept, "root").where(own != F.col("kept")).select("doc_id", "text_hash").distinct(),
                     "surplus-documents")
    repeated = stored(marked.groupBy("doc_id", "text_hash").count().where("count > 1").drop("count"), "repeated-rows")
    same = lambda other: docs[id_col].eqNullSafe(other.doc_id) & (F.xxhash64(docs[text_col]) == other.text_hash)
    left = docs.join(surplus, same(surplus), "left_anti")
    if repeated.isEmpty():
        return left
    twice = left.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return left.join(repeated, same(repeated), "left_anti").unionByName(twice)
