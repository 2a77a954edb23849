"""Find the openings that conversations share: every distinct sequence of first turns, with what it saves.

Conversations are sorted by their turns and cut into ranges.  Each task puts its range, batch
by batch, into a z-fast trie: a trie whose chains of single children are compacted to
nodes, found by a hash table.  A node's key there is its handle, the prefix whose length is
divisible by the highest power of two within the node's edge.  A conversation's place is
found by a binary search over such lengths, in as many look-ups as its length has binary
digits.

Compacted edges are then expanded to a row for each turn.  Only openings of a range's first
and last conversation can reach into other ranges; these rows are added up.  What a range
shares with the one before it is known by two numbers, so nothing counts twice.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.common import partitions, stored
from seriesflow.session import checkpoint_root

#: Turns that one task holds in its trie, on average; each takes about 200 bytes.
RANGE_TURNS = 500_000
NODE_FIELDS = [
    ("part", pa.int32()), ("mark", pa.binary()), ("above", pa.binary()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("cut", pa.bool_()), ("depth", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("chars_in_all", pa.int64()), ("chars_once", pa.int64()),
    ("ends", pa.string())]
NODE_SCHEMA = ("part int, mark binary, above binary, conv_id long, parent_conv_id long, cut boolean, depth long, "
               "n_convs long, n_children long, n_leaves long, chars_in_all long, chars_once long, ends string")


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


def prefix_marks(turns: list[bytes]) -> list[bytes]:
    """A digest for each prefix of a sequence of turns, from the empty one to the whole."""
    marks = [bytes(16)]
    for turn in turns:
        marks.append(hashlib.md5(marks[-1] + turn).digest())
    return marks


class Node:
    """A compacted node: the edge of turns ``low + 1`` to ``high`` of a conversation with these marks."""

    __slots__ = ("low", "high", "marks", "chars", "children", "ends")

    def __init__(self, low: int, high: int, marks: list[bytes], chars: list[int]) -> None:
        self.low, self.high, self.marks, self.chars = low, high, marks, chars
        self.children: dict[bytes, Node] = {}
        self.ends: list[int] = []

    def handle(self) -> bytes:
        return self.marks[two_fattest(self.low, self.high)]


class ZFastTrie:
    """Conversations by their turns; ``ends`` of a node lists those that stop there, in order of insertion."""

    def __init__(self) -> None:
        self.root = Node(0, 0, prefix_marks([]), [])
        self.handles: dict[bytes, Node] = {}

    def exit_node(self, marks: list[bytes]) -> Node:
        """The deepest node on whose edge a conversation ends or leaves the trie."""
        node, low, high = self.root, 0, len(marks) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(marks[depth])
            if found is None:
                high = depth - 1
            elif found.high < len(marks) and found.marks[found.high] == marks[found.high]:
                node, low = found, found.high
            else:
                return found
        return node.children.get(marks[low + 1], node) if low + 1 < len(marks) else node

    def insert(self, conv_id: int, marks: list[bytes], chars: list[int]) -> Node:
        """Add a conversation and return the node where it ends."""
        node, length = self.exit_node(marks), len(marks) - 1
        if node.high > length or node.marks[node.high] != marks[node.high]:
            node = self.split(node, marks)
        if node.high < length:
            leaf = Node(node.high, length, marks, chars)
            node.children[marks[node.high + 1]] = leaf
            self.handles[leaf.handle()] = leaf
            node = leaf
        node.ends.append(conv_id)
        return node

    def split(self, node: Node, marks: list[bytes]) -> Node:
        """Cut the edge of ``node`` where ``marks`` ends or leaves it; returns the upper part, now a node of its own.

        The node object keeps the upper part, so its parent's link stays right.
        """
        same, other = node.low + 1, min(node.high, len(marks) - 1)
        while same < other:
            middle = (same + other + 1) // 2
            same, other = (middle, other) if node.marks[middle] == marks[middle] else (same, middle - 1)
        del self.handles[node.handle()]
        lower = Node(same, node.high, node.marks, node.chars)
        lower.children, lower.ends = node.children, node.ends
        node.high, node.children, node.ends = same, {node.marks[same + 1]: lower}, []
        self.handles[node.handle()] = node
        self.handles[lower.handle()] = lower
        return node

    def from_below(self) -> list[Node]:
        """All nodes, each after its children."""
        order, stack = [], [self.root]
        while stack:
            order.append(node := stack.pop())
            stack += node.children.values()
        return order[::-1]


def range_nodes(part: int, trie: ZFastTrie, before: set[bytes], after: set[bytes]) -> Iterator[tuple]:
    """Rows as in ``NODE_FIELDS`` for every turn of every edge of a range's trie.

    ``before`` and ``after`` hold the marks of the nodes that earlier and later ranges have
    too.  What is new counts in the first range that has it; that nothing follows, in the last.
    """
    totals: dict[int, tuple] = {}
    for node in trie.from_below():
        below = [totals.pop(id(child)) for child in node.children.values()]
        first = min(itertools.chain(node.ends[:1] and [min(node.ends)], (b[0] for b in below)))
        count = len(node.ends) + sum(b[1] for b in below)
        leaves, in_all, once = (sum(b[i] for b in below) for i in (2, 3, 4))
        children = sum(mark not in before for mark in node.children)
        ends = ",".join(map(str, node.ends))
        leaves += not below and node.marks[node.high] not in after
        # An edge's rows share their conversations; the parent's are known only at the edge's end.
        for depth in range(node.high, node.low - (node is trie.root), -1):
            mark = node.marks[depth]
            fresh, cut = mark not in before, mark in before or mark in after
            if depth:
                in_all += count * node.chars[depth - 1]
                once += fresh * node.chars[depth - 1]
            row = (part, mark, node.marks[depth - 1] if depth else None, first, first if depth > node.low + 1 else None,
                   cut, depth, count, children, leaves, in_all, once,
                   ends if cut else hashlib.sha256(ends.encode()).hexdigest())
            if depth == node.low + 1:
                totals[id(node)] = (first, count, leaves, in_all, once, row)
            else:
                yield row
            children, ends = int(fresh), ""
        for b in below:
            yield (*b[5][:4], first, *b[5][5:])


def _shared_turns(a: Column, b: Column) -> Column:
    """How many first elements two arrays share; null if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def _paths(turns: DataFrame, ids: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(conv_id, path, chars)``: a digest and the length of each turn, in order."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.struct(
        F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"), digest.alias("digest"),
        F.char_length(text).alias("chars")).alias("step")).where("conv_id IS NOT NULL")
    steps = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if ids is not None:
        every = ids.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        steps = every.join(steps, "conv_id", "full")
    return steps.select("conv_id", F.coalesce("steps.digest", F.array()).alias("path"),
                        F.coalesce("steps.chars", F.array()).alias("chars"))


def _joined_ends(cut: DataFrame) -> DataFrame:
    """``(mark, ends_sha256)``: the digest of the ends of each cut node, read range by range."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark, running, empty = None, None, True
        for batch in batches:
            done = []
            for own, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != mark:
                    done += [(mark, running.hexdigest())] if mark is not None else []
                    mark, running, empty = own, hashlib.sha256(), True
                if ends:
                    running.update((ends if empty else "," + ends).encode())
                    empty = False
            yield as_batch(done)
        yield as_batch([(mark, running.hexdigest())] if mark is not None else [])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                          names=["mark", "ends_sha256"])

    return (cut.select("mark", "ends", "part").repartition("mark").sortWithinPartitions("mark", "part").drop("part")
            .mapInArrow(digest, "mark binary, ends_sha256 string"))


def shared_openings(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text", range_turns: int = RANGE_TURNS) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one on.

    Columns: ``conv_id`` (the smallest conversation that begins so) and ``depth`` (turns)
    name the row; ``parent_conv_id`` is the ``conv_id`` of the sequence without its last turn;
    ``n_convs``, ``n_children`` and ``n_leaves`` count the conversations, the sequences one turn
    longer, and the longest sequences that begin so; ``saved_tokens`` is how many characters
    needn't be stored or computed again if this and all longer sequences are kept once;
    ``ends_sha256`` digests the ids of the conversations that end here, in order, with commas.

    Turns are ordered by ``turn``, null first; turns with the same number follow in a fixed but
    arbitrary order.  Null roles and texts are empty.  Turns without a conversation id are
    left out.  ``ids`` may name conversations without any turn.  A conversation's turns are held
    together, as 20 bytes each, its texts never.  An empty table gives an empty result.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    count = max(partitions(spark), turns.count() // range_turns)
    ranges = (_paths(turns, ids, conv_col, turn_col, role_col, text_col).repartitionByRange(count, "path", "conv_id")
              .sortWithinPartitions("path", "conv_id").withColumn("part", F.spark_partition_id()).checkpoint())
    edges = ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row for each range: small enough for a window without partitions.
    order = Window.orderBy("part")
    shared = {r.part: (r.before, r.after) for r in edges.select(
        "part", F.coalesce(_shared_turns(F.lag("last").over(order), F.col("first")), F.lit(-1)).alias("before"),
        F.coalesce(_shared_turns(F.lead("first").over(order), F.col("last")), F.lit(-1)).alias("after")).collect()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, part, path, node, first, marks = ZFastTrie(), None, None, None, None, None
        for batch in batches:
            for conv_id, turns_, chars, part in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "path", "chars", "part"))):
                if turns_ == path:
                    node.ends.append(conv_id)
                    continue
                path, marks = turns_, prefix_marks(turns_)
                first = first or marks
                node = trie.insert(conv_id, marks, chars)
        if part is None:
            return
        before, after = shared[part]
        rows = range_nodes(part, trie, set(first[:before + 1]), set(marks[:after + 1]))
        while some := list(itertools.islice(rows, 10_000)):
            yield as_batch(some)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), NODE_FIELDS)],
                                          names=[name for name, _ in NODE_FIELDS])

    nodes = stored(ranges.mapInArrow(build, NODE_SCHEMA), "openings")
    cut = nodes.where("cut")
    added = ("n_convs", "n_children", "n_leaves", "chars_in_all", "chars_once")
    merged = stored(cut.groupBy("mark").agg(
        F.min("part").alias("part"), F.first("above").alias("above"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in added)).join(_joined_ends(cut), "mark"), "cut-openings")
    parents = cut.select("part", "mark").join(merged.select("mark", F.col("conv_id").alias("found")), "mark")
    both = nodes.where("NOT cut").withColumnRenamed("ends", "ends_sha256").drop("cut").unionByName(
        merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
    return both.alias("n").join(parents.alias("p"), (F.col("n.part") == F.col("p.part")) & (F.col("above") == F.col("p.mark")),
                                "left").select(
        "conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", (F.col("chars_in_all") - F.col("chars_once")).alias("saved_tokens"), "ends_sha256")
