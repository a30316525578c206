"""Prefix tree of conversations: the openings they share, and what is saved by
processing each shared opening once.

A node stands for a sequence of turns with which at least one conversation starts.
The digest of such a sequence includes that of the one before it, so a
conversation's path through the tree is the row of its digests, and sorting the paths
puts the conversations below any node next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import staged

STEP = 16
TURNS = "array<struct<role:string,text:string>>"

# A part is a finished node, or what one block of conversations knows of a node that others may share.
PART = (
    "path binary, depth long, parent binary, parent_conv_id long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, chars long, ends string, first_end long, ends_sha256 string"
)
NAMES = [field.split()[0] for field in PART.split(", ")]
ARROW = pa.schema([(n, pa.binary() if n in ("path", "parent") else pa.string() if n in ("ends", "ends_sha256") else pa.int64()) for n in NAMES])


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation from a table of turns: conv_id and its ``turns`` in order.

    Turns without a number come first, those with equal numbers by role and text.  A
    null role or text becomes empty.  Turns without a conversation are left out.
    """
    of = lambda c: F.coalesce(turns[c].cast("string"), F.lit(""))
    turn = F.struct(turns[turn_col].alias("turn"), of(role_col).alias("role"), of(text_col).alias("text"))
    listed = turns.where(turns[id_col].isNotNull()).groupBy(turns[id_col].alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).cast(TURNS).alias("turns"))


def paths(convs: DataFrame) -> DataFrame:
    """conv_id, path (a digest per turn, each with all turns before it) and the turns' lengths."""

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, chars = [], []
            for turns in batch.column(1):
                steps = [b""]
                for turn in turns.as_py() or []:
                    role, text = turn["role"].encode(), turn["text"].encode()
                    steps.append(blake2b(b"%b%d:%b%b" % (steps[-1], len(role), role, text), digest_size=STEP).digest())
                found.append(b"".join(steps))
                chars.append([len(turn["text"]) for turn in turns.as_py() or []])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), pa.array(chars, pa.list_(pa.int64()))], names=["conv_id", "path", "chars"])

    return convs.select(F.col("conv_id").cast("long"), F.col("turns")).mapInArrow(followed, "conv_id long, path binary, chars array<long>")


def shared_depth(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common; a digest that agrees vouches for all before it."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[STEP * (middle - 1) : STEP * middle] == b[STEP * (middle - 1) : STEP * middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Forest:
    """The tree of one block of conversations in path order, by union-find.

    Neighbours are joined at the depth they share, deepest first, so the top of a
    component is always at least as deep as the next join.  A join makes a branching
    node, or adds to one that stands at its depth already.  Nodes cover the rows
    ``low`` to ``high``; the sequences between a node and the one above it are shared
    by the same conversations and come into being when the parts are listed.
    """

    def __init__(self, ids: list[int], paths: list[bytes], chars: list[list[int]]):
        self.ids, self.paths, self.chars = ids, paths, chars
        rows = range(len(ids))
        self.depth = [len(p) // STEP for p in paths]
        self.low, self.high, self.least = list(rows), list(rows), list(ids)
        self.below: list[list[int]] = [[] for _ in rows]
        self.ends: list[list[int]] = [[i] for i in ids]
        self.leader, self.top = list(rows), list(rows)
        shared = [shared_depth(paths[i], paths[i + 1]) for i in rows[:-1]]
        for i in sorted(rows[:-1], key=lambda i: -shared[i]):
            left, right = self.find(i), self.find(i + 1)
            self.leader[right] = left
            self.top[left] = self.joined(self.top[left], self.top[right], shared[i])

    def find(self, row: int) -> int:
        while self.leader[row] != row:
            self.leader[row] = row = self.leader[self.leader[row]]
        return row

    def joined(self, left: int, right: int, depth: int) -> int:
        if self.depth[left] == depth:
            at, other = left, right
        elif self.depth[right] == depth:
            at, other = right, left
        else:
            at, other = len(self.depth), right
            for column, value in ((self.depth, depth), (self.low, self.low[left]), (self.high, self.high[left]), (self.least, self.least[left]), (self.below, [left]), (self.ends, [])):
                column.append(value)
        if self.depth[other] == depth:
            self.below[at] += self.below[other]
            self.ends[at] += self.ends[other]
        else:
            self.below[at].append(other)
        self.low[at], self.high[at] = min(self.low[at], self.low[other]), max(self.high[at], self.high[other])
        self.least[at] = min(self.least[at], self.least[other])
        return at

    def parts(self) -> Iterator[tuple]:
        """Every sequence of the block as a row of ``PART``.

        Only nodes on the way to the first or last conversation can have members in
        other blocks.  They carry a path and what hangs below them for good, and
        are added up later; all others are finished.
        """
        root = self.top[self.find(0)]
        above, todo, order = {root: None}, [root], []
        while todo:
            at = todo.pop()
            order.append(at)
            for kid in self.below[at]:
                above[kid] = at
                todo.append(kid)
        is_open = lambda at: self.low[at] == 0 or self.high[at] == len(self.ids) - 1
        leaves, saved = {}, {}
        for at in reversed(order):
            up, row, n, ends = above[at], self.low[at], self.high[at] - self.low[at] + 1, ",".join(map(str, self.ends[at]))
            path, shared = self.paths[row], is_open(at)
            finished = [kid for kid in self.below[at] if not is_open(kid)]
            children = len(finished)
            leaves[at] = sum(leaves[kid] for kid in finished) if children or shared else 1
            saved[at] = sum(saved[kid] for kid in finished)
            for depth in range(self.depth[at], -1 if up is None else self.depth[up], -1):
                chars, last = self.chars[row][depth - 1] if depth else 0, depth == self.depth[at]
                if shared:
                    below = (children, leaves[at], saved[at]) if last else (0, 0, 0)
                    first_end = self.ends[at][0] if last and ends else None
                    yield path[: STEP * depth], depth, None, None, self.least[at], n, *below, chars, ends if first_end is not None else None, first_end, None
                    continue
                saved[at] += (n - 1) * chars
                outside = up is not None and depth - 1 == self.depth[up]
                parent = path[STEP * (depth - 2) : STEP * (depth - 1)] if depth > 1 else b""
                known = (None, self.least[up if outside else at]) if not (outside and is_open(up)) else (parent, None)
                digest = sha256((ends if last else "").encode()).hexdigest()
                yield None, depth, *known, self.least[at], n, children if last else 1, leaves[at], saved[at], chars, None, None, digest


def tree_parts(found: DataFrame) -> DataFrame:
    """The parts of the tree, from blocks of conversations in path order.

    Conversations are dealt out by range of path and id, so neither a common opening
    nor a conversation with very many copies has to fit into one task.
    """

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            if block.num_rows:
                rows = Forest(*(column.to_pylist() for column in block.columns)).parts()
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), ARROW)], schema=ARROW)

    order = ["path", "conv_id"]
    return found.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "path", "chars").mapInArrow(grown, PART)


def ends_digests(shared: DataFrame) -> DataFrame:
    """The digest of all conversations that end at a shared node: node, ends_sha256.

    A block's ids arrive as one text, and the texts of a node are read one after the
    other, so no node needs to fit into memory.
    """

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for node, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == now:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = node, sha256()
                digest.update(ends.encode())
            yield rows_of(done)
        yield rows_of([(now, digest.hexdigest())] if digest else [])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.string()))], names=["node", "ends_sha256"])

    texts = shared.where("ends is not null").select("node", "ends", "first_end")
    return texts.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(streamed, "node binary, ends_sha256 string")


def prefix_tree(convs: DataFrame) -> DataFrame:
    """All nodes of the tree over ``convs`` (conv_id and turns, an array of role and text).

    Per node: conv_id, its smallest member; depth; the parent's conv_id; n_convs, its
    members; n_children; n_leaves, the childless nodes from it down; saved_tokens, the
    characters from it down that a shared opening saves; and a digest of the
    members that end there.  A conversation with null or no turns ends at the root.
    Conversations that share an id are members each; an empty table has no nodes.
    """
    parts = staged(tree_parts(staged(paths(convs), "conversation-paths")), "tree-parts")
    last = lambda path: F.when(F.length(path) > 0, F.substring(path, F.length(path) - STEP + 1, F.lit(STEP))).otherwise(F.lit(b""))
    shared = parts.where("path is not null").withColumn("node", last(F.col("path")))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = staged(shared.groupBy("node", "path", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), *sums), "shared-nodes")
    # A node that several blocks share is one child of the node above it.
    above = last(F.expr(f"substring(path, 1, length(path) - {STEP})"))
    linked = merged.withColumn("parent", F.when(F.col("depth") > 0, above))
    more = linked.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    whole = linked.join(more, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own_leaf, own_saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    steps = F.transform(F.sequence(F.lit(0).cast("long"), F.col("depth")), lambda d: last(F.substring(F.col("path"), F.lit(1), (d * STEP).cast("int"))))
    upward = whole.select(F.explode(steps).alias("node"), (F.col("n_leaves") + own_leaf).alias("leaves"), (F.col("saved_tokens") + own_saved).alias("saved"))
    totals = upward.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("named"))
    nothing = F.lit(sha256().hexdigest())
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    crossing = whole.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends_digests(shared), "node", "left").join(names, "parent", "left")
    crossing = crossing.withColumns({"parent_conv_id": F.col("named"), "ends_sha256": F.coalesce("ends_sha256", nothing)})
    finished = parts.where("path is null").join(names, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named"))
    return finished.select(*columns).unionByName(crossing.select(*columns))
