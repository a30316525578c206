import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.prefix_tree import TURNS, conversations, prefix_tree


@pytest.fixture(params=[7, 10_000])
def blocks(spark, request):
    """Conversations per block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, old)


def plainly(rows):
    """The tree by listing every conversation's openings."""
    members = {}
    for c, turns in rows:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children, below = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = below.get(node, (0, 0))
        leaves += not children.get(node)
        saved += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = leaves, saved
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
            up = below.get(node[:-1], (0, 0))
            below[node[:-1]] = up[0] + leaves, up[1] + saved
    ends = lambda node: ",".join(str(c) for c in sorted(c for c, turns in rows if tuple(turns) == node))
    return [
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children.get(n, 0), *below[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    ]


def test_matches_a_plain_tree(spark, blocks):
    # Made-up turns. Many conversations start alike, and a third are the same throughout.
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "a longer text", "\U0001f600 ok"]))
    common = [("user", "hello"), ("assistant", "hello you"), ("user", "bye")]
    rows = [(i, common if i % 3 == 0 else common[: rng.randint(0, 3)] + [turn() for _ in range(rng.randint(0, 4))]) for i in range(-5, 300)]
    rows += [(1000, []), (1001, [("user", "x")] * 300), (1002, [("user", "x")] * 299)]
    rng.shuffle(rows)
    found = prefix_tree(spark.createDataFrame(rows, f"conv_id long, turns {TURNS}").repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plainly(rows), key=str)


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "second"), (1, None, None, "first"), (1, 3, "c", None), (2, 1, "b", "y"), (2, 1, "a", "z"), (None, 1, "a", "lost")]
    found = conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1)))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "first"), ("b", "second"), ("c", "")], 2: [("a", "z"), ("b", "y")]
    }


def test_null_turns_and_empty_table(spark):
    schema = f"conv_id long, turns {TURNS}"
    nothing = hashlib.sha256(b"4").hexdigest()
    assert [tuple(r) for r in prefix_tree(spark.createDataFrame([(4, None)], schema)).collect()] == [(4, 0, None, 1, 0, 1, 0, nothing)]
    assert prefix_tree(spark.createDataFrame([], schema)).count() == 0
