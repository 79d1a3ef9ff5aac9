"""Conversation tree: equal to a plain version over dictionaries, for every size of shards."""

import collections
import hashlib
import random

from revmine.llm import conversation_tree as tree


def made_up():
    """Made-up turns: shared beginnings, copies, a long conversation, missing turns, roles and texts."""
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(0, 7)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "nö"]) if turn < 4 else str(rng.random())))
    copied = [r for r in rows if r[0] == max(rows)[0]]
    rows += [(conv, *r[1:]) for conv in range(100, 130) for r in copied]
    rows += [(200, t, "user", f"turn {t % 7}") for t in range(95)] + [(201, t, "user", f"turn {t % 7}") for t in range(95)]
    rows += [(300, None, None, None), (300, 0, "user", None), (300, 0, "user", None), (-5, 1, "user", "yes")]
    return rows


def expected(rows, members):
    turns = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [x[2:] for x in sorted(turns[c])] for c in members}
    nodes = collections.defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes[tuple(path[:d])].append(c)
    out = {}
    for node, own in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = sorted(c for c in own if len(paths[c]) == len(node))
        inner = {n[:-1] for n in below if n}
        out[min(own), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def test_equal_to_a_plain_version(spark, monkeypatch):
    rows = made_up()
    members = sorted({r[0] for r in rows} | {70, 71})
    want = expected(rows, members)
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(m,) for m in members], "conv_id long")
    monkeypatch.setattr(tree, "_BLOCK", 10)
    monkeypatch.setattr(tree, "_IDS", 8)
    for shard_members in (1, 5, tree.SHARD_MEMBERS):
        got = tree.conversation_tree(turns, ids, shard_members).collect()
        assert len(got) == len(want)
        assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want


def test_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tree.conversation_tree(turns).count() == 0
    assert tree.conversation_tree(turns, spark.range(3).toDF("conv_id")).collect()[0][1:6] == (0, None, 3, 0, 1)


def test_queue_spills():
    rng, queue, want = random.Random(1), tree.MessageQueue(limit=50), collections.defaultdict(lambda: [0, 0])
    for _ in range(1000):
        address = -rng.randrange(5), rng.randrange(40)
        queue.send(address, 1, address[1])
        want[address] = [want[address][0] + 1, want[address][1] + address[1]]
    assert len(queue.runs) > 5
    for address in sorted((-d, c) for d in range(5) for c in range(40)):
        assert list(queue.receive(address)) == want[address]
