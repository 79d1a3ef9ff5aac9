"""Prefix tree of conversations: which beginnings they share, and what sharing them saves.

A node is a sequence of first turns; its members are the conversations that begin with it. A
conversation's turns are numbered over the whole table, so one conversation may span many
tasks, and a node is known by the combined hash codes of its turns.

What a node holds in its subtree is summed by time-forward processing: nodes are sorted from
the deepest level up, and each sends its totals to its parent through a priority queue, which
spills to the task's scratch space as Spark's own sorts do. Subtrees of at most
``SHARD_MEMBERS`` conversations are shards, processed side by side. The nodes above them, at
most one for every ``SHARD_MEMBERS`` turns, take the totals of the shards' roots and come last.
Nodes of one conversation need no sums.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.operators.ranking import global_rank
from revmine.session import ship_library, work_path

SHARD_MEMBERS = 10_000
# Turns of a conversation whose codes are combined in one task, and messages held in memory.
_BLOCK = 10_000
_QUEUE = 500_000
# Conversation ids that are joined into one text in one task.
_IDS = 4096
_CODE = ["code1", "code2"]
_EMPTY = hashlib.sha256(b"").hexdigest()


class MessageQueue:
    """Messages ``(address, n_leaves, saved)`` by address; beyond ``limit`` they go to disk in sorted runs."""

    def __init__(self, limit: int = _QUEUE):
        self.limit, self.held, self.runs = limit, [], []

    def send(self, address: tuple[int, int], n_leaves: int, saved: int) -> None:
        heapq.heappush(self.held, (address, n_leaves, saved))
        if len(self.held) > self.limit:
            self.held.sort()
            run = tempfile.TemporaryFile()
            for a in range(0, len(self.held), 10_000):
                pickle.dump(self.held[a:a + 10_000], run)
            run.seek(0)
            self.held = []
            self._next(self._read(run))

    @staticmethod
    def _read(run) -> Iterator[tuple]:
        with run:
            while True:
                try:
                    yield from pickle.load(run)
                except EOFError:
                    return

    def _next(self, run: Iterator[tuple]) -> None:
        if (message := next(run, None)) is not None:
            heapq.heappush(self.runs, (message, id(run), run))

    def receive(self, address: tuple[int, int]) -> tuple[int, int]:
        """Sums of all messages to an address; addresses must be asked for in ascending order."""
        n_leaves = saved = 0
        while self.held and self.held[0][0] == address:
            _, n, s = heapq.heappop(self.held)
            n_leaves, saved = n_leaves + n, saved + s
        while self.runs and self.runs[0][0][0] == address:
            (_, n, s), _, run = heapq.heappop(self.runs)
            n_leaves, saved = n_leaves + n, saved + s
            self._next(run)
        return n_leaves, saved


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each node's ``n_leaves`` and ``saved_tokens`` those of its subtree within the shard."""
    queue = MessageQueue()
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("depth", "conv_id", "parent_conv_id", "top", "n_leaves", "saved_tokens")]
        n_leaves, saved = [], []
        for depth, conv, parent, top, own_leaves, own_saved in zip(*columns):
            more_leaves, more_saved = queue.receive((-depth, conv))
            n_leaves.append(own_leaves + more_leaves)
            saved.append(own_saved + more_saved)
            if not top:
                queue.send((1 - depth, parent), n_leaves[-1], saved[-1])
        new = {"n_leaves": pa.array(n_leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64())}
        yield pa.RecordBatch.from_pydict({c: new.get(c, batch.column(c)) for c in batch.schema.names})


def _joined_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its pieces of text, which arrive in order."""
    node = digest = None
    for batch in batches:
        done = []
        for *code, text in zip(*(batch.column(c).to_pylist() for c in (*_CODE, "ids"))):
            if code == node:
                digest.update(b"," + text.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = code, hashlib.sha256(text.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({"code1": pa.array(a, pa.int64()), "code2": pa.array(b, pa.int64()), "ends_sha256": pa.array(digest, pa.string())})


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their ``place``, from 1 on, in their conversation.

    Turns are ordered by ``turn``, null first, then by the hash codes of the other columns.
    """
    rest = [c for c in conversations.columns if c not in ("conv_id", "turn")]
    rows = conversations.withColumn("_tie", F.xxhash64(*(F.col(f"`{c}`") for c in rest)))
    ranked = global_rank(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("_tie")], "place")
    first = ranked.groupBy("conv_id").agg(F.min("place").alias("_first"))
    return ranked.join(first, "conv_id").withColumn("place", F.col("place") - F.col("_first") + 1).drop("_first", "_tie")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the codes of its node and of the node's parent."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = numbered_turns(turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"),
                                       F.octet_length(text).cast("long").alias("bytes")))
    rows = rows.select("conv_id", F.col("place").alias("depth"), "bytes", F.xxhash64("place", "h1", "h2").alias("x1"),
                       F.xxhash64("h2", "place", "h1").alias("x2"), F.floor((F.col("place") - 1) / _BLOCK).alias("block"))
    # Codes are combined by exclusive or, first within blocks of turns, then over the blocks before.
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*(F.bit_xor(f"x{i}").alias(f"x{i}") for i in (1, 2)), F.max("depth").alias("last"))
    # Conversations of one block have nothing before it.
    longer = blocks.withColumn("last", F.max("last").over(Window.partitionBy("conv_id"))).where(F.col("last") > _BLOCK)
    longer = longer.select("conv_id", "block", *(F.coalesce(F.bit_xor(f"x{i}").over(before), F.lit(0)).alias(f"b{i}") for i in (1, 2)))
    coded = rows.select("*", *(F.bit_xor(f"x{i}").over(within).alias(f"w{i}") for i in (1, 2))).join(longer, ["conv_id", "block"], "left")
    code = {i: F.col(f"w{i}").bitwiseXOR(F.coalesce(f"b{i}", F.lit(0))) for i in (1, 2)}
    path = work_path(spark, "conversation-prefixes")
    coded.select("conv_id", "depth", "bytes", *(code[i].alias(f"code{i}") for i in (1, 2)),
                 *(code[i].bitwiseXOR(F.col(f"x{i}")).alias(f"parent{i}") for i in (1, 2))).write.parquet(path)
    return spark.read.parquet(path)


def _endings(members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each node that conversations end with, the digest of their ids in ascending order."""
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*_CODE), "depth").alias("x"))
    ends = members.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"x.{c}", F.lit(0)).alias(c) for c in _CODE))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy(*_CODE, F.floor(F.col("conv_id") / _IDS).alias("block")).agg(ids.alias("ids"))
    return (pieces.repartition(*_CODE).sortWithinPartitions(*_CODE, "block").select(*_CODE, "ids")
            .mapInArrow(_joined_digest, "code1 long, code2 long, ends_sha256 string"))


def conversation_tree(turns: DataFrame, members: DataFrame | None = None, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` holds ``conv_id, turn, role, text``; ``members`` may name all conversations by
    ``conv_id``, also those without turns. Returns

    * ``conv_id``: the smallest member, which with ``depth`` (turns) names the node,
    * ``parent_conv_id``: that of the parent; null for the root,
    * ``n_convs``, ``n_children``: members and children,
    * ``n_leaves``: nodes without children in the subtree, the node itself included,
    * ``saved_tokens``: bytes that needn't be stored again, summed over the subtree: each node's last
      text for all members but one,
    * ``ends_sha256``: digest of the ids, joined by commas, of members that end with the node.

    Turns are ordered by ``turn``, null first; equal turns in a fixed order by content, repeated
    rows as separate turns. Null roles and texts count as empty. Other columns are not read. An
    empty table has no nodes.
    """
    spark = turns.sparkSession
    ship_library(spark)
    prefixes = _prefixes(turns)
    members = (members if members is not None else prefixes).select("conv_id").distinct()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(c) for c in _CODE), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"),
        *(F.lit(None).cast("long").alias(f"parent{i}") for i in (1, 2)))
    nodes = prefixes.groupBy(*_CODE).agg(*(F.min(c).alias(c) for c in ("depth", "conv_id")), F.count("*").alias("n_convs"),
                                         *(F.min(c).alias(c) for c in ("bytes", "parent1", "parent2"))).union(root)
    path = work_path(spark, "conversation-nodes")
    nodes.write.parquet(path)
    nodes = spark.read.parquet(path)
    children = nodes.where("depth > 0").groupBy("parent1", "parent2").agg(
        F.count("*").alias("n_children"), F.sum((F.col("n_convs") == 1).cast("long")).alias("tails")).toDF(*_CODE, "n_children", "tails")
    parents = nodes.select(F.col("code1").alias("parent1"), F.col("code2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"),
                           F.col("n_convs").alias("parent_convs"))
    path = work_path(spark, "conversation-links")
    zero = F.lit(0).cast("long")
    (nodes.join(children, _CODE, "left").join(parents, ["parent1", "parent2"], "left")
     .select(*_CODE, "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "parent_convs",
             # Children of one member are a leaf each, wherever they end.
             F.when(F.col("n_children").isNull() | (F.col("n_convs") == 1), F.lit(1)).otherwise(F.col("tails")).cast("long").alias("n_leaves"),
             ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")).write.parquet(path))
    linked = spark.read.parquet(path)
    columns = [c for c in linked.columns if c != "parent_convs"]
    high = (F.col("depth") == 0) | (F.col("n_convs") > shard_members)
    shared = linked.where((F.col("n_convs") > 1) | (F.col("depth") == 0)).withColumn(
        "top", (F.col("depth") == 0) | ~high & ((F.col("depth") == 1) | (F.col("parent_convs") > shard_members)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in shared.select(*columns, "top").schema)

    # Every node of a shard has its smallest member in common with the shard's root.
    roots = shared.where(~high & F.col("top")).select(*_CODE)
    shard = prefixes.join(roots, _CODE).select("conv_id", F.col("code1").alias("shard"))
    path = work_path(spark, "conversation-shards")
    (shared.where(~high).join(shard, "conv_id").repartition("shard").sortWithinPartitions(F.desc("depth"), "conv_id")
     .select(*columns, "top").mapInArrow(_totals, schema).write.parquet(path))
    low = spark.read.parquet(path)

    sent = low.where("top").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    above = (shared.where(high).join(sent, ["conv_id", "depth"], "left")
             .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", zero))
             .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("more_saved", zero))
             .coalesce(1).sortWithinPartitions(F.desc("depth"), "conv_id").select(*columns, "top").mapInArrow(_totals, schema))
    alone = linked.where("n_convs = 1 and depth > 0").select(columns)
    return (alone.union(low.select(columns)).union(above.select(columns)).join(_endings(members, prefixes), _CODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")))
