"""N-gram Jaccard join with a token-group matrix: all links between near-equal texts, exactly.

A text is the set of its word shingles. Equal sets form one class, and only classes are
compared. Classes are partitioned into groups of similar texts (those whose two lowest
shingle codes agree), and each group stores the union of its members' shingles. A text's
overlap with any member is at most its overlap with that union, so a group is opened, and its
members compared, only if the union holds enough of the text.

Finding those groups without comparing each text with each group uses an index of the matrix.
If two sets are similar enough, they share ``SHARED`` of their first shingles in any order
that all texts agree on. The order puts shingles that many texts hold last, so common
passages are rarely looked up. A task sends each group's first shingles once, however many
copies it holds. Where two groups meet in enough shingles, the texts of the smaller one are
taken to the larger; large groups are split into chunks.

Shingles are 64-bit codes. Texts are read three times but never shuffled; sets travel only
for texts that have a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.text import Words, mix, most_common, ranges, slices
from revmine.operators.graph import connected_components
from revmine.session import checkpoint_base, ship_library

SHINGLE = 4
PERCENT = 85
#: First shingles that groups must share; more make a longer, sharper index.
SHARED = 4
# Members of a group that are compared in one task.
GROUP_CHUNK = 4000
# Common shingles that are put last: at most this many are sent to the tasks.
COMMON = 1 << 20
_FLUSH = 1 << 22
_BITS = 1 << 22
_FACTORS = mix(np.arange(1, 33)) | np.uint64(1)


def needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap with any set that is similar enough to one of ``size``."""
    return (percent * size + 99) // 100


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> list[np.ndarray]:
    """Each text's sorted distinct shingle codes; a shorter text is one shingle."""
    words = Words(column)
    codes, out = words.codes, []
    joined = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width):
        joined += codes[k:k + len(joined)] * _FACTORS[k]
    joined = mix(joined)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if 0 < b - a < width:
            out.append(mix(np.array([(codes[a:b] * _FACTORS[:b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.unique(joined[a:max(a, b - width + 1)]))
    return out


def _identity(shingles: np.ndarray) -> int:
    """A code for the whole set, never 0."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) or 1


def _group(shingles: np.ndarray) -> int:
    return int(mix(shingles[:2].sum(keepdims=True)).view(np.int64)[0])


def _new_sets(batches: Iterator[pa.RecordBatch], width: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """The distinct sets of a task's texts, by identity, from ``least`` shingles on."""
    seen = set()
    for batch in slices(batches, "text"):
        for shingles in shingle_sets(batch.column("text"), width):
            if len(shingles) >= least and (own := _identity(shingles)) not in seen:
                seen.add(own)
                yield own, shingles


def _profile(width: int):
    """A row for each text, and rows of shingles that several sets of the task hold."""
    def common(held: list[np.ndarray]) -> pa.RecordBatch:
        token, count = np.unique(np.concatenate(held), return_counts=True)
        often = count > 1
        return pa.RecordBatch.from_pydict({"token": pa.array(token[often].view(np.int64)), "held": pa.array(count[often])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, size, kind = set(), [], 0, None
        for batch in slices(batches, "text"):
            kind = batch.schema.field("doc_id").type
            sets = shingle_sets(batch.column("text"), width)
            own = [_identity(s) for s in sets]
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(own, pa.int64()),
                 pa.array([_group(s) if len(s) else 0 for s in sets], pa.int64()), none, none], _PROFILE)
            for code, shingles in zip(own, sets):
                if code not in seen:
                    seen.add(code)
                    held.append(shingles)
                    size += len(shingles)
            if size > _FLUSH:
                yield _padded(common(held), kind)
                held, size = [], 0
        if held:
            yield _padded(common(held), kind)
    return run


_PROFILE = ["doc_id", "n", "own", "grp", "token", "held"]


def _padded(rows: pa.RecordBatch, kind: pa.DataType) -> pa.RecordBatch:
    none = pa.nulls(rows.num_rows, pa.int64())
    return pa.RecordBatch.from_arrays([pa.nulls(rows.num_rows, kind), none, none, none, *rows.columns], _PROFILE)


def _common_shingles(profile: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, ``COMMON`` at most, and how many sets are known to hold each."""
    held = profile.where("token is not null").groupBy(F.col("token").alias("code")).agg(F.sum("held").alias("count"))
    return most_common(held, COMMON)


def _index(common, width: int, percent: int):
    """The first shingles of each group's sets, those that many texts hold coming last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held = common.value
        rows, size = [], 0
        for _, shingles in _new_sets(batches, width, SHARED):
            often = np.zeros(len(shingles), np.int64)
            if len(tokens):
                at = np.minimum(np.searchsorted(tokens, shingles), len(tokens) - 1)
                often = np.where(tokens[at] == shingles, held[at], 0)
            first = np.lexsort((shingles, often))[:len(shingles) - needed(len(shingles), percent) + SHARED]
            rows.append((shingles[first].view(np.int64), np.full(len(first), _group(shingles))))
            size += len(first)
            if size > _FLUSH // 4:
                yield _distinct(rows)
                rows, size = [], 0
        if rows:
            yield _distinct(rows)
    return run


def _distinct(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Distinct rows of token and group, sorted."""
    token, group = (np.concatenate(x) for x in zip(*rows))
    order = np.lexsort((group, token))
    token, group = token[order], group[order]
    new = np.append(True, (token[1:] != token[:-1]) | (group[1:] != group[:-1]))
    return pa.RecordBatch.from_pydict({"token": pa.array(token[new]), "grp": pa.array(group[new])})


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups that hold the same shingles, and how many of this task's."""
    rows = [(b.column("token").to_numpy(), b.column("grp").to_numpy()) for b in batches if b.num_rows]
    if not rows:
        return
    token, group = (c.to_numpy() for c in _distinct(rows).columns)
    start = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    start = np.repeat(start, np.diff(np.append(start, len(token))))
    lower = np.arange(len(token)) - start
    block = np.cumsum(lower) // _FLUSH
    for b in np.unique(block[lower > 0]).tolist():
        own = np.flatnonzero((block == b) & (lower > 0))
        one, other = np.repeat(group[own], lower[own]), group[ranges(start[own], lower[own])]
        order = np.lexsort((other, one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (other[1:] != other[:-1])))
        yield pa.RecordBatch.from_pydict({"one": pa.array(one[first]), "other": pa.array(other[first]),
                                          "shared": pa.array(np.diff(np.append(first, len(one))))})


def _sets(wanted, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, shingles in _new_sets(batches, width, SHARED):
            if wanted.value[own % _BITS]:
                yield pa.RecordBatch.from_pydict({"own": pa.array([own]), "shingles": pa.array([shingles.tobytes()], pa.binary())})
    return run


def _open(percent: int):
    """Compare texts with the members of their groups; a row links a text to its component."""
    def links(own: np.ndarray, member: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        inside = np.flatnonzero(member)
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(inside)), size[inside])
        tokens = np.concatenate([sets[i] for i in inside])
        order = np.argsort(tokens, kind="stable")
        union, first, count = np.unique(tokens[order], return_index=True, return_counts=True)
        owner, root = owner[order], list(range(len(own)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, shingles in enumerate(sets):
            at = np.minimum(np.searchsorted(union, shingles), len(union) - 1)
            at = at[union[at] == shingles]
            if len(at) < needed(size[i], percent):
                continue
            overlap = np.bincount(owner[ranges(first[at], count[at])], minlength=len(inside))
            near = inside[100 * overlap >= percent * (size[i] + size[inside] - overlap)]
            for j in near.tolist():
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        for i in range(len(own)):
            if find(i) != i:
                yield int(own[i]), int(own[find(i)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by([("grp", "ascending"), ("chunk", "ascending")])
        group, chunk, own, member = (rows.column(c).to_numpy() for c in ("grp", "chunk", "own", "member"))
        shingles = rows.column("shingles").combine_chunks()
        cuts = np.flatnonzero((group[1:] != group[:-1]) | (chunk[1:] != chunk[:-1])) + 1
        found = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
            if b - a > 1 and member[a:b].any():
                found += links(own[a:b], member[a:b], [np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in range(a, b)])
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE,
                    percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row; components are joined by links.

    Words lie between ASCII white space, A-Z lower-cased. A text's set holds its distinct
    ``width``-word shingles, or its whole word sequence if that is shorter. Two texts link if
    ``100 * intersection >= percent * union``; ``percent`` is over 75.
    ``component_id`` is the smallest id that links reach. Null texts and texts without words have an empty set and link with nothing.
    Repeated rows link like any equal texts. Other columns are not read.
    """
    if percent <= 75:
        raise ValueError("percent must be over 75: sets of fewer than four shingles are linked by equality alone")
    spark = documents.sparkSession
    ship_library(spark)
    checkpoint_base(spark)
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind, texts = docs.schema["doc_id"].dataType.simpleString(), docs.select("text")
    profile = docs.mapInArrow(_profile(width), f"doc_id {kind}, n long, own long, grp long, token long, held long").checkpoint()
    common = spark.sparkContext.broadcast(_common_shingles(profile))
    rows = profile.where("n is not null").select("doc_id", "n", "own", "grp")
    classes = (rows.where("n > 0").groupBy("own").agg(F.min("doc_id").alias("first"), F.min("grp").alias("grp"), F.min("n").alias("n"))
               .checkpoint())

    # Which groups may hold matches for each other.
    met = (texts.mapInArrow(_index(common, width, percent), "token long, grp long").repartition("token")
           .mapInArrow(_meet, "one long, other long, shared long")
           .groupBy("one", "other").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= SHARED))
    members = classes.where(F.col("n") >= SHARED).select("own", "grp")
    sizes = members.groupBy("grp").agg(F.count("*").alias("size")).checkpoint()
    pairs = (met.join(sizes.select(F.col("grp").alias("one"), F.col("size").alias("a")), "one")
             .join(sizes.select(F.col("grp").alias("other"), F.col("size").alias("b")), "other")
             .select(F.when(F.expr("a < b"), F.col("one")).otherwise(F.col("other")).alias("small"),
                     F.when(F.expr("a < b"), F.col("other")).otherwise(F.col("one")).alias("grp")).checkpoint())
    opened = (pairs.select("grp").union(sizes.where("size > 1").select("grp")).distinct().join(sizes, "grp")
              .select("grp", F.ceil(F.col("size") / GROUP_CHUNK).alias("chunks")))
    inside = members.join(opened, "grp").withColumn("at", F.pmod("own", "chunks"))
    asked = pairs.join(opened, "grp").join(members.withColumnRenamed("grp", "small"), "small")
    work = (inside.select("own", "grp", F.col("at").alias("chunk"), F.lit(True).alias("member"))
            .unionByName(inside.where("at > 0").select("own", "grp", F.explode(F.sequence(F.lit(0), F.col("at") - 1)).alias("chunk"), F.lit(False).alias("member")))
            .unionByName(asked.select("own", "grp", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(False).alias("member")))
            .checkpoint())

    # Sets of the texts concerned meet in their groups. The filter may let others through.
    bits = np.zeros(_BITS, bool)
    bits[work.select(F.pmod("own", F.lit(_BITS)).alias("bit")).distinct().toArrow().column("bit").to_numpy()] = True
    sets = (texts.mapInArrow(_sets(spark.sparkContext.broadcast(bits), width), "own long, shingles binary")
            .groupBy("own").agg(F.first("shingles").alias("shingles")))
    found = work.join(sets, "own").repartition("grp", "chunk").mapInArrow(_open(percent), "a long, b long")

    # Links between classes become links between their first documents.
    first = classes.select("own", "first")
    edges = (found.join(first.select(F.col("own").alias("a"), F.col("first").alias("x")), "a")
             .join(first.select(F.col("own").alias("b"), F.col("first").alias("y")), "b")
             .select(F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst")).distinct().checkpoint())
    reached = connected_components(edges).select(F.col("vertex").alias("first"), "community")
    component = first.join(reached, "first", "left").select("own", F.coalesce("community", "first").alias("component"))
    return (rows.join(component, "own", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
