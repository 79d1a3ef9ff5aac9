"""URL filter: rules for hosts and paths, and a character language model for the rest.

The rules decide the URLs that they fit. These also teach two Markov models, one of accepted
and one of rejected URLs. A character's probability mixes all context lengths up to ``ORDER``:
counts after a long context are smoothed with the estimate after the next shorter one. A URL
is judged by the difference of its log-likelihoods under both models, divided by its length.
The threshold is calibrated on ruled URLs that the models have not seen.

N-grams are counted in tables of fixed size by hashed places, over all ruled URLs; tasks
count first, then Spark adds up the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.llm.text import fold, mix, slices, utf8
from revmine.session import ship_library

ORDER = 5
SLOTS = 1 << 16
_SMOOTHING = 2.0
_BINS = 400
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: The rules that the crawl follows.
RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2)


def ruled(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the n-grams that end at each character, by length, and text offsets.

    Characters are bytes; every text is led by a mark. Shorter grams stand in at its start.
    """
    data, offsets = utf8(column)
    at = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    places = np.zeros((ORDER + 2, len(data)), np.int64)
    code = np.zeros(len(data), np.uint64)
    for length in range(1, ORDER + 2):
        back = np.zeros(len(data), np.uint64)
        back[length - 1:] = data[:len(data) - length + 1] if length <= len(data) else 0
        code = mix(code + np.where(at >= length - 1, back, 300) + np.uint64(1))
        places[length] = (code % np.uint64(SLOTS)).astype(np.int64)
    return places, offsets


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within a task: how often each place of each model's tables was hit."""
    tables = np.zeros((2, ORDER + 2, SLOTS), np.int64)
    for batch in slices(batches, "text"):
        places, offsets = _places(batch.column("text"))
        model = np.repeat(batch.column("accepted").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(offsets))
        for length in range(1, ORDER + 2):
            tables[:, length] += np.bincount(model * SLOTS + places[length], minlength=2 * SLOTS).reshape(2, SLOTS)
        tables[:, 0, 0] += np.bincount(model, minlength=2)
    place = np.flatnonzero(tables)
    yield pa.RecordBatch.from_pydict({"place": pa.array(place, pa.int64()), "n": pa.array(tables.reshape(-1)[place])})


def _scores(column: pa.Array, tables: np.ndarray) -> np.ndarray:
    """Log-likelihood differences (accepted less rejected) per character."""
    places, offsets = _places(column)
    logs = np.zeros((2, len(places[0])))
    for model in (0, 1):
        # The context of an n-gram is the shorter gram that ends one character earlier.
        p = np.full(len(places[0]), 1 / 256)
        for length in range(1, ORDER + 2):
            context = np.full(len(p), tables[model, 0, 0], np.float64)
            if length > 1:
                context[1:] = tables[model, length - 1][places[length - 1][:-1]]
                context[offsets[:-1][np.diff(offsets) > 0]] = 0
            here = tables[model, length][places[length]]
            p = (np.minimum(here, context) + _SMOOTHING * p) / (context + _SMOOTHING)
        logs[model] = np.log(p)
    total = np.concatenate([[0], np.cumsum(logs[1] - logs[0])])[offsets]
    return np.diff(total) / np.maximum(1, np.diff(offsets))


def _judge(model, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = _scores(batch.column("text"), model.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(score)], [*columns, "score"])
    return run


def _scored(urls: DataFrame, model) -> DataFrame:
    kept = [f for f in urls.schema if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return urls.mapInArrow(_judge(model, [f.name for f in kept]), f"{schema}, score double")


def _threshold(bins: list[tuple[bool, int, int]]) -> float:
    """The score that best parts accepted from rejected URLs, both weighing the same."""
    count = np.zeros((2, _BINS))
    for accepted, at, n in bins:
        count[int(accepted), at] += n
    if not count.sum(axis=1).all():
        return 0.0
    share = np.cumsum(count, axis=1) / count.sum(axis=1, keepdims=True)
    right = np.concatenate([[0], share[0] - share[1]])
    best = np.flatnonzero(right == right.max())
    return float((best[0] + best[-1]) / 2 / _BINS * 8 - 4)


def filter_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row; ``verdict`` is allow or block.

    The longest fitting rule decides; ``rule`` is null where none fits, and there the models
    do, which read the whole URL: allow from the calibrated ``score`` on. A URL that is null or has no ``://`` has an
    empty host and path and a score of 0. If the rules fit no URL, the threshold is 0 too, so
    all are allowed. Repeated rows are judged, and counted, one by one.
    """
    spark = pages.sparkSession
    ship_library(spark)
    host, path = host_and_path(F.col(url))
    whole = F.when(F.col(url).contains("://"), F.col(url)).otherwise("")
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), whole.alias("text"))
    rule, verdict = ruled(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("ruled"))
    known = rows.where(F.col("ruled").isNotNull()).select("text", (F.col("ruled") == "allow").alias("accepted"), fold("text", 5).alias("fold"))
    counted = known.where("fold != 0").select("text", "accepted").mapInArrow(_counts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    tables = np.zeros(2 * (ORDER + 2) * SLOTS)
    for place, n in counted.toLocalIterator():
        tables[place] = n
    model = spark.sparkContext.broadcast(tables.reshape(2, ORDER + 2, SLOTS))
    place = F.least(F.greatest(F.floor((F.col("score") + 4) / 8 * _BINS), F.lit(0)), F.lit(_BINS - 1)).cast("int")
    seen = _scored(known.where("fold = 0").select("text", "accepted"), model).groupBy("accepted", place.alias("at")).count()
    least = _threshold([tuple(r) for r in seen.collect()])
    judged = F.when(F.col("score") >= least, "allow").otherwise("block")
    return _scored(rows, model).select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "score")
