"""What the text classifiers share: bounded samples of labelled texts, and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.llm.text import slices
from revmine.session import ship_library

# Labelled documents taken of each class at most.
PER_CLASS = 3000


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS,
                   doc_id: str = "doc_id", text: str = "text") -> tuple[pa.Array, np.ndarray, float]:
    """Texts, their labels 0 or 1, and the share of label 1 among all labelled rows.

    At most ``per_class`` labelled ids of each class are taken, in the order of a hash of the id,
    so that the choice is the same in every run and at every partitioning. Rows without a
    label or a text teach nothing. ``documents`` is read once; only the sample leaves it.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("y")).where("y in (0, 1)")
    known = known.join(documents.select(F.col(doc_id).alias("doc_id")), "doc_id", "left_semi")
    counts = dict(known.groupBy("y").count().collect())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("y = 0").orderBy(*order).limit(per_class).union(known.where("y = 1").orderBy(*order).limit(per_class))
    rows = (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(picked), "doc_id")).toArrow()
    # Only the keys are sorted: texts are copied once. Ids were taken in hash order; neighbours in
    # the sample are not neighbours in the table.
    at = pc.sort_indices(rows.select(["doc_id", "y"]), sort_keys=[("doc_id", "ascending"), ("y", "ascending")]).to_numpy()
    at = at[np.random.default_rng(0).permutation(len(rows))]
    texts = pa.concat_arrays([pa.array([], pa.large_string()), *rows.column("text").cast(pa.large_string()).take(pa.array(at)).chunks])
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return texts, rows.column("y").to_numpy()[at].astype(np.int64), share


def fit_scale(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 100, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns ``x`` into the probability of ``y``."""
    centre, spread = x.mean(), max(float(x.std()), 1e-6)
    z = np.stack([(x - centre) / spread, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    weight = weight / weight.sum()
    for _ in range(steps):
        p = sigmoid(z @ w)
        gradient = z.T @ (weight * (p - y)) + penalty * w * [1, 0]
        hessian = (z * (weight * p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag([penalty, 1e-9])
        w -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return w[0] / spread, w[1] - w[0] * centre / spread


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, np.float64)))


def with_scores(documents: DataFrame, scores: Callable[[pa.Array], np.ndarray], threshold: float, keep_text: bool) -> DataFrame:
    """Rows with the ``score`` that a function gives to their ``text``, and ``predicted``."""
    ship_library(documents.sparkSession)
    docs = documents.drop("score", "predicted")
    kept = [f for f in docs.schema if keep_text or f.name != "text"]
    names = [f.name for f in kept] + ["score", "predicted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = scores(batch.column("text"))
            new = pa.array(score, pa.float64()), pa.array((score >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:-2]), *new], names)

    schema = T.StructType([*kept, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(run, schema)
