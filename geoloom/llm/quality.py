"""Text quality with a factorization machine.

Features are hashed word frequencies, structure statistics and the length given
in the metadata.  A factor vector for each feature models the interactions of all
pairs, and the sum over pairs is half the difference between the square of a sum
and the sum of squares, so scoring is linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.work import slices
from geoloom.session import ship_package

BUCKETS = 1024
FACTORS = 4
_STATISTICS = 16
FEATURES = BUCKETS + _STATISTICS


@dataclass
class Model:
    """Scales features, then bias + linear part + interactions of rank FACTORS."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is good, for rows of ``features``."""
        x = np.clip((features - self.mean) / self.scale, -5, 5)
        pairs = ((x @ self.factors) ** 2 - (x * x) @ (self.factors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.linear + pairs, -30, 30)))


def features(body: bytes, n_chars: int | None) -> np.ndarray:
    """Features of one whole UTF-8 text; empty texts have them too."""
    out = np.zeros(FEATURES, np.float32)
    words = body.lower().split()
    if words:
        hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & (BUCKETS - 1)
        counts = np.bincount(hashed, minlength=BUCKETS)
        out[:BUCKETS] = np.sqrt(counts / len(words))
    seen = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
    size, n = max(1, len(body)), max(1, len(words))
    lines = [line for line in body.split(b"\n") if line]
    marks = int(seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum())
    out[BUCKETS:] = (
        np.log1p(len(words)), np.log1p(len(lines)), len(body) / n, seen[65:91].sum() / size, seen[97:123].sum() / size, seen[48:58].sum() / size,
        marks / size, seen[128:].sum() / size, (seen[44] + seen[46]) / max(1, marks), len(set(words)) / n, len(set(lines)) / max(1, len(lines)),
        seen[33] / n, seen[35:39].sum() / n, seen[124] / n, np.log1p(n_chars or 0), n_chars is None,
    )
    return out


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 12, rate: float = 0.01, batch: int = 128, decay: float = 1e-3, seed: int = 7) -> Model:
    """Train on feature rows and labels 0 or 1 by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    params = {"bias": np.zeros(1), "linear": np.zeros(x.shape[1]), "factors": rng.normal(0, 0.01, (x.shape[1], FACTORS))}
    first, second, step = {k: np.zeros_like(v) for k, v in params.items()}, {k: np.zeros_like(v) for k, v in params.items()}, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            z, v = np.clip((x[rows] - mean) / scale, -5, 5), params["factors"]
            error = (Model(mean, scale, params["bias"][0], params["linear"], v).score(x[rows]) - y[rows]) / len(rows)
            sums = z @ v
            grads = {"bias": error.sum(keepdims=True), "linear": error @ z + decay * params["linear"]}
            grads["factors"] = z.T @ (error[:, None] * sums) - v * (error @ (z * z))[:, None] + decay * v
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                params[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, float(params["bias"][0]), params["linear"], params["factors"])


def _rows(docs: DataFrame, text_col: str, length_col: str, *others) -> DataFrame:
    return docs.select(*others, F.col(length_col).cast("long").alias("__length"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__body"))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", label_col: str = "quality", sample: int = 6000) -> Model:
    """Fit on about ``sample`` labelled documents, picked by a hash of their id.

    Null labels are left out; without any label the model scores every text 0.5.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col(label_col).isNotNull())
    total = labelled.count()
    if not total:
        return Model(np.zeros(FEATURES), np.ones(FEATURES), 0.0, np.zeros(FEATURES), np.zeros((FEATURES, FACTORS)))
    picked = labelled.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < sample / total * 1e6).limit(2 * sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [features(x.as_py(), n.as_py()).tobytes() for x, n in zip(b.column("__body"), b.column("__length"), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(found, pa.binary())], ["label", "features"])

    rows = _rows(picked, text_col, length_col, F.col(label_col).cast("double").alias("label")).mapInArrow(run, "label double, features binary").toPandas()
    return fit(np.frombuffer(b"".join(map(bytes, rows["features"])), np.float32).reshape(-1, FEATURES), rows["label"].to_numpy())


def rate(docs: DataFrame, model: Model, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) added, replacing a column of that name.

    Whole texts are read; null texts are scored as empty ones.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "__body"):
                x = np.stack([features(t.as_py(), n.as_py()) for t, n in zip(b.column("__body"), b.column("__length"), strict=True)])
                yield pa.RecordBatch.from_arrays([*b.columns[:-2], pa.array(model.score(x))], [*names, "score"])

    return _rows(docs, text_col, length_col, *names).mapInArrow(run, docs.select(names).schema.add("score", "double"))
