"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length byte windows; each filter's
largest response in a window feeds a softmax.  Training runs in numpy on a
bounded sample of labelled text.  For prediction the filters become lookup tables
over byte pairs, so a whole text costs two lookups and a maximum for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.work import slices
from geoloom.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # for each width
UNKNOWN = "und"
_AT_ONCE = 512  # windows scored together


@dataclass
class Model:
    """``filters[w]``: (w, 256, FILTERS) responses to each byte at each place; ``dense``: (filters, languages)."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses by byte pair: to the first two bytes of every filter, and to the third and fourth."""
        ahead = {w: f[0][:, None] + f[1][None] for w, f in self.filters.items()}
        first = np.concatenate([ahead[w].reshape(1 << 16, -1) for w in WIDTHS], axis=1)
        third = np.repeat(self.filters[3][2], 256, axis=0)
        fourth = (self.filters[4][2][:, None] + self.filters[4][3][None]).reshape(1 << 16, -1)
        return first, np.concatenate([third, fourth], axis=1)


def windows_of(body: bytes) -> np.ndarray:
    """A whole text as rows of WINDOW bytes, the last padded with zeros."""
    rows = -(-len(body) // WINDOW)
    return np.frombuffer(body.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4, rate: float = 0.01, batch: int = 64, seed: int = 10) -> Model:
    """Train on byte windows (n, WINDOW) with labels 0 to len(languages) - 1."""
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    params = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    params |= {"dense": rng.normal(0, 0.1, (total, len(languages))).astype(np.float32), "bias": np.zeros(len(languages), np.float32)}
    mean, square, step = {k: np.zeros_like(v) for k, v in params.items()}, {k: np.zeros_like(v) for k, v in params.items()}, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            x, y = windows[rows], labels[rows]
            peaks, places = [], {}
            for w in WIDTHS:
                length = WINDOW - 3
                response = sum(params[w][k][x[:, k : k + length]] for k in range(w))
                places[w] = response.argmax(axis=1)
                peaks.append(np.take_along_axis(response, places[w][:, None], axis=1)[:, 0])
            pooled = np.concatenate(peaks, axis=1)
            hidden = np.maximum(pooled, 0)
            error = (_softmax(hidden @ params["dense"] + params["bias"]) - np.eye(len(languages), dtype=np.float32)[y]) / len(rows)
            grads = {"dense": hidden.T @ error, "bias": error.sum(axis=0)}
            back = (error @ params["dense"].T) * (pooled > 0)
            for i, w in enumerate(WIDTHS):  # only the bytes under a filter's largest response learn
                grads[w] = np.zeros_like(params[w])
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(w):
                    seen = np.take_along_axis(x, places[w] + k, axis=1)
                    np.add.at(grads[w][k], (seen, np.arange(FILTERS)[None].repeat(len(rows), 0)), part)
            step += 1
            for name, g in grads.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                params[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return Model(languages, {w: params[w] for w in WIDTHS}, params["dense"], params["bias"])


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 1000, windows: int = 3) -> Model | None:
    """Fit a model on about ``per_language`` documents of each language, ``windows`` windows from anywhere in each.

    Rows without a language or text are no examples; without any example there is
    no model.  Documents are picked by a hash of their id; what reaches Spark's driver is bounded by the parameters.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("body"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    rates = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)])
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1e6 < rates[F.col("lang")])
    spare = F.greatest(F.length("body") - WINDOW, F.lit(0)) + 1
    cuts = F.array(*[F.substring("body", (F.pmod(F.xxhash64("id", F.lit(k)), spare) + 1).cast("int"), F.lit(WINDOW)) for k in range(windows)])
    sample = picked.select("lang", F.explode(cuts).alias("window")).limit(2 * per_language * windows * len(counts)).toPandas()
    languages = sorted(counts)
    examples = np.concatenate([windows_of(bytes(w)) for w in sample["window"]])
    return fit(examples, sample["lang"].map(languages.index).to_numpy(), languages)


def scores(model: Model, tables: tuple[np.ndarray, np.ndarray], bodies: list[bytes]) -> np.ndarray:
    """Language probabilities (texts, languages): the mean of the windows' log-probabilities, normalised."""
    windows = np.concatenate([windows_of(b) for b in bodies])
    counts = np.array([-(-len(b) // WINDOW) for b in bodies])
    first, later = tables
    logs = []
    for i in range(0, len(windows), _AT_ONCE):
        x = windows[i : i + _AT_ONCE]
        pairs = x[:, :-1].astype(np.uint16) << 8 | x[:, 1:]
        response = first[pairs[:, :-2]]
        response[:, :, FILTERS:] += later[pairs[:, 2:]]
        logs.append(np.log(_softmax(np.maximum(response.max(axis=1), 0) @ model.dense + model.bias) + 1e-9))
    sums = np.add.reduceat(np.concatenate(logs), np.cumsum(counts) - counts)
    return _softmax(sums / counts[:, None])


def identify(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score added, replacing columns of those names.

    Texts that are null or have no letter get ``und`` and score 0.  Every byte
    of every other text is read.  Without a model these get null and score 0.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
        return docs.select(*names, F.when(~lettered, UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*names, F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary")).alias("__body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for whole in batches:
            for b in slices(whole, "__body", 1 << 20):
                bodies = b.column("__body").to_pylist()
                known = [i for i, x in enumerate(bodies) if x]
                best, score = [UNKNOWN] * len(bodies), np.zeros(len(bodies))
                if known:
                    p = scores(model, tables, [bodies[i] for i in known])
                    score[known] = p.max(axis=1)
                    for i, k in zip(known, p.argmax(axis=1), strict=True):
                        best[i] = model.languages[k]
                yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(best), pa.array(score)], [*names, "lang_pred", "score"])

    return rows.mapInArrow(run, rows.drop("__body").schema.add("lang_pred", "string").add("score", "double"))
