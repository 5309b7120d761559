"""Quality classification by co-training on two views of a document.

One classifier sees the content (words and their endings), the other only the metadata: source,
language, size, and the form of the page, such as its share of capitals. Over some rounds each
labels the unlabelled documents it is surest of for the other. Held-out labels calibrate both
views and their combination, which scores all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_table, ship_code
from storelens.llm.words import text_slices, word_hashes, word_spans

#: Labelled documents, and as many unlabelled ones, that the classifiers learn from, at most about.
MAX_SAMPLE = 6_000
WORD_FEATURES = 1 << 15
#: Word hashes, then the last two bytes of a word.
CONTENT_FEATURES = WORD_FEATURES + (1 << 16)
_NAMED = 64  # hashed values of source and of language, each
METADATA_FEATURES = 6 + 2 * _NAMED

_CLASSES = np.zeros((4, 256))
_CLASSES[0, ord("A") : ord("Z") + 1] = 1
_CLASSES[1, list(b"#*$%&|<>!?=_~^")] = 1
_CLASSES[2, list(b"0123456789")] = 1
_CLASSES[3, ord("\n")] = 1


def views(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Content features of all words, first word of each row, and metadata features, for runs of rows.

    The batch has columns text, source and lang.
    """
    named = [[zlib.crc32((v or "").encode()) % _NAMED for v in batch.column(c).to_pylist()] for c in (1, 2)]
    for first, last, data, offsets in text_slices(batch.column(0)):
        starts, ends, before = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends) % np.uint64(WORD_FEATURES)
        endings = WORD_FEATURES + data[np.maximum(ends - 2, starts)].astype(np.int64) * 256 + data[ends - 1]
        size = np.maximum(np.diff(offsets), 1)
        dense = np.zeros((last - first, METADATA_FEATURES), "<f4")
        for k, wanted in enumerate(_CLASSES):
            counts = np.concatenate([[0], np.cumsum(wanted[data])])
            dense[:, k] = 10 * np.diff(counts[offsets]) / size
        dense[:, 4] = np.log(size) / 10
        dense[:, 5] = np.diff(before) / size
        rows = np.arange(last - first)
        for k in (0, 1):
            dense[rows, 6 + k * _NAMED + np.array(named[k][first:last], int)] = 1
        yield np.stack([hashes.astype(np.int64), endings]), before, dense


def content_scores(words: np.ndarray, before: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each row's words and endings."""
    sums = np.concatenate([[0.0], np.cumsum(weights[words].sum(axis=0))])
    return np.diff(sums[before]) / np.maximum(np.diff(before), 1)


@dataclass
class Sample:
    """Rows of both views; `label` is 1, 0 or -1 (none)."""

    words: np.ndarray
    before: np.ndarray
    dense: np.ndarray
    label: np.ndarray


def _descend(gradient, scores, width: int, steps: int = 80) -> np.ndarray:
    """Weights of a logistic model by adaptive gradient steps."""
    weights, squares = np.zeros(width), np.full(width, 1e-8)
    for _ in range(steps):
        g = gradient(scores(weights)) + 1e-5 * weights
        squares += g * g
        weights -= 0.5 * g / np.sqrt(squares)
    return weights


def _error(score: np.ndarray, target: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Gradient of the log loss by score, with both classes weighing the same."""
    balance = np.where(target > 0.5, 0.5 / max(1, (use & (target > 0.5)).sum()), 0.5 / max(1, (use & (target < 0.5)).sum()))
    return np.where(use, (_chance(score) - target) * balance, 0.0)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_content(sample: Sample, target: np.ndarray, use: np.ndarray) -> np.ndarray:
    lengths = np.diff(sample.before)
    share = 1 / np.maximum(lengths, 1)

    def gradient(score: np.ndarray) -> np.ndarray:
        each = np.repeat(_error(score, target, use) * share, lengths)
        return sum(np.bincount(w, each, CONTENT_FEATURES) for w in sample.words)

    return _descend(gradient, lambda w: content_scores(sample.words, sample.before, w), CONTENT_FEATURES)


def fit_metadata(sample: Sample, target: np.ndarray, use: np.ndarray) -> np.ndarray:
    return _descend(lambda s: _error(s, target, use) @ sample.dense, lambda w: sample.dense @ w, METADATA_FEATURES, 300)


@dataclass
class Model:
    """Weights of both views, and offset and factors that turn their scores into a calibrated chance."""

    content: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def score(self, words: np.ndarray, before: np.ndarray, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = content_scores(words, before, self.content), dense @ self.metadata
        return a, b, _chance(self.combine[0] + self.combine[1] * a + self.combine[2] * b)


def co_train(sample: Sample, rounds: int = 3, taught: float = 0.1) -> Model:
    """Train both views. In each round a view teaches the other the `taught` share of the pool it is surest of."""
    labelled = np.flatnonzero(sample.label >= 0)
    held = np.zeros(len(sample.label), bool)
    held[labelled[::4]] = True
    targets = [np.maximum(sample.label, 0).astype(float) for _ in range(2)]
    used = [(sample.label >= 0) & ~held for _ in range(2)]
    fits = (fit_content, fit_metadata)
    for turn in range(rounds + 1):
        weights = [fit(sample, t, u) for fit, t, u in zip(fits, targets, used)]
        scores = [content_scores(sample.words, sample.before, weights[0]), sample.dense @ weights[1]]
        if turn == rounds:
            break
        good = sample.label[labelled].mean() if len(labelled) else 0.5
        for teacher, pupil in ((0, 1), (1, 0)):
            pool = np.flatnonzero((sample.label < 0) & ~used[pupil])
            order = pool[np.argsort(scores[teacher][pool], kind="stable")]
            n = int(len(order) * taught)
            bad, fine = order[: round(n * (1 - good))], order[len(order) - round(n * good) :]
            targets[pupil][bad], targets[pupil][fine] = 0.0, 1.0
            used[pupil][bad] = used[pupil][fine] = True
    x = np.stack([np.ones(held.sum()), *[s[held] for s in scores]], axis=1)
    combine = np.zeros(3)
    for _ in range(30):  # Newton steps
        chance = _chance(x @ combine)
        slope = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(3)
        combine -= np.linalg.solve(slope, x.T @ (chance - sample.label[held]) + 1e-3 * combine)
    return Model(weights[0].astype("<f4"), weights[1].astype("<f4"), combine)


def draw_sample(docs: DataFrame, labels: DataFrame, size: int = MAX_SAMPLE) -> Sample:
    """About `size` labelled and `size` unlabelled documents, drawn by a hash of their id."""
    docs = docs.select("doc_id", "text", "source", "lang")  # other columns may be named like those added here
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    marked = docs.select("doc_id").join(labels, "doc_id", "left")
    counts = marked.agg(F.count("label").alias("known"), F.count("*").alias("all")).first()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    rates = [min(1.0, size / max(1, n)) * 1_000_000 for n in (counts.known, counts.all - counts.known)]
    drawn = marked.where(draw < F.when(F.col("label").isNotNull(), int(rates[0])).otherwise(int(rates[1])))
    rows = docs.join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id")  # about twice `size` rows

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for words, before, dense in views(batch):
                n = len(dense)
                own = [words[:, a:b].astype("<i4").tobytes() for a, b in zip(before[:-1], before[1:])]
                columns = [pa.array(own, pa.binary()), pa.array([d.tobytes() for d in dense], pa.binary()), batch.column(3)[first : first + n]]
                yield pa.RecordBatch.from_arrays(columns, ["words", "dense", "label"])
                first += n

    rows = rows.select(*[F.col(c).cast("string") for c in ("text", "source", "lang")], "label")
    found = rows.mapInArrow(describe, "words binary, dense binary, label int").toPandas().sort_values(["words", "dense"])
    words = [np.frombuffer(w, "<i4").reshape(2, -1) for w in found.words]
    return Sample(
        np.concatenate([np.zeros((2, 0), int), *words], axis=1),
        np.concatenate([[0], np.cumsum([w.shape[1] for w in words])]).astype(int),
        np.frombuffer(b"".join(found.dense), "<f4").reshape(-1, METADATA_FEATURES),
        found.label.fillna(-1).to_numpy(int),
    )


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Chance that each document is good: doc_id, content_score, metadata_score, quality, kept.

    `quality` is calibrated, from 0 to 1, and `kept` tells whether it is at least a half. A row per
    input row. A null text counts as empty. Without labels every quality is a half.
    """
    ship_code()
    model = co_train(draw_sample(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for run in views(batch):
                found = model.score(*run)
                ids = batch.column(3)[first : first + len(found[0])]
                first += len(found[0])
                columns = [pa.array(f.astype(float)) for f in found]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "content_score", "metadata_score", "quality"])

    rows = docs.select(*[F.col(c).cast("string") for c in ("text", "source", "lang")], F.col("doc_id").cast("long"))
    scored = rows.mapInArrow(score, "doc_id long, content_score double, metadata_score double, quality double")
    return scored.withColumn("kept", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole document table; see `classify_quality`."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
