"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the distinct words, word pairs and pairs with one word between
them, hashed to ``1 << BITS`` coordinates; a word is a run of letters, so
signs around or between words do not hide it. Each coordinate has its own
learning rate, and L1 regularisation leaves few weights above zero, so the
model is small enough to send to every task. Learning goes row by row, so it
takes a sample of bounded size in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.samples import bounded_sample
from ledgerline.llm.words import NOT_LETTER, mix, slices, text_bytes, word_hashes

BITS = 20
#: Labelled documents learned from, per label.
MOST_PER_LABEL = 6_000
#: Coordinates in fewer of these documents are not learned.
LEAST_ROWS = 3
EPOCHS, ALPHA, BETA, L1 = 3, 3.0, 1.0, 5.0
_MASK = np.uint64((1 << BITS) - 1)


def _features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all n-grams of consecutive texts and the text that each belongs to."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, of = [words], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        of.append(text[gap:][same])
    return (np.concatenate(found) & _MASK).astype(np.int64), np.concatenate(of)


def _coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(2))
        rows = []
        for low, high in slices(offsets):
            index, of = _features(*word_hashes(data, offsets[low:high + 1], NOT_LETTER))
            rows += [np.unique(index[of == k]) for k in range(high - low)]
        yield pa.record_batch({"id": batch.column(0), "label": batch.column(1), "features": pa.array(rows, pa.list_(pa.int32()))})


def _learn(sample: pd.DataFrame) -> pd.DataFrame:
    """Weights other than zero; coordinate ``1 << BITS`` is the intercept."""
    sample = sample.sort_values("id")
    z, n, rows_with = (np.zeros((1 << BITS) + 1) for _ in range(3))
    for features in sample["features"]:
        rows_with[features] += 1
    rows = [(np.append(f[rows_with[f] >= LEAST_ROWS], 1 << BITS), y) for f, y in zip(sample["features"], sample["label"], strict=True)]

    def weights(at: np.ndarray) -> np.ndarray:
        return (np.sign(z[at]) * L1 - z[at]) * (np.abs(z[at]) > L1) / ((BETA + np.sqrt(n[at])) / ALPHA)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, y = rows[k]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient ** 2
    w = weights(np.arange(len(z)))
    return pd.DataFrame({"at": np.flatnonzero(w), "weight": w[w != 0]})


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   most_per_label: int = MOST_PER_LABEL) -> DataFrame:
    """``(doc_id, text, toxic)`` of about ``most_per_label`` labelled documents of each label, to learn from.

    The sample is drawn from the labels alone and is small enough to send to
    all tasks, so texts are neither shuffled nor read for other documents. A
    document with several labels is toxic if one of them says so.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias(label_col))
    return docs.select(id_col, text_col).join(F.broadcast(bounded_sample(marks, id_col, label_col, most_per_label)), id_col)


def learn_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_per_label: int = MOST_PER_LABEL) -> np.ndarray:
    """Weights from rows whose label is 0 or 1; other rows are left out.

    Learns from at most about ``most_per_label`` rows of each label. Without
    labelled rows every weight is zero.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
                           F.col(text_col).alias("text")).where("label in (0, 1)")
    sample = bounded_sample(rows, "id", "label", most_per_label)
    learned = (sample.mapInArrow(_coordinates, "id long, label int, features array<int>")
               .groupBy().applyInPandas(_learn, "at long, weight double").toPandas())
    out = np.zeros((1 << BITS) + 1)
    out[learned["at"].to_numpy(np.int64)] = learned["weight"]
    return out


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``, one row per row of ``docs``: how likely a whole text is toxic, from 0 to 1.

    A null text is scored as an empty one, by the intercept alone. Other
    columns of ``docs`` are ignored.
    """
    at = np.flatnonzero(weights[:-1])
    sent = docs.sparkSession.sparkContext.broadcast((at, weights[at], weights[-1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, intercept = sent.value
        table = np.zeros(1 << BITS)
        table[at] = values
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            sums = np.full(len(batch), intercept)
            for low, high in slices(offsets):
                index, of = _features(*word_hashes(data, offsets[low:high + 1], NOT_LETTER))
                weighed = table[index] != 0
                once = np.unique((of[weighed] << BITS) | index[weighed])
                np.add.at(sums, low + (once >> BITS), table[once & ((1 << BITS) - 1)])
            yield pa.record_batch({"doc_id": batch.column(0), "score": 1 / (1 + np.exp(-np.clip(sums, -500, 500)))})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")
