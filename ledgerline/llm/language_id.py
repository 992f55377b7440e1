"""Language identification by error-correcting output codes over hashed byte n-grams.

Every language has a codeword of ``CODE_BITS`` bits. One binary classifier per
bit tells from three-byte sequences which side of the bit a text is on, so
each answer separates two groups of languages and a few wrong bits do not
change the result. Decoding adds up the logistic loss of each codeword, bits
weighted by how well they split the training rows, and takes the lowest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.samples import bounded_sample
from ledgerline.llm.words import text_bytes
from ledgerline.llm.workers import release

UNDETERMINED = "und"
CODE_BITS = 24
#: Labelled documents learned from, per language.
MOST_PER_LANGUAGE = 4_000
#: A result is ambiguous when its share of the belief is lower.
CLEAR = 0.6
_DIMENSIONS = 1 << 13
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def _counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashed three-byte sequences of each whole text, A-Z read as a-z, as shares that add up to 1."""
    data, offsets = text_bytes(column)
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        out = np.zeros(_DIMENSIONS)
        for start in range(low, high - 2, 1 << 20):
            part = _LOWER[data[start:min(high, start + (1 << 20) + 2)]]
            grams = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
            out += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=_DIMENSIONS)
        yield out / max(1, high - low - 2)


def codewords(languages: int) -> np.ndarray:
    """Codewords of -1 and 1, far from each other; every bit splits the languages where there are two or more."""
    rng, best, widest = np.random.default_rng(11), None, -1
    for _ in range(200):
        code = np.where(rng.random((languages, CODE_BITS)).argsort(axis=0) < languages // 2, 1, -1)
        apart = (code[:, None, :] != code[None, :, :]).sum(axis=2) + CODE_BITS * np.eye(languages, dtype=int)
        if apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and each bit's n-gram weights, scale and say."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    say: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each row of bit margins and its share of the belief."""
        loss = np.logaddexp(0, -(margins * self.scale)[:, None, :] * self.code[None]) @ self.say
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1)


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    most_per_language: int = MOST_PER_LANGUAGE) -> LanguageModel:
    """Fit the bit classifiers on at most about ``most_per_language`` rows of each language.

    Rows whose language or text is null are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                           F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sample = bounded_sample(rows, "id", "lang", most_per_language).select("lang", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, shares in zip(batch.column(0).to_pylist(), _counts(batch.column(1)), strict=True):
                total = sums.setdefault(lang, np.zeros((3, _DIMENSIONS)))
                total += shares, shares ** 2, np.full(_DIMENSIONS, 1.0)
        for lang, total in sums.items():
            yield pa.record_batch({"lang": np.full(_DIMENSIONS, lang, object), "at": np.arange(_DIMENSIONS),
                                   "s": total[0], "q": total[1], "n": total[2]})

    table: pd.DataFrame = (sample.mapInArrow(gather, "lang string, at long, s double, q double, n double")
                           .groupBy("lang", "at").agg(*(F.sum(c).alias(c) for c in "sqn")).toPandas())
    table = table.sort_values(["lang", "at"])
    languages = sorted(table["lang"].unique())
    shape = len(languages), _DIMENSIONS
    sums, squares, rows_of = (table[c].to_numpy().reshape(shape) for c in "sqn")
    if not languages:
        return LanguageModel([], np.zeros((0, CODE_BITS)), np.zeros((_DIMENSIONS, CODE_BITS)), np.ones(CODE_BITS), np.ones(CODE_BITS))
    means, code = sums / rows_of, codewords(len(languages))
    ones, others = np.maximum(1, (code > 0).sum(axis=0)), np.maximum(1, (code < 0).sum(axis=0))
    floor = 1e-5
    weights = (np.log((code.T > 0) @ means / ones[:, None] + floor) - np.log((code.T < 0) @ means / others[:, None] + floor)).T
    centre = means @ weights
    middle = (np.where(code > 0, centre, np.inf).min(axis=0) + np.where(code < 0, centre, -np.inf).max(axis=0)) / 2
    weights -= np.where(np.isfinite(middle), middle, 0)
    spread = np.sqrt(np.maximum((squares / rows_of - means ** 2) @ weights ** 2, 1e-12)).mean(axis=0)
    gap = np.abs(means @ weights).min(axis=0)
    return LanguageModel(languages, code, weights, 4 / np.maximum(gap, 1e-6), gap / (gap + spread))


def _language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """``lang_pred``, ``score`` and ``ambiguous`` of each text; only texts go to Python and only these come back."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        release()
        model = sent.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts, letters in columns:
            margins = np.array([shares @ model.weights for shares in _counts(texts)]).reshape(-1, CODE_BITS)
            known = letters.to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, share = model.decode(margins) if model.languages else (np.zeros(len(texts), int), np.zeros(len(texts)))
            yield pa.StructArray.from_arrays([pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, share, 0.0)),
                                              pa.array(known & (share < CLEAR))], ["lang_pred", "score", "ambiguous"])

    return find(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` of every whole text, one row per row of ``docs``.

    ``score`` is the language's share of the belief, from 0 to 1. A text that
    is null or has no letter is ``und`` with score 0, and so is every text if
    the model has no language. Other columns of ``docs`` are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), _language_of(F.col(text_col), model, docs.sparkSession).alias("found"))
    return found.select("doc_id", "found.*")


def with_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with a null ``lang_col`` filled by the language found.

    An ambiguous result fills nothing, nor does a model without languages.
    Other columns and given languages stay as they are.
    """
    written = docs.where(F.col(text_col).rlike(r"\p{L}"))
    if not model.languages:
        return written
    found = _language_of(F.col(text_col), model, docs.sparkSession)
    return written.withColumn(lang_col, F.coalesce(F.col(lang_col), F.when(~found["ambiguous"], found["lang_pred"])))
