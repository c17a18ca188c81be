"""Predict the language of texts from character n-grams.

Texts become hashed counts of runs of one to three characters, weighted by
TF-IDF.  A multinomial logistic regression learns from labelled texts by
follow-the-regularised-leader with elastic-net penalties, which leaves most
weights at exactly zero; temperature scaling on texts kept aside makes its
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words

FEATURES = 1 << 14
#: Different labelled texts to learn from, about this many for each language.
TEXTS_PER_LANGUAGE = 600


class Model(NamedTuple):
    """``weights`` has a row per feature, with its inverse document frequency multiplied in."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _ngrams(text: str) -> np.ndarray:
    """Features of every run of one to three characters; other characters than letters count as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = codes < 128
    letter = ~plain | ((codes >= 97) & (codes <= 122))
    codes = np.where(letter, codes, 32).astype(np.uint32)
    codes = codes[letter | np.r_[True, letter[:-1]]]
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(2246822519) + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(3266489917) + codes[2:]
    every = np.concatenate([one, two, three]) * np.uint32(2654435761)
    return every >> np.uint32(18)


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features present in a text and the logarithm of their counts, scaled to unit length."""
    count = np.bincount(_ngrams(text), minlength=FEATURES)
    at = np.flatnonzero(count)
    return at, 1 + np.log(count[at])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text[:200])) or any(map(str.isalpha, text[200:]))


def _scores(model: Model, at: np.ndarray, value: np.ndarray) -> np.ndarray:
    value = value * model.idf[at]
    return (value / np.sqrt(value @ value)) @ model.weights[at] + model.bias


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial regression over sparse unit vectors (features, values)."""
    z = np.zeros((FEATURES + 1, classes))
    n = np.zeros_like(z)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 0.2)
            w = weights(at)
            gradient = np.outer(value, _softmax(value @ w) - (np.arange(classes) == labels[i]))
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    w = weights(np.arange(FEATURES + 1))
    return w[:-1], 0.2 * w[-1]


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Scale of the scores under which the labels are most likely."""
    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 5, 60), key=loss)) if len(labels) else 1.0


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and ``lang``; rows without either are ignored.

    Document frequencies count all labelled texts.  The regression learns from
    about ``texts_per_language`` different texts of each language, chosen by
    their hash, or from all if there are fewer; copies count once.  Other tasks
    turn these texts into features, so the one that learns gets no more than
    ``FEATURES`` small numbers for a text of any length.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text rlike '\\\\p{L}'")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total[:-1] += np.bincount(_ngrams(text), minlength=FEATURES) > 0
                total[-1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["feature", "n"])

    held = np.zeros(FEATURES + 1)
    for feature, n in labelled.select("text").mapInArrow(present, "feature long, n long").groupBy(
            "feature").agg(F.sum("n")).collect():
        held[feature] = n
    idf = np.log((1 + held[-1]) / (1 + held[:-1])) + 1

    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.select("lang", "hash").distinct().groupBy("lang").count().withColumn(
        "share", texts_per_language / F.col("count"))
    languages = sorted(r.lang for r in sizes.select("lang").collect())
    if not languages:
        return Model([], idf, np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    chosen = F.pmod("hash", F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = hashed.join(F.broadcast(sizes), "lang").where(chosen).groupBy("lang", "hash").agg(
        F.first("text").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            features, values = [], []
            for text in batch.column("text").to_pylist():
                at, value = _counts(text)
                value = value * idf[at]
                features.append(at.astype(np.int16))
                values.append((value / np.sqrt(value @ value)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("hash"), pa.array(features, pa.list_(pa.int16())),
                 pa.array(values, pa.list_(pa.float32()))], names=["lang", "hash", "features", "values"])

    described = sample.select("lang", "hash", "text").mapInArrow(
        describe, "lang string, hash long, features array<short>, values array<float>")

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hash", "ascending"), ("lang", "ascending")])
        labels = np.array([languages.index(lang) for lang in table["lang"].to_pylist()])
        rows = [(at.values.to_numpy(), value.values.to_numpy())
                for at, value in zip(table["features"], table["values"])]
        # Every fifth text of a language, so that one with few texts is learned too.
        aside = np.zeros(len(rows), dtype=bool)
        for k in range(len(languages)):
            aside[np.flatnonzero(labels == k)[4::5]] = True
        weights, bias = fit_ftrl([r for r, out in zip(rows, aside) if not out], labels[~aside], len(languages))
        scores = np.array([value @ weights[at] + bias for (at, value), out in zip(rows, aside) if out])
        return pa.table({"weights": [weights.tobytes()], "bias": [bias.tobytes()],
                         "temperature": [_temperature(scores, labels[aside])]})

    made = described.groupBy().applyInArrow(
        learn, "weights binary, bias binary, temperature double").first()
    return Model(languages, idf, np.frombuffer(made.weights).reshape(FEATURES, -1),
                 np.frombuffer(made.bias), made.temperature)


def predict(documents: DataFrame, model: Model, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The given columns with ``lang_pred`` and ``score``, the probability of the prediction.

    A text that is null or has no letter is ``und`` with score 0.  Every row comes back once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if not text or not model.languages or not _has_letter(text):
                    names.append("und")
                    scores.append(0.0)
                    continue
                chance = _softmax(_scores(model, *_counts(text)) / model.temperature)
                names.append(model.languages[int(chance.argmax())])
                scores.append(float(chance.max()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             names=[*columns, "lang_pred", "score"])

    kinds = dict(documents.dtypes)
    source = documents.select(*dict.fromkeys([*columns, "text"]))
    return source.mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in columns)
                             + ", lang_pred string, score double")
