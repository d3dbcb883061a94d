"""Identify the language of texts from their character n-grams.

Runs of one to three letters are hashed to features and weighted by TF-IDF. A
sparse multinomial logistic regression scores them; it is trained with the
follow-the-regularised-leader rule under an elastic-net penalty, and a
temperature fitted on texts left out of the training calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.token_ids import encoder
from rollcall.llm.word_arrays import mix, slices

UNDETERMINED = "und"
_FEATURE_BITS = 15
_SCALE = 50.0
#: Bytes of text that a task works on at a time; each letter takes some hundred bytes meanwhile.
_SLICE = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features and their texts for runs of one, two and three characters, in text order.

    Anything but letters counts as one space, and runs never cross texts.
    """
    lower = [f" {text.lower()} " if text else "" for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in lower])
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    features, owners, run = [], [], np.zeros(len(codes), np.uint64)
    for n in range(min(3, len(codes))):
        run = run[: len(codes) - n] * np.uint64(0x110003) + codes[n:]
        whole = (owner[: len(run)] == owner[n:]) & (run != 0)
        features.append((mix(run[whole], n) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64))
        owners.append(owner[: len(run)][whole])
    return features, owners


@dataclass
class LanguageModel:
    """Weights per feature and language, with the IDF folded in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The languages' probabilities for each text, and whether it has a letter."""
        scores, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for features, owner in zip(*ngrams(texts)):
            if len(owner):
                first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                scores[owner[first]] += np.add.reduceat(self.weights[features], first, dtype=np.float64)
                sizes[owner[first]] += np.diff(np.r_[first, len(owner)])
        scores = scores / np.maximum(sizes, 1)[:, None] * _SCALE + self.bias
        return _softmax(scores / self.temperature), sizes > 0


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """In how many of all texts each feature occurs; one row per feature and task is summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker may still hold what an earlier job remembered of its words.
        encoder.cache_clear()
        found, n = np.zeros(1 << _FEATURE_BITS, np.int64), 0
        for part in (part for batch in batches for part in slices(batch, "text", _SLICE)):
            features, owners = ngrams(part.column("text").to_pylist())
            n += part.num_rows
            cuts = [np.searchsorted(owner, np.arange(part.num_rows + 1)).tolist() for owner in owners]
            for i in range(part.num_rows):
                seen = np.zeros(len(found), bool)
                for own, cut in zip(features, cuts):
                    seen[own[cut[i] : cut[i + 1]]] = True
                found += seen
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, some]), pa.array(np.r_[n, found[some]])], ["feature", "n"])

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").sum("n").collect()
    counts = np.zeros((1 << _FEATURE_BITS) + 1, np.int64)
    counts[[row[0] for row in rows]] = [row[1] for row in rows]
    return int(counts[-1]), counts[:-1]


def _examples(texts: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", _SLICE)):
            rows = [np.unique(np.concatenate([np.zeros(0, np.int64), *ngrams([text])[0]]), return_counts=True) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("lang"), *(pa.array([row[i].astype(np.int32) for row in rows], pa.list_(pa.int32())) for i in (0, 1))], ["lang", "features", "counts"])

    rows = texts.select("lang", "text").mapInArrow(count, "lang string, features array<int>, counts array<int>").toArrow()
    columns = [rows.column(name) for name in rows.column_names]
    return [(lang.as_py(), np.asarray(features.values), np.asarray(counts.values)) for lang, features, counts in zip(*columns) if len(features.values)]


def train(labelled: DataFrame, most_examples: int = 4000, epochs: int = 3, rate: float = 0.5, l1: float = 0.01, l2: float = 0.01) -> LanguageModel:
    """Fit a model to the texts and ``lang`` values of ``labelled``; rows lacking either are left out.

    Document frequencies cover all rows. The regression sees a sample, equally
    many texts per language and at most ``most_examples`` in all, which bounds
    what is held in one place. A fifth of the sample only sets the temperature.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    n, frequencies = _document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1 << _FEATURE_BITS, 1), np.float32), np.zeros(1), 1.0)
    shares = F.create_map(*(F.lit(x) for k, v in sizes.items() for x in (k, most_examples / len(sizes) / v)))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    examples = _examples(labelled.where(chance < shares[F.col("lang")]).limit(most_examples))
    examples = [(languages.index(lang), features, _SCALE * counts / counts.sum() * idf[features]) for lang, features, counts in examples]
    order = np.random.default_rng(7).permutation(len(examples))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    z, squares = np.zeros((2, (1 << _FEATURE_BITS) + 1, len(languages)))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    for i in np.tile(order, epochs):
        language, features, values = examples[i]
        features, values = np.append(features, -1), np.append(values, 1.0)
        now = weights(features)
        gradient = _softmax(values @ now)
        gradient[language] -= 1
        gradient = values[:, None] * gradient
        grown = squares[features] + gradient**2
        z[features] += gradient - (np.sqrt(grown) - np.sqrt(squares[features])) / rate * now
        squares[features] = grown
    final = weights(slice(None))
    temperature = 1.0
    if len(held):
        truth = np.array([examples[i][0] for i in held])
        scores = np.array([examples[i][2] @ final[examples[i][1]] + final[-1] for i in held])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(held)), truth] + 1e-12).mean()
        temperature = min(np.geomspace(0.25, 8, 41).tolist(), key=loss)
    return LanguageModel(languages, (final[:-1] * idf[:, None]).astype(np.float32), final[-1], temperature)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the calibrated probability, for each whole text.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", _SLICE)):
            chances, known = model.probabilities(part.column("text").to_pylist())
            best = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(chances.argmax(1), known)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(best), pa.array(np.where(known, chances.max(1), 0.0))], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, least_score: float) -> DataFrame:
    """The rows whose text has a letter and a language of at least ``least_score``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", _SLICE)):
            chances, known = model.probabilities(part.column("text").to_pylist())
            yield part.filter(pa.array(known & (chances.max(1) >= least_score)))

    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(documents, train(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
