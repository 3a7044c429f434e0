"""Language identification by a linear model on character n-grams.

A text's features are TF-IDF weights of its 1- to 3-grams of letters, hashed to a
fixed number of buckets; what stands between words counts as one space. Multinomial
logistic regression is trained online by follow-the-regularised-leader with
elastic-net penalties, which leave most weights at zero; a temperature fitted on
rows kept out of the training then calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import chunks, lean, running, utf8

UNKNOWN = "und"
BUCKETS = 1 << 16
# The model is fitted on a sample of the labelled rows, chosen by a hash of the id:
# about this many per language, none longer than the number of characters given.
FIT_ROWS = 1000
FIT_MAX_CHARS = 20_000
SCHEMA = "doc_id long, lang_pred string, score double"

# Letters in lower case, anything else as a space, for the first 65,536 characters.
_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(1 << 16)], np.uint32)


def grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each letter or space, for n = 1, 2, 3;
    the number of each one's text; and whether each text has a letter."""
    data, at = utf8(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = running((data & 0xC0) != 0x80)[at]
    rare = codes >= len(_LETTERS)
    folded = _LETTERS[np.where(rare, 32, codes)]
    if rare.any():
        folded[rare] = [c if chr(c).isalpha() else 32 for c in codes[rare].tolist()]
    text = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(starts))
    gap = folded == 32
    keep = ~gap
    keep[1:] |= gap[1:] & (~gap[:-1] | (text[1:] != text[:-1]))
    keep[:1] = True
    has_letter = np.bincount(text[~gap], minlength=len(at) - 1) > 0
    folded, text = folded[keep], text[keep]
    out, value = [], np.zeros(len(folded), np.uint32)
    for n in range(3):
        value *= np.uint32(0x9E3779B1)
        # The last grams of a text run over its end into a space.
        value[:len(folded) - n] += np.where(text[n:] == text[:len(text) - n], folded[n:], np.uint32(32))
        out.append((value * np.uint32(0x85EBCA6B) + np.uint32(n * 0x27D4EB2F)) >> np.uint32(16))
    return out, text, has_letter


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each bucket and language; with the IDF and the temperature in them

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each text's languages, and whether it has a letter."""
        buckets, text, has_letter = grams(texts)
        total = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        logits = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            column = np.ascontiguousarray(self.weights[:, k])
            logits[:, k] = np.bincount(text, column[buckets[0]] + column[buckets[1]] + column[buckets[2]], len(texts)) / total
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), has_letter


def train(texts: list[str], labels: list[str], passes: int = 4, alpha: float = 0.3, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.01, scale: float = 10.0, seed: int = 7) -> LanguageModel:
    """Fit a model on labelled texts; every fifth one serves the calibration alone."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32))
    want = np.array([languages.index(x) for x in labels])
    rows = []
    for t in texts:
        buckets, text, _ = grams(pa.array([t], pa.string()))
        ids, counts = np.unique(np.concatenate(buckets), return_counts=True)
        rows.append((ids, counts / max(len(text), 1)))
    seen = np.bincount(np.concatenate([r[0] for r in rows]), minlength=BUCKETS) if rows else np.zeros(BUCKETS)
    idf = scale * np.log((1 + len(rows)) / (1 + seen) + 1)
    rows = [(ids, part * idf[ids]) for ids, part in rows]
    order = np.random.default_rng(seed).permutation(len(rows))
    check = order[::5] if len(order) >= 50 else order
    fit = np.setdiff1d(order, check) if len(order) >= 50 else order

    z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))

    def weights(ids) -> np.ndarray:
        pull = z[ids]
        return np.where(np.abs(pull) > l1, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[ids])) / alpha + l2), 0)

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(fit):
            ids, x = rows[i]
            w = weights(ids)
            p = np.exp((s := x @ w) - s.max())
            p /= p.sum()
            p[want[i]] -= 1
            g = np.outer(x, p)
            step = (np.sqrt(n[ids] + g * g) - np.sqrt(n[ids])) / alpha
            z[ids] += g - step * w
            n[ids] += g * g
    w = weights(slice(None))
    logits = np.array([rows[i][1] @ w[rows[i][0]] for i in check])

    def loss(temperature: float) -> float:
        s = logits / temperature
        s = s - s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(check)), want[check]]))

    temperature = min(np.geomspace(0.1, 10, 81), key=loss)
    return LanguageModel(languages, (w * idf[:, None] / temperature).astype(np.float32))


def fit_language_model(labelled: DataFrame, rows_per_language: int = FIT_ROWS) -> LanguageModel:
    """Fit on a bounded sample of rows with columns doc_id, text and lang.

    Rows without text or label are left out.
    """
    rows = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")) \
        .where("text is not null and lang is not null").where(F.length("text") <= FIT_MAX_CHARS)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return train([], [])
    # A hash of the id, uniform in [0, 1), picks the share of each language's rows.
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, rows_per_language / n)]), F.col("lang"))
    sample = rows.where(place < share).orderBy("doc_id").select("text", "lang").toArrow()
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every whole text and its probability.

    A text that is null or has no letter gets 'und' and the score 0. Repeated rows
    give repeated results. Only doc_id and text are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in batches:
            for part in chunks(batch):
                p, has_letter = model.scores(part["text"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "lang_pred": pa.array(np.where(has_letter, names[p.argmax(axis=1)], UNKNOWN), pa.string()),
                    "score": pa.array(np.where(has_letter, p.max(axis=1), 0.0))})

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(lean(run), SCHEMA)
