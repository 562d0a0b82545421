"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models discount every count and back off to continuation counts that they
share: the number of different words that a word follows in either class. An
expression too rare to judge is therefore about as likely under either. A text is as toxic as the toxic model
finds it likelier than the ordinary one: per word over the whole text, over its
most telling short passage, and in its two most telling words, so that neither
the text around an insult nor a text of a few words hides it. A long text holds
more words that tell something by chance, so its length counts too. A logistic
curve fitted on texts that the models have not seen turns all this into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.text import PUNCTUATION_CLASSES, gram_hashes, text_slices, word_hashes

TRAINING_TEXTS_PER_CLASS = 3000
DISCOUNT = 4.0
PASSAGE_WORDS = 4
FEATURES = 5
CUT_OFF = 0.3

WORDS_ONLY = np.where(PUNCTUATION_CLASSES == 1, PUNCTUATION_CLASSES, 0)


class _Table:
    """Values by 64-bit key, with one value for all other keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, other: float):
        order = np.argsort(keys)
        self.keys, self.values, self.other = keys[order], values[order].astype(np.float32), np.float32(other)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), self.other)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.other)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of a slice of texts, and where each text's words start."""
    for part in text_slices(texts):
        hashes, found = word_hashes(part, classes=WORDS_ONLY)
        yield hashes, found.first


def _pairs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words within a text, and the index of the second word of each."""
    second = np.ones(len(words), dtype=bool)
    second[first[:-1][first[:-1] < len(words)]] = False
    at = np.flatnonzero(second)
    return gram_hashes(words, 2)[at - 1], at


def _once(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The index of each distinct key of each text: a text that repeats itself counts once."""
    order = np.lexsort((keys, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])
    return order[new]


class ClassModels:
    """Log-likelihood differences, toxic minus ordinary, of interpolated Kneser-Ney bigram models."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, discount: float = DISCOUNT):
        seen = []
        for label in (True, False):
            words, pairs, firsts = [], [], []
            for hashes, first in _words(texts.filter(pa.array(toxic == label))):
                found, at = _pairs(hashes, first)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                words.append(hashes[_once(hashes, text)])
                once = _once(found, text[at])
                pairs.append(found[once])
                firsts.append(np.stack([hashes[at - 1], hashes[at]])[:, once])
            pair, index, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *pairs]), return_index=True, return_counts=True)
            del pairs  # the driver fits the models, so large arrays go as soon as they have served
            joined = np.concatenate(firsts, axis=1) if firsts else np.zeros((2, 0), np.uint64)
            del firsts
            word, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_counts=True)
            seen.append((word, times, pair, count, joined[0][index], joined[1][index]))
        vocabulary = np.unique(np.concatenate([s[0] for s in seen]))
        size = len(vocabulary)
        times = np.zeros((2, size))
        for k, s in enumerate(seen):
            times[k, np.searchsorted(vocabulary, s[0])] = s[1]
        total = times.sum(axis=1, keepdims=True) + 1
        pairs, index = np.unique(np.concatenate([s[2] for s in seen]), return_index=True)
        before, after = (np.searchsorted(vocabulary, np.concatenate([s[k] for s in seen])[index]) for k in (4, 5))
        shared = np.bincount(after, minlength=size) + 0.5
        shared /= shared.sum()
        single = np.maximum(times - discount, 0) / total + (np.minimum(times, discount).sum(axis=1, keepdims=True) + 1) / total * shared
        self.word = _Table(vocabulary, np.log(single[0] / single[1]), 0.0)

        context, kinds = np.zeros((2, size)), np.zeros((2, size))
        for k, s in enumerate(seen):
            at = np.searchsorted(vocabulary, s[4])
            context[k] = np.bincount(at, s[3], size)
            kinds[k] = np.bincount(at, np.minimum(s[3], discount), size)
        left = np.where(context > 0, kinds / np.maximum(context, 1), 1.0)
        self.context = _Table(vocabulary, np.log(left[0] / left[1]), 0.0)

        likely = []
        for k, s in enumerate(seen):
            count = np.zeros(len(pairs))
            count[np.searchsorted(pairs, s[2])] = s[3]
            likely.append(np.maximum(count - discount, 0) / np.maximum(context[k][before], 1) + left[k][before] * single[k][after])
        difference = np.log(likely[0] / likely[1])
        telling = np.abs(difference - self.context(vocabulary[before]) - self.word(vocabulary[after])) > 0.01
        self.pair = _Table(pairs[telling], difference[telling], np.nan)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the difference per word over all words, over the highest passage, of the two highest words, and the log length.

        A passage may start at any word. The two words are different ones and
        count on their own, without the word before them; one that speaks
        against toxicity counts 0.
        """
        rows = []
        for words, first in _words(texts):
            pairs, at = _pairs(words, first)
            alone = self.word(words)
            gain = alone.copy()
            both = self.pair(pairs)
            gain[at] = np.where(np.isnan(both), gain[at] + self.context(words[at - 1]), both)
            sums = np.concatenate([[0], np.cumsum(gain, dtype=np.float64)])
            for a, b in zip(first[:-1], first[1:], strict=True):
                if a == b:
                    rows.append((0.0,) * FEATURES)
                    continue
                size = min(PASSAGE_WORDS, b - a)
                passages = (sums[a + size: b + 1] - sums[a: b + 1 - size]) / size
                highest = a + np.argmax(alone[a:b])
                second = alone[a:b].max(initial=0.0, where=words[a:b] != words[highest])
                rows.append(((sums[b] - sums[a]) / (b - a), passages.max(), max(alone[highest], 0.0), second, np.log1p(b - a)))
        return np.array(rows).reshape(-1, FEATURES)


def fit_logistic(features: np.ndarray, toxic: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression with an intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - ridge * beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


class ToxicityModel:
    """The class models and the curve that turns their differences into a probability."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, toxic_share: float):
        self.share, self.models = toxic_share, None
        half = np.zeros(len(toxic), dtype=int)
        for label in (True, False):
            half[toxic == label] = np.arange((toxic == label).sum()) % 2
        if min(toxic.sum(), (~toxic).sum()) < 2:
            return
        unseen = np.zeros((len(toxic), FEATURES))
        for k in (0, 1):
            rest = ClassModels(texts.filter(pa.array(half != k)), toxic[half != k])
            unseen[half == k] = rest.features(texts.filter(pa.array(half == k)))
            del rest
        weights = np.where(toxic, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
        self.curve = fit_logistic(unseen, toxic.astype(float), weights)
        self.models = ClassModels(texts, toxic)

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.models is None:
            return np.full(len(texts), self.share)
        logit = self.curve[0] + self.models.features(texts) @ self.curve[1:]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from labels (doc_id, toxic 0 or 1; anything else is ignored) and the texts they name.

    At most texts_per_class texts of each class are used, chosen by the hash of
    their doc_id, so the model's size is bounded whatever the corpus holds. With
    fewer than two texts of a class, every score is the toxic share of the labels.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = usable.where("toxic = 1").orderBy(*order).limit(texts_per_class).unionAll(
        usable.where("toxic = 0").orderBy(*order).limit(texts_per_class))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text").select("text", "toxic").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    return ToxicityModel(rows["text"].combine_chunks(), toxic, counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's document (a struct of all its columns) and its score from 0 to 1.

    Null texts and texts without words get the score of a text that tells nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(shared.value.scores(batch.column(0)))],
                                             names=["document", "score"])

    given = docs.select(F.col("text").cast("string").alias("text"), F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    return given.mapInArrow(score, f"document {given.schema['document'].dataType.simpleString()}, score double")


def id_remainder(doc_id: str, parts: int) -> Column:
    """The part of 0..parts-1 that a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table; a quarter of the documents, by id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_remainder("doc_id", 4) != 2)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("document.doc_id", F.coalesce(id_remainder("document.doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= CUT_OFF).cast("int").alias("predicted"))
