"""Keep the documents that resemble known good text, by importance resampling.

Two generative models over hashed words and word pairs are fitted: one of the
texts labelled good, one of the whole corpus. The log ratio of the two is a
document's importance weight. Adding Gumbel noise and keeping the k largest
sums draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.text import PUNCTUATION_CLASSES, gram_hashes, text_slices, word_hashes
from lendlens.session import reliable_checkpoint

FEATURES = 10_000
TARGET_TEXTS = 10_000
SPARE_SHARE = 0.02
_CELLS = 2048


def hashed_grams(texts: pa.Array, size: int = FEATURES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts, the features of all words and word pairs, and the text each belongs to."""
    for part in text_slices(texts):
        words, found = word_hashes(part, classes=PUNCTUATION_CLASSES)
        text = part.first + found.documents()
        pairs = gram_hashes(words, 2)
        inside = text[1:] == text[:-1]
        yield ((np.concatenate([words, pairs[inside]]) % np.uint64(size)).astype(np.int64),
               np.concatenate([text, text[1:][inside]]))


def importance_weights(docs: DataFrame, target: DataFrame, size: int = FEATURES, target_texts: int = TARGET_TEXTS) -> DataFrame:
    """Each row's document (a struct of all its columns) and its log importance weight.

    target names good documents by doc_id; at most target_texts of them, chosen
    by the hash of the id, shape the target model. The model of the corpus
    counts every text. Null texts and texts without words weigh 0.
    """
    spark = docs.sparkSession
    chosen = target.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_texts)
    good = np.array([r[0] for r in chosen.collect()], dtype=np.int64)
    good = spark.sparkContext.broadcast(np.sort(good))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size), dtype=np.int64)
        for batch in batches:
            wanted = np.isin(np.asarray(batch.column(0).fill_null(0)), good.value) & np.asarray(batch.column(0).is_valid())
            for feature, text in hashed_grams(batch.column(1), size):
                totals[0] += np.bincount(feature, minlength=size)
                totals[1] += np.bincount(feature[wanted[text]], minlength=size)
        some = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(t[some]) for t in totals)], names=["feature", "corpus", "target"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = (texts.mapInArrow(count, "feature long, corpus long, target long").groupBy("feature")
               .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow())
    logs = []
    for name in ("target", "corpus"):
        seen = np.zeros(size)
        seen[counted["feature"].to_numpy()] = counted[name].to_numpy()
        logs.append(np.log((seen + 1) / (seen.sum() + size)))
    ratio = spark.sparkContext.broadcast(logs[0] - logs[1])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for feature, text in hashed_grams(batch.column(0).field("text"), size):
                total += np.bincount(text, ratio.value[feature], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total)], names=["document", "log_weight"])

    given = docs.select(F.struct("*").alias("document"))
    return given.mapInArrow(weigh, f"document {given.schema['document'].dataType.simpleString()}, log_weight double")


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The k-th largest of a stored column named key, or None if there are fewer than k.

    Counts values in equal cells between the bounds, then within the cell that
    holds the k-th, until the cell is a single value.
    """
    low, high, n = values.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k > n or k < 1:
        return None
    inside, above = values, 0
    while low < high:
        width = (high - low) / _CELLS
        if width <= 0 or low + width == low:
            break
        cell = F.least(F.floor((F.col("key") - low) / width), F.lit(_CELLS - 1))
        cells = sorted(inside.groupBy(cell.alias("cell")).agg(F.count("*"), F.min("key"), F.max("key")).collect(), reverse=True)
        for _, many, least, most in cells:
            if above + many >= k:
                break
            above += many
        low, high = least, most
        inside = values.where(F.col("key").between(low, high))
    return low


def sample_by_importance(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Mark a share of the documents, drawn by Gumbel top-k with their importance weights.

    The result has document (a struct of all columns of docs), log_weight and
    kept. The noise comes from a hash of doc_id and text, so a repeated run
    draws alike; equal rows share their fate, and rows that tie with the last
    one drawn are kept as well. A share of 0 keeps nothing, and an empty table gives
    no rows.
    """
    uniform = (F.pmod(F.xxhash64("document.doc_id", "document.text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = importance_weights(docs, target).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    keys = reliable_checkpoint(weighed.select("key"))
    last = kth_largest(keys, int(np.ceil(share * keys.count())))
    return weighed.select("document", "log_weight", F.coalesce(F.col("key") >= F.lit(last).cast("double"), F.lit(False)).alias("kept"))


def resample_like_labelled(docs: DataFrame, labels: DataFrame, spare: float = SPARE_SHARE) -> DataFrame:
    """Draw as large a share of docs as the labels call good (quality 1), and a spare share on top.

    labels holds doc_id and quality (1 good, 0 bad; anything else is ignored).
    The spare share lets some doubtful text pass rather than lose good text to
    the noise. Without labels every document is kept.
    """
    usable = labels.where("quality IN (0, 1)")
    good, n = usable.agg(F.sum("quality"), F.count("*")).first()
    share = min(1.0, good / n + spare) if n else 1.0
    return sample_by_importance(docs, usable.where("quality = 1"), share)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight and draw of every row of the documents table."""
    drawn = resample_like_labelled(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                                   spark.read.parquet(f"{data_dir}/labels.parquet"))
    return drawn.select("document.doc_id", "log_weight", "kept")
