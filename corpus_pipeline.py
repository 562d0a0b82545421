"""From raw documents to packed training sequences, one stored table per stage.

    python corpus_pipeline.py FOLDER OUTPUT

FOLDER holds documents.parquet (doc_id, text and any other columns),
labels.parquet (doc_id, quality) and benchmark.parquet (item_id, text). The
packed sequences go to OUTPUT.

All columns are handed on from stage to stage, whatever their names, nulls
included. Null and empty texts are documents without words: they have no
copies and no repeated passages, and are packed as an end token alone. Rows
that are repeated with their id count as one document for its group of
copies, so they stay or go together. An empty table gives no sequences.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm import decontamination, near_duplicates, packing, quality_sampling, repeated_text
from lendlens.session import build_session, reliable_checkpoint


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not resemble those labelled good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_sampling.resample_like_labelled(docs, labels).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near-duplicates keep the document with the smallest id."""
    copies = near_duplicates.near_duplicate_components(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; characters cut in half go too, and n_chars follows the text."""
    cut = repeated_text.without_repeated_text(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    columns = {c: F.col("document")[c] for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions, changed values included."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.benchmark_leaks(docs, benchmark).where("kept").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
