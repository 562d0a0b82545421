"""Quality rules from lines that one source repeats across its documents.

Menus, notices and other boilerplate come back on a large part of a source's
pages. Each document's lines are normalised and hashed; per source, Spark counts
in how many different documents every line stands. Lines above the limit are
boilerplate, and a document that consists mostly of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.text import WORD_CLASSES, gram_hashes, prefix_sums, range_hashes, text_slices, word_hashes
from lendlens.session import reliable_checkpoint

MIN_LINE_DOCS = 20
MAX_REMOVED_PCT = 50
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
SALTS = 16  # parts in which the documents with one line are looked up; under MIN_LINE_DOCS, so copied lines stay fewer than asked ones

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1

LINES = "array<struct<line: bigint, words: int, start: int, end: int>>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which keys stand at least twice in their text."""
    order = np.lexsort((keys, text))
    same = np.zeros(len(order) + 1, dtype=bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    out = np.zeros(len(order), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def line_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Per text its five counts and its number of lines with words; for all those lines in a row the normalised line, its words, start and end; and text hashes."""
    counts = np.zeros((len(texts), 5), dtype=np.int64)
    many, marks = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.uint64)
    lines = [[np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
    for part in text_slices(texts):
        data, n = part.data, part.last - part.first
        rows = slice(part.first, part.last)
        words, found = word_hashes(part)
        text = found.documents()
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        signs = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        counts[rows, 0] = np.diff(found.first)
        counts[rows, 1] = np.bincount(text, points[found.ends] - points[found.starts], n)
        counts[rows, 2] = np.diff(signs[part.offsets])

        # Three-word windows that stand twice in a text mark all their words.
        grams = gram_hashes(range_hashes(prefix_sums(data), found.starts, found.ends), 3)
        inside = text[2:] == text[:-2] if len(text) > 2 else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        twice = at[_repeated(grams[at], text[at])]
        marked = np.zeros(len(text), dtype=bool)
        for k in range(3):
            marked[twice + k] = True
        counts[rows, 4] = np.bincount(text[marked], minlength=n)

        # Lines as byte ranges between line feeds; those without a word do not count.
        feeds = np.flatnonzero(data == 10)
        starts = np.union1d(part.offsets[:-1][np.diff(part.offsets) > 0], feeds + 1)
        starts = starts[starts < len(data)]
        ends = np.minimum(np.append(starts[1:], len(data)), np.append(feeds, len(data))[np.searchsorted(feeds, starts)])
        first, last = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
        full = last > first
        starts, ends, first, last = starts[full], ends[full], first[full], last[full]
        own = np.searchsorted(part.offsets, starts, side="right") - 1
        exact = range_hashes(prefix_sums(data), starts, ends)
        order = np.lexsort((exact, own))
        again = (exact[order][1:] == exact[order][:-1]) & (own[order][1:] == own[order][:-1])
        counts[rows, 3] = np.bincount(own[order][1:][again], minlength=n)

        # A normalised line is the folded sequence of its words, whatever stands between them.
        places = np.arange(len(words)) - np.repeat(first, last - first) if len(words) else np.zeros(0, np.int64)
        total = np.add.reduceat(words * (2 * places.astype(np.uint64) + np.uint64(1)), first) if len(first) else words[:0]
        after = np.minimum(ends + 1, part.offsets[own + 1])  # a line goes with its line feed
        for known, new in zip(lines, (total, last - first, starts - part.offsets[own], after - part.offsets[own]), strict=True):
            known.append(new)
        many[rows] = np.bincount(own, minlength=n)
        marks[rows] = range_hashes(prefix_sums(data), part.offsets[:-1], part.offsets[1:])
    return counts, many, [np.concatenate(x) for x in lines], marks


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, many, (lines, *numbers), marks = line_statistics(batch.column(1))
        offsets = pa.array(np.concatenate([[0], np.cumsum(many)]), pa.int32())
        found = pa.StructArray.from_arrays([pa.array(lines.view(np.int64)), *(pa.array(x, pa.int32()) for x in numbers)],
                                           names=["line", "words", "start", "end"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in counts.T), pa.array(marks.view(np.int64)),
             pa.ListArray.from_arrays(offsets, found)],
            names=["document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "mark", "lines"])


def boilerplate_lines(docs: DataFrame, source: str = "source", min_docs: int = MIN_LINE_DOCS,
                      max_removed_pct: int = MAX_REMOVED_PCT) -> DataFrame:
    """Text counts of each document, the lines that count as its source's boilerplate, and whether enough is left.

    A line is boilerplate if it stands in at least min_docs different texts of
    the source, however large that is; equal texts count once, so copies of a
    document do not turn its lines into boilerplate. depleted says
    that over max_removed_pct percent of a document's words are in such lines.
    docs needs text and the source column; rows with a null source form one
    source. The result has one row per input row: document (a struct of its
    columns other than text), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, removed (the boilerplate lines' start and end byte in the
    text, in order, line feeds included), n_removed_words and depleted.
    without_spans cuts them out.
    """
    given = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), F.col("text").cast("string").alias("text"))
    document = given.schema["document"].dataType.simpleString()
    counted = reliable_checkpoint(
        given.mapInArrow(_counted, f"document {document}, {COUNTS}, mark long, lines {LINES}")
        .withColumn("source", F.coalesce(F.xxhash64(F.col("document")[source].cast("string")), F.lit(0))))

    texts = counted.where("n_words > 0").groupBy("source", "mark").agg(F.first("lines").alias("lines"))
    asked = texts.select("source", "mark", F.inline("lines"))
    common = texts.select("source", F.explode(F.array_distinct("lines.line")).alias("line")).groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select(
        "source", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    hits = (asked.withColumn("salt", F.pmod("mark", F.lit(SALTS)).cast("int")).join(common, ["source", "line", "salt"])
            .groupBy("source", "mark").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"),
                                            F.sum("words").alias("n_removed_words")))

    found = counted.drop("lines").join(hits, ["source", "mark"], "left")
    return found.select(
        "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce("removed", F.array().cast("array<struct<start: int, end: int>>")).alias("removed"),
        F.coalesce("n_removed_words", F.lit(0).cast("long")).alias("n_removed_words")).withColumn(
        "depleted", 100 * F.col("n_removed_words") > max_removed_pct * F.col("n_words"))


def without_spans(text: Column, removed: Column) -> Column:
    """A text without the lines that removed names by their start and end byte."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0)), removed["end"])
    ends = F.concat(removed["start"], F.array(F.octet_length(text)))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")), "")
    return F.when(text.isNotNull(), rest)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, verdict and the lines to remove for every row of the documents table.

    Too short or too repetitive texts fail at once; the others are kept unless
    their source's boilerplate makes up most of them.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return boilerplate_lines(docs).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"), "n_removed_words", "removed")
