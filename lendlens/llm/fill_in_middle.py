"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut after two of its lines into prefix, middle and suffix, and
written as prefix, suffix, middle (psm) or suffix, prefix, middle (spm), each
part behind its mark. To find the cuts, a rolling hash divides texts into
chunks at places that depend on their content alone, so passages that many
documents share fall into equal chunks. Lines and characters of a chunk are
counted once and looked up by its whole content afterwards; running sums of
the counts lead to the chunk that holds a cut, and only that one is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lendlens.llm.text import Slice, prefix_sums, rolling_hashes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
WINDOW = 16  # bytes that decide whether a chunk ends behind them
CHUNK_BYTES = 512  # on average
CACHED_CHUNKS = 100_000


class ChunkCounts:
    """The line ends and characters of every chunk met so far, kept by content."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int]] = {}

    def of(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of line ends and of characters in each chunk; characters count where they start."""
        coded = chunks.dictionary_encode()
        counts = []
        for chunk in coded.dictionary.to_pylist():
            found = self.known.get(chunk)
            if found is None:
                if len(self.known) >= CACHED_CHUNKS:
                    self.known.clear()
                found = chunk.count(b"\n"), characters(np.frombuffer(chunk, np.uint8))
                self.known[chunk] = found
            counts.append(found)
        lines, chars = np.array(counts, np.int64).reshape(-1, 2)[coded.indices.to_numpy(zero_copy_only=False)].T
        return lines, chars


def characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def chunk_edges(part: Slice) -> np.ndarray:
    """Where chunks start in a slice of texts, and its end; no chunk reaches into another text."""
    edges = part.offsets
    if len(part.data) > WINDOW:
        ends = np.flatnonzero(rolling_hashes(prefix_sums(part.data), WINDOW) < np.uint64(2 ** 64 // CHUNK_BYTES)) + WINDOW
        within = np.searchsorted(part.offsets, ends - WINDOW, side="right") == np.searchsorted(part.offsets, ends, side="left")
        edges = np.concatenate([edges, ends[within]])
    return np.unique(edges)


def cut_slice(part: Slice, draws: np.ndarray, memo: ChunkCounts) -> np.ndarray:
    """For each text its number of lines, and the characters before the first and before the second cut.

    Both cuts of a text come from its two draws, each modulo the number of lines plus one.
    """
    edges = chunk_edges(part)
    lines, chars = memo.of(pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(part.data)]))
    lines, chars = (np.concatenate([[0], np.cumsum(x)]) for x in (lines, chars))
    first = np.searchsorted(edges, part.offsets)
    ended, length = np.diff(lines[first]), np.diff(chars[first])
    begins, stops = part.offsets[:-1], part.offsets[1:]
    unfinished = stops > begins
    unfinished[unfinished] = part.data[stops[unfinished] - 1] != 10
    total = ended + unfinished
    units = np.sort(draws % (total + 1)[:, None], axis=1)
    at = np.where(units == total[:, None], length[:, None], 0)
    text, side = np.nonzero((units > 0) & (units < total[:, None]))
    wanted = lines[first[text]] + units[text, side]
    chunk = np.searchsorted(lines, wanted) - 1
    for i, k, c, nth in zip(text.tolist(), side.tolist(), chunk.tolist(), (wanted - lines[chunk]).tolist(), strict=True):
        own = part.data[edges[c]: edges[c + 1]]
        end = np.flatnonzero(own == 10)[nth - 1] + 1
        at[i, k] = chars[c] - chars[first[i]] + characters(own[:end])
    return np.column_stack([total, at])


def line_cuts(text: Column, one: Column, other: Column) -> Column:
    """Cut a text after a number of lines drawn by each of two non-negative whole numbers.

    A struct of n (lines, the last one with or without a line end),
    prefix_chars and middle_chars. A null or empty text has no lines and no
    characters.
    """
    memo = ChunkCounts()  # each task fills its own

    @arrow_udf("n long, prefix_chars long, middle_chars long")
    def cut(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        draws = np.column_stack([ones.to_numpy(zero_copy_only=False), others.to_numpy(zero_copy_only=False)])
        found = [np.zeros((0, 3), np.int64), *(cut_slice(part, draws[part.first: part.last], memo) for part in text_slices(texts))]
        n, prefix, both = np.concatenate(found).T
        return pa.StructArray.from_arrays([pa.array(n), pa.array(prefix), pa.array(both - prefix)], ["n", "prefix_chars", "middle_chars"])

    return cut(text, one, other)


def fill_in_middle(docs: DataFrame, seed: int = SEED, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Rearrange percent of the documents of docs, spm_percent of these with the suffix first.

    docs needs doc_id and text; each of its rows comes back as the struct
    document, with n (lines), form (plain, psm or spm), prefix_chars and
    middle_chars (null if plain) and output. All choices follow from the seed
    and doc_id, so repeated rows are treated alike, and rows without an id as
    if it were an empty word. A text stays plain if it is null, empty or holds
    one of the marks. Texts of any length are rearranged whole; an empty table
    gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    rows = (docs.select(F.struct("*").alias("document"), *draws)
            .select("document", text.alias("text"), "draw2", "draw3", line_cuts(text, F.col("draw0"), F.col("draw1")).alias("cut"))
            .withColumn("form", F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= percent), "plain")
                        .when(F.col("draw3") % 100 < spm_percent, "spm").otherwise("psm")))
    first, length = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, length))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", first + length + 1))
    moved = F.col("form") != "plain"
    return rows.select(
        "document", "cut.n", "form", F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(moved, F.concat(suffix, prefix, middle))
        .otherwise(F.col("text")).alias("output"))


def restored_text(output: str, form: str) -> Column:
    """The text that fill_in_middle rearranged, from its columns output and form."""
    def behind(mark: str, next_mark: str | None) -> Column:
        rest = F.split_part(F.col(output), F.lit(mark), F.lit(2))
        return rest if next_mark is None else F.split_part(rest, F.lit(next_mark), F.lit(1))

    return (F.when(F.col(form) == "psm", F.concat(behind(PREFIX, SUFFIX), behind(MIDDLE, None), behind(SUFFIX, MIDDLE)))
            .when(F.col(form) == "spm", F.concat(behind(PREFIX, MIDDLE), behind(MIDDLE, None), behind(SUFFIX, PREFIX)))
            .otherwise(F.col(output)))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents, rearranged and restored."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))
