"""Find benchmark questions in training text, also when their numbers, names or units were changed.

Both sides are turned into templates: numbers, names and units become typed
placeholders, other words are folded, punctuation is dropped. Capitals alone do
not tell a name for certain, so each text is read in three ways: with the sure
names, with possible names at the start of sentences too, and with every name
as a plain word, which finds copies in other case. Windows of the templates are
matched by hash. The placeholders' contents are then compared: a
question whose values were replaced one for one is a leak, one in which the
same value stands for several others is a different text. Each occurrence in a
text is judged on its own too.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.text import (FOLDED_CODES, PUNCTUATION_CLASSES, Slice, gram_hashes, prefix_sums, range_hashes,
                               text_slices, tokens)

WINDOW_TOKENS = 10
MIN_ITEM_TOKENS = 4
MIN_SHARE = 0.5
MIN_CONSISTENT_SLOTS = 0.8
ITEMS_PER_PASS = 100_000

UNITS = """mm cm m km inch inches ft feet foot yard yards mile miles mg g kg gram grams ton tons tonnes lb lbs pound
pounds oz ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years percent degree degrees dollar dollars euro euros cent cents mph kmh w kw v""".split()
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen""".split()
PLAIN_WORDS = """a about after all also an and any are as at because before both but by can could did do does during each either
every few first for from had has have he her here his how however i if in into is it its let many more most my neither no not
now of on one or our out over she should since so some than that the their then there these they this those though through to
under until up was we were what when where which while who whom whose why with would yes you your""".split()


def _hash_of(words: list[str]) -> np.ndarray:
    part = next(text_slices(pa.array([" ".join(words)])))
    found = tokens(part)
    return range_hashes(prefix_sums(part.data, FOLDED_CODES), found.starts, found.ends)


def _small_letters() -> np.ndarray:
    """For each character of two UTF-8 bytes its small letter, if that has two bytes as well; other pairs stay."""
    pairs = np.arange(1 << 16, dtype=np.uint16)
    for c in map(chr, range(0x80, 0x800)):
        if len(c.lower().encode()) == 2:
            pairs[int.from_bytes(c.encode())] = int.from_bytes(c.lower().encode())
    return pairs


_SMALL_LETTERS = _small_letters()
_IS_CAPITAL = np.arange(1 << 16, dtype=np.uint16) != _SMALL_LETTERS
_UNIT_HASHES, _PLAIN_HASHES, _NUMBER_HASHES = (np.sort(_hash_of(words)) for words in (UNITS, PLAIN_WORDS, NUMBER_WORDS))
NUMBER, NAME, UNIT = _hash_of(["<number>", "<name>", "<unit>"])


class Template(NamedTuple):
    """Template tokens of a slice: their hash, the hash of what stands there, whether it is a placeholder, whether that is in doubt, and each text's first token."""

    tokens: np.ndarray
    contents: np.ndarray
    slots: np.ndarray
    doubtful: np.ndarray
    first: np.ndarray


def _folded(data: np.ndarray) -> np.ndarray:
    """The text with letters of two bytes made small; FOLDED_CODES does the same for those of one."""
    at = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF))
    if not len(at):
        return data
    small = _SMALL_LETTERS[data[at].astype(np.uint16) << 8 | data[at + 1]]
    out = data.copy()
    out[at], out[at + 1] = small >> 8, small & 255
    return out


def templates(part: Slice) -> list[Template]:
    """Canonicalise the texts of a slice in three readings: sure names, possible names, no names.

    A sure name is a capitalised word that does not start a sentence and is not
    in capitals throughout. A possible name may start a sentence, but is none of
    the plain words that often do. Names in a row are one name. Digits joined by
    a point or comma are one number, and so are number words in a row. A unit is
    a known unit word right after a number. Capitals are those of all scripts
    whose letters take at most two bytes.
    """
    found = tokens(part, PUNCTUATION_CLASSES)
    data, starts, ends = part.data, found.starts, found.ends
    contents = range_hashes(prefix_sums(_folded(data), FOLDED_CODES), starts, ends)
    if not len(starts):
        return [Template(contents, contents, np.zeros(0, bool), np.zeros(0, bool), found.first)] * 3
    text = found.documents()
    lead, after, third, fourth = (data[np.minimum(starts + k, len(data) - 1)] for k in range(4))
    mark = PUNCTUATION_CLASSES[lead] == 2
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    spelled = np.isin(contents, _NUMBER_HASHES)
    number = (digits[ends] > digits[starts]) | spelled
    wide = _IS_CAPITAL[lead.astype(np.uint16) << 8 | after]  # a capital of two bytes
    capital = (lead >= 65) & (lead <= 90) | wide
    shouted = (ends - starts > 1) & (after >= 65) & (after <= 90) & ~wide
    shouted |= (ends - starts > 3) & wide & _IS_CAPITAL[third.astype(np.uint16) << 8 | fourth]

    previous = np.arange(-1, len(starts) - 1)
    begins = np.ones(len(starts), dtype=bool)
    begins[1:] = text[1:] != text[:-1]
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    opens = begins.copy()
    opens[1:] |= np.isin(data[ends[:-1] - 1], np.frombuffer(b".!?:", np.uint8)) | (lines[starts[1:]] > lines[ends[:-1]])
    word = capital & ~shouted & ~mark & ~number
    unit = np.isin(contents, _UNIT_HASHES) & number[previous] & ~begins
    joined = number[2:] & number[:-2] & (ends[:-2] == starts[1:-1]) & (ends[1:-1] == starts[2:]) & (ends[1:-1] - starts[1:-1] == 1)
    joined &= np.isin(lead[1:-1], np.frombuffer(b".,", np.uint8)) & (text[2:] == text[:-2])

    def reading(name: np.ndarray) -> Template:
        continues = np.zeros(len(starts), dtype=bool)
        continues[1:] = (name[1:] & name[:-1] | spelled[1:] & spelled[:-1]) & ~begins[1:]
        silent = mark.copy()
        silent[:-1] |= continues[1:]
        continues[2:] |= joined
        # The contents of a number are all its parts; those of a name are its last word, by which people are named again.
        keep = np.flatnonzero(~mark & ~continues)
        whole = np.add.reduceat(np.where(silent, np.uint64(0), contents), keep) if len(keep) else contents[:0]
        kinds = np.select([number[keep], name[keep], unit[keep]], [NUMBER, NAME, UNIT], contents[keep])
        return Template(kinds, whole, (number | name | unit)[keep], (name & opens)[keep], np.searchsorted(keep, found.first))

    return [reading(word & ~opens), reading(word & ~np.isin(contents, _PLAIN_HASHES)), reading(np.zeros(len(starts), bool))]


class Item(NamedTuple):
    """A benchmark template: what stands at each place, which places are placeholders, which of them are in doubt, and its windows."""

    contents: np.ndarray
    slots: np.ndarray
    doubtful: np.ndarray
    windows: int


class Windows:
    """Benchmark templates of one reading by the hash of their windows."""

    def __init__(self, parts: list[Template], window: int):
        self.items: list[Item] = []
        hashes, items, places, sizes = [], [], [], []
        for found in parts:
            for a, b in zip(found.first[:-1], found.first[1:], strict=True):
                size = min(window, b - a)
                own = gram_hashes(found.tokens[a:b], size) if size else found.tokens[:0]
                hashes.append(own)
                items.append(np.full(len(own), len(self.items)))
                places.append(np.arange(len(own)))
                sizes.append(np.full(len(own), size))
                self.items.append(Item(found.contents[a:b], found.slots[a:b], found.doubtful[a:b], len(own)))
        joined = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (items, places, sizes)]
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        self.by_size = []
        for size in np.unique(joined[2]):
            own = np.flatnonzero(joined[2] == size)
            own = own[np.argsort(hashes[own])]
            shift = np.uint64(64 - max(16, int(len(own)).bit_length() + 3))
            known = np.zeros(1 << (64 - int(shift)), dtype=bool)  # by leading bits, to pass over most windows quickly
            known[hashes[own] >> shift] = True
            self.by_size.append((int(size), shift, known, hashes[own], joined[0][own], joined[1][own]))

    def hits(self, found: Template) -> dict[int, dict[int, list[tuple[int, int, int]]]]:
        """For each text and item the windows they share, as (place in the slice, place in the item, size)."""
        text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        hits: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for size, shift, known, hashes, items, places in self.by_size:
            own = gram_hashes(found.tokens, size)
            some = np.flatnonzero(known[own >> shift])
            low = np.searchsorted(hashes, own[some])
            same = (hashes[np.minimum(low, len(hashes) - 1)] == own[some]) & (text[some] == text[some + size - 1])
            if size < MIN_ITEM_TOKENS:
                same &= np.diff(found.first)[text[some]] == size
            some, low = some[same], low[same]
            high = np.searchsorted(hashes, own[some], side="right")
            for at, first, last in zip(some.tolist(), low, high, strict=True):
                for k in range(first, last):
                    hits[text[at]][items[k]].append((at, int(places[k]), size))
        return hits


def compare(found: Template, item: Item, windows: list[tuple[int, int, int]]) -> dict:
    """How much of an item these windows repeat, and how its values were replaced there."""
    here, there, agree = {}, {}, []
    for at, place, size in windows:
        for k in np.flatnonzero(item.slots[place: place + size]):
            mine, its = int(found.contents[at + k]), int(item.contents[place + k])
            fits = here.setdefault(its, mine) == mine and there.setdefault(mine, its) == its
            if not (fits and mine == its and item.doubtful[place + k]):  # an unchanged word may be no name at all
                agree.append(fits)
    return {"share": len({place for _, place, _ in windows}) / item.windows,
            "consistent_slots": float(np.mean(agree)) if agree else 1.0, "changed": any(a != b for a, b in here.items())}


class ItemIndex:
    """Benchmark items in all readings; a match counts as a leak from min_share and min_consistent on."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int = WINDOW_TOKENS, min_share: float = MIN_SHARE,
                 min_consistent: float = MIN_CONSISTENT_SLOTS):
        self.ids, self.min_share, self.min_consistent = ids.to_pylist(), min_share, min_consistent
        parts = [templates(part) for part in text_slices(texts)]
        self.readings = [Windows([p[k] for p in parts], window) for k in range(3)]

    def rank(self, match: dict) -> tuple:
        """Leaks come before other matches, then the larger share counts."""
        leak = match["share"] >= self.min_share and match["consistent_slots"] >= self.min_consistent
        return leak, match["share"], match["consistent_slots"]

    def best(self, found: Template, item: Item, windows: list[tuple[int, int, int]]) -> dict:
        """The best match of an item in a text: all windows together, or those of one occurrence.

        Windows of one occurrence lie about as far from each other as in the
        item. A text may hold an item several times with different values.
        """
        best = compare(found, item, windows)
        if best["share"] < self.min_share or self.rank(best)[0]:
            return best
        windows = sorted(windows, key=lambda w: w[0] - w[1])
        shifts = [at - place for at, place, _ in windows]
        for slack in (0, len(item.contents) // 4):
            for shift in sorted(set(shifts)):
                own = windows[bisect_left(shifts, shift): bisect_right(shifts, shift + slack)]
                if len(own) >= self.min_share * item.windows:
                    best = max(best, compare(found, item, own), key=self.rank)
                    if best["share"] == 1 and self.rank(best)[0]:
                        return best
        return best

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """The matches of every text, the best one of each item."""
        rows: list[dict[int, dict]] = []
        for part in text_slices(texts):
            own: list[dict[int, dict]] = [{} for _ in range(part.last - part.first)]
            for windows, found in zip(self.readings, templates(part), strict=True):
                for text, items in windows.hits(found).items():
                    for k, hits in items.items():
                        known = own[text].get(k)
                        if known is None or not self.rank(known)[0] or known["share"] < 1:
                            match = self.best(found, windows.items[k], hits)
                            own[text][k] = match if known is None else max(known, match, key=self.rank)
            rows += own
        return [[{"item_id": self.ids[k], **match} for k, match in row.items()] for row in rows]


MATCH_TYPE = "array<struct<item_id: bigint, share: double, consistent_slots: double, changed: boolean>>"
_ARROW_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("consistent_slots", pa.float64()),
                                     ("changed", pa.bool_())]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS, min_share: float = MIN_SHARE,
                      min_consistent: float = MIN_CONSISTENT_SLOTS) -> DataFrame:
    """Each row's document (a struct of all its columns) and the benchmark items (item_id, text) it shares windows with.

    For each item: share (of its windows found), consistent_slots (share of
    placeholders replaced one for one) and changed (whether any value differs).
    Of an item's readings and occurrences the best is given: one that reaches min_share and
    min_consistent if there is one, then the largest share.
    The benchmark is held in memory items_per_pass items at a time; a larger one
    takes more passes over the documents. An item of fewer than four template
    tokens only matches a text that holds nothing else; null texts match nothing.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = max(1, -(-items.count() // items_per_pass))
    given = docs.select(F.struct("*").alias("document"), F.lit(None).cast(MATCH_TYPE).alias("matches"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema.fields)
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(block["item_id"].combine_chunks(), block["text"].combine_chunks(), min_share=min_share, min_consistent=min_consistent))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column(1).to_pylist()
                found = [(a or []) + b for a, b in zip(known, index.value.search(batch.column(0).field("text")), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW_MATCHES)], names=["document", "matches"])

        given = given.mapInArrow(search, schema)
    return given


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
                    min_consistent: float = MIN_CONSISTENT_SLOTS) -> DataFrame:
    """Each row's document (a struct), its leaks (matches that count) and kept: whether it has none.

    A match counts if at least min_share of the item's windows are there and at
    least min_consistent of the placeholders are replaced one for one.
    """
    leaks = F.filter("matches", lambda m: (m["share"] >= min_share) & (m["consistent_slots"] >= min_consistent))
    matches = benchmark_matches(docs, benchmark, min_share=min_share, min_consistent=min_consistent)
    return matches.select("document", leaks.alias("leaks")).withColumn("kept", F.size("leaks") == 0)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of the documents table, the benchmark items it leaks and whether it is clean."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return leaks.select("document.doc_id", F.col("leaks.item_id").alias("item_ids"), F.array_max("leaks.share").alias("share"), "kept")
