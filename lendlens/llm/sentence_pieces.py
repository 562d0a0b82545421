"""Encode texts as the pieces of a SentencePiece BPE vocabulary, and decode them again.

Texts are cut wherever two bytes meet that no piece holds side by side: no
merge can cross such a place. Each distinct word that this leaves is encoded
once. All new words of a batch lie in one flat array of symbols. In every
round each word finds its pair of lowest rank and merges all places where it
stands, from left to right; the array closes up, and words without a pair
leave it.
"""

from __future__ import annotations

import codecs
import heapq
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lendlens.llm.text import text_slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
CACHED_WORDS = 400_000
DECODED_IDS = 1 << 18
LONG_WORD = 500  # symbols; rounds would read a longer word too often
_SHIFT = 1 << 21  # above every symbol: a piece's id, or the number of pieces plus a code point


class Vocabulary(NamedTuple):
    """Pieces in order of their ids with spaces written as spaces, and what tells them apart."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]  # the pieces of the bytes 0 to 255
    control_ids: tuple[int, ...]
    unknown_id: int
    end_id: int

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a model file; models that rewrite text, or lack pieces for single bytes, are refused."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        byte_ids = [i for i in ids if model.is_byte(i)]
        if model.normalize(" ﬁ  x ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}" or len(byte_ids) != 256:
            raise ValueError(f"{path}: only models that keep text as it is and fall back to bytes are supported")
        return cls(tuple(n.replace(SPACE, " ") for n in names), tuple(model.get_score(i) for i in ids),
                   tuple(sorted(byte_ids, key=lambda i: int(names[i][3:-1], 16))),
                   tuple(i for i in ids if model.is_control(i)), model.unk_id(), model.eos_id())


class PieceEncoder:
    """Merge rules of a vocabulary as sorted arrays, and the words encoded so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.size = len(vocabulary.pieces)
        self.end_id = vocabulary.end_id
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)
        special = {*vocabulary.byte_ids, *vocabulary.control_ids, vocabulary.unknown_id}
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in special}
        order = {s: r for r, s in enumerate(sorted({vocabulary.scores[i] for i in self.ids.values()}, reverse=True))}
        rank = {p: order[vocabulary.scores[i]] for p, i in self.ids.items()}
        self.one_by_one = np.zeros(len(order), bool)  # ranks whose merges may open a pair that comes before the next of them
        self.joined = np.zeros((256, 256), bool)  # bytes that stand side by side in some piece
        rules = {}
        for piece, own in rank.items():
            data = np.frombuffer(piece.encode(), np.uint8)
            self.joined[data[:-1], data[1:]] = True
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    rules[left * _SHIFT + right] = (own, self.ids[piece])
                    for part in (piece[:cut], piece[cut:]):
                        if rank.get(part, -1) >= own:
                            self.one_by_one[rank[part]] = True
        self.keys = np.array(sorted(rules), np.int64)
        self.ranks, self.merged = np.array([rules[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2).T
        self.words: dict[bytes, bytes] = {}

    def _symbol(self, text: str) -> int | None:
        """A piece's id; a single character without one still is a symbol."""
        return self.ids.get(text, self.size + ord(text) if len(text) == 1 else None)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which neighbours form a piece, and the rule of each of those."""
        key = left * _SHIFT + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = np.flatnonzero(self.keys[at] == key)
        return found, at[found]

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words at once; word numbers the word of each symbol. Words come back in any order, each in one run."""
        done = []
        while len(symbols) > 1 and len(self.keys):
            pair, rule = self._pairs(symbols[:-1], symbols[1:])
            inside = word[pair] == word[pair + 1]
            pair, rule = pair[inside], rule[inside]
            open_words = np.zeros(word[-1] + 1, bool)
            open_words[word[pair]] = True
            still = open_words[word]
            done.append((symbols[~still], word[~still]))
            if not len(pair):
                symbols, word = symbols[:0], word[:0]
                break
            place = np.cumsum(still) - 1
            symbols, word, pair = symbols[still], word[still], place[pair]

            rank = self.ranks[rule]
            first = np.flatnonzero(np.diff(word[pair], prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(pair)))
            hit = np.flatnonzero(rank == lowest)
            pair, rule, rank = pair[hit], rule[hit], rank[hit]
            number = np.arange(len(pair))
            # Of pairs that share symbols every other one merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(pair, prepend=-2) != 1, number, 0))
            take = (number - run) % 2 == 0
            take &= ~self.one_by_one[rank] | (np.diff(word[pair], prepend=-1) != 0)
            symbols[pair[take]] = self.merged[rule[take]]
            keep = np.ones(len(symbols), bool)
            keep[pair[take] + 1] = False
            symbols, word = symbols[keep], word[keep]
        done.append((symbols, word))
        return np.concatenate([s for s, _ in done]), np.concatenate([w for _, w in done])

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one very long word pair by pair, lowest rank first, then leftmost."""
        own, after = symbols.tolist(), list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        pair, rule = self._pairs(symbols[:-1], symbols[1:])
        waiting = list(zip(self.ranks[rule].tolist(), pair.tolist(), symbols[pair].tolist(), symbols[pair + 1].tolist(),
                           self.merged[rule].tolist(), strict=True))
        heapq.heapify(waiting)
        while waiting:
            _, at, left, right, merged = heapq.heappop(waiting)
            other = after[at]
            if own[at] != left or other == len(own) or own[other] != right:
                continue  # one of them has merged since
            own[at], own[other], after[at] = merged, -1, after[other]
            if after[at] < len(own):
                before[after[at]] = at
            for a in (before[at], at):
                b = after[a] if a >= 0 else len(own)
                if b < len(own):
                    key = own[a] * _SHIFT + own[b]
                    k = int(np.searchsorted(self.keys, key))
                    if k < len(self.keys) and self.keys[k] == key:
                        heapq.heappush(waiting, (int(self.ranks[k]), a, own[a], own[b], int(self.merged[k])))
        return np.array([s for s in own if s >= 0], np.int64)

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        distinct, code = np.unique(points, return_inverse=True)
        symbols = np.array([self._symbol(chr(p)) for p in distinct.tolist()], np.int64)[code]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        word, long = np.repeat(np.arange(len(words)), lengths), np.repeat(lengths > LONG_WORD, lengths)
        merged = [self._merge_rounds(symbols[~long], word[~long])]
        for w in np.flatnonzero(lengths > LONG_WORD).tolist():
            own = self._merge_long(symbols[word == w])
            merged.append((own, np.full(len(own), w)))
        symbols, word = np.concatenate([s for s, _ in merged]), np.concatenate([w for _, w in merged])
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        bare = symbols >= self.size  # characters without a piece become bytes
        if bare.any():
            spelled = [chr(s - self.size).encode() for s in symbols[bare].tolist()]
            widths = np.ones(len(symbols), np.int64)
            widths[bare] = list(map(len, spelled))
            symbols, word, bare = (np.repeat(x, widths) for x in (symbols, word, bare))
            symbols[bare] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        data, ends = symbols.astype("<i4").tobytes(), 4 * np.searchsorted(word, np.arange(len(words) + 1))
        self.words.update(zip(words, (data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)), strict=True))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text, closed by the end id; null texts are empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        opened = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        parts = [pa.array([], pa.list_(pa.int32()))]
        for part in text_slices(pc.if_else(pc.equal(texts, ""), texts, opened)):
            cut = ~self.joined[part.data[:-1], part.data[1:]] & (part.data[1:] & 0xC0 != 0x80)
            edge = np.zeros(len(part.data) + 1, bool)
            edge[1:-1] = cut[: max(0, len(part.data) - 1)]
            edge[part.offsets] = True
            edges = np.flatnonzero(edge) if len(part.data) else np.zeros(1, np.int64)
            coded = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(part.data)]).dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            missing = [w for w in distinct if w not in self.words]
            if len(self.words) + len(missing) > CACHED_WORDS:
                self.words, missing = {}, distinct
            if missing:
                self._learn(missing)
            known = [self.words[w] for w in distinct]
            ids = np.frombuffer(b"".join(known), "<i4")
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            code = coded.indices.to_numpy(zero_copy_only=False)
            lengths = sizes[code]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            flat = ids[np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], lengths) + np.arange(ends[-1])]
            text_ends = ends[np.searchsorted(edges, part.offsets)]
            closed = np.insert(flat, text_ends[1:], self.end_id).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array((text_ends + np.arange(len(text_ends))).astype(np.int32)), pa.array(closed)))
        return pa.concat_arrays(parts)


def _one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class PieceDecoder:
    """The bytes of every piece in one array."""

    def __init__(self, vocabulary: Vocabulary):
        codecs.register_error("one_mark_a_byte", _one_mark_a_byte)
        data = [p.encode() for p in vocabulary.pieces]
        for byte, i in enumerate(vocabulary.byte_ids):
            data[i] = bytes([byte])
        for i in vocabulary.control_ids:
            data[i] = b""
        data[vocabulary.unknown_id] = " ⁇ ".encode()
        self.data = np.frombuffer(b"".join(data), np.uint8)
        self.sizes = np.fromiter(map(len, data), np.int64, len(data))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.opens = np.array([p.startswith(" ") for p in vocabulary.pieces])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids without the space that encoding puts first; a null list gives null."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        parts, first = [pa.array([], pa.string())], 0
        while first < len(ids):  # a bounded number of ids at a time, but whole lists
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + DECODED_IDS, side="right")))
            parts.append(self._decode(ids[first:last]))
            first = last
        return pa.concat_arrays(parts)

    def _decode(self, ids: pa.Array) -> pa.Array:
        own = ids.flatten().to_numpy(zero_copy_only=False)
        if len(own) and not 0 <= own.min() <= own.max() < len(self.sizes):
            raise ValueError("an id is outside the vocabulary")
        firsts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        sizes, starts = self.sizes[own], self.starts[own]
        visible = np.flatnonzero(sizes)
        lead = np.searchsorted(visible, firsts[:-1])
        lead = visible[lead[lead < len(visible)]]
        lead = np.unique(lead[self.opens[own[lead]]])
        sizes[lead] -= 1
        starts[lead] += 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        text_ends = ends[firsts]
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(text_ends), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # bytes that are no text, which encoding never gives
            raw = data.tobytes()
            texts = pa.array([raw[a:b].decode("utf-8", "one_mark_a_byte") for a, b in zip(text_ends[:-1], text_ends[1:], strict=True)],
                             pa.large_string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())


@lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """Kept while the worker lives."""
    return PieceEncoder(vocabulary)


@lru_cache(maxsize=2)
def _decoder(vocabulary: Vocabulary) -> PieceDecoder:
    return PieceDecoder(vocabulary)


def encode_text(text: str | Column, model_path: str) -> Column:
    """The ids of a text column as array<int>, closed by the end id.

    The same ids as the sentencepiece library gives for the whole text. A null
    or empty text has the end id alone. Texts of any length are encoded whole.
    """
    shared = SparkSession.active().sparkContext.broadcast(Vocabulary.read(model_path))

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoder(shared.value).encode(texts)

    return encode(text)


def decode_ids(ids: str | Column, model_path: str) -> Column:
    """The text of an array<int> column of ids; null for null. An id outside the vocabulary is an error."""
    shared = SparkSession.active().sparkContext.broadcast(Vocabulary.read(model_path))

    @arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _decoder(shared.value).decode(lists)

    return decode(ids)


def with_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Each row of docs as the struct document, the ids of its text, and the text decoded from them.

    docs needs a text column. Repeated rows and rows without an id are kept as
    they are; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(model_path))

    @arrow_udf("ids array<int>, decoded string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = _encoder(shared.value).encode(texts)
        return pa.StructArray.from_arrays([ids, _decoder(shared.value).decode(ids)], ["ids", "decoded"])

    return docs.select(F.struct("*").alias("document"), there_and_back(F.col("text").cast("string")).alias("pieces")).select("document", "pieces.*")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded text; the model's folder defaults to the variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_pieces(docs, path).select(
        "document.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
