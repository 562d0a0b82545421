import random
import zlib
from bisect import insort

import numpy as np
import pytest

from lendlens.llm import packing


def one_by_one(lengths, size):
    """Best-fit decreasing piece by piece: the remaining room of every sequence."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        best = min((r for r in rooms if r >= n), default=None)
        if best is None:
            best = size
        else:
            rooms.remove(best)
        insort(rooms, best - n)
    return rooms


@pytest.mark.parametrize("seed", range(20))
def test_counted_packing_equals_piecewise_best_fit(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 17, 64])
    lengths = [rng.randint(1, size) for _ in range(rng.choice([1, 50, 400]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    filled = {}
    seen = {n: 0 for n in counts}
    for p in packing.best_fit_decreasing(counts, size):
        assert p.first_piece == seen[p.length]
        seen[p.length] = p.last_piece
        for i in range(p.last_piece - p.first_piece):
            at = p.offset + i % p.per_sequence * p.length
            filled.setdefault(p.first_sequence + i // p.per_sequence, []).append((at, at + p.length))
    assert seen == counts
    for spans in filled.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= size
    assert sorted(size - max(e for _, e in s) for s in filled.values()) == one_by_one(lengths, size)


def test_pieces_hold_whole_documents(spark):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [None, "", " \n ", "Don't   STOP\tit's fine, co-op 12,5 km!", "Σίσυφος <|endoftext|> é 日本語",
             "word " * 5000, "a b", "a b"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    out = [r.asDict() for r in packing.pack_documents(docs, path, 64).collect()]
    plain = Tokenizer.from_file(path)
    for doc, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in out if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 64))
        assert [r["ids_crc32"] for r in own] == [
            zlib.crc32(np.array(ids[r["start"]: r["start"] + r["length"]], "<u4").tobytes()) for r in own]
        assert sum(r["length"] for r in own) == len(ids)
    spans = {}
    for r in out:
        spans.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for own in spans.values():
        own.sort()
        assert own[0][0] == 0 and all(a[1] == b[0] for a, b in zip(own, own[1:])) and own[-1][1] <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0
