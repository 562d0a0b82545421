import hashlib
import random

from lendlens.llm import repeated_text


def expected(rows):
    """Every 50-byte string looked up among those of smaller documents."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc is not None:
                s = data[i: i + 50]
                first[s] = min(first.get(s, doc), doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if doc is not None and first[data[i: i + 50]] < doc:
                gone[i: i + 50] = b"\1" * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans,
                    hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, chunk_bytes=4000):
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, kept int")
    return sorted((tuple(r) for r in repeated_text.repeated_text_summary(docs, chunk_bytes).collect()), key=str)


def test_equals_a_search_of_every_string(spark):
    rng = random.Random(11)
    words = [f"{rng.choice('abcdé')}{i}" for i in range(400)]
    passages = [" ".join(rng.choice(words) for _ in range(n)) for n in (9, 11, 12, 14, 30, 90)]
    rows = [(5000, None), (5001, ""), (5002, "short"), (5003, "a" * 49), (5004, "a" * 50), (5005, "a" * 300),
            (5006, "ab" * 90), (5007, "b" + "ab" * 60)]
    for doc in range(90):  # made-up documents with passages that overlap, repeat and are cut at any byte
        text = ""
        for _ in range(rng.randint(1, 6)):
            p = rng.choice(passages)
            a = rng.choice([0, 0, rng.randrange(len(p) // 2)])
            text += rng.choice([" ".join(rng.choice(words) for _ in range(12)), p[a:], p[: len(p) - a]]) + rng.choice(["", " "])
        rows.append((rng.randrange(100_000), text))
    rows = list({d: (d, t) for d, t in rows}.values())
    assert found(spark, rows) == expected(rows)


def test_missing_and_repeated_ids_and_empty_table(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(4, text), (4, text), (7, "x " + text), (None, text), (None, None)]
    assert found(spark, rows) == expected(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_text.repeated_text_summary(docs.limit(0)).count() == 0


def test_missing_ids_rank_last_in_every_chunk(spark):
    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(40)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, f"{k} {t}") for k, t in enumerate(texts)]
    assert found(spark, rows, 150) == expected(rows)
