import hashlib
import random
import re

import pyarrow as pa

from lendlens.llm import fill_in_middle
from lendlens.llm.text import text_slices


def plain_rule(doc, text, percent=100):
    """The rearranged text worked out line by line."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[k: k + 8], 16) for k in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(5)
    shared = ["".join(rng.choices("abc é日😀<\n>SPM\r", k=3000)).replace("<P>", "").replace("<S>", "").replace("<M>", "") for _ in range(3)]
    return [None, "", "\n", "\n\n\n", "a", "a\n", "é\n日", "<S", ">\n<", "x<M>y\nz", "\n" * 5000, "a" * 50_000, *shared,
            *("".join(rng.choices(["a", "é", "\n", "日本", " ", "\r\n", "<"], k=k)) for k in [3, 30, 3000] * 30),
            *(shared[k % 3][:2000] + str(k) + "\n" + shared[(k + 1) % 3] for k in range(20))]


def test_rearranges_by_the_plain_rule_and_restores(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())] + [(None, "no\nid", "x"), (2, "twice\n2", None), (2, "twice\n2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for percent in (100, 40):
        out = (fill_in_middle.fill_in_middle(docs, percent=percent)
               .withColumn("restored", fill_in_middle.restored_text("output", "form")).collect())
        assert sorted(map(str, (tuple(r["document"]) for r in out))) == sorted(map(str, rows))
        for r in out:
            doc, text, _ = r["document"]
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_rule(doc, text, percent)
            assert r["restored"] == (text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_fall_into_equal_chunks():
    rng = random.Random(1)
    shared = "".join(rng.choices("abcdefgh \n", k=20_000))
    texts = [shared, "other " + shared, "third\n" * 9 + shared]
    (part,) = text_slices(pa.array(texts))
    edges = fill_in_middle.chunk_edges(part)
    chunks = [part.data[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    assert b"".join(chunks).decode() == "".join(texts)
    assert len(set(chunks)) < len(chunks) / 2
