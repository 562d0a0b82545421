import itertools
import math
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from lendlens.llm import language_model as lm


def test_seating_follows_the_restaurant_process():
    rng = np.random.default_rng(1)
    for n, weight, discount in ((1, 3.0, 0.5), (20, 2.0, 0.5), (3000, 5.0, 0.3)):
        mean = 1.0
        for seated in range(1, n):  # the mean of the process, one customer at a time
            mean += weight / (weight + seated - discount * mean)
        drawn = lm.seat(np.full(4000, n), np.full(4000, weight), discount, rng)
        assert drawn.min() >= 1 and drawn.max() <= n and abs(drawn.mean() / mean - 1) < 0.05


def test_probabilities_of_all_texts_add_up_to_one(spark):
    """Texts of up to six words over the vocabulary and one unknown word hold nearly all of the probability."""
    learned = ["", "", "a", "a", "b", "a b", "b", "", "b a", "a a"] * 4
    texts = [" ".join(t) for n in range(7) for t in itertools.product(("a", "b", "other"), repeat=n)]
    docs = spark.createDataFrame([(k, t, k < len(learned)) for k, t in enumerate(learned + texts)], "doc_id long, text string, learn boolean")
    out = lm.score_texts(docs, F.col("learn"), chunk_bytes=2000).where("not document.learn").select("score").collect()
    assert len(out) == len(texts) and 0.98 < sum(10 ** r["score"] for r in out) < 1 + 1e-6


def test_every_previous_word_has_its_own_restaurant(spark):
    """Each of many words is always followed by the same other word, so the follower is nearly certain wherever it stands."""
    rng = random.Random(9)
    rows = [(k, " ".join(f"x{w} y{w}" for w in rng.choices(range(20_000), k=200)), True) for k in range(1000)]
    rows += [(2000, "x7 y7 x8 y8 x9 y9", False), (2001, "x7 y8 x8 y9 x9 y7", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    score = {r["document"]["doc_id"]: r["score"] for r in lm.score_texts(docs, F.col("learn"), chunk_bytes=300_000).where("not document.learn").collect()}
    assert score[2000] - score[2001] > 3 * 3


def test_counts_equal_a_plain_reading_and_the_model_predicts_unseen_text(spark):
    rng = random.Random(6)
    follow = {i: [rng.randrange(300) for _ in range(4)] for i in range(300)}
    rows = [(1000, None), (1001, ""), (1002, " Word0  WORD1\n"), (1003, "never seen"), (None, "word1")]
    for i in range(400):  # made-up texts in which each word has few successors
        w = [rng.randrange(300)]
        while len(w) < 80:
            w.append(rng.choice(follow[w[-1]]))
        rows.append((i, " ".join(f"word{k}" for k in w)))
    rows = [(d, t, d is not None and d % 4 != 1, datetime(2024, 1, 2)) for d, t in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean, chunk timestamp").withColumn("n", F.lit(1))
    out = lm.score_texts(docs, F.col("score"), chunk_bytes=20_000).collect()
    assert len(out) == len(rows)

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    count = Counter(t for _, text, learn, _ in rows if learn for t in tokens(text))
    total = sum(count.values())
    texts = {d: t for d, t, _, _ in rows}
    gain = []
    for r in out:
        own = tokens(texts[r["document"]["doc_id"]])
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[t] > 0 for t in own), total)
        assert abs(r["base_score"] - base) < 1e-6 and r["score"] < 0
        if not r["document"]["score"] and len(own) > 50:
            gain.append((r["score"] - base) / len(own))
    assert len(gain) == 100 and np.mean(gain) > 1


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    out = lm.score_texts(docs, F.lit(False)).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in sorted(out)] == [(3, 0, 0), (1, 0, 0)]
    assert all(np.isfinite(r["score"]) and np.isfinite(r["base_score"]) for r in out)
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
