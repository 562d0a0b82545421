import random

import numpy as np
from pyspark.sql import functions as F

from lendlens.llm import quality_sampling


def test_good_text_is_kept_and_junk_rejected(spark):
    rng = random.Random(4)
    rows, labels = [(5000, None, 1), (5001, "", 1), (None, "some good words", 1)], [(6000, 1), (None, 0), (3, None)]
    for i in range(600):  # made-up texts: ordinary words, or words with stray symbols
        junk = i % 5 == 0
        rows.append((i, " ".join(f"w{int(rng.paretovariate(1))}{'###' * junk}" for _ in range(rng.choice([20, 200]))), 1))
        if i % 2:
            labels.append((i, int(not junk)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    out = quality_sampling.resample_like_labelled(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(out) == len(rows)
    kept = {r["document"]["doc_id"]: r["kept"] for r in out}
    assert all(kept[i] for i in range(600) if i % 5)
    assert sum(kept[i] for i in range(0, 600, 5)) <= 15
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r["kept"] for r in quality_sampling.resample_like_labelled(docs, none).collect())
    assert quality_sampling.resample_like_labelled(docs.limit(0), none).count() == 0
    assert {r["kept"] for r in quality_sampling.sample_by_importance(docs, docs, 0).collect()} == {False}


def test_weights_equal_a_plain_count(spark):
    texts = ["a b, a", "B c", "zz zz zz", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    size = 100_003
    weighed = quality_sampling.importance_weights(docs, docs.where("doc_id = 0"), size)
    out = {r["document"]["doc_id"]: r["log_weight"] for r in weighed.collect()}
    grams = [["a", "b", ",", "a", "a b", "b ,", ", a"], ["b", "c", "b c"], ["zz"] * 3 + ["zz zz"] * 2, []]
    corpus = [g for own in grams for g in own]
    for doc, own in enumerate(grams):
        ratio = sum(np.log((grams[0].count(g) + 1) / (len(grams[0]) + size)) - np.log((corpus.count(g) + 1) / (len(corpus) + size))
                    for g in own)
        assert abs(out[doc] - ratio) < 1e-9


def test_kth_largest(spark):
    values = spark.createDataFrame([(float(x),) for x in [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, -1e9, 1e-9]], "key double")
    order = sorted((r[0] for r in values.collect()), reverse=True)
    assert [quality_sampling.kth_largest(values, k) for k in range(1, 14)] == order
    assert quality_sampling.kth_largest(values, 14) is None
    assert quality_sampling.kth_largest(values.where(F.lit(False)), 0) is None
