import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from lendlens.llm import toxicity


def made_up(n, seed, languages=3):
    """Texts invented for the test: random words, some with made-up insults that only toxic texts hold."""
    rng = random.Random(seed)
    texts, toxic = [], []
    for _ in range(n):
        language = rng.randrange(languages)
        words = [f"w{language}x{int(rng.paretovariate(0.8))}" for _ in range(rng.choice([5, 60, 600]))]
        bad = rng.random() < 0.3
        for _ in range(rng.randint(1, 3) * bad):
            words.insert(rng.randrange(len(words)), f"insult{rng.randrange(6)}")
        texts.append(" ".join(words))
        toxic.append(bad)
    return texts, np.array(toxic)


def auc(scores, toxic):
    return np.mean(scores[toxic][:, None] > scores[~toxic]) + np.mean(scores[toxic][:, None] == scores[~toxic]) / 2


def test_unseen_texts_are_ranked_and_calibrated(spark):
    texts, toxic = made_up(1200, 1)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic) if i < 800] + [(None, 1), (3000, 1), (5, None)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, texts_per_class=400)
    out = {r["document"]["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    held = np.array([out[i] for i in range(800, 1200)])
    assert auc(held, toxic[800:]) > 0.97
    assert abs(held.mean() - toxic[800:].mean()) < 0.08


def test_texts_without_words_and_labels_without_a_class(spark):
    texts, toxic = made_up(200, 2)
    model = toxicity.ToxicityModel(pa.array(texts), toxic, 0.3)
    scores = model.scores(pa.array([None, "", "?!", "never seen words", "insult1"]))
    assert np.all((scores >= 0) & (scores <= 1)) and scores[0] == scores[1] == scores[2] < scores[4]
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score_toxicity(docs, none).collect()] == [0, 0]
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_word_models_equal_a_plain_reading():
    texts, toxic = made_up(150, 3)
    discount = 2.0
    model = toxicity.ClassModels(pa.array(texts), toxic, discount)
    times = [Counter(w for t, y in zip(texts, toxic, strict=True) if y == label for w in set(t.split())) for label in (True, False)]
    pairs = {pair for t in texts for pair in zip(t.split(), t.split()[1:])}
    follows = Counter(second for _, second in pairs)  # different words before it, in either class
    vocabulary = sorted(set(times[0]) | set(times[1]))
    mass = sum(follows[w] + 0.5 for w in vocabulary)
    left = [sum(min(n, discount) for n in t.values()) + 1 for t in times]

    def likely(k, word):
        return (max(times[k][word] - discount, 0) + left[k] * (follows[word] + 0.5) / mass) / (sum(times[k].values()) + 1)
    (words, _), = toxicity._words(pa.array([" ".join(vocabulary)]))
    assert np.allclose(model.word(words), [math.log(likely(0, w) / likely(1, w)) for w in vocabulary], atol=1e-5)


def test_an_insult_weighs_the_same_wherever_it_stands():
    texts, toxic = made_up(400, 4)
    model = toxicity.ClassModels(pa.array(texts), toxic)
    filler = ["unknown"] * 40
    shifted = [" ".join([*filler[:k], "insult1", "insult2", *filler[k:]]) for k in range(4, 12)]
    highest = model.features(pa.array(shifted))[:, 1]
    assert highest[0] > 0.5 and np.allclose(highest, highest[0], atol=1e-4)


def test_two_insults_are_enough_in_a_text_of_any_length():
    texts, toxic = made_up(1200, 5)
    model = toxicity.ToxicityModel(pa.array(texts), toxic, float(toxic.mean()))
    plain = [t.split() for t, bad in zip(*made_up(600, 6), strict=True) if not bad]
    for size in (6, 60, 600):
        clean = [" ".join(w[:size]) for w in plain if len(w) >= size]
        insulting = [f"{t} insult1 {t.split()[0]} insult4" for t in clean]
        assert np.mean(model.scores(pa.array(insulting)) >= toxicity.CUT_OFF) > 0.97
        assert np.mean(model.scores(pa.array(clean)) < toxicity.CUT_OFF) > 0.95
