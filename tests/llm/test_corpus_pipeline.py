import random

import pytest

import corpus_pipeline
from lendlens.llm import packing, repeated_text

PASSAGE = "".join(f"passage{i}é " for i in range(30))
QUESTION = "A farmer has 12 apples and buys 5 more crates with 30 apples each. How many apples does the farmer have in all now?"


def sentence(rng, n):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: ordinary ones, junk, a copy, a repeated passage, a leaked question, and odd rows."""
    rng = random.Random(8)
    rows = {i: sentence(rng, 80) for i in range(300)} | {i: "## $$ " * 40 + f"{i} || " * 40 for i in range(300, 340)}
    rows |= {400: rows[0], 401: f"{sentence(rng, 60)} {PASSAGE}{sentence(rng, 60)}", 402: f"{sentence(rng, 60)} \ufffd {PASSAGE}{sentence(rng, 60)} end",
             403: f"{sentence(rng, 60)} {QUESTION} {sentence(rng, 60)}", 404: None, 405: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    table = [(i, t, "x", len(t or "")) for i, t in rows.items()] + [(None, sentence(rng, 90), None, 5)]
    spark.createDataFrame(table, "doc_id long, text string, kept string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(1, 340, 2)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_every_stage_takes_effect_and_leaves_clean_documents(spark, corpus):
    folder, rows = corpus
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"]: r["text"] for r in docs.collect()}
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        after = {r["doc_id"]: r["text"] for r in docs.collect()}
        ids[name] = before.keys() - after.keys()
        changed = {i for i in after if after[i] != before[i]} - set(range(300, 340))  # junk holds repeated passages too
        assert changed == ({402} if name == "repeated passages" else set())
    assert ids["near duplicates"] == {400} and ids["benchmark leaks"] == {403} and not ids["repeated passages"]
    assert len(ids["quality"] & set(range(300, 340))) >= 30 and len(ids["quality"] - set(range(300, 340))) <= 5
    cut = after[402]
    assert "\ufffd" in cut and "passage15" not in cut and cut.endswith("end")
    assert {r["n_chars"] for r in docs.where("doc_id = 402").collect()} == {len(cut)}


def test_whole_run_packs_what_the_stages_keep(spark, corpus):
    folder, rows = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in packed}
    assert {402, None} <= kept and not kept & {400, 403}
    rooms = {}
    for r in packed:
        rooms[r["sequence_id"]] = rooms.get(r["sequence_id"], 0) + r["length"]
    assert max(rooms.values()) <= packing.SEQUENCE_TOKENS


def test_characters_that_lose_bytes_go_entirely(spark):
    """The second text shares bytes that begin within a character: \u00e9 and \u0129 end in the same byte."""
    shared = "x" * 60
    docs = spark.createDataFrame([(1, f"\u00e9{shared}"), (2, f"\ufffda\u0129{shared}b")], "doc_id long, text string")
    cut = {r["document"]["doc_id"]: bytes(r["kept"]) for r in repeated_text.without_repeated_text(docs, whole_characters=True).collect()}
    assert cut == {1: f"\u00e9{shared}".encode(), 2: "\ufffdab".encode()}
    (half,) = [bytes(r["kept"]) for r in repeated_text.without_repeated_text(docs).where("document.doc_id = 2").collect()]
    assert half == "\ufffda\u0129".encode()[:-1] + b"b"
