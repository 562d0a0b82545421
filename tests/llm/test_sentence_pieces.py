import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lendlens.llm import sentence_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


def odd_texts():
    """Made-up texts: odd characters, long runs, and random mixtures of syllables and scripts."""
    rng = random.Random(3)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", "é", "e\u0301", "日", "本", "aa", "1", "23", ".", "ing", "▁", "\0", "😀", "ств", "İ"]
    return [None, "", " ", "\n", "</s><unk><0x0A>", "\ufeffx", " a", "a " * 3, "a" * 3000, " " * 3000 + "x", "ab" * 999, "▁▁",
            *("".join(rng.choices(parts, k=k)) for k in [1, 5, 50, 400] * 100)]


def test_ids_and_texts_are_those_of_the_library(spark, path):
    library = SentencePieceProcessor(model_file=path)
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())] + [(None, "no id", None), (1, "twice", "y"), (1, "twice", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = sentence_pieces.with_pieces(docs, path).collect()
    assert sorted(map(str, (tuple(r["document"]) for r in out))) == sorted(map(str, rows))
    for r in out:
        ids = library.encode(r["document"]["text"] or "", add_eos=True)
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)
    assert sentence_pieces.with_pieces(docs.limit(0), path).count() == 0


def test_single_columns_encode_and_decode(spark, path):
    texts = spark.createDataFrame([("a  b",), (None,)], "text string")
    out = texts.select("text", sentence_pieces.encode_text("text", path).alias("ids")).withColumn("back", sentence_pieces.decode_ids("ids", path))
    assert sorted((r["text"] or "", r["back"], r["ids"][-1]) for r in out.collect()) == [("", "", 2), ("a  b", "a  b", 2)]


def test_long_words_merge_alike_in_rounds_and_one_by_one(path, monkeypatch):
    vocabulary = sentence_pieces.Vocabulary.read(path)
    texts = pa.array(odd_texts(), pa.string())
    want = sentence_pieces.PieceEncoder(vocabulary).encode(texts)
    for limit in (0, 10_000):
        monkeypatch.setattr(sentence_pieces, "LONG_WORD", limit)
        assert sentence_pieces.PieceEncoder(vocabulary).encode(texts).equals(want)


@pytest.mark.parametrize("at_once", [1, 3, 1000])
def test_decodes_ids_that_no_text_has(path, at_once, monkeypatch):
    """Broken characters, control ids between pieces and unknown ids; a null list stays null."""
    monkeypatch.setattr(sentence_pieces, "DECODED_IDS", at_once)
    library = SentencePieceProcessor(model_file=path)
    byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    lists = [[], [2], [1, 450, 1, 450], [byte[0xE6], 450], [byte[32], 450], [0, 450], [byte[0xE6], byte[0x97], byte[0xA5]], [byte[0xE6], byte[0x97]]]
    decoder = sentence_pieces.PieceDecoder(sentence_pieces.Vocabulary.read(path))
    assert decoder.decode(pa.array([*lists, None], pa.list_(pa.int32()))).to_pylist() == [*map(library.decode, lists), None]
    with pytest.raises(ValueError):
        decoder.decode(pa.array([[10 ** 6]], pa.list_(pa.int32())))
