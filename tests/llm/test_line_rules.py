import random
import re

from pyspark.sql import functions as F

from lendlens.llm import line_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    marked = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked))


def test_counts_equal_a_plain_reading(spark):
    rng = random.Random(5)
    texts = [None, "", "\n\n", "a", "a\n", "\na\r\n a \n\n", "x y z x y z", "é é <b>|\n<b>", "one\ntwo\none\ntwo\none"]
    texts += ["".join(rng.choice(["a", "b ", "c\n", "é ", "\t", "#", "\n", "a b c "]) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    out = line_rules.boilerplate_lines(docs).collect()
    assert len(out) == len(texts)
    for r in out:
        assert tuple(r)[1:6] == plain_counts(texts[r["document"]["doc_id"]]), texts[r["document"]["doc_id"]]


def test_boilerplate_is_judged_per_source_and_copies_count_once(spark):
    def body(i):
        return "\n".join(f"text {i} line {k} with its own words" for k in range(4))
    rows = [(i, f"Home |  MENU a b c d e f\n{body(i)}", "big") for i in range(100)]
    rows += [(200 + i, f"home | menu a b c d e f\nshort {i}", "big") for i in range(3)]
    rows += [(300 + i, "a passage that was copied\nmany times over", "big") for i in range(60)]
    rows += [(400 + i, f"home | menu a b c d e f\n{i}", "small") for i in range(5)]
    out = {r["document"]["doc_id"]: r for r in line_rules.boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(out[i]["n_removed_words"] == 9 and not out[i]["depleted"] for i in range(100))
    assert all(out[200 + i]["depleted"] for i in range(3))
    assert not any(out[i]["n_removed_words"] for i in out if i >= 300)
    assert line_rules.boilerplate_lines(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_the_limit_does_not_rise_with_the_source(spark):
    rows = [(i, f"text {i} alone" + ("\nall rights reserved" if i < 25 else ""), "large") for i in range(1000)]
    out = line_rules.boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["document"]["doc_id"] for r in out if r["n_removed_words"] == 3} == set(range(25))
    assert sum(r["n_removed_words"] for r in out) == 75


def test_boilerplate_lines_can_be_cut_out(spark):
    notice = "Ünder © all  rights reserved"
    texts = [f"{notice}\n\népisode {i}\n{notice.lower()}\r\nend {i}\n{notice}" for i in range(20)] + ["", None, notice]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "text AS whole", "'s' AS source")
    out = line_rules.boilerplate_lines(docs)
    rest = out.select("document.doc_id", line_rules.without_spans(F.col("document.whole"), F.col("removed")).alias("rest")).collect()
    assert dict(map(tuple, rest)) == {i: f"\népisode {i}\nend {i}\n" for i in range(20)} | {20: "", 21: None, 22: ""}
