from lendlens.llm import decontamination

QUESTION = ("Tom Reed has 12 apples and gives 5 apples to Anna before school. On the way home Tom Reed buys 12 more apples "
            "at the market and walks 3.5 km. How many apples does he have now?")


def leaks(spark, texts, items=((1, QUESTION),), **more):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame(list(items), "item_id long, text string")
    out = decontamination.benchmark_leaks(docs, bench, **more).collect()
    assert len(out) == len(texts) and all(r["kept"] == (not r["leaks"]) for r in out)
    return {r["document"]["doc_id"]: [x.asDict() for x in r["leaks"]] for r in out}


def test_exact_and_reparameterised_questions_are_leaks(spark):
    changed = (QUESTION.replace("12", "70").replace(" 5 ", " 8,000 ").replace("Tom Reed", "Maria").replace("Anna", "Li Wei")
               .replace("3.5 km", "2 miles"))
    mixed = (QUESTION.replace("has 12", "has 9").replace("buys 12", "buys 5").replace("to Anna", "to Tom Reed")
             .replace("home Tom Reed", "home Bill"))  # the same value stands for several others
    out = leaks(spark, [f"Some page.\n{QUESTION} The end.", f"intro {changed}", mixed, QUESTION.upper(),
                        QUESTION[: len(QUESTION) // 4], None, "", "a clean text about apples"])
    assert [x["changed"] for x in out[0]] == [False] and out[0][0]["share"] == 1
    assert [x["changed"] for x in out[1]] == [True] and out[1][0]["consistent_slots"] == 1
    assert not any(out[k] for k in (2, 4, 5, 6, 7))


def test_names_that_open_sentences_and_copies_in_other_case_are_found(spark):
    # Questions made up for this test.
    opening = "Maria has 12 apples. Maria gives 5 apples to her friend. Maria buys 7 more apples. How many apples does Maria have?"
    accents = "When Élodie and Jürgen met Örjan in the old town of Århus they ate 3 cakes and went home by train"
    items = [(1, QUESTION), (2, opening), (3, accents), (4, "What is the capital of France?")]
    out = leaks(spark, [opening.replace("Maria", "Kofi"), opening.replace("Maria", "Li Wei").replace("12", "30"), QUESTION.upper(),
                        QUESTION.lower(), accents.upper(), "Paris is the capital of France."], items)
    assert [[x["item_id"] for x in out[k]] for k in range(6)] == [[2], [2], [1], [1], [3], []]


def test_number_words_and_names_of_other_scripts_are_values(spark):
    # Questions made up for this test.
    russian = "Когда Иван пришёл в школу, у него было 12 яблок. Потом Иван отдал 5 яблок, и Анна купила ещё 3 груши. Сколько яблок осталось у него?"
    spelled = QUESTION.replace("12", "nine").replace(" 5 ", " twenty two ").replace("3.5 km", "four miles").replace("Anna", "Li")
    out = leaks(spark, [spelled, russian.replace("Иван", "Олег").replace("Анна", "Ольга").replace("12", "40"), russian.upper()], [(1, QUESTION), (2, russian)])
    assert [[x["item_id"] for x in out[k]] for k in range(3)] == [[1], [2], [2]]


def test_each_occurrence_is_judged_on_its_own(spark):
    def variant(k):  # made-up values
        return (QUESTION.replace("12", str(70 + k)).replace(" 5 ", f" {20 + k} ").replace("Tom Reed", f"Mr{'abcdef'[k]}")
                .replace("Anna", f"Li{'abcdef'[k]}").replace("3.5", str(40 + k)))
    out = leaks(spark, [f"{QUESTION} {variant(0)}", "\n".join(variant(k) for k in range(6)), f"{variant(1)} Some other text. {QUESTION}"])
    assert [len(out[k]) for k in range(3)] == [1, 1, 1] and all(x[0]["share"] == 1 for x in out.values())


def test_short_null_and_repeated_items(spark):
    items = [(1, "what is the capital city"), (2, None), (None, "one two three four five"), (4, "ok"), (1, "what is the capital city")]
    out = leaks(spark, ["so what is the capital city then", "ok", "one two three four five"], items)
    assert [[x["item_id"] for x in out[k]] for k in range(3)] == [[1], [4], [None]]
    out = leaks(spark, ["Ok.", "ok then", "that is ok", ""], items)  # a short item is only found where it is the whole text
    assert [[x["item_id"] for x in out[k]] for k in range(4)] == [[4], [], [], []]
    assert leaks(spark, ["what is the capital city"], [(5, None)]) == {0: []}


def test_passes_over_a_large_benchmark_find_the_same(spark):
    items = [(i, f"item number {i} asks about the {w} and the colour of its long tail")
             for i, w in enumerate("cat dog fox hen owl rat".split())]
    docs = spark.createDataFrame([(9, "; ".join(t for _, t in items))], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    one, many = (sorted(map(str, decontamination.benchmark_matches(docs, bench, n).first()["matches"])) for n in (100, 2))
    assert one == many and len(one) == 6
