import random

from tickfold.llm.decontamination import find_benchmark_questions

QUESTION = "A train leaves the town of Arden with 12 cars and meets Bolin after 12 hours, so how many km did it go if it went 80 km per hour?"


def made_up_rows():
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(["low", "high", "tide", "sand", "salt", "rope", "sail"]) for _ in range(n)) + ". "
    changed = QUESTION.replace("Arden", "Corrow").replace("Bolin", "Wexley").replace("12", "3,500").replace("80", "61.5")
    torn = QUESTION.replace("12 cars", "7 cars")  # 12 stands for both 7 and 12
    half = " ".join(QUESTION.split()[:9])
    texts = [prose(40) + QUESTION + " " + prose(30), changed + " " + prose(5), torn, half + " " + prose(50), prose(200), None, "", QUESTION + " " + prose(9) + QUESTION]
    return [(i, t, i) for i, t in enumerate(texts)]


def test_verbatim_and_changed_questions(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, item_id long").repartition(3)
    items = [(5, QUESTION), (5, QUESTION), (6, "too short"), (7, None), (8, " ".join(f"q{i}x" for i in range(30)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_questions(docs, benchmark).collect()}
    assert set(got) == {(0, 5), (1, 5), (7, 5)}
    assert [got[k].verbatim for k in sorted(got)] == [True, False, True]
    assert all(r.coverage > 0.6 for r in got.values())


def found(spark, texts, questions):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in find_benchmark_questions(docs, benchmark).collect()}


def test_different_values_may_become_equal(spark):
    question = "In a drawer of the old desk there are 3 red pens and 5 blue pens, so how many pens are there in all?"
    assert set(found(spark, [question.replace("3", "4").replace("5", "4")], [question])) == {(0, 0)}


def test_questions_dense_in_numbers_and_short_ones(spark):
    dense = "A car goes 60 km in 2 hours, then 90 km in 3 hours, then 40 km in 1 hour. How far did it go?"
    short, numbers = "What is 12 times 13?", "3 km, 4 km, 5 km, 6 km, 7 km, 8 km: 9?"
    before = "The tide was low and the sand was wet. "
    texts = [before + q + " " + before for q in (dense, dense.replace("60", "75"), short, short.replace("13", "14"), numbers, numbers.replace("9", "1"))]
    got = found(spark, texts, [dense, short, numbers, "", None])
    assert {k: r.verbatim for k, r in got.items()} == {(0, 0): True, (1, 0): False, (2, 1): True, (4, 2): True}
    assert got[0, 0].coverage == 1


def test_names_that_open_sentences_and_moved_parts(spark):
    apples = "Tom has 5 apples. Sara gives him 3 more apples. Tom eats 2 apples. How many apples does Tom have?"
    boat = "The boat leaves with ropes and salt for Anna at dawn, sails past the low sand until noon, and then lands where the tide is high and slow."
    texts = [
        apples.replace("Tom", "Ben").replace("Sara", "Lena"),
        apples.replace("Tom", "Ben Miller").replace("Sara", "Lena"),
        "Some Quiz " + apples + " Anna",
        boat.replace("Anna", "Maria Lopez").replace("sails past", "sails slowly past").replace("then lands", "then at last lands"),
        apples.replace("does Tom", "does Sara").replace("Tom eats", "Ben eats"),  # Tom stands for both Tom and Ben
    ]
    got = found(spark, texts, [apples, boat])
    assert {k: r.verbatim for k, r in got.items()} == {(0, 0): False, (1, 0): False, (2, 0): True, (3, 1): False}


def test_equals_word_by_word_search(spark):
    """Without numbers and names, an alignment is a plain run of equal words."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst")
    items = [[word() for _ in range(rng.randint(8, 30))] for _ in range(12)]
    docs, want = [], set()
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 50))]
        if i % 2:
            k = rng.randrange(12)
            start = rng.randint(0, len(items[k]) // 2)
            piece = items[k][start : start + rng.randint(6, 30)]
            text[5:5] = piece
            if len(piece) >= 8 and len(piece) >= 0.5 * len(items[k]):
                want.add((i, k))
        docs.append((i, " ".join(text)))
    got = find_benchmark_questions(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert find_benchmark_questions(docs, benchmark).count() == 0
    assert find_benchmark_questions(spark.createDataFrame([(1, QUESTION)], docs.schema), benchmark.limit(0)).count() == 0


def test_long_runs_of_numbers_and_names(spark):
    numbers, names = ",".join(str(i) for i in range(20_000)), " ".join(["Arden Bolin Corrow Wexley"] * 5_000)
    texts = [numbers, "see " + names, "7" * 100_000, "the tide, " + QUESTION + " " + numbers + " so " + names]
    assert set(found(spark, texts, [QUESTION])) == {(3, 0)}
