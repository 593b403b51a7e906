import random

import pytest

from tickfold.llm.language_id import fit_language_model, predict_language

# Made-up languages: words of two syllables from stocks that overlap in part.
STOCKS = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["ké", "lo", "zor", "mi"], "cc": ["sch", "ung", "mi", "er"]}


def made_up(lang, rng, n):
    return " ".join(rng.choice(STOCKS[lang]) + rng.choice(STOCKS[lang]) + rng.choice(["", "", rng.choice(STOCKS[lang])]) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, made_up(lang, rng, rng.randint(3, 40)), lang, 1.5) for i, lang in enumerate(list(STOCKS) * 100)]
    cases = [(1000, None, None, 0.0), (1001, " 12 — 3!", None, 0.0), (1002, "漢字", None, 0.0), (1003, "LOMI Mibalo batuba", None, 0.0)]
    df = spark.createDataFrame(rows + cases, "doc_id long, text string, lang string, score double")
    model = fit_language_model(df.filter("doc_id % 3 > 0 or doc_id < 5"))
    got = {r.doc_id: r for r in predict_language(df, model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in held_out) >= 0.97 * len(held_out)
    assert [got[i].lang_pred for i in (1000, 1001, 1003)] == ["und", "und", "aa"]
    assert got[1002].lang_pred in STOCKS
    assert all(0 <= r.score <= 1 for r in got.values())
    assert predict_language(df.limit(0), model).count() == 0


def test_unseen_words_back_off(spark):
    df = spark.createDataFrame([(1, "running singing", "en"), (2, "rennen lachen", "de")], "doc_id long, text string, lang string")
    model = fit_language_model(df)
    rows = spark.createDataFrame([(1, "jumping"), (2, "kochen")], "doc_id long, text string")
    assert [r.lang_pred for r in predict_language(rows, model).orderBy("doc_id").collect()] == ["en", "de"]


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError):
        fit_language_model(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
