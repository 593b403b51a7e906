import random

import pytest

from tickfold.llm.language_id import fit_language_model
from tickfold.llm.passage_quality import fit_quality_model, score_quality
from tickfold.llm.toxicity import fit_toxicity_model, score_toxicity

SCHEMA = "doc_id long, text string, lang string, toxic int, quality int, score string"
# Made-up insults; ordinary words are random syllables.
INSULTS = ["blorgface", "snivelgrub", "dungwit"]


def made_up_rows():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ba", "lo", "mi", "tu", "ke", "ra"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 250))]
        toxic, quality = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if not quality:  # one bad stretch in an otherwise good text
            at = rng.randrange(len(words))
            words[at:at] = [word() + "%%%" for _ in range(60)]
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS).capitalize() + ",")
        rows.append((i, " ".join(words), "xx", toxic, quality, None))
    return rows + [(1000, None, None, None, None, "a"), (1001, "", "xx", None, None, "a"), (1002, "word " * 30_000, None, None, None, "")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(4).cache()


def accuracy(scored, label):
    rows = [r for r in scored.filter(f"doc_id % 4 = 0 and {label} is not null").collect()]
    return sum(r.predicted == r[label] for r in rows) / len(rows)


def test_toxicity(rows):
    known = rows.filter("doc_id % 4 > 0")
    model = fit_toxicity_model(known, known, fit_language_model(known))
    scored = score_toxicity(rows, model)
    assert accuracy(scored, "toxic") >= 0.95
    odd = scored.filter("doc_id >= 1000").collect()
    assert len(odd) == 3 and all(0 <= r.score < 0.5 for r in odd)
    assert score_toxicity(rows.limit(0), model).count() == 0


def test_toxicity_from_fewer_words(rows):
    known = rows.filter("doc_id % 4 > 0")
    model = fit_toxicity_model(known, known, fit_language_model(known), max_words=30_000)
    assert accuracy(score_toxicity(rows, model), "toxic") >= 0.85


def test_quality(rows):
    model = fit_quality_model(rows.filter("doc_id % 4 > 0"))
    scored = score_quality(rows, model)
    assert accuracy(scored, "quality") >= 0.95
    assert all(0 <= r.score <= 1 for r in scored.filter("doc_id >= 1000").collect())


def test_one_label_is_not_enough(rows):
    with pytest.raises(ValueError):
        fit_quality_model(rows.filter("quality = 1"))
