import random
from collections import Counter, defaultdict

from tickfold.llm.common_lines import find_common_lines
from tickfold.llm.quality_rules import apply_quality_rules

SPACE = " \t\x0b\x0c\r"


def brute(texts, min_share, min_documents):
    """Frequent short lines without a steady neighbour, found with plain loops."""
    documents, total, beside = Counter(), Counter(), defaultdict(Counter)
    for text in texts:
        lines = [x.strip(SPACE) for x in (text or "").split("\n")]
        lines = [x for x in lines if x]
        documents.update(set(lines))
        for i, line in enumerate(lines):
            total[line] += 1
            if i > 0:
                beside[line]["before", lines[i - 1]] += 1
            if i < len(lines) - 1:
                beside[line]["after", lines[i + 1]] += 1
            if len(lines) == 1:
                beside[line]["alone"] += 1
    least = max(min_documents, min_share * len(texts))
    common = (x for x, n in documents.items() if n >= least and len(x) <= 120)
    return sorted(x for x in common if max(beside[x].values()) <= 0.2 * total[x])


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")


def test_equals_brute_force(spark):
    rng = random.Random(8)
    lines = [f"line {i} é" for i in range(30)] + ["\tline 1 é \r", "", "  ", "long " * 30]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12))) for _ in range(150)]
    texts += ["line 2 é"] * 40 + [None, "", "\n\n"]
    expected = brute(texts, 0.1, 10)
    assert 5 < len(expected) < 30
    assert find_common_lines(frame(spark, texts).repartition(4), 0.1, 10) == expected


def test_footers_count_and_lines_of_copies_do_not(spark):
    rng = random.Random(3)
    sentence = lambda: " ".join("".join(rng.choice("abcdefghijk") for _ in range(6)) for _ in range(12)) + "."
    footer = "Wir danken allen Lesern für ihre Treue."
    copied = "\n".join(sentence() for _ in range(6))
    texts = ["\n".join([sentence(), sentence(), sentence(), footer + rng.choice(["", " ", "\r"])]) for _ in range(30)] + [copied] * 30
    docs = frame(spark, texts)
    common = find_common_lines(docs)
    assert common == [footer]
    got = {r.doc_id: r for r in apply_quality_rules(docs, common_lines=common).collect()}
    assert all(r.kept for i, r in got.items() if i < 30)
    assert all(got[i].clean_text == texts[i][: texts[i].index(footer)] for i in range(30))
    assert all(got[i].clean_text == copied for i in range(30, 60))
    assert {got[i].n_lost_words for i in range(30)} == {7}


def test_empty_table(spark):
    assert find_common_lines(frame(spark, [None]).limit(0)) == []
