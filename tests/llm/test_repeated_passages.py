import hashlib
import random

import pytest

from tickfold.llm.repeated_passages import remove_repeated_passages


def brute(texts, depth):
    """(bytes removed, spans, hash of the rest) per text, by comparing all windows."""
    seen = {}
    data = [(t or "").encode() for t in texts]
    for t in data:
        for i in range(len(t) - depth + 1):
            seen[t[i : i + depth]] = seen.get(t[i : i + depth], 0) + 1
    out = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - depth + 1):
            if seen[t[i : i + depth]] > 1:
                gone[i : i + depth] = [True] * depth
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, other = text(30), text(25)
    texts = [text(rng.randint(0, 80)) for _ in range(25)]
    texts += [text(20) + passage + text(9), passage, passage[3:] + text(5), text(4) + other + passage + other]
    long = text(120)
    for _ in range(12):  # near copies, each with its own changes
        words = long.split(" ")
        for _ in range(3):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts + [long, long, None, "", "a" * 300, "ab" * 100, "é" * 90, text(3000)]


@pytest.mark.parametrize("depth", [40, 64])
def test_equals_brute_force(spark, depth):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in remove_repeated_passages(df.repartition(5), depth).collect()}
    want = brute(texts, depth)
    assert len(got) == len(texts)
    for i, w in enumerate(want):
        r = got[i]
        assert (r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) == w, i


def test_repeated_and_null_ids(spark):
    long = " ".join(str(i) for i in range(60))
    rows = [(1, long), (1, long), (None, "short"), (None, None), (2, " ".join(str(i) for i in range(500, 560)))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 0), (1, len(long)), (1, len(long)), (2, 0)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df, 50).count() == 0
