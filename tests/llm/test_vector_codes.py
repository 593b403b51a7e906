import math
import random

import numpy as np
import pytest

from tickfold.llm import queries
from tickfold.llm.vector_codes import EqualAverageSearch, decode_vectors, encode_vectors, fit_codebooks, whole_vectors


def by_comparing_all(rows, parts, entries, rounds):
    """(codebooks, {id: (code, error)}) with plain integers, every part against every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v: [v[k * size : (k + 1) * size] for k in range(parts)]
    books = [[cut(v)[k] for _, v in kept[:entries]] for k in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))
    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for _, v in kept:
            for k, part in enumerate(cut(v)):
                members[k][nearest(part, books[k])[1]].append(part)
        books = [
            [[sum(c) // len(c) for c in zip(*own)] if own else entry for entry, own in zip(book, owned)]
            for book, owned in zip(books, members)
        ]
    final = [(i, [nearest(part, books[k]) for k, part in enumerate(cut(v))]) for i, v in kept]
    return books, sorted((i, bytes(j for _, j in found), sum(d for d, _ in found)) for i, found in final)


def made_up_vectors():
    rng = random.Random(4)
    rows = [(rng.randrange(10**6), [rng.choice([-0.5, -0.001, 0.0, 0.25, rng.gauss(0, 0.2)]) for _ in range(12)]) for _ in range(300)]
    rows += [(5, None), (6, [None] * 12), (7, [math.nan] + [0.0] * 11), (8, [math.inf] * 12), (9, [])]
    return rows + rows[:20] + [(rows[0][0], rows[1][1])]  # repeated rows, and an id with two vectors


def test_equals_comparing_all_entries(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, code string")
    whole = whole_vectors(vectors.repartition(5))
    books = fit_codebooks(whole, parts=3, entries=20)
    want_books, want = by_comparing_all(rows, 3, 20, 4)
    assert books.entries.tolist() == want_books
    coded = encode_vectors(whole, books)
    assert coded.columns == ["vec_id", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == want


@pytest.mark.parametrize("largest", [3, 600, 2**22])
def test_search_settles_ties_by_number(largest):
    rng = np.random.default_rng(largest)
    entries, parts = rng.integers(-largest, largest + 1, (200, 4)), rng.integers(-largest, largest + 1, (3000, 4))
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, least = EqualAverageSearch(entries).nearest(parts)
    assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_decoded_vectors_are_near(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(16)]
    rows = [(i, [x + rng.gauss(0, 0.01) for x in centres[i % 16]]) for i in range(640)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = whole_vectors(vectors)
    books = fit_codebooks(whole, parts=2)
    decoded = encode_vectors(whole, books).select("vec_id", decode_vectors("code", books).alias("v")).collect()
    own = dict(rows)
    assert len(decoded) == 640
    assert max(abs(a - b) for r in decoded for a, b in zip(r.v, own[r.vec_id])) < 0.06


def test_odd_tables(spark):
    none = whole_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"))
    assert encode_vectors(none, fit_codebooks(none)).count() == 0
    with pytest.raises(ValueError):
        fit_codebooks(whole_vectors(spark.createDataFrame([(1, [1.0] * 4), (2, [1.0] * 8)], "vec_id long, embedding array<double>")))


def test_label_errors(spark, odd_dir):
    rows = queries.vector_codes(spark, odd_dir).collect()
    labels = dict(spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "label").collect())
    assert rows and all(len(r.code) == 8 for r in rows)
    for label in set(labels.values()):
        same = [r for r in rows if labels[r.vec_id] == label]
        assert {r.label_error for r in same} <= {sum(r.error for r in same)}
