import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tickfold.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restore_text

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def by_regex(doc_id, text):
    """(tokens, form, prefix and middle characters, example) of one text, token by token."""
    tokens = TOKEN.findall(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_rows():
    rng = random.Random(5)
    alphabet = "abcXYZ  \n\t.0<>é漢😀ß-"
    rows = [(i, "".join(rng.choice(alphabet) for _ in range(rng.choice([1, 2, 5, 40, 300])))) for i in range(400)]
    odd = [None, "", "a", "é", "\n", "plain <P> text", "<S", "a<", ">", "M>" * 9, "\x00a\x00", "word " * 200_000, "😀" * 1000, "x" * 5000]
    rows += [(1000 + 7 * k + i, text) for i, text in enumerate(odd) for k in range(1, 30, 9)]
    return rows + [(None, "no id, but a text"), (-3, "minus three"), (1, "the same id twice"), rows[0]]


def test_equals_cutting_token_by_token(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash", 1.5) for i, t in rows], "doc_id long, text string, form string, other double")
    got = fill_in_middle(docs.repartition(5))
    assert got.columns == ["doc_id", "text", "other", "n_tokens", "form", "prefix_chars", "middle_chars", "fim_text"]
    key = lambda r: tuple((x is not None, x) for x in r)
    cut = got.select("doc_id", "text", "n_tokens", "form", "prefix_chars", "middle_chars", "fim_text").collect()
    assert sorted(map(tuple, cut), key=key) == sorted(((i, t, *by_regex(i, t)) for i, t in rows), key=key)
    assert got.filter(restore_text(F.col("fim_text"), F.col("form")) != F.coalesce("text", F.lit(""))).count() == 0
    assert {r.form for r in cut} == {"plain", "psm", "spm"}


def test_ranks_equal_counting():
    codes = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(codes, 3), np.arange(1001)
    for code in range(8):
        assert matrix.rank(code, places).tolist() == [0, *np.cumsum(codes == code)]


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
