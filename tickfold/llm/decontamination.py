"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, the units after them, and names become
typed placeholders.  A name looks the same wherever it stands, so that a question has
the same template in every document.  Windows of template words are hashed and
joined with those of the benchmark.  Windows rich in literal words propose alignments of
a document with a question, and then all aligned words are compared.  An alignment counts
when its matching windows cover enough of the question and its slots agree: each value of the question stands for one value in the document.
Two values may stand for the same one, as small numbers often coincide.

Only built-in column functions are used.  A digit, a name or a unit is found by one
regular expression each, so the k-th placeholder of a type is the k-th match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.llm.tables import held, staged

WINDOW_WORDS = 8
# A window proposes an alignment if so many of its words are words, not placeholders.
LITERAL_WORDS = 5
MIN_COVERAGE = 0.5
# Words that may be put into or left out of a question between its matching parts.
MAX_MOVED = 8

NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"
# Repeated groups are possessive (*+): others take a stack frame for each repeat.
_NUMBER = r"[0-9]+(?:[.,][0-9]+)*+"
# Units that follow a number.
UNITS = (
    "km", "m", "cm", "mm", "miles?", "feet", "foot", "inch(?:es)?", "kg", "g", "mg", "pounds?", "tons?", "l", "ml", "litres?",
    "liters?", "gallons?", "seconds?", "minutes?", "hours?", "days?", "weeks?", "months?", "years?", "dollars?", "euros?",
    "cents?", "percent", "degrees?", "%", "€",
)
_UNIT = rf"(?<={NUMBER} ?)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])"
# Words that often open a sentence, in English, German, French and Spanish.
OPENERS = """
    a about after all also although an and another any are as at because before both but by can could did do does during each
    every few find finally first for from given had has have he her here his how if in into is it its last later let many more
    most much my next no not now of on one only or other our over she should since so some that the their then there these they
    this those to under until was we were what when where which while who whose why will with would you your
    aber alle als am an auf aus bei bis da dann das dem den der des die dies diese dieser doch ein eine einem einen einer er es
    für hat ihr im ist jede jeder mit nach nicht noch nun nur ob oder sein sie sind so um und viele vom von vor wann warum was
    wenn wer wie wir wird wo zu zum zur
    au aux avec car ce ces cet cette chaque comme comment dans de des donc du elle elles en est et il ils je la le les leur lorsque
    mais nous où par pour pourquoi quand que quel quelle qui sa sans ses si son sont sur tous tout un une vous à
    al antes así cada como con cuando cuál cuánto cuántos de del desde después donde el ella ellos en entonces es esta este esto
    la las lo los me mi muy más ni no o para pero por porque que qué se según si sin sobre su sus también tiene un una y ya
"""
_OPENER = "|".join(sorted({w.capitalize() for w in OPENERS.split()}))
# Capitalised words other than those; words all in capitals only after a word in lower case.
_NAME_WORD = (
    rf"(?=[A-ZÀ-ÖØ-Þ]\p{{L}})(?<![\p{{L}}\p{{N}}])(?:(?=.[a-zß-öø-ÿ])|(?<=[a-zß-öø-ÿ],? ))(?!(?:{_OPENER})(?!\p{{L}}))\p{{L}}+"
)
# Neighbouring names are one, as a full name may stand for a first name.
_NAME = rf"{_NAME_WORD}(?: {_NAME_WORD})*+"
_BETWEEN = r"[\s\p{Punct}]+"


def _templates(texts: DataFrame) -> DataFrame:
    """``texts`` (with a column text) and the words of each template, ``words``.

    ``bare`` and ``no_units`` are the text with its numbers, and then its units, replaced.
    """
    texts = held(texts, bare=F.regexp_replace(F.coalesce("text", F.lit("")), _NUMBER, NUMBER))
    texts = held(texts, no_units=F.regexp_replace("bare", _UNIT, UNIT))
    plain = F.lower(F.regexp_replace("no_units", _NAME, NAME))
    # Placeholders stand as words of their own.
    plain = F.trim(F.regexp_replace(plain, rf"([{NUMBER}{UNIT}{NAME}])|{_BETWEEN}", " $1 "))
    return held(texts, words=F.split(plain, " +"))


def _windows(templates: DataFrame, width: int, *columns: str) -> DataFrame:
    """(columns, place, window): hash of the ``width`` words from each place on."""
    coded = held(templates, codes=F.transform("words", lambda w: F.xxhash64(w)))
    starts = F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(width)]))
    return coded.select(*columns, F.posexplode(windows).alias("place", "window"))


def _of_type(kind: str) -> Column:
    return F.filter("marks", lambda p: p["type"] == kind)


def _slots(templates: DataFrame) -> DataFrame:
    """``templates`` with the (place, value) of every placeholder, ``slots``."""
    places = F.transform("words", lambda w, i: F.struct(i.alias("place"), w.alias("type")))
    templates = held(templates, marks=F.filter(places, lambda p: p["type"].isin(NUMBER, UNIT, NAME)))
    slots = []
    for kind, column, pattern in ((NUMBER, "text", _NUMBER), (UNIT, "bare", _UNIT), (NAME, "no_units", _NAME)):
        values = F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(f"({pattern})"))
        marks = _of_type(kind)
        slots.append(F.zip_with(marks, values, lambda p, v: F.struct(p["place"].alias("place"), F.lower(v).alias("value"))))
    return held(templates, slots=F.concat(*slots))


def _covered(ats: Column, width: int) -> Column:
    """Number of words in windows that start at the given places, in rising order."""
    # Each window adds the words that the one before it did not reach.
    step = lambda a, i: F.when(i == 0, width).otherwise(F.least(F.lit(width), a - F.element_at(ats, F.greatest(i, F.lit(1)))))
    return F.aggregate(F.transform(ats, step), F.lit(0), lambda s, x: s + x)


def _plain(text: Column) -> Column:
    """The words of a text in lower case, each between single spaces."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), _BETWEEN, " ")), F.lit(" "))


def _copies(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """(doc, item) of every document (doc, text) that holds all words of a question (item, text) in a row."""
    items = items.select("item", _plain(F.col("text")).alias("question")).filter("question <> '  '").distinct()
    items = held(items, first=F.slice(F.split(F.trim("question"), " "), 1, width))
    items = staged(items.select("item", "question", F.size("first").alias("length"), F.xxhash64("first").alias("start")), "short-questions")
    lengths = [r.length for r in items.select("length").distinct().collect()]  # ``width`` numbers at most
    if not lengths:
        return docs.select("doc").join(items.select("item"), F.lit(False))
    docs = held(docs.select("doc", _plain(F.coalesce("text", F.lit(""))).alias("plain")), words=F.split(F.trim("plain"), " "))
    starts = lambda n: F.transform("words", lambda w, i: F.xxhash64(F.slice("words", i + 1, n)))
    docs = docs.select("doc", "plain", F.explode(F.array_distinct(F.concat(*map(starts, lengths)))).alias("start"))
    return docs.join(items, "start").filter(F.contains("plain", "question")).select("doc", "item")


def find_benchmark_questions(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    width: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, coverage, verbatim) of every question that a document holds.

    ``benchmark`` has (item_id, text).  ``coverage`` is the share of the question's words
    in matching windows, and ``verbatim`` tells whether the slot values are equal too.

    Questions of fewer than ``width`` words, and those that are hardly more than
    placeholders, match only where all their words stand in a row.

    Null texts count as empty, and equal rows give one result.  Documents without a
    question have no row.
    """
    items = benchmark.select(F.col("item_id").alias("item"), F.col("text").cast("string").alias("text")).distinct()
    items = _slots(_templates(items.withColumn("version", F.xxhash64("text"))))
    items = staged(items.select("item", "version", "text", F.size("words").alias("n"), "words", "slots"), "questions")
    wanted = _windows(items, width, "item", "version", "n", "words").withColumnRenamed("place", "at")
    literal = F.size(F.filter(F.slice("words", F.col("at") + 1, width), lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    wanted = staged(wanted.withColumn("telling", literal >= min(LITERAL_WORDS, width)).drop("words"), "windows")
    # Words that an alignment may cover beyond the windows that propose it.
    others = F.sort_array(F.collect_set(F.when(~F.col("telling"), F.col("at"))))
    versions = wanted.groupBy("item", "version").agg(others.alias("others"), F.max("telling").alias("aligns"))
    versions = staged(versions.select("item", "version", "aligns", _covered(F.col("others"), width).alias("n_others")), "versions")
    same_item = lambda a, b: a["item"].eqNullSafe(b["item"]) & (a["version"] == b["version"])
    wanted = wanted.filter("telling").join(versions, same_item(wanted, versions)).select(
        wanted["item"], wanted["version"], "n", "n_others", "at", "window"
    )
    # Tables, so that Spark knows their size when it plans the joins with all documents.
    wanted = staged(wanted, "telling-windows")
    keys = staged(wanted.select("window").distinct(), "window-keys")

    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    every = _windows(_templates(docs.withColumn("code", F.xxhash64("text"))), width, "doc", "code")
    hits = every.join(keys, "window").distinct().join(wanted, "window")
    hits = hits.select("doc", "code", "item", "version", "n", "n_others", "at", (F.col("place") - F.col("at")).alias("shift"))
    hits = staged(hits, "matches")
    # Words put in or left out move the rest of a question, so nearby shifts count together:
    # any two that differ by up to MAX_MOVED words share a group.
    near = F.floor(F.col("shift") / MAX_MOVED)
    aligned = hits.withColumn("near", F.explode(F.array(near, near + 1))).groupBy("doc", "code", "item", "version", "n", "n_others", "near")
    aligned = aligned.agg(F.sort_array(F.collect_set("at")).alias("ats"), F.collect_set("shift").alias("shifts"))
    aligned = aligned.filter(_covered(F.col("ats"), width) + F.col("n_others") >= min_coverage * F.col("n"))
    aligned = staged(aligned.select("doc", "code", "item", "version", "n", "shifts").distinct(), "alignments")

    # Only the few documents with an alignment are read again, to compare all their words.
    ids = aligned.select(F.col("doc").alias("d"), F.col("code").alias("c")).distinct()
    texts = docs.withColumn("c", F.xxhash64("text")).join(ids, F.col("doc").eqNullSafe(F.col("d")) & (F.xxhash64("text") == ids["c"]), "left_semi")
    texts = _slots(_templates(texts.dropDuplicates(["doc", "c"])))
    texts = texts.select(F.col("doc").alias("d"), "c", F.col("words").alias("in_doc"), F.map_from_entries("slots").alias("own"))
    pairs = aligned.join(texts, F.col("doc").eqNullSafe(F.col("d")) & (F.col("code") == F.col("c")))
    questions = items.select(F.col("item").alias("i"), F.col("version").alias("v"), "words", "slots")
    pairs = pairs.join(questions, F.col("item").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v")))

    def run(shift: Column) -> Column:
        """The windows that match at a shift, and the document's value for each slot of the question."""
        equal = F.transform("words", lambda w, p: F.when(F.get("in_doc", p + shift) == w, "1").otherwise("0"))
        return F.struct(F.concat_ws("", equal).alias("equal"), F.transform("slots", lambda s: F.element_at("own", s["place"] + shift)).alias("values"))

    pairs = held(pairs, compared=F.transform("shifts", run))
    starts = F.sequence(F.lit(0), F.col("n") - width)
    matching = lambda r: F.filter(starts, lambda a: F.substr(r["equal"], a + 1, F.lit(width)) == "1" * width)
    pairs = held(pairs, placed=F.transform("compared", lambda r: F.struct(matching(r).alias("ats"), r["values"].alias("values"))))
    ranked = F.transform("placed", lambda r: F.struct((-_covered(r["ats"], width)).alias("rank"), r["ats"].alias("ats"), r["values"].alias("values")))
    pairs = held(pairs, ranked=F.sort_array(ranked))
    # Each shift is tried alone, and all together; a word then belongs to the best shift that covers it.
    tries = F.concat(F.transform("ranked", lambda r: F.array(r)), F.array("ranked"))
    pairs = pairs.select("doc", "item", "n", "slots", F.explode(tries).alias("runs"))
    pairs = held(pairs, ats=F.array_sort(F.array_distinct(F.flatten("runs.ats"))))
    pairs = pairs.withColumn("coverage", _covered(F.col("ats"), width) / F.col("n")).filter(F.col("coverage") >= min_coverage)
    covers = lambda r, p: F.exists(r["ats"], lambda a: (a <= p) & (p < a + width))
    best = lambda s: F.get(F.filter("runs", lambda r: covers(r, s["place"])), F.lit(0))
    both = F.transform("slots", lambda s, k: F.struct(s["value"].alias("a"), best(s).alias("run"), k.alias("k"), s["place"].isin(0, F.col("n") - 1).alias("edge")))
    both = F.transform(F.filter(both, lambda b: b["run"].isNotNull()), lambda b: F.struct(b["a"].alias("a"), F.get(b["run"]["values"], b["k"]).alias("b"), b["edge"].alias("edge")))
    # A name at the edge of a question may have grown together with one outside it.
    inside = lambda a, b: F.contains(F.concat(F.lit(" "), b, F.lit(" ")), F.concat(F.lit(" "), a, F.lit(" ")))
    both = F.transform(both, lambda p: F.struct(p["a"].alias("a"), F.when(p["edge"] & inside(p["a"], p["b"]), p["a"]).otherwise(p["b"]).alias("b")))
    pairs = held(pairs, both=F.array_distinct(both))
    one_each = F.size("both") == F.size(F.array_distinct("both.a"))
    same = F.forall("both", lambda p: p["a"] == p["b"])
    pairs = pairs.filter(one_each).select("doc", "item", "coverage", same.alias("same"))

    aligning = versions.filter("aligns")
    copies = _copies(docs, items.join(aligning, same_item(items, aligning), "left_anti"), width)
    return (
        pairs.union(copies.select("doc", "item", F.lit(1.0), F.lit(True)))
        .groupBy(F.col("doc").alias(id_col), F.col("item").alias("item_id"))
        .agg(F.max("coverage").alias("coverage"), F.max("same").alias("verbatim"))
    )
