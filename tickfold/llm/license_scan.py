"""Find licence notices in documents and name their families.

Two naive Bayes models over hashed word n-grams tell the paragraphs of a document apart.
The first weighs the notices and licence texts below, each also with words left out,
against every paragraph of the corpus: n-grams that are much more usual in notices than
in the corpus speak for a notice.  The second names the licence family of a notice, or the
terms that follow many licences.  A notice that no template of its predicted family confirms
is of an unknown family.

Such a model is a table of counts, so one pass over the whole corpus fits it, whatever its
size.  Notices in the corpus are counted too.  They are a small part of it, and their n-grams
stay far more usual in notices.

A paragraph is a line, or several where a text is wrapped at a fixed width.  Neighbouring
paragraphs of one family, and the terms after them, make one notice.

Training and scoring use DataFrame functions and Spark's own ML library.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.tables import held

# Notices by licence family.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License",
        "This project is released under the Apache 2.0 license.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "This software is released under the BSD 3-Clause License.",
        "Licensed under the BSD license.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under CC BY-SA 4.0.",
    ),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related rights to this work.", "Released under CC0 1.0."),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL v3.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "proprietary": ("All rights reserved.", "No part of this publication may be reproduced without permission of the publisher."),
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
}
# Titles and the opening paragraphs of licence texts and file headers.
_GNU = {"agpl": "GNU Affero General Public License", "gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License"}
TEXTS = {
    "apache-2.0": (
        "Apache License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "isc": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "mit": (
        "MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions:",
    ),
    **{
        family: (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the"
            " Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            f"You should have received a copy of the {name} along with this program. If not, see https://www.gnu.org/licenses/.",
        )
        for family, name in _GNU.items()
    },
}
# Conditions and disclaimers that say little about the family.
TERMS = "terms"
TERMS_TEXTS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of"
    " merchantability, fitness for a particular purpose and noninfringement.",
    "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or"
    " in connection with the software or the use or other dealings in the software.",
    "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but"
    " not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.",
    "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages"
    " however caused and on any theory of liability, even if advised of the possibility of such damage.",
    "The software is provided as is and the author disclaims all warranties with regard to this software including all implied"
    " warranties of merchantability and fitness.",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in"
    " the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from"
    " this software without specific prior written permission.",
    "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of"
    " merchantability or fitness for a particular purpose.",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis,"
    " without warranties or conditions of any kind, either express or implied.",
    "See the License for the specific language governing"
    " permissions and limitations under the License.",
)
# Identifiers that follow a tag, without the versions of licences that have several.
TAGS = ("SPDX-License-Identifier:", "License:")
IDENTIFIERS = {
    "agpl": "AGPL", "apache-2.0": "Apache-2.0", "bsd": "BSD", "cc-by": "CC-BY-4.0", "cc-by-nc": "CC-BY-NC", "cc-by-sa": "CC-BY-SA",
    "cc0": "CC0", "gpl": "GPL", "isc": "ISC", "lgpl": "LGPL", "mit": "MIT", "mpl-2.0": "MPL-2.0", "unlicense": "Unlicense",
}
NOTICES = {f: (*n, *TEXTS.get(f, ()), *(f"{tag} {IDENTIFIERS[f]}" for tag in TAGS if f in IDENTIFIERS)) for f, n in NOTICES.items()}
NOTICES[TERMS] = TERMS_TEXTS
UNKNOWN, RESERVED = "unknown", "proprietary"
CLASSES = tuple(sorted(NOTICES))

FEATURES = 1 << 16
# N-grams that a notice and its shortened forms count for.
NOTICE_WEIGHT = 1000.0
# Share of paragraphs that are taken to be notices before their words are read.
EXPECTED = 0.001
# From this probability on, a template of the predicted family settles that a paragraph is a
# notice: other words on its line can outweigh a short one.
POSSIBLE = 1e-5
# Words that tell a licence from a related one are never left out of a notice.
QUALIFIERS = ("affero", "lesser", "nc", "noncommercial", "sa", "sharealike")
# Shorter notices are learnt only as a whole, as their single words say little.
GAP_WORDS = 5
# Share of a template's words and pairs of words that confirms its family.
MIN_CONFIRMED = 0.75

# A line of this many characters without the end of a sentence goes on in the next line.
WRAPPED = r"(?m)^([^\n]{40,100})(?<![.!?:;\s])[ \t\r]*\n(?=[^\n]*[\p{L}\p{N}])"
# A line end, with any following lines that hold no words.
PARAGRAPH_END = r"\n(?:[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+\n)*+"

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def _vectors(rows: DataFrame) -> DataFrame:
    """Adds ``features`` for ``grams``; repeated n-grams count once."""
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)


def _notice_grams(notice: str) -> tuple[list[str], list[str]]:
    """(words, pairs of words) of a notice."""
    words = [w for w in re.split(_BETWEEN, notice.lower()) if w]
    return words, [f"{a} {b}" for a, b in zip(words, words[1:])]


def _agreement(grams: Column, family: str) -> Column:
    """Largest share of a notice's n-grams that a paragraph has, over the notices of a family."""
    shares = []
    for notice in NOTICES[family]:
        wanted = sorted({*sum(_notice_grams(notice), [])})
        shares.append(F.size(F.array_intersect(grams, F.lit(wanted))) / len(wanted))
    return F.greatest(*shares, F.lit(0.0))


@dataclass
class LicenseModel:
    notices: NaiveBayesModel  # the corpus (0) or a notice (1)
    families: NaiveBayesModel  # a place in CLASSES

    def score(self, likelihoods: Column) -> Column:
        """Probability of being a notice.

        The model's own class shares follow from the number of templates, so ``EXPECTED`` takes their place.
        """
        corpus, notice = self.notices.pi.toArray()
        shift = float(corpus - notice) + math.log(EXPECTED / (1 - EXPECTED))
        return 1 / (1 + F.exp(F.get(likelihoods, F.lit(0)) - F.get(likelihoods, F.lit(1)) - shift))


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    parts = F.split(F.regexp_replace(text, WRAPPED, "$1 "), PARAGRAPH_END)
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_code"), F.posexplode(parts).alias("paragraph", "line"))
    lines = held(lines, words=_words(F.col("line"))).filter(F.size("words") > 0)
    return held(lines, grams=_grams(F.col("words"))).drop("words")


def fit_license_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenseModel:
    """Learn from the notices and from every paragraph of ``docs``."""
    spark = docs.sparkSession
    notices = spark.createDataFrame([(CLASSES.index(f), n) for f, all_of in NOTICES.items() for n in all_of], "label int, line string")
    words = notices.select("label", "line", _words(F.col("line")).alias("words"))
    # Each notice whole and, unless it is short, with one or two neighbouring words missing.
    words = words.withColumn("gap", F.explode(F.sequence(F.lit(-2), F.size("words") - 1)))
    kept = F.filter("words", lambda w, i: w.isin(*QUALIFIERS) | ((i != F.col("gap")) & ((i != F.col("gap") + 1) | (F.col("gap") % 2 == 0))))
    kept = F.when(F.size("words") < GAP_WORDS, F.col("words")).otherwise(kept)
    notices = words.select("label", "line", _grams(kept).alias("grams"))
    # All notices weigh the same, however long they are.
    size = F.sum(F.size("grams")).over(Window.partitionBy("label", "line"))
    notices = notices.select("label", "grams", (NOTICE_WEIGHT / size).alias("weight"))

    corpus = _paragraphs(docs, id_col, text_col).select(F.lit(0).alias("label"), "grams", F.lit(1.0).alias("weight"))
    corpus = corpus.union(spark.createDataFrame([(0, ["a"], 1.0)], "label int, grams array<string>, weight double"))  # an empty one has a class too
    rows = _vectors(corpus.union(notices.select(F.lit(1), "grams", "weight")))
    return LicenseModel(
        NaiveBayes(weightCol="weight", rawPredictionCol="likelihoods", probabilityCol="", predictionCol="").fit(rows),
        NaiveBayes(weightCol="weight", rawPredictionCol="", probabilityCol="", predictionCol="class").fit(_vectors(notices)),
    )


def _joined(found: DataFrame) -> DataFrame:
    """One row for each family in a run of neighbouring notices: the first paragraph and the best score.

    In a run, terms belong to the licences beside them, and so does the reservation of rights
    that opens many licences.  Only notices are shuffled, and repeated ones are dropped first.
    """
    row = ["id", "text_code"]
    notices = found.groupBy(*row, "paragraph", "family").agg(F.max("score").alias("score"), F.min("line").alias("line"))
    place = F.row_number().over(Window.partitionBy(*row).orderBy("paragraph"))
    runs = notices.withColumn("run", F.col("paragraph") - place)
    families = runs.groupBy(*row, "run", "family").agg(F.min(F.struct("paragraph", "line")).alias("first"), F.max("score").alias("score"))
    rank = F.when(F.col("family") == TERMS, 0).when(F.col("family") == RESERVED, 1).otherwise(2)
    best = F.max(rank).over(Window.partitionBy(*row, "run"))
    return families.select("*", rank.alias("rank"), best.alias("best")).filter("rank = best")


def scan_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, paragraph, family, score, notice) of every licence notice.

    ``paragraph`` counts the paragraphs with words from 0 (after an empty beginning from 1), ``score``
    is the probability of being a notice, ``notice`` the first paragraph, and ``family`` is ``unknown``
    unless a template of the predicted family confirms it.

    Null and empty texts have no paragraphs.  Repeated rows give their notices once.
    """
    likelihoods = model.notices.transform(_vectors(_paragraphs(docs, id_col, text_col)))
    scored = held(likelihoods, score=model.score(vector_to_array("likelihoods")))
    found = model.families.transform(scored.filter(F.col("score") >= POSSIBLE))
    family = F.lit(UNKNOWN)
    for k, name in enumerate(CLASSES):
        family = F.when((F.col("class") == k) & (_agreement(F.col("grams"), name) >= MIN_CONFIRMED), name).otherwise(family)
    found = held(found, family=family).filter((F.col("score") >= 0.5) | (F.col("family") != UNKNOWN))
    notices = _joined(found.select("id", "text_code", "paragraph", "family", "score", "line"))
    named = F.when(F.col("family") == TERMS, UNKNOWN).otherwise(F.col("family"))
    return notices.select(F.col("id").alias(id_col), "first.paragraph", named.alias("family"), "score", F.col("first.line").alias("notice"))
