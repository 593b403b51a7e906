"""Find boilerplate by how a corpus uses its lines.

Footers, menus and notices stand in many documents, each time in other company.  A line of
a copied document or of a quoted passage is frequent too, but mostly beside the same
neighbour, so it doesn't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.llm.tables import staged

# A line is common if it stands in this share of all documents, and in so many at least.
MIN_SHARE = 0.001
MIN_DOCUMENTS = 20
# Longer lines are text, not boilerplate.
MAX_CHARS = 120
# No neighbour may stand beside a larger share of a line's occurrences.
MAX_NEIGHBOUR_SHARE = 0.2

_SPACE = " \t\x0b\x0c\r"


def _lines(text: str) -> Column:
    """The lines of a text that hold a word, without the white space around them."""
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE))), lambda x: x != "")


def find_common_lines(
    docs: DataFrame, min_share: float = MIN_SHARE, min_documents: int = MIN_DOCUMENTS, text_col: str = "text"
) -> list[str]:
    """Short lines that many documents hold between different neighbours, in order.

    Every row counts, repeated ones too; null and empty texts have no lines, and an empty
    table has none to return.  White space around a line doesn't count.

    As each line takes up ``min_share`` of the documents, there are at most as many as the
    mean number of lines in a document divided by ``min_share``, however large the corpus.
    """
    docs = docs.select(F.col(text_col).cast("string").alias("text"))
    least = max(min_documents, min_share * docs.count())
    short = F.filter(F.array_distinct(_lines("text")), lambda x: F.length(x) <= MAX_CHARS)
    counts = docs.select(F.explode(short).alias("line")).groupBy(F.xxhash64("line").alias("code")).agg(F.count("*").alias("n"))
    # A table, so that Spark knows its size when it plans the join.
    frequent = staged(counts.filter(F.col("n") >= least).select("code"), "frequent-lines")

    lines = docs.select(_lines("text").alias("lines")).select("lines", F.posexplode("lines").alias("at", "line"))
    before, after = (F.xxhash64(F.get("lines", F.col("at") + step)) for step in (-1, 1))
    first, last = F.col("at") == 0, F.col("at") == F.size("lines") - 1
    # The ends of a text are no neighbours, unless the line is all of it.
    beside = F.array(
        F.when(~first, F.struct(F.lit("before").alias("side"), before.alias("code"))),
        F.when(~last, F.struct(F.lit("after").alias("side"), after.alias("code"))),
        F.when(first & last, F.struct(F.lit("alone").alias("side"), F.lit(0).cast("long").alias("code"))),
        F.struct(F.lit("any").alias("side"), F.lit(0).cast("long").alias("code")),
    )
    met = lines.filter(F.length("line") <= MAX_CHARS).select("line", F.xxhash64("line").alias("code"), beside.alias("beside"))
    met = met.join(frequent, "code").select("line", F.explode(F.array_compact("beside")).alias("beside"))
    met = met.groupBy("line", "beside").agg(F.count("*").alias("n"))
    total = F.max(F.when(F.col("beside.side") == "any", F.col("n")))
    closest = F.max(F.when(F.col("beside.side") != "any", F.col("n")))
    common = met.groupBy("line").agg(total.alias("total"), closest.alias("closest"))
    return sorted(r.line for r in common.filter(F.col("closest") <= MAX_NEIGHBOUR_SHARE * F.col("total")).select("line").collect())
