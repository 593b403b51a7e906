"""Mix documents of several sources to target weights.

Each source gets a word target by its weight.  What it must give is drawn from its
blocks (runs of up to ``BLOCK_WORDS`` words): all of them for every full repeat, and
for the remainder a random selection of exactly the missing words.

The drawn blocks are dealt to output shards by a splitting tree.  A node holds the
exact number of blocks of each source; half of its room goes to each child, and how
many blocks of each source fill the left half is a multivariate hypergeometric draw.
At the leaves every shard takes its quota from the source's permuted blocks, so the
shards are disjoint, and blocks are shuffled within the shard.

Only built-in column functions are used.  All randomness comes from hashes, so
reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.llm.tables import staged

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 512
SHARD_BLOCKS = 20_000
# Blocks ranked in one task at most, on average.
BUCKET_BLOCKS = 20_000

WORD = r"[^\x20\x09-\x0D]+"
_PIECES = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def source_targets(sized: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, place, source_size, target): words that each source should give.

    Sources in code point order, null last, take ``weights`` in turn.  They share
    ``total_share`` of all words by weight; none gives more than ``max_repeats`` times
    its size, and the excess is shared again among the rest.
    """
    # One row for each source, so these windows are small whatever the corpus.
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("place", F.row_number().over(by_name) - 1)
    sources = sources.withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
    sources = sources.withColumn("cap", max_repeats * F.col("source_size"))
    # Sources reach their cap in the order of cap / weight as the common level rises.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    total = total_share * F.sum("source_size").over(everything)
    sources = sources.withColumn("level", (total - before) / weight_left)
    free = F.when(F.col("level") < F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "place", "level"))
    level = F.min(free).over(everything)["level"]  # that of the first source that stays below its cap, if any
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))  # least() skips nulls
    return sources.select("source", "place", "source_size", target.alias("target"))


# The splitting tree grows from one row.  From this level on, 4,096 nodes, many tasks share it.
SPREAD_LEVEL = 12


def _running(rows: DataFrame, group: str, order: list[str], value: str, buckets: int) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over all rows of the group with a lesser ``order``.

    ``order`` starts with a hash.  Groups are cut into ranges of that hash, so a
    group of any size is ranked by many tasks.
    """
    high = F.shiftright(order[0], 33) + (1 << 30)  # 31 bits, in the order of the hash
    bucket = F.floor(high * buckets / (1 << 31)).cast("int")
    rows = rows.withColumn("bucket", bucket)
    sums = rows.groupBy(group, "bucket").agg(F.sum(value).alias("in_bucket"))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("base"))
    inner = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    return rows.join(sums, [group, "bucket"]).withColumn("before", F.col("base") + F.col("within")).drop("bucket", "base", "within")


def _hypergeometric(good: Column, bad: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` blocks are of the ``good`` kind, by inversion around the mode."""
    good, bad, draws = (x.cast("double") for x in (good, bad, draws))
    total = good + bad
    mean = draws * good / F.greatest(total, F.lit(1.0))
    spread = F.sqrt(mean * (1 - good / F.greatest(total, F.lit(1.0)))) * 10 + 10
    low = F.greatest(F.lit(0.0), draws - bad, F.floor(mean - spread)).cast("long")
    high = F.least(good, draws, F.ceil(mean + spread)).cast("long")
    steps = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<long>"))
    # Probability of x over that of x - 1.
    ratio = lambda x: (good - x + 1) * (draws - x + 1) / (x * (bad - draws + x))
    start = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"))
    whole = F.aggregate(
        steps, start, lambda s, x: F.struct((s["p"] * ratio(x)).alias("p"), (s["sum"] + s["p"] * ratio(x)).alias("sum"))
    )["sum"]
    walk = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), low.alias("x"), (chance * whole).alias("aim"))
    step = lambda s, x: F.struct(
        (s["p"] * ratio(x)).alias("p"),
        (s["sum"] + s["p"] * ratio(x)).alias("sum"),
        F.when(s["sum"] < s["aim"], x).otherwise(s["x"]).alias("x"),
        s["aim"].alias("aim"),
    )
    return F.aggregate(steps, walk, step)["x"]


def _split(nodes: DataFrame, luck: Column) -> DataFrame:
    """Both children of every node (node, places, quota): half of its blocks each, drawn at random."""
    size = F.aggregate("quota", F.lit(0).cast("long"), lambda s, x: s + x)
    start = F.struct(F.array().cast("array<long>").alias("left"), F.floor(size / 2).cast("long").alias("room"), size.alias("rest"))

    def draw(state, n):
        chance = F.pmod(F.xxhash64(luck, F.size(state["left"])), F.lit(1 << 52)) / float(1 << 52)
        taken = _hypergeometric(n, state["rest"] - n, state["room"], chance)
        return F.struct(
            F.concat(state["left"], F.array(taken)).alias("left"),
            (state["room"] - taken).alias("room"),
            (state["rest"] - n).alias("rest"),
        )

    nodes = nodes.withColumn("left", F.aggregate("quota", start, draw)["left"])
    right = F.zip_with("quota", "left", lambda n, taken: n - taken)
    child = lambda k, quota: F.struct((F.col("node") * 2 + k).alias("node"), quota.alias("quota"))
    nodes = nodes.select("places", F.explode(F.array(child(0, F.col("left")), child(1, right))).alias("h"))
    return nodes.select("h.node", "places", "h.quota")


def shard_quotas(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """(place, shard, first, last): which ranks of each source's permuted blocks every shard takes.

    ``blocks`` has (place, blocks) for each source.
    """
    ordered = F.sort_array(F.collect_list(F.struct("place", "blocks")))
    nodes = blocks.agg(ordered.alias("o")).select(F.lit(0).cast("long").alias("node"), F.col("o.place").alias("places"), F.col("o.blocks").alias("quota"))
    for level in range(levels):
        if level == SPREAD_LEVEL:
            nodes = nodes.repartition("node")
        nodes = _split(nodes, F.xxhash64(F.lit(seed), F.lit(level), "node"))
    leaves = nodes.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("places", "quota")).alias("q"))
    leaves = leaves.select("shard", F.col("q.places").alias("place"), F.col("q.quota").alias("n"))
    upto = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    leaves = leaves.withColumn("last", F.sum("n").over(upto) - 1)
    return leaves.filter("n > 0").select("place", "shard", (F.col("last") - F.col("n") + 1).alias("first"), "last")


def mix_sources(
    docs: DataFrame,
    weights=WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix, one row for each drawn block.

    Returns (shard, position, id, source, size, source_size, target, repeat, first_word,
    n_words, text): ``size`` is the document's number of words, ``repeat`` counts the times
    its words are drawn from 0, and ``text`` is the block with its white space.

    Words are runs of characters other than ASCII white space.  Documents without
    words give no block.  A null source is a source of its own, ordered last.  Rows
    must have ids of their own, but equal rows may repeat.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).cast("string").alias("text"))
    code = F.xxhash64("text")
    sized = staged(docs.select("id", "source", code.alias("code"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sized, weights, total_share, max_repeats)
    sized = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")

    n = F.ceil(F.col("size") / block_words)
    repeats = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    blocks = sized.filter("size > 0").withColumn("repeats", repeats).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    length = F.least(F.lit(block_words), F.col("size") - F.col("block") * block_words)
    blocks = blocks.withColumn("length", length).withColumn("key", F.xxhash64(F.lit(seed), "id", "code", "block"))
    total = sized.agg(F.count("*"), F.sum("size")).first()
    estimate = (total[0] + (total[1] or 0) / block_words) * max(1, total_share)
    buckets = max(1, math.ceil(estimate / BUCKET_BLOCKS))
    # The last, partial repeat: blocks in hash order until the source has its words.
    wanted = F.floor(F.col("target")).cast("long") - F.col("repeats") * F.col("source_size")
    partial = _running(blocks, "place", ["key", "id", "block"], "length", buckets)
    partial = partial.withColumn("n_words", F.least("length", wanted - F.col("before"))).filter("n_words > 0").drop("before")
    full = blocks.filter("repeats > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), F.col("repeats") - 1)))
    drawn = full.withColumn("n_words", F.col("length")).unionByName(partial.withColumn("repeat", F.col("repeats")))
    drawn = drawn.withColumn("key", F.xxhash64(F.lit(seed + 1), "id", "code", "block", "repeat")).withColumn("one", F.lit(1))
    drawn = staged(_running(drawn, "place", ["key", "id", "block", "repeat"], "one", buckets).withColumnRenamed("before", "rank"), "drawn")

    levels = max(0, math.ceil(math.log2(max(1.0, estimate / shard_blocks))))
    counts = drawn.groupBy("place").agg(F.count("*").alias("blocks"))
    quotas = shard_quotas(counts, levels, seed)
    ranks = quotas.select("place", "shard", F.explode(F.sequence("first", "last")).alias("rank"))
    dealt = drawn.join(ranks, ["place", "rank"])
    local = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 2), "key"), "id", "block", "repeat")
    dealt = dealt.withColumn("position", F.row_number().over(local)).withColumn("first_word", F.col("block") * block_words)

    # The left join keeps the text out of the plan when a caller does not ask for it.
    texts = docs.select(F.col("id").alias("i"), code.alias("c"), "text").dropDuplicates(["i", "c"])
    found = dealt.join(texts, F.col("id").eqNullSafe(F.col("i")) & (F.col("code") == F.col("c")), "left")
    pieces = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), _PIECES)
    text = F.concat_ws("", F.slice(pieces, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")))
    columns = ["shard", "position", "id", "source", "size", "source_size", "target", "repeat", "first_word", "n_words"]
    return found.select(*columns, text.alias("text"))
