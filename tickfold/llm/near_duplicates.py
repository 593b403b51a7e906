"""Group documents whose texts are copies or nearly copies.

A text is the multiset of its five-word shingles.  BagMinHash gives each text a
signature whose registers agree with the probability of the weighted Jaccard
similarity: every shingle runs a Poisson process of points, each with a register
and a level, over dyadic intervals of the count axis (0,1], (1,2], (2,4], ...;
a count admits the points up to its level, and a register keeps its first point.
Points are drawn in rising order only until no register can change.

Signatures are cut into bands.  Texts that share a band are candidates, and every
link is verified on the full multisets.  No group emits all its pairs: each band
bucket is first compared with one pivot, and then only with texts that the links
found so far have not already joined.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.components import components
from tickfold.llm.tables import staged
from tickfold.llm.text_codes import PrefixCodes, mix, shingles, text_slices, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at 0.8 misses all of 20 bands of 4 registers with a probability of 3e-5.
BANDS = 20
BAND_ROWS = 4
# Unlinked texts of a bucket are compared in full only if longer signatures, of one bit
# for each register, agree to within four standard deviations of the threshold.
SKETCH_BITS = 2048

_SLICE = 1_000_000
_LONG_WORD = 256


def _digest(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """128 bits of each string [start, end), as two numbers, from a cryptographic hash."""
    view = memoryview(data)
    digests = b"".join(hashlib.blake2b(view[i:j], digest_size=16).digest() for i, j in zip(start, end))
    return np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)


def shingle_counts(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS):
    """(text, code, count) of the distinct shingles of each text, sorted by text and code.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    text, start, end = word_spans(data, offsets)
    codes = PrefixCodes(data).spans(start, end)
    # Different strings of over a thousand bytes can be built that share a polynomial code.
    long = np.flatnonzero(end - start > _LONG_WORD)
    codes[long] = _digest(data, start[long], end[long])[:, 0]
    n_words = np.bincount(text, minlength=len(offsets) - 1)
    first, values = shingles(codes, text, width)
    owner = text[first]
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        begin = np.searchsorted(text, short)
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            more = n_words[short] > k
            whole[more] = mix(whole[more] + codes[begin[more] + k], 100 + k)
        owner, values = np.concatenate((owner, short)), np.concatenate((values, whole))
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    at = np.flatnonzero(new)
    return owner[at], values[at], np.diff(np.append(at, len(owner)))


def _uniform(codes: np.ndarray) -> np.ndarray:
    return ((codes >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def bag_signatures(text: np.ndarray, codes: np.ndarray, counts: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """BagMinHash signature of every text: the time of the first point of each register."""
    first = np.full((n_texts, registers), np.inf)
    level = np.ceil(np.log2(counts)).astype(np.int64)  # dyadic intervals above (0, 1] that a count reaches
    parts = np.arange((level + 1).sum()) - np.repeat(np.cumsum(level + 1) - level - 1, level + 1)
    text, counts = np.repeat(text, level + 1), np.repeat(counts, level + 1)
    low = np.where(parts == 0, 0, 1 << np.maximum(parts - 1, 0))
    length = np.maximum(low, 1)
    seeds = mix(np.repeat(codes, level + 1) + parts.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03), 11)
    time, step = np.zeros(len(seeds)), 0
    flat = first.reshape(-1)
    limit, due = np.full(n_texts, np.inf), 1
    while len(seeds):
        step += 1
        draw = mix(seeds, 2 * step)
        time = time - np.log(_uniform(draw)) / length
        place = mix(seeds, 2 * step + 1)
        register = (place % np.uint64(registers)).astype(np.int64)
        height = low + 1 + ((place >> np.uint64(20)) % length.astype(np.uint64)).astype(np.int64)
        admitted = height <= counts
        np.minimum.at(flat, text[admitted] * registers + register[admitted], time[admitted])
        if step == due:  # an older limit is higher, so it only lets more points through
            live = np.flatnonzero(np.bincount(text, minlength=n_texts))
            limit[live] = first[live].max(axis=1)
            due = step + 1 + step // 8
        going = time < limit[text]
        seeds, time, text, counts, low, length = (x[going] for x in (seeds, time, text, counts, low, length))
    return first


def _signed(docs: DataFrame) -> DataFrame:
    """(id, high, low, bands) of every text: 128 bits of the text itself and the keys of its bands."""
    schema = T.StructType(
        [docs.schema["id"], T.StructField("high", T.LongType()), T.StructField("low", T.LongType())]
        + [T.StructField("bands", T.ArrayType(T.LongType()))]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text"), _SLICE):
                n = end - row
                text, codes, counts = shingle_counts(data, offsets)
                points = bag_signatures(text, codes, counts, n, BANDS * BAND_ROWS).view(np.uint64)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
                for k in range(BAND_ROWS):
                    keys = mix(keys + points[:, k * BANDS : (k + 1) * BANDS], k + 1)
                sizes = np.where(np.bincount(text, minlength=n) > 0, BANDS, 0)  # no words, no bands
                keys = keys[sizes > 0].reshape(-1).view(np.int64)
                # Texts with equal digests become one without a comparison.
                whole = _digest(data, offsets[:-1], offsets[1:]).view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, n), *map(pa.array, whole)]
                    + [pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), keys)],
                    names=schema.names,
                )

    return docs.select("id", "text").mapInArrow(sign, schema)


def _sketched(texts: DataFrame) -> DataFrame:
    """(id, sketch) of every text: one bit for each register of a long signature.

    Registers that agree give equal bits, and others do so half of the time.
    """
    schema = T.StructType([texts.schema["id"], T.StructField("sketch", T.ArrayType(T.LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text"), _SLICE):
                n = end - row
                points = bag_signatures(*shingle_counts(data, offsets), n, SKETCH_BITS).view(np.uint64)
                bits = (mix(points.reshape(-1)) & np.uint64(1)).astype(np.uint8)
                starts = np.arange(n + 1, dtype=np.int32) * (SKETCH_BITS // 64)
                words = pa.ListArray.from_arrays(starts, np.packbits(bits).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, n), words], names=schema.names)

    return texts.select("id", "text").mapInArrow(sketch, schema)


def _most_differing_bits(similarity: float) -> float:
    """Bits that the sketches of a pair at ``similarity`` differ in, plus four standard deviations."""
    differ = (1 - similarity) / 2
    return SKETCH_BITS * differ + 4 * math.sqrt(SKETCH_BITS * differ * (1 - differ))


def _similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose texts have a multiset Jaccard similarity of at least ``similarity``."""

    def bags(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, end, data, offsets in text_slices(column):
            text, codes, counts = shingle_counts(data, offsets)
            at = np.searchsorted(text, np.arange(end - row + 1))
            for i, j in zip(at[:-1], at[1:]):
                yield codes[i:j], counts[i:j]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for (codes, counts), (others, many) in zip(bags(batch.column("text_a")), bags(batch.column("text_b"))):
                _, i, j = np.intersect1d(codes, others, assume_unique=True, return_indices=True)
                both = np.minimum(counts[i], many[j]).sum()
                kept.append(both >= similarity * (counts.sum() + many.sum() - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    schema = T.StructType([pairs.schema["a"], pairs.schema["b"]])
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, schema)


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, class_id) of every row: classes are the connected components of similar texts.

    Two texts are linked when their multisets of five-word shingles have a weighted
    Jaccard similarity of at least ``similarity``.  ``class_id`` is the least id in the
    class; a text without copies is a class of its own.

    Equal texts are always one class, null counting as empty.  Texts of one to four
    words are a single shingle, and texts without words link to none but their equals.
    Rows with a repeated id keep one row each.  A row with a null id takes the class
    of its equals, and null if it has none.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    signed = staged(_signed(docs), "signatures")
    # Equal texts are one node: the least id stands for them.
    nodes = signed.groupBy("high", "low").agg(F.min("id").alias("node"))
    copies = staged(signed.select("id", "high", "low").join(nodes, ["high", "low"]).select("id", "node"), "copies")
    one_each = signed.join(nodes, ["high", "low"]).filter("id = node").dropDuplicates(["id"])
    members = one_each.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = staged(members.join(shared, "band"), "buckets")
    texts = docs.join(members.select("id").distinct(), "id").dropDuplicates(["id"])
    texts = staged(texts, "candidates")

    # The pivot of a bucket is its member that shares most bands with others, which is
    # mostly the text that the others were copied from.
    weight = F.sum("n").alias("weight")
    weighed = members.groupBy("id").agg(weight).withColumn("weight", F.col("weight") * 1024 + F.pmod(F.xxhash64("id"), F.lit(1024)))
    pivots = members.join(weighed, "id").groupBy("band").agg(F.max_by("id", "weight").alias("pivot"))
    star = members.join(pivots, "band").filter("id <> pivot")
    star = star.select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()
    links = staged(_similar(_with_texts(star, texts), similarity), "pivot-links")

    # What the pivots have not joined is compared across the groups found so far.
    groups = components(links)
    grouped = members.join(groups, members["id"] == groups["node"], "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")
    )
    grouped = staged(grouped, "grouped")
    sizes = grouped.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    mixed = grouped.join(main, "band")
    bands = mixed.groupBy("id").agg(F.sort_array(F.collect_set("band")).alias("bands"))
    sketches = _sketched(texts.join(bands.select("id"), "id", "left_semi"))
    mixed = staged(mixed.join(bands.join(sketches, "id"), "id"), "mixed")
    rest = mixed.filter("component <> main").select(
        "band",
        F.col("id").alias("x"),
        F.col("component").alias("own"),
        F.col("bands").alias("other_bands"),
        F.col("sketch").alias("other_sketch"),
    )
    # A pair meets in every band that it shares, and only the first of them makes it.
    first_shared = F.array_intersect("bands", "other_bands")[0]
    differing = F.zip_with("sketch", "other_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    n_differing = F.aggregate(differing, F.lit(0), lambda n, x: n + x)
    across = (
        mixed.join(rest, "band")
        .filter("component <> own and (component = main or id < x)")
        .filter(F.col("band") == first_shared)
        .filter(n_differing <= _most_differing_bits(similarity))
        .select(F.greatest("id", "x").alias("a"), F.least("id", "x").alias("b"))
        .join(star, ["a", "b"], "left_anti")
    )
    more = staged(_similar(_with_texts(across, texts), similarity), "other-links")
    classes = components(links.union(more)).withColumnRenamed("node", "n")
    return copies.join(classes, F.col("node") == F.col("n"), "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "node").alias("class_id")
    )
