"""Finding benchmark items inside documents.

Items are compared with stretches of a document that have the item's own length. Only
stretches that share a five-word shingle with an item can be similar to one, so windows
are laid where a shingle of the document stands in an item, aligned with it. Each
window and each item gets a 64-bit SimHash, a multi-index over its eight blocks finds
all fingerprints within a Hamming distance of 23, and the weighted Jaccard similarity of
the shingles decides.

An item of fewer than five words is one shingle of its own length.
A shingle weighs as many characters as its words have. Windows of similarity 0.8 differ
from the item in 10 bits on average, and in more than 23 hardly ever.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortline.llm.rows import let, pack, unpack
from sortline.session import materialize

SIZE = 5
# Two fingerprints within 23 bits differ by at most two bits in one of eight blocks.
BLOCKS = 8
BLOCK_CHANGES = [0] + [1 << i for i in range(8)] + [1 << i | 1 << j for i in range(8) for j in range(i)]
RADIUS = 23

# SimHash of an array of (hash, weight) in the column "shingles".
FINGERPRINT = """
    aggregate(sequence(0, 63), 0L, (bits, i) -> bits | shiftleft(
        IF(aggregate(shingles, 0L, (sum, s) -> sum + IF(getbit(s.hash, i) = 1, s.weight, -s.weight)) > 0, 1L, 0L), i))
"""


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.array().cast("array<string>"))


def over_shingles(tokens: Column, use, size: int = SIZE) -> Column:
    """``use(get)`` at each place where ``size`` tokens start; ``get(k)`` is the k-th of them."""
    starts = lambda t: F.when(F.size(t) >= size, F.sequence(F.lit(0), F.size(t) - size)).otherwise(F.array().cast("array<int>"))
    return let(tokens, lambda t: F.transform(starts(t), lambda i: use(lambda k: F.get(t, i + k))))


def shingle_hashes(tokens: Column, size: int = SIZE) -> Column:
    """The hash of every ``size`` words in a row."""
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return over_shingles(hashed, lambda get: F.xxhash64(*[get(k) for k in range(size)]), size)


def shingle_set(tokens: Column) -> Column:
    """The distinct shingles as structs of ``hash`` and ``weight``; one for fewer than five words."""
    measured = F.transform(tokens, lambda w: F.struct(F.xxhash64(w).alias("h"), F.length(w).cast("long").alias("n")))

    def of(size: int) -> Column:
        def shingle(get):
            hashed = F.xxhash64(*[get(k)["h"] for k in range(size)])
            return F.struct(hashed.alias("hash"), sum((get(k)["n"] for k in range(1, size)), get(0)["n"]).alias("weight"))

        return F.array_distinct(over_shingles(measured, shingle, size))

    return by_length(tokens, of)


def by_length(tokens: Column, of) -> Column:
    """``of(size)`` with the size of the tokens' shingles: their number, five at most."""
    chosen = F.when(F.size(tokens) >= SIZE, of(SIZE))
    for size in range(1, SIZE):
        chosen = chosen.when(F.size(tokens) == size, of(size))
    return chosen


def weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + s["weight"])


def find_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The benchmark items that each document contains, one row for each pair.

    Returns ``doc_id``, ``item_id`` and the closest stretch: ``similarity``, its first
    word ``start`` and number of ``words``. Items of one to four words are found where
    they stand word for word. Items and texts that are null or without words are not
    searched. Rows that share an id count as one document, and items that repeat an id
    and text as one item.
    """
    wanted = items.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col)).alias("tokens")).distinct()
    wanted = materialize(wanted.where(F.size("tokens") > 0), "benchmark-items")
    places = materialize(
        wanted.select(
            F.size("tokens").alias("words"),
            F.posexplode(by_length(F.col("tokens"), lambda size: shingle_hashes(F.col("tokens"), size))).alias("at", "hash"),
        ).distinct(),
        "benchmark-shingles",
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sizes = [row["size"] for row in places.select(F.least("words", F.lit(SIZE)).alias("size")).distinct().collect()]
    hashes = [texts.select("doc_id", F.posexplode(shingle_hashes(words(F.col("text")), size)).alias("place", "hash")) for size in sizes or [SIZE]]
    windows = (
        reduce(DataFrame.unionAll, hashes)
        .join(places, "hash")
        .select("doc_id", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "words")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "words")).alias("windows"))
    )
    windows = materialize(windows, "item-windows")
    laid = (
        texts.join(windows, "doc_id")
        .select("doc_id", words(F.col("text")).alias("tokens"), "windows")
        .select("doc_id", F.explode(let(F.col("tokens"), lambda t: F.transform(
            "windows", lambda w: F.struct(w["start"].alias("start"), F.slice(t, w["start"] + 1, w["words"]).alias("tokens"))
        ))).alias("window"))
        .select("doc_id", "window.start", F.size("window.tokens").alias("words"), shingle_set(F.col("window.tokens")).alias("shingles"))
    )
    laid = materialize(laid.withColumn("fingerprint", F.expr(FINGERPRINT)), "window-fingerprints")
    known = wanted.select("item_id", F.xxhash64("tokens").alias("content"), shingle_set(F.col("tokens")).alias("shingles"))
    known = materialize(known.withColumn("fingerprint", F.expr(FINGERPRINT)), "item-fingerprints")

    blocks = F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.struct(
        b.alias("block"), F.call_function("shiftrightunsigned", F.col("fingerprint"), b * 8).bitwiseAND(F.lit(255)).alias("value")
    ))
    changes = F.explode(F.array(*[F.lit(c) for c in BLOCK_CHANGES])).alias("change")
    nearby = (
        known.select("item_id", "content", "fingerprint", F.inline(blocks))
        .select("*", changes)
        .select("item_id", "content", F.col("fingerprint").alias("item_fingerprint"),
                "block", F.col("value").bitwiseXOR(F.col("change")).alias("value"))
    )
    contents = known.select("content", F.col("shingles").alias("item_shingles")).dropDuplicates(["content"])
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    pairs = laid.select("*", F.inline(blocks)).join(nearby, ["block", "value"]).where(apart <= RADIUS).join(contents, "content")
    shared = weight(F.array_intersect("shingles", "item_shingles"))
    joint = weight(F.col("shingles")) + weight(F.col("item_shingles")) - shared
    return (
        pairs.withColumn("similarity", shared / joint)
        .where(F.col("similarity") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "words")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "best.words")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; rows with a null id stay."""
    found = find_items(docs, items, threshold, id_col, text_col).select(F.col("doc_id").alias("_id")).distinct()
    return unpack(pack(docs, _id=F.col(id_col)).join(materialize(found, "contaminated"), "_id", "left_anti"))
