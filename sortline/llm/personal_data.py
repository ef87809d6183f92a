"""Personal data by bootstrapped contextual extraction.

Well-formed e-mail addresses, IP addresses, card and phone numbers are seeds. The words
around them are patterns; other identifiers in the same surroundings are candidates.
Patterns and candidates form a graph: a pattern scores by the share of its identifiers
that are known to be of a kind, a candidate by the patterns it stands in. A few rounds
spread the scores, and candidates of high confidence are reported beside the seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortline.llm.rows import let
from sortline.session import materialize

# Possessive forms that match what the plain ones below do, in time linear in the text.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
AT = r"(?: at | ?[\[({] ?at ?[\])}] ?)"
DOT = r"(?: dot | ?[\[({] ?dot ?[\])}] ?|\.)"
# Anything else that may identify someone, if its surroundings say so.
OTHER = "(?i)" + "|".join([
    # Addresses without a full domain, or spelled out: jane@localhost, jane at example dot org.
    rf"(?<![\w.%+-])[\w.%+-]++(?:@[\w-]++|{AT}[\w-]++(?:{DOT}[\w-]++)++)",
    # Groups of digits, five or more in all: 555 123 4567, (0301) 23-45.
    r"(?<![\w.@+-])[(+]?[0-9](?:[\x20()./-]{0,2}+[0-9]){4,}+(?![\w@])",
    # Tokens with five digits: AB-12345.
    r"(?<![\w.@+-])(?=(?:[^\s0-9]*+[0-9]){5})\w[\w.@+-]*+(?<![.+-])",
])

ROUNDS = 3
LEAST_SEEDS = 5
CONFIDENCE = 0.9

SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def spans(text: Column, pattern: str) -> Column:
    """All matches with their place in code points, and up to 60 characters on either side.

    The text between the matches gives the places: each starts where the pieces and
    matches before it end.
    """
    def place(pieces: Column, found: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(pieces, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(
                start.alias("start"), end.alias("end"), F.get(found, i).alias("value"),
                F.right(F.get(pieces, i), F.lit(60)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(60)).alias("after"),
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        every = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(every, none, add, lambda state: state["spans"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(matches, lambda found: let(F.split(text, pattern, -1), lambda pieces: place(pieces, found)))


def luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def well_formed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False))
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def seed_spans(text: Column) -> Column:
    """The well-formed identifiers, by kind and then place."""
    def of(kind: str) -> Column:
        good = F.filter(spans(text, PATTERNS[kind]), lambda s: well_formed(kind, s["value"]))
        return F.transform(good, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span")))

    return F.concat(*[of(kind) for kind in KINDS])


def contexts(span: Column) -> Column:
    """Lexical patterns of a span: two words before it, and one word on either side."""
    before = F.regexp_extract_all(F.lower(span["before"]), F.lit(r"[\p{L}\p{N}]+|[:=#]"), F.lit(0))
    after = F.regexp_extract_all(F.lower(span["after"]), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    two = F.array_join(F.slice(before, -2, 2), " ")
    return F.array(
        F.when(F.size(before) >= 2, F.concat(two, F.lit(" _"))),
        F.when((F.size(before) >= 1) & (F.size(after) >= 1), F.concat(F.element_at(before, -1), F.lit(" _ "), F.get(after, F.lit(0)))),
    )


def score_candidates(uses: DataFrame) -> DataFrame:
    """``kind`` and ``confidence`` of candidate values, from the graph of patterns and values.

    ``uses`` has ``pattern``, ``value`` and, for seeds, ``kind``. A pattern needs at least
    five different values known to be of a kind. Each round scores patterns by their known
    share of values and then values by the mean of those patterns, seeds staying certain.
    Patterns without enough known values say nothing about a value, for or against it.
    """
    edges = materialize(uses.distinct(), "pattern-uses")
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("values"))
    seeds = edges.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("confidence")).distinct()
    links = materialize(edges.select("pattern", "value").distinct().join(sizes, "pattern"), "pattern-links")
    known = seeds
    for _ in range(ROUNDS):
        scored = (
            links.join(known, "value")
            .groupBy("pattern", "kind", "values")
            .agg(F.sum("confidence").alias("sum"), F.count_if(F.col("confidence") >= CONFIDENCE).alias("sure"))
            .where(F.col("sure") >= LEAST_SEEDS)
            .groupBy("pattern")
            .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("sum") / F.col("values")).otherwise(0.0)).alias(kind) for kind in KINDS])
        )
        found = (
            links.join(scored, "pattern")
            .groupBy("value")
            .agg(*[F.avg(kind).alias(kind) for kind in KINDS])
            .unpivot("value", KINDS, "kind", "confidence")
            .where("confidence > 0")
            .join(seeds.select("value"), "value", "left_anti")
        )
        known = materialize(seeds.unionByName(found), "pattern-scores")
    return known


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``found`` of every document.

    Both are arrays of ``kind``, ``start`` and ``end`` in code points, ordered by kind and
    start: the well-formed identifiers, and those that their surroundings give away. The
    latter never overlap the former. A null text counts as empty. Documents with the same
    text have the same spans, also if they repeat an id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), seed_spans(text).alias("seeds"), spans(text, OTHER).alias("others")
    )
    apart = lambda s: ~F.exists("seeds", lambda seed: (seed["span"]["start"] < s["end"]) & (s["start"] < seed["span"]["end"]))
    read = materialize(read.withColumn("others", F.filter("others", apart)), "identifiers")
    seeds = read.select(F.explode("seeds").alias("seed")).select("seed.kind", F.col("seed.span").alias("span"))
    others = read.select("doc_id", "text_hash", F.explode("others").alias("span"))
    uses = seeds.unionByName(others.select(F.lit(None).cast("string").alias("kind"), "span"))
    uses = uses.select("kind", "span.value", F.explode(contexts(F.col("span"))).alias("pattern")).where("pattern IS NOT NULL")
    sure = score_candidates(uses).where(F.col("confidence") >= CONFIDENCE)
    best = sure.groupBy("value").agg(F.max(F.struct("confidence", "kind")).alias("best")).select("value", "best.kind")
    found = (
        others.select("doc_id", "text_hash", "span.*")
        .join(best, "value")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("found"))
        .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "found")
    )
    found = materialize(found, "found-identifiers")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    base = F.transform("seeds", lambda s: F.struct(s["kind"], s["span"]["start"].alias("start"), s["span"]["end"].alias("end")))
    return read.join(found, same, "left").select(
        "doc_id", base.alias("base"), F.array_sort(F.coalesce("found", F.array().cast("array<struct<kind:string,start:int,end:int>>"))).alias("found")
    )
