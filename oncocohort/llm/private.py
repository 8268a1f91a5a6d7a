"""Personal data in texts, from fixed patterns and bootstrapped contexts.

Four kinds are found by their form: e-mail addresses, IP addresses, card numbers and
phone numbers.  They then serve as seeds.  Every identifier-like token has a lexical
pattern: the word before it and the shape of the token itself.  Patterns and tokens
form a graph.  A pattern earns confidence in a kind by the share of its tokens that
are known to be of that kind; a token earns it from its patterns; a few rounds carry
confidence to patterns that no seed has.  Tokens under confident patterns are
reported as well, though their form alone would not give them away.

All work is DataFrame functions.  The graph is added up by pattern and token before it
is joined, and holds one row for each distinct pair.

Rules for odd rows: a null text counts as empty; repeated rows are reported each; an
empty table gives no rows.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import let, row_key, table, text_or_empty

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms of the plain patterns: a match starts where a run starts or the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
CONTEXT_CHARS = 48
ROUNDS = 3
CONFIDENT = 0.9
PRIOR = 1.0
LEAST_TOKENS = 5
SPAN = "array<struct<kind:string,start:int,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """before, value, start and end of each match, from the gaps that the matches leave."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(values)).alias("before"), values.alias("value"))
    empty = F.expr("cast(array() as array<struct<before:string,value:string,start:int,end:int>>)")
    placed = F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda s, m: F.struct(
            (s["at"] + F.length(m["before"]) + F.length(m["value"])).alias("at"),
            F.concat(s["found"], F.array(F.struct(
                m["before"].alias("before"), m["value"].alias("value"),
                (s["at"] + F.length(m["before"])).alias("start"),
                (s["at"] + F.length(m["before"]) + F.length(m["value"])).alias("end")))).alias("found")))["found"]
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                         d.cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def known_spans(text: Column, kind: str) -> Column:
    """Spans of one kind that its fixed pattern finds."""
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _holds(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end")))


def identifiers(text: Column, spans: Column) -> Column:
    """Identifier-like tokens with their lexical pattern and the kind of a span that they overlap."""
    def describe(m: Column, known: Column) -> Column:
        shape = F.translate(F.regexp_replace(F.rtrim(m["value"], F.lit(".,;:)\"'")), "[0-9]", "9"),
                            "bcdefghijklmnopqrstuvwxyz", "a" * 25)
        word = F.lower(F.regexp_extract(F.right(m["before"], F.lit(CONTEXT_CHARS)), r"(\S+)\s+$", 1))
        inside = F.filter(known, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
        return F.struct(F.concat_ws(" ", word, F.regexp_replace(shape, "a+", "a")).alias("pattern"),
                        F.xxhash64(m["value"]).alias("token"), m["start"].alias("start"),
                        (m["start"] + F.length(F.rtrim(m["value"], F.lit(".,;:)\"'")))).alias("end"),
                        F.try_element_at(inside, F.lit(1))["kind"].alias("kind"))
    return let(spans, lambda known: F.transform(matches(text, IDENTIFIER), lambda m: describe(m, known)))


def find_known(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with ``spans`` of all four kinds and the ``tokens`` of each text."""
    found = docs.select(*keep, text_or_empty().alias("_text"))
    found = found.withColumns({f"_{k}": known_spans(F.col("_text"), k) for k in KINDS})
    found = found.withColumn("spans", F.concat(*[F.col(f"_{k}") for k in KINDS]))
    return found.select(*keep, "spans", identifiers(F.col("_text"), F.col("spans")).alias("tokens"))


def confident_patterns(tokens: DataFrame) -> DataFrame:
    """pattern and kind of every pattern that the seeds make confident.

    ``tokens`` has pattern, token and kind, the kind null where none is known.
    """
    graph = cut_lineage(tokens.groupBy("pattern", "token").agg(F.max("kind").alias("seed")))
    shares = [F.max(F.when(F.col("seed") == k, 1.0).otherwise(0.0)).alias(k) for k in KINDS]
    belief = graph.groupBy("token").agg(*shares)
    for _ in range(ROUNDS):
        confidence = cut_lineage(graph.join(belief, "token").groupBy("pattern").agg(
            F.count(F.lit(1)).alias("tokens"),
            *[(F.sum(k) / (F.count(F.lit(1)) + PRIOR)).alias(k) for k in KINDS]))
        belief = graph.join(confidence, "pattern").groupBy("token").agg(
            *[F.greatest(F.max(k), F.max(F.when(F.col("seed") == k, 1.0).otherwise(0.0))).alias(k) for k in KINDS])
    best = F.greatest(*KINDS)
    kind = reduce(lambda other, k: F.when(F.col(k) == best, F.lit(k)).otherwise(other), reversed(KINDS), F.lit(None))
    return confidence.filter((best >= CONFIDENT) & (F.col("tokens") >= LEAST_TOKENS)).select(
        "pattern", kind.alias("kind"))


def discovered_spans(found: DataFrame, *key: str) -> DataFrame:
    """The columns ``key`` with ``more``, the spans that only their context gives away."""
    tokens = found.select(*key, F.inline("tokens"))
    patterns = confident_patterns(tokens.select("pattern", "token", "kind"))
    return (tokens.filter(F.col("kind").isNull()).drop("kind").join(patterns, "pattern").groupBy(*key)
            .agg(F.array_distinct(F.collect_list(F.struct("kind", "start", "end"))).cast(SPAN).alias("more")))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by kind and then start."""
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans give one mask."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, m: Column) -> Column:
        piece = F.concat(F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit("["), F.upper(m["kind"]), F.lit("]"))
        return F.struct(F.greatest(s["at"], m["end"]).alias("at"),
                        F.concat(s["out"], F.when(m["start"] >= s["at"], piece).otherwise("")).alias("out"))

    done = F.aggregate(F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))), start, step)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = cut_lineage(find_known(docs, "doc_id").withColumn("row", F.monotonically_increasing_id()))
    more = F.coalesce("more", F.expr(f"cast(array() as {SPAN})"))
    counts = [_count(k).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.join(discovered_spans(found, "row"), "row", "left").select(
        "doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.concat("spans", more)).alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with all personal data masked and n_chars brought up to date.

    Every other column is kept as it is, whatever its name.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = docs.select(whole, *[k.alias(n) for k, n in zip(row_key("doc_id", "text"), ("id", "hash"))])
    found = cut_lineage(find_known(keyed.select("id", "hash", "doc.text"), "id", "hash").filter(F.size("tokens") > 0))
    text = F.coalesce("doc.text", F.lit(""))
    spans = F.concat(*[known_spans(text, k) for k in KINDS], F.coalesce("more", F.expr(f"cast(array() as {SPAN})")))
    clean = keyed.join(discovered_spans(found, "id", "hash"), ["id", "hash"], "left").select("doc", spans.alias("spans"))
    clean = clean.select("doc", F.when(F.col("doc.text").isNotNull(), masked(text, F.col("spans"))).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])
