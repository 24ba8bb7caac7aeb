"""Personal data in texts, and terms that give it away.

Mail addresses, network addresses, card and phone numbers are found by their
form. Hiding them is not enough when a term beside them says as much: a nickname
that only ever appears with one phone number stands for that number. The corpus
tells which terms do. For an entity c and a term t near it,

    disclosure = PMI(c, t) / IC(c) = log(P(t near c) / P(t)) / log(1 / P(c))

is the share of what there is to know about c that t reveals: 0 if they are
independent, 1 if t appears with c and nowhere else. It is measured twice, among
the surroundings of all entities and among all documents, and the lower value
counts: a term gives nothing away if it is usual in either. Terms above a
threshold are generalised, terms above a higher one removed, in every document.

Near copies of one text have one vote together, so copies, edited or not, prove
nothing, while a signature under unrelated texts does. Copies are told by their
whole texts, through MinHash. All of it runs on built-in functions. A null text
is empty, very long texts are searched whole. Documents may share a doc_id or have
none; each keeps its own spans, and repeated rows have one vote. Other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.components import components
from ratewatch.llm.spans import occurrences
from ratewatch.sources.storage import durable, sent_if_small

# Matches begin where the last one ended or where no earlier character could
# belong to them; with possessive repeats, a long run is then read only once.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TERM = r"[\p{L}\p{N}]{3,}"
#: How many terms on each side of an entity are near it, and the characters
#: looked at for them.
NEAR, AROUND = 8, 240
#: Texts are near copies if all minima of a band agree: with 8 bands of 3, nearly
#: always if they share 7 of 10 word triples, seldom if they share 2 of 10.
BANDS, MINIMA = 8, 3


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, k: F.when(k % 2 == 1, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int")))
        .otherwise(d.cast("int")),
    )
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def holds(kind: Column, match: Column) -> Column:
    """Whether a match is what its form suggests."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", match.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(kind.isNotNull())
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """Rows (row, doc_id, kind, start, end, match, before, after) of all that has
    and keeps the form of personal data; a document without any has one row
    without kind."""
    found = occurrences(docs, FORMS, AROUND)
    good = holds(F.col("kind"), F.col("match"))
    return found.withColumn("kind", F.when(good, F.col("kind")))


def disclosure(total: int, holders: Column) -> Column:
    """What a term discloses of an entity that was `seen` in so many different
    texts, `together` of them with the term near it, if `holders` of `total`
    places hold the term."""
    share = (F.col("together") / F.col("seen")) / (holders / total)
    return F.log(share) / F.log(F.greatest(total / F.col("seen"), F.lit(1.0 + 1e-9)))


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id) for documents with near copies, where text_id is the
    smallest doc_id among them; documents that have it themselves are left out.

    The hashes of a text's word triples are put in several random orders by
    flipping bits. Two texts agree on the first of an order about as often as
    they share triples."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))
    triple = lambda word, k: F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2))
    first = lambda flip: F.array_min(F.transform("triples", lambda h: h.bitwiseXOR(F.lit(flip))))
    flips = random.Random(0)
    bands = [
        F.xxhash64(F.lit(band), *(first(flips.getrandbits(63)) for _ in range(MINIMA)))
        for band in range(BANDS)
    ]
    held = durable(
        docs.select("doc_id", words.alias("words"))
        .select("doc_id", F.transform("words", triple).alias("triples"))
        .select("doc_id", F.explode(F.array(*bands)).alias("band"))
    )
    least = held.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("texts"))
    links = held.join(least.where("texts > 1"), "band").select(F.col("doc_id").alias("high"), "low")
    return components(links).toDF("doc_id", "text_id")


def disclosing_terms(
    docs: DataFrame, found: DataFrame, support: int = 3, threshold: float = 0.6, remove: float = 0.9
) -> DataFrame:
    """(doc_id, term, removed) for every document that holds a term which was
    seen near one entity in at least `support` different texts and discloses at
    least `threshold` of it."""
    terms_of = lambda side: F.regexp_extract_all(F.lower(side), F.lit(TERM), F.lit(0))
    mention = durable(
        found.where("kind is not null").select(
            "doc_id",
            F.xxhash64("kind", F.lower("match")).alias("entity"),
            F.array_distinct(
                F.concat(
                    F.slice(F.reverse(terms_of("before")), 1, NEAR), F.slice(terms_of("after"), 1, NEAR)
                )
            ).alias("terms"),
        )
    )
    # Only entities in enough documents can have enough texts.
    frequent = (
        mention.select("entity", "doc_id").distinct().groupBy("entity").count().where(F.col("count") >= support)
    )
    compared = durable(mention.join(frequent, "entity", "left_semi").select("doc_id").distinct())
    copies = near_copies(docs.join(sent_if_small(compared), "doc_id", "left_semi"))
    seen = durable(
        mention.join(copies, "doc_id", "left").select(
            "entity", F.coalesce("text_id", "doc_id").alias("text_id"), "terms"
        )
    )
    texts = seen.select("entity", "text_id").distinct()
    together = (
        seen.select("entity", "text_id", F.explode("terms").alias("term"))
        .distinct()
        .groupBy("entity", "term")
        .agg(F.count("*").alias("together"))
    )
    near_any = together.groupBy("term").agg(F.sum("together").alias("near"))
    pairs = durable(
        together.where(F.col("together") >= support)
        .join(texts.groupBy("entity").agg(F.count("*").alias("seen")), "entity")
        .join(near_any, "term")
        .withColumn("among_entities", disclosure(texts.count(), F.col("near")))
        .where(F.col("among_entities") >= threshold)
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    held = durable(
        docs.select("doc_id", F.explode(words).alias("term")).join(
            sent_if_small(durable(pairs.select("term").distinct())), "term", "left_semi"
        )
    )
    terms = (
        pairs.join(held.groupBy("term").agg(F.count("*").alias("holders")), "term")
        .groupBy("term")
        .agg(
            F.max(F.least("among_entities", disclosure(docs.count(), F.col("holders")))).alias("disclosure")
        )
        .where(F.col("disclosure") >= threshold)
        .select("term", (F.col("disclosure") >= remove).alias("removed"))
    )
    return held.join(sent_if_small(durable(terms)), "term").distinct()


def private_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and `spans`, an array of (kind, start, end,
    rank, put): rank is the order of the kinds, with `term` the last, and `put`
    what belongs in the span's place."""
    # Documents that share a doc_id are told apart by their texts.
    named = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id")
    docs = docs.select(named, "text")
    found = durable(personal_data(docs))
    kinds = F.array(*map(F.lit, [*FORMS, "term"]))
    span = lambda put: F.struct(
        "kind",
        F.col("start").cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        F.array_position(kinds, F.col("kind")).alias("rank"),
        put.alias("put"),
    )
    by_form = F.when(F.col("kind").isNotNull(), span(F.concat(F.lit("["), F.upper("kind"), F.lit("]"))))
    formal = found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.collect_list(by_form).alias("spans")
    )
    terms = durable(disclosing_terms(docs, found))
    per_doc = durable(
        terms.groupBy("doc_id").agg(F.array_join(F.collect_set("term"), "|").alias("any"))
    )
    holding = docs.select("doc_id", "text").join(sent_if_small(per_doc), "doc_id")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("any"), F.lit(r")(?![\p{L}\p{N}])"))
    placed = occurrences(holding, {"term": pattern}).withColumn("term", F.lower("match"))
    put = F.when(F.col("removed"), "").otherwise("[TERM]")
    by_term = (
        placed.join(terms, ["doc_id", "term"])
        .select("doc_id", span(put).alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("more"))
    )
    return formal.join(by_term, "doc_id", "left").select(
        "doc_id.doc_id", F.concat("spans", F.coalesce("more", F.array())).alias("spans")
    )
