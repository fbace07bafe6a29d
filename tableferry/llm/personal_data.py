"""Personal data in text: patterns with checks, and terms that give a protected person away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.  Each distinct
value is a protected entity.  Words that stand near an entity can reveal it even where the value is
cut out: how strongly is estimated from the whole corpus, as the information (in bits) that a word
gives about the entity.  Words above the limits are spans of their own: those that almost always
mean one entity are removed, weaker ones are generalised.  Everything is expressed in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.expressions import row_key
from tableferry.llm.storage import stored

# Possessive repeats and the look-behinds keep the matches of the plain patterns
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   [0-9]([\x20-]?[0-9])+                                 \+[0-9][\x20().0-9-]+[0-9]
# and read long runs of one kind of character once, without recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "text like '%@%.%'", "ip": r"text rlike '[0-9][.][0-9]'", "card": "text rlike '[0-9][ -]?[0-9]'", "phone": "text like '%+%'"}
NEAR = 80
CONTEXTS = 3
BITS = 3.0
GENERALISE, REMOVE = 0.5, 0.9
TERM = r"\p{L}{4,}"


def _valid() -> Column:
    """Whether a match of ``kind`` is what it looks like."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    count = F.length(digits)
    luhn = F.aggregate(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), F.lit(0), lambda total, k: total + _luhn(
        F.substring(digits, count - k + 1, F.lit(1)).try_cast("int"), k))
    parts = F.forall(F.split("value", r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False))
                     | (F.length(F.ltrim(p, F.lit("0"))) == 0))
    return (F.when(F.col("kind") == "ip", parts)
            .when(F.col("kind") == "card", F.when(count.between(13, 19), luhn % 10 == 0).otherwise(False))
            .when(F.col("kind") == "phone", count.between(9, 15)).otherwise(True))


def _luhn(digit: Column, place: Column) -> Column:
    twice = F.when(place % 2 == 0, digit * 2).otherwise(digit)
    return F.when(twice > 9, twice - 9).otherwise(twice)


def base_spans(docs: DataFrame) -> DataFrame:
    """Valid matches in ``docs`` (row, text): row, text_key, kind, start, end (code points, end exclusive), value, context."""
    cuts = [F.when(F.expr(HINTS[k]), F.struct(F.lit(k).alias("kind"), F.split("text", F.lit(p), -1).alias("gaps"),
                                              F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("values"))) for k, p in PATTERNS.items()]
    one = docs.select("row", F.xxhash64("text").alias("text_key"), F.explode(F.array(*cuts)).alias("cut")).where("size(cut.values) > 0")
    found = (one.select("row", "text_key", F.col("cut.kind").alias("kind"), F.col("cut.gaps").alias("gaps"), F.posexplode("cut.values").alias("n", "value"))
             .select("row", "text_key", "kind", "n", F.length(F.get("gaps", F.col("n"))).alias("gap"), "value", F.concat_ws(
                 " ", F.right(F.get("gaps", F.col("n")), F.lit(NEAR)), F.left(F.get("gaps", F.col("n") + 1), F.lit(NEAR))).alias("context")))
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("n"))
    placed = found.dropDuplicates(["row", "kind", "n"]).withColumn("end", end.cast("long"))
    return (placed.withColumn("start", F.col("end") - F.length("value")).where(_valid())
            .select("row", "text_key", "kind", "start", "end", "value", "context"))


def revealing_terms(docs: DataFrame, spans: DataFrame, contexts: int = CONTEXTS, bits: float = BITS) -> DataFrame:
    """Words of ``docs`` that give a protected entity away: term, entity, chance, information, action.

    ``chance`` is the share of the word's texts that hold the entity next to it; ``information`` is the
    logarithm (base 2) of its ratio to the entity's share of all texts.  Only words seen next to the entity
    in at least ``contexts`` different texts are judged; copies of a text count once.
    """
    # Surroundings are gathered per text first, so that a word counts once for each text.
    near = (spans.groupBy("text_key", F.concat_ws(":", "kind", F.lower("value")).alias("entity")).agg(F.collect_set("context").alias("around"))
            .select("entity", F.explode(F.array_distinct(F.flatten(F.transform(
                "around", lambda x: F.regexp_extract_all(F.lower(x), F.lit(TERM), F.lit(0)))))).alias("term")))
    pairs = near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= contexts)
    pairs = stored(pairs, "near-terms")
    # Each text counts once; its words are added up before they meet the pairs, so one row per word is joined.
    words = docs.select("text").distinct().select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    held = words.groupBy("term").agg(F.count(F.lit(1)).alias("texts")).join(pairs.select("term").distinct(), "term")
    total = docs.agg(F.count(F.lit(1))).first()[0]
    known = spans.groupBy(F.concat_ws(":", "kind", F.lower("value")).alias("entity")).agg(F.approx_count_distinct("row").alias("holding"))
    chance = F.least(F.lit(1.0), F.col("together") / F.col("texts"))
    return (pairs.join(held, "term").join(known, "entity").withColumn("chance", chance)
            .withColumn("information", F.log2(F.col("chance") * total / F.col("holding")))
            .where((F.col("chance") >= GENERALISE) & (F.col("information") >= bits))
            .select("term", "entity", "chance", "information", F.when(F.col("chance") >= REMOVE, "remove").otherwise("generalise").alias("action")))


def find_personal_data(docs: DataFrame, contexts: int = CONTEXTS, bits: float = BITS) -> DataFrame:
    """All spans of ``docs`` (doc_id, text), one row each: row, kind, start, end, value, action.

    ``row`` is the hash of doc_id and text that row_key gives; kinds are email, ip, card, phone and
    term.  Places count code points; ``end`` is exclusive.  Repeated rows have their spans once.
    """
    keyed = docs.select(row_key("doc_id", "text").alias("row"), "text").where("text is not null")
    base = stored(base_spans(keyed), "spans")
    terms = stored(revealing_terms(keyed, base, contexts, bits).groupBy("term").agg(F.max("action").alias("action")), "terms")
    word = F.split(F.lower("text"), r"[^\p{L}]+")
    holding = keyed.select("row", F.explode(F.array_distinct(word)).alias("term")).join(terms, "term").distinct()
    hits = keyed.join(holding, "row").dropDuplicates(["row", "term"])
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})"), F.col("term"), F.lit(r"(?!\p{L})"))
    cut = hits.select("row", "term", "action", F.split("text", pattern, -1).alias("gaps"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("values"))
    placed = cut.select("row", "term", "action", "gaps", F.posexplode("values").alias("n", "value")).select(
        "row", "term", "action", "n", "value", F.length(F.get("gaps", F.col("n"))).alias("gap"))
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "term").orderBy("n"))
    found = placed.withColumn("end", end.cast("long")).select(
        "row", F.lit("term").alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end", "value", "action")
    return base.select("row", "kind", "start", "end", "value", F.lit("remove").alias("action")).unionByName(found)


def personal_data_report(docs: DataFrame, contexts: int = CONTEXTS, bits: float = BITS, text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, counts per kind, base_sha256, spans.

    n_email, n_ip, n_card, n_phone and n_term count the spans.  ``spans`` lists all as
    kind:start:end, by kind in that order, then by start, joined by commas; ``base_sha256`` is the hash of
    the list without terms.  A null or empty text has none.  With ``text``, the sanitised text follows:
    removed spans become [kind], generalised ones [word].  Where spans overlap, the first one counts.
    """
    kinds = [*PATTERNS, "term"]
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    spans = (find_personal_data(docs, contexts, bits).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        order.alias("order"), "start", "end", "kind", "action"))).alias("all")))
    joined = docs.select("doc_id", "text", row_key("doc_id", "text").alias("_key")).join(spans, F.col("_key") == F.col("row"), "left")
    found = F.coalesce("all", F.expr("array()").cast(spans.schema["all"].dataType))
    listed = lambda part: F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    out = joined.select("doc_id", *[(F.size(found) - F.size(F.array_remove(found["kind"], k))).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(listed(F.filter(found, lambda s: s["kind"] != "term")), 256).alias("base_sha256"), listed(found).alias("spans"),
                        *([_sanitised(found).alias("text")] if text else []))
    return out


def _sanitised(found: Column) -> Column:
    placed = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(
        s["action"] == "remove", F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("[word]").alias("sign"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    rest = lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))
    return F.aggregate(placed, start, lambda made, s: F.when(s["start"] < made["at"], made).otherwise(F.struct(
        s["end"].alias("at"), F.concat(made["text"], rest(made["at"], s["start"]), s["sign"]).alias("text"))),
        lambda made: F.concat(made["text"], rest(made["at"], F.length("text").cast("long"))))
