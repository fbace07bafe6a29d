"""Removal of runs of lines that an earlier document, or the same one, already holds.

Lines end at a line break or after a sentence, since web text often keeps a whole page on one line.
From every line the shortest run with enough words is hashed, and so is the shortest one up to it.  Any
longer run that two places share is covered by such runs, and all of them are shared too; so a hash's first
place is the original, and every other place of it is removed, whichever texts hold the rest.
Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.expressions import let, row_key
from tableferry.llm.storage import stored

LINE_ENDS = ("\n", ". ", "! ", "? ")
_CUT = "\uE000"
LEAST_WORDS = 25


def _marked(text: Column) -> Column:
    for end in LINE_ENDS:
        text = F.replace(text, F.lit(end), F.lit(end + _CUT))
    return text


def lines(text: Column) -> Column:
    """The lines of a text; joined without anything between them they are the text again."""
    text = F.coalesce(text, F.lit(""))
    # Cutting at a marked place is much faster than looking behind every place; a text that holds the mark needs that.
    return F.when(F.contains(text, F.lit(_CUT)), F.split(text, r"(?<=\n)|(?<=[.!?] )")).otherwise(F.split(_marked(text), _CUT))


def _count_lines(text: Column) -> Column:
    """The number of ``lines``, without cutting most texts."""
    marks = (F.octet_length(_marked(text)) - F.octet_length(text)) / len(_CUT.encode())
    return F.when(F.contains(text, F.lit(_CUT)), F.size(lines(text))).otherwise(marks.cast("int") + 1)


def _sums(numbers: Column) -> Column:
    """Running sums of an array, over spans that double with each step."""
    steps = F.sequence(F.lit(0), F.greatest(F.ceil(F.log2(F.size(numbers))).cast("int") - 1, F.lit(0)))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(
        sums, lambda x, k: x + F.coalesce(F.get(sums, k - F.call_function("shiftleft", F.lit(1), step)), F.lit(0))))


def _least_places(words: Column, least_words: int) -> Column:
    """First and last line, in one number, of the runs that fall short without their first or their last line.

    ``words`` holds the words of every line, at least 1 and at most ``least_words``, as more make no difference.
    """
    def places(line_of: Column, ends: Column) -> Column:
        place = lambda first, last: F.shiftleft(first.cast("long"), 32) + last
        onward = F.transform(ends, lambda end, k: place(k, F.get(line_of, end - F.get(words, k) + (least_words - 1))))
        back = F.transform(ends, lambda end, k: place(F.get(line_of, end - least_words), k))
        return F.array_compact(F.array_distinct(F.concat(onward, back)))

    line_of_word = F.flatten(F.transform(words, lambda n, k: F.array_repeat(k, n)))
    return let(line_of_word, lambda line_of: let(_sums(words), lambda ends: places(line_of, ends)))


def _least_runs(text: Column, least_words: int) -> Column:
    """The least runs of a text's lines, sorted by hash and place.

    ``again`` tells that an earlier run of the same text equals this one.
    """
    def runs(trimmed: Column) -> Column:
        words = F.transform(trimmed, lambda t: F.least(
            F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" "), F.lit(""))) + 1, F.lit(least_words)))
        return let(F.transform(trimmed, lambda t: F.xxhash64(t)), lambda hashes: F.transform(
            let(words, lambda w: _least_places(w, least_words)), lambda place: run(hashes, place)))

    def run(hashes: Column, place: Column) -> Column:
        first, last = F.shiftright(place, 32).cast("int"), place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        return F.struct(F.xxhash64(F.slice(hashes, first + 1, last - first + 1)).alias("hash"), first.alias("first"), last.alias("last"))

    # Equal lines have equal counts, whatever white space ends them.
    found = let(F.transform(lines(text), lambda line: F.rtrim(line, F.lit("\r\n "))), runs)
    return let(F.sort_array(found), lambda all_: F.transform(all_, lambda x, k: F.struct(
        x["hash"].alias("hash"), x["first"].alias("first"), x["last"].alias("last"),
        ((k > 0) & (F.get(all_, k - 1)["hash"] == x["hash"])).alias("again"))))


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The runs to remove from ``docs`` (doc_id, text), apart from each other: row key, first and last line (from 0)."""
    # A text is hashed and searched once, not again for each of its runs or to see whether it has any.
    searched = docs.select(row_key("doc_id", "text").alias("row"), "doc_id", _least_runs(F.col("text"), least_words).alias("runs"))
    marks = stored(searched.select("row", "doc_id", F.explode_outer("runs").alias("run")).where("run is not null")
                   .select("row", "doc_id", "run.*"), "runs")
    # Only a run's first place in a text is matched with other texts.
    leading = marks.where("not again").drop("again")
    first = leading.groupBy("hash").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("final")).where("original != final").drop("final")
    across = leading.join(first, "hash").where("not (doc_id <=> original)")
    found = marks.where("again").select("row", "first", "last").unionByName(across.select("row", "first", "last"))
    ordered = Window.partitionBy("row").orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("apart", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("group", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("group"))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, report: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with later copies of repeated runs cut from ``text``.

    A run is removed if it has at least ``least_words`` words and equals one of a smaller doc_id, or an
    earlier one of the same text; the first copy stays.  All such runs are found, single lines included.
    No row is dropped: a text that repeats others altogether becomes empty.  Null and empty texts stay as they are.
    Rows that share a doc_id do not count as copies of each other; repeated rows are cut alike.
    With ``report``, the columns n_lines and n_removed follow.
    """
    runs = (repeated_runs(docs, least_words).groupBy(F.col("row").alias("_row"))
            .agg(F.collect_set(F.struct("first", "last")).alias("_runs"), F.sum(F.col("last") - F.col("first") + 1).cast("int").alias("_gone")))
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), row_key("doc_id", "text").alias("_key"))
    cut = whole.join(runs, F.col("_key") == F.col("_row"), "left")
    text = F.col("_doc.text")
    keep = F.filter(lines(text), lambda line, k: ~F.exists("_runs", lambda r: k.between(r["first"], r["last"])))
    out = [F.when(F.col("_runs").isNull(), text).otherwise(F.array_join(keep, "")).alias("text") if c == "text"
           else F.col("_doc")[c].alias(c) for c in docs.columns]
    if report:
        out += [F.when(F.length(text) > 0, _count_lines(text)).otherwise(0).alias("n_lines"),
                F.coalesce("_gone", F.lit(0)).alias("n_removed")]
    return cut.select(*out)
