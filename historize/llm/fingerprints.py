"""Document fingerprints by winnowing.

A text's characters are hashed in runs of ``run_chars``.  Of every ``window``
consecutive run hashes the least is chosen, the rightmost if several are equal, and
kept with its position.  Any stretch of ``run_chars`` + ``window`` - 1 characters that
two texts share therefore leaves a common hash in both fingerprints, in any script and
with or without spaces.

Everything is a DataFrame expression: hash and position share one number, so that
the minimum of the numbers is the rightmost minimum of the hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST = 2**31 - 1


def with_fingerprint(
    df: DataFrame, text: str, name: str, run_chars: int = 10, window: int = 16
) -> DataFrame:
    """Add column ``name``, the fingerprint of column ``text``, to the rows of ``df``.

    A fingerprint is an array of numbers in order of position; ``hashes`` and
    ``positions`` take it apart.  White space counts as one space between words and
    as nothing at the ends.  A text shorter than a run has one hash; a null text or
    one of white space has an empty fingerprint.
    """
    spaced = F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))

    def runs(coded: Column) -> Column:
        def run(i: Column) -> Column:
            found = F.hash(F.substring(coded, 4 * i + 1, F.lit(4 * run_chars)))
            return F.shiftleft(found.cast("long"), 32) + (_LAST - i)

        last = F.greatest((F.length(coded) / 4).cast("int") - run_chars, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), run)

    # Four bytes a character, so that a run is found without reading the text before it.
    # As the item of an array the text is coded once, not again for every run.
    coded = F.filter(F.array(F.encode(spaced, "UTF-32")), lambda x: F.length(x) > 0)
    df = df.withColumn(name, F.flatten(F.transform(coded, runs)))
    reach = 1
    while reach < window:  # each minimum reaches over up to twice as many runs
        step = min(reach, window - reach)
        ahead = F.lit(step)
        df = df.withColumn(name, F.transform(name, lambda x, i: F.least(x, F.get(name, i + ahead))))
        reach += step
    windows = F.greatest(F.size(name) - (window - 1), F.lit(1))
    return df.withColumn(name, F.array_distinct(F.slice(name, 1, windows)))


def hashes(fingerprint: str | Column) -> Column:
    return F.transform(fingerprint, lambda x: F.shiftright(x, 32).cast("int"))


def positions(fingerprint: str | Column) -> Column:
    """The first character of each chosen run, counted from 0."""
    return F.transform(fingerprint, lambda x: (_LAST - x.bitwiseAND(_LAST)).cast("int"))


def likeness(left: str, right: str) -> Column:
    """Shared hashes among all hashes of two arrays of hashes; two empty ones are alike."""
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(
        F.size(F.array_intersect(left, right)) / F.greatest(F.size(F.array_union(left, right)), F.lit(1))
    )


def with_next(
    docs: DataFrame, prepare: Callable[[DataFrame], DataFrame], columns: list[str], rows: int = 500
) -> DataFrame:
    """Add ``next_<column>`` of the next row by doc_id; after the last comes the first.

    Takes doc_id and text.  ``prepare`` makes ``columns`` from rows of ``docs``.  Rows are ordered within ranges
    of doc_id that hold about ``rows`` rows each, so no task sorts more than that
    where ids are spread evenly.  The last row of a range takes its values from the
    first row of the next one.  Rows that share a doc_id are ordered by a hash.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * rows // max(count, 1))
    place = F.coalesce(F.expr(f"(doc_id - {low or 0}L) div {width}L"), F.lit(-1).cast("long"))
    docs = docs.withColumn("range", place)
    order = [F.col("doc_id"), F.xxhash64("text")]

    least = docs.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    ranges = Window.orderBy("range")  # one row per range
    after = F.coalesce(F.lead("doc_id").over(ranges), F.first("doc_id").over(ranges))
    least = least.select(F.col("range").alias("ends"), after.alias("doc_id"))
    firsts = prepare(docs.drop("range").join(least, "doc_id")).groupBy(F.col("ends").alias("range"))
    firsts = firsts.agg(F.min_by(F.struct(*columns), order[1]).alias("first"))

    inside = Window.partitionBy("range").orderBy(*order)
    # Dealt before they are prepared, so that only the rows themselves are moved.
    following = prepare(docs.repartition("range")).select(
        "*",
        F.lead("doc_id").over(inside).isNull().alias("last"),
        *[F.lead(c).over(inside).alias(f"next_{c}") for c in columns],
    )
    return following.join(firsts, "range", "left").withColumns(
        {f"next_{c}": F.when(F.col("last"), F.col(f"first.{c}")).otherwise(F.col(f"next_{c}")) for c in columns}
    ).drop("range", "last", "first")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and a half-replaced copy of it.

    In the copy, the last half of the characters gives way to as many from the
    beginning of the next document.  Returns per row doc_id, n_chars, edited (the
    copy), hashes and edited_hashes, and how alike the text is to the copy
    (near_edited) and to the next document (near_next).  A null text is empty.
    Other columns are ignored.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        return with_fingerprint(rows, "text", "hashes").withColumn("hashes", hashes("hashes"))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = with_next(texts, prepared, ["text", "hashes"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = placed.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
        "hashes",
        "next_hashes",
    )
    edited = with_fingerprint(edited, "edited", "edited_hashes")
    return edited.withColumn("edited_hashes", hashes("edited_hashes")).select(
        "doc_id",
        "n_chars",
        "edited",
        "hashes",
        "edited_hashes",
        likeness("hashes", "edited_hashes").alias("near_edited"),
        likeness("hashes", "next_hashes").alias("near_next"),
    )
