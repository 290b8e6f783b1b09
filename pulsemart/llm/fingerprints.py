"""Document fingerprints from closed syncmers, and how alike neighbouring documents are.

A text is a row of pieces, runs of up to eight characters other than white space that start anew with
each word. Three pieces in a row are an anchor if the smallest of their codes lies at an edge. That
depends on nothing outside them, so an edit changes only the anchors that it touches. A fingerprint
keeps every distinct anchor in the order of the text, so it covers the whole text, however long, and
two fingerprints can be matched position by position. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.llm.tables import documents

PIECE = r"\S{1,8}"
#: Stands before the first piece and after the last, so that one piece is enough for an anchor.
EDGE = 42
#: Rows without an id come before all others.
NO_ID = -(1 << 63)


def _with(value: Column, body) -> Column:
    """Use a value several times but compute it once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """The fingerprint of a text as an array of codes; an empty or blank text has none."""
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda x: F.hash(x))
    edge = F.array(F.lit(EDGE))

    def closed(codes: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            middle, last = F.get(codes, i + 1), F.get(codes, i + 2)
            return F.when(middle >= F.least(first, last), F.hash(first, middle, last))

        return F.array_distinct(F.array_compact(F.transform(F.slice(codes, F.lit(1), F.size(codes) - 2), anchor)))

    return _with(F.concat(edge, pieces, edge), closed)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two texts' anchors. Two empty fingerprints are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def written(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each anchor."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_ columns from the row that follows by doc_id; the first row follows the last.

    rows: doc_id, text and other columns. Ties go by text. Ids are dealt into ranges of about equal
    size, and the first row of each range is also sent to the range before it, so that no task sees more than its range.
    """
    rows = rows.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    ranges = 1 << (4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    cuts = [i / ranges for i in range(1, ranges)]
    ends = rows.agg(F.percentile_approx("place", cuts, 4 * ranges).alias("ends")).first().ends or [NO_ID]
    ends = F.array(*(F.lit(x) for x in ends), F.lit((1 << 63) - 1))
    steps = F.array(*(F.lit(ranges >> i) for i in range(1, ranges.bit_length())))
    search = F.aggregate(steps, F.lit(0), lambda at, n: at + F.when(F.get(ends, at + n - 1) < F.col("place"), n).otherwise(0))
    rows = rows.withColumn("range", search)

    firsts = rows.groupBy("range").agg(F.min("place").alias("place"))
    in_order = Window.orderBy("range")  # one row for each range
    before = F.coalesce(F.lag("range").over(in_order), F.max("range").over(Window.partitionBy()))
    firsts = firsts.select("place", before.alias("to"))
    texts = rows.join(F.broadcast(firsts), "place")
    ties = Window.partitionBy("place").orderBy("text")
    texts = texts.withColumn("tie", F.row_number().over(ties)).where("tie = 1").drop("tie", "range").withColumnRenamed("to", "range")
    both = rows.withColumn("lent", F.lit(False)).unionByName(texts.withColumn("lent", F.lit(True)))
    following = Window.partitionBy("range").orderBy("lent", "place", "text")
    led = both.select("*", *(F.lead(c).over(following).alias(f"next_{c}") for c in columns))
    return led.where("NOT lent").drop("lent", "range", "place")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its latter half replaced by the start of the next document.

    docs: doc_id and text; other columns are left aside. Returns doc_id, text, edited_text, anchors,
    edited_anchors, near_edited and near_next for each row. A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), F.length("text") - half), F.left(F.col("next_text"), half))
    rows = rows.withColumn("edited_text", edited)
    rows = rows.withColumns({f"{x}anchors": anchors(F.col(f"{x}text")) for x in ("", "edited_", "next_")})
    near = [likeness(F.col("anchors"), F.col(f"{x}_anchors")).alias(f"near_{x}") for x in ("edited", "next")]
    return rows.select("doc_id", "text", "edited_text", "anchors", "edited_anchors", *near)


def run_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    found = compare_with_next(documents(spark, source_dir))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        written(F.col("anchors")).alias("fingerprint"), written(F.col("edited_anchors")).alias("edited_fingerprint"), "near_edited", "near_next",
    )
