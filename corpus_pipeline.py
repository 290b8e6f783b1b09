"""Cleans a corpus of documents and packs it for training.

Each stage takes all documents that the stage before it kept and returns those that it keeps, with the
columns of the input; the last returns pieces of training sequences. Stages are written to the shared
folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm.benchmark_leaks import find_leaks
from pulsemart.llm.lines import remove_repeated_lines
from pulsemart.llm.near_duplicates import near_copies, near_duplicates
from pulsemart.llm.packing import pack
from pulsemart.llm.tables import KEY, documents, keyed, stored
from pulsemart.llm.tokens import tokenizer_path
from pulsemart.llm.toxicity import THRESHOLD, labelled_documents, score, train

#: A document that would lose more of its text to line dedup may be a copy, which the near-duplicate stage removes whole.
MOST_DROPPED = 0.5
SCORE = "toxicity of the whole text"
#: Apart from any column of the documents, which may well be called row_id.
MATCHED = ["id of the matched text", "code of the matched text"]


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join rows of docs with results by their key, which gets the names MATCHED. Rows without an id match as well."""
    found = found.withColumnsRenamed(dict(zip(KEY, MATCHED, strict=True)))
    code = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    same = docs["doc_id"].cast("long").eqNullSafe(found[MATCHED[0]]) & (code == found[MATCHED[1]])
    return docs.join(found, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold of their language."""
    model = train(labelled_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    threshold = F.lit(THRESHOLD)
    for lang, own in model.thresholds.items():
        threshold = F.when(F.col("lang") == lang, own).otherwise(threshold)
    return score(docs, model, SCORE).where(F.col(f"`{SCORE}`") < threshold).select(*(f"`{x}`" for x in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line repeats, and leave out documents that have no other text.

    Near copies of a document that stays stay whole, so that the next stage finds and removes them.
    """
    cut = remove_repeated_lines(docs).where("n_dropped > 0").dropDuplicates(KEY)
    cut = stored(cut.select(*KEY, F.col("kept_text").alias("text left"), "chars_dropped", "origin"), "cut")
    mostly = F.col("chars_dropped") > MOST_DROPPED * (F.col("chars_dropped") + F.length("text left"))
    suspects = stored(cut.where(mostly).select(*KEY, "origin"), "suspects")
    origins = keyed(docs).join(suspects.select(F.col("origin").alias("row_id")).distinct(), "row_id", "left_semi")
    origins = origins.join(suspects, KEY, "left_anti").join(cut.select(*KEY, "text left"), KEY, "left")
    origins = origins.select(F.col("row_id").alias("origin"), F.coalesce("text left", "text").alias("other_text"))
    copies = stored(near_copies(keyed(docs).join(suspects, KEY).join(origins, "origin")).distinct(), "copies")
    joined = _matched(docs, cut.join(copies, KEY, "left_anti"), "left").where(F.col("text left").isNull() | F.col("text left").rlike(r"\S"))
    text = F.coalesce(F.col("text left"), docs["text"])
    new = {"text": text, "n_chars": F.when(F.col("text left").isNull(), docs["n_chars"]).otherwise(F.length(text))}
    return joined.select(*(new.get(x, docs[f"`{x}`"]).alias(x) for x in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    first = near_duplicates(docs).where("first").select(*KEY).distinct()
    once = _matched(docs, first, "inner").dropDuplicates(MATCHED)
    return once.select(*(docs[f"`{x}`"] for x in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _matched(docs, found.select(*KEY).distinct(), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
