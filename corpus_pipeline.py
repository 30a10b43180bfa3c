"""From raw documents to training sequences, in four stages.

Each stage takes (spark, docs, folder of tables) and works on all documents its
predecessor kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genmix.llm import jobs, near_text, packing, repeats
from genmix.llm.links import small_side, saved
from genmix.session import run_dir
from genmix.sources.tables import read_table

# Shorter than a passage of 50 words, longer than phrases that recur by chance.
REPEATED_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose toxicity is below the limit."""
    return jobs.toxicity_scores(docs, root).where(F.col("toxicity") < jobs.TOXIC_FROM).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    groups = near_text.near_duplicates(docs)
    copies = saved(groups.where("NOT kept").select("doc_id"))
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def whole_characters(kept: str) -> Column:
    """UTF-8 bytes as text, without what is left of characters that were cut.

    Spark marks such bytes with U+FFFD. Those that the text had itself stand
    aside as U+FFFF meanwhile, which is no character.
    """
    own, aside = F.lit("\ufffd"), F.lit("\uffff")
    marked = F.make_valid_utf8(F.replace(F.col(kept).cast("string"), own, aside))
    return F.replace(F.replace(marked, own, F.lit("")), aside, own)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that occur more than once; every document stays, if need be empty.

    Bytes of a character that a cut has split are dropped.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = repeats.remove_repeats(docs, length=REPEATED_BYTES, carry=others)
    rest = cut.select("doc_id", whole_characters("kept").alias("text"), "carried.*")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rest.withColumn("n_chars", length).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    folder = run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
