"""Corpus jobs over a folder of tables: one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genmix.llm import (alignment, bpe, licenses, likelihood, near_text, near_vectors, packing, page_text, repeats,
                        top_k, toxicity, vectors, warc)
from genmix.session import run_dir
from genmix.sources.tables import read_table

# A document counts as toxic from this score on.
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json")
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(texts, path).drop("text")
    decoded = bpe.decode(encoded, path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, with a checksum per piece."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def toxicity_scores(docs: DataFrame, root: str) -> DataFrame:
    """Add ``toxicity`` to documents, learnt from the labels that are not held out."""
    labels = read_table(docs.sparkSession, root, "labels").where(~held_out(4))
    return toxicity.score(docs, toxicity.fit(docs, labels), score_column="toxicity")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity_scores(docs, root).select(
        "doc_id", held_out(4).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read them back and list their records."""
    folder = run_dir(spark, "archives")
    warc.write_archives(warc.mark_revisits(read_table(spark, root, "pages")), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_text.near_duplicates(read_table(spark, root, "documents"), width=2)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least 0.93."""
    return near_vectors.near_duplicates(read_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    usable = read_table(spark, root, "embeddings").where(vectors.finite_vector("embedding"))
    rows = usable.select("vec_id", whole.alias("vector"))
    return top_k.search(rows.where("vec_id % 20 = 0"), rows, k=20)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences whose notices each document holds."""
    return licenses.scan(read_table(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice."""
    length = lambda s: s["end"] - s["start"]
    return repeats.remove_repeats(read_table(spark, root, "documents"), length=400).select(
        "doc_id", "n_bytes",
        F.aggregate(F.transform("spans", length), F.lit(0).cast("long"), lambda a, b: a + b)
        .alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", (~held_out(7)).alias("train"))
    scores = likelihood.score(docs, tokenizer_file("byte_bpe_50k.json"),
                              tokenizer_file("byte_bpe_50k.tiktoken"))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    aligned = alignment.align(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                              tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", *alignment.FIGURES, digest.alias("groups_sha256"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.main_text(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
