"""Runnable corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet.  Parameters are the production values of each operator; tokenizer
files are found in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    alignment,
    fingerprints,
    language,
    main_text,
    mixing,
    pieces,
    similar_documents,
    similar_vectors,
    simhash,
    source_audit,
    token_counts,
    toxicity,
    warc,
)

BATCH_ROWS = "500"
TOXICITY_CATEGORIES = ("low_quality", "toxic")
TOXIC_FROM = 0.5
TOKEN_LIMIT = 1024
# Markers of a document's topic, the first that fits; and how far each dimension is evened out (1: not at all).
TOPICS = {"contacts": "@", "tables": " | ", "licences": "icense"}
MIXTURE = {"source": 0.5, "lang": 1.0, "topic": 1.0}
BYTES_PER_TOKEN = 4
NEIGHBOURS = 5
CAPTURE_DATE = "2026-01-01T00:00:00Z"


def configure(spark: SparkSession) -> None:
    """Hand texts to Python in small batches: they are long, and every task holds a batch on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{path}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edited_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has its last quarter replaced by the start of the next document.
    """
    documents = _table(spark, path, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, ordered = fingerprints.in_key_order(documents, "doc_id")
    rows = rows.withColumn("next", F.lead("text").over(ordered)).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next", F.lit(1), cut))
    rows = rows.withColumn("edited", F.when(~F.col("_copy"), edited))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    by = ["_range", "_row", "_copy", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprints.fingerprints(rows, {"print": "text", "edited_print": "edited"}, by)
    prints = prints.withColumn("next_print", F.lead("print").over(ordered)).where(~F.col("_copy"))
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they spell its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    documents = _table(spark, path, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = pieces.encode(documents, model)
    same = pieces.decoded(encoded, model) == F.col("text")
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", same.alias("round_trip"))


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def with_mixing_columns(documents: DataFrame) -> DataFrame:
    """Add each document's ``topic`` and its approximate number of tokens, ``n_tokens``."""
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN)
    return documents.withColumns({"topic": mixing.topic(F.col("text"), TOPICS, "prose"), "n_tokens": tokens})


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents, dropped or repeated so that sources are evened out and languages and topics keep their shares."""
    documents = _table(spark, path, "documents").select("doc_id", "source", "lang", "text")
    return mixing.mix(with_mixing_columns(documents).drop("text"), MIXTURE, "n_tokens")


def language_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the table."""
    documents = _table(spark, path, "documents")
    held_out = language.held_out(F.col("doc_id"))
    profiles = language.learn_profiles(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_chain(spark: SparkSession, path: str) -> toxicity.Chain:
    """A chain that predicts low quality, then toxicity, learned from the labelled documents."""
    labels = _table(spark, path, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    texts = _table(spark, path, "documents").select("doc_id", "text")
    return toxicity.train(labels, TOXICITY_CATEGORIES, documents=texts)


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """The probability that each document is of low quality and that it is toxic, and the verdict."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_chain(spark, path))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= TOXIC_FROM).alias("toxic"))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return similar_vectors.top_k(_table(spark, path, "embeddings"), F.col("vec_id") % 50 == 0, NEIGHBOURS)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and list the records."""
    folder = warc.write(_table(spark, path, "pages"), "page_id", "url", "html", CAPTURE_DATE)
    return warc.read(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, path, "pages").select("page_id", "url", "html")
    found = main_text.extract(pages, main_text.learn_weights(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_document_classes(spark: SparkSession, path: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return similar_documents.similarity_classes(_table(spark, path, "documents").select("doc_id", "text"))


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """How a byte-level tokenizer's tokens line up with SentencePiece pieces in every document."""
    documents = _table(spark, path, "documents")
    return alignment.alignments(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """Which documents have close bit fingerprints, directly or through others."""
    classes = simhash.fingerprint_classes(_table(spark, path, "documents"))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How far the sources of each language are apart in vocabulary, and the terms that set each apart."""
    return source_audit.audit(_table(spark, path, "documents"))
