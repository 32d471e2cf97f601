"""From raw documents to encoded training data, in five stages.

Each stage takes all that the one before it kept.  Between stages the documents
are written as Parquet, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.llm import jobs, language, mixing, pieces, similar_documents, toxicity


def packed(docs: DataFrame, *names: str) -> DataFrame:
    """The documents with all columns in ``_row``, so that no operator's columns can replace them, and copies of some."""
    return docs.select(F.struct("*").alias("_row"), *names)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; fill in missing languages."""
    jobs.configure(spark)
    found = language.identify(packed(docs, "text"), language.learn_profiles(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    lang = F.coalesce("_row.lang", "lang_pred")
    return found.select(*(lang.alias(name) if name == "lang" else F.col("_row")[name].alias(name) for name in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    jobs.configure(spark)
    scored = toxicity.score(packed(docs, "text"), jobs.toxicity_chain(spark, sf_dir))
    return scored.where(F.col("p_toxic") < jobs.TOXIC_FROM).select("_row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, directly or through others, keep the document with the smallest id."""
    jobs.configure(spark)
    classes = similar_documents.similarity_classes(docs)
    extra = classes.where("component_id <> doc_id").select("doc_id").distinct().checkpoint()
    small = extra.count() <= similar_documents.BROADCAST_ROWS
    return docs.join(F.broadcast(extra) if small else extra, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that large sources weigh less while languages and topics keep their shares."""
    jobs.configure(spark)
    known = jobs.with_mixing_columns(packed(docs, "doc_id", "source", "lang", "text"))
    return mixing.mix(known, jobs.MIXTURE, "n_tokens").select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    jobs.configure(spark)
    encoded = pieces.encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_class),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages and return the encoded ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = session.new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
