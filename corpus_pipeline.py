"""Prepares a document corpus for training a language model, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's
result as Parquet to the session's shared working folder and goes on from there, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import language, mixing, near_duplicates, personal_data, pieces
from forumlens.llm.tables import stored
from forumlens.llm.texts import bound_batches, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without any letter go."""
    bound_batches(spark)
    model = language.fit_language_model(docs)
    return docs.where(language.detect_language(F.col("text"), model)["lang"] != language.UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies: five-word shingles, similarity 0.8 or more."""
    bound_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by the name of their kind."""
    bound_batches(spark)
    masked = docs.withColumn("text", personal_data.redact(F.col("text"), personal_data.fit_tagger(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    bound_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", "source", pieces.encode_and_decode(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "source", F.col("coded.ids").alias("ids"),
                        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
