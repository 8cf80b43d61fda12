"""Full-text search over questions with a stored inverted index and BM25 ranking."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators.joins import broadcast_keys
from forumlens.sources.sinks import publish, staging_path

# A word is a longest run of letters, marks and numbers; in a body, markup separates words.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MARKUP_PATTERN = "<[^>]*>"


def words_of(text: Column) -> Column:
    """All words of a text in order, as written; NULL for NULL."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def build_question_index(posts: DataFrame, path: str) -> None:
    """Store the index of all questions at ``path``, whole or not at all.

    ``postings`` has a row per word and question with the word's occurrences and the
    question's length.  It is stored in order of word and question, so that a search reads only
    the parts that can hold its words, and a word of most questions is spread over many
    files.  ``words`` has the number of questions per word, ``totals`` the number of questions
    and their mean length.
    """
    spark = posts.sparkSession
    staging = staging_path(path)
    text = F.concat_ws(" ", "Title", F.regexp_replace("Body", MARKUP_PATTERN, " "))
    questions = posts.where("PostTypeId = 1").select(F.col("Id").alias("QuestionId"), words_of(text).alias("words"))
    questions.agg(F.count(F.lit(1)).alias("Questions"), F.avg(F.size("words")).alias("MeanLength")).write.parquet(
        os.path.join(staging, "totals"))
    counted = questions.select("QuestionId", F.size("words").alias("Length"), F.explode("words").alias("word")).groupBy(
        F.lower("word").alias("Word"), "QuestionId").agg(
        F.count(F.lit(1)).alias("Occurrences"), F.first("Length").alias("Length"))
    (counted.repartitionByRange("Word", "QuestionId").sortWithinPartitions("Word", "QuestionId")
     .write.parquet(os.path.join(staging, "postings")))
    (spark.read.parquet(os.path.join(staging, "postings")).groupBy("Word").agg(F.count(F.lit(1)).alias("Questions"))
     .write.parquet(os.path.join(staging, "words")))
    publish(spark, staging, path)


def search_questions(spark: SparkSession, path: str, phrases: DataFrame, k: int = 10,
                     saturation: float = 1.2, length_weight: float = 0.75) -> DataFrame:
    """The ``k`` questions of a stored index that match each phrase best.

    ``phrases`` holds PhraseId and Phrase.  A repeated word of a phrase counts once; a phrase
    without words, or with none that a question holds, has no rows.  The words asked for
    are broadcast while they are few, so the postings of a common word are scored where they
    are stored, and each task hands on only its best ``k`` questions a phrase.
    Equal scores, rounded to six decimals, are ranked by question.
    """
    postings, words, totals = (spark.read.parquet(os.path.join(path, name)) for name in ("postings", "words", "totals"))
    total = totals.first()
    asked = phrases.select("PhraseId", F.explode(words_of(F.col("Phrase"))).alias("word")).select(
        "PhraseId", F.lower("word").alias("Word")).distinct()
    rarity = F.log1p((total.Questions - F.col("Questions") + 0.5) / (F.col("Questions") + 0.5))
    weighted = words.join(broadcast_keys(asked), "Word").select("PhraseId", "Word", rarity.alias("rarity"))
    # Without any word there is no posting either, so the mean is never used as zero.
    length = F.col("Length") / F.lit(total.MeanLength or 1.0)
    gain = (saturation + 1) * F.col("Occurrences") / (
        F.col("Occurrences") + saturation * (1 - length_weight) + saturation * length_weight * length)
    scored = postings.join(broadcast_keys(weighted), "Word").groupBy("PhraseId", "QuestionId").agg(
        F.round(F.sum(F.col("rarity") * gain), 6).alias("Score"))
    best = Window.partitionBy("PhraseId").orderBy(F.desc("Score"), "QuestionId")
    return scored.withColumn("Rank", F.row_number().over(best)).where(F.col("Rank") <= k).select(
        "PhraseId", "Rank", "QuestionId", "Score")
