"""Predicting whether a new question will get an accepted answer.

Features are what is known when a question is asked: its text and time, and what its author
had written on earlier days.  The model is a logistic regression trained with Spark ML on
the older questions and scored on all of them, so the held-out (newer) questions measure
how well it generalises forward in time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import tag_list
from forumlens.session import fresh_dir
from forumlens.sources.sinks import write_table

FEATURES = ("TitleLength", "BodyLength", "Tags", "HasCode", "OwnerAgeDays", "EarlierQuestions",
            "EarlierAnswers", "EarlierComments", "Hour", "Weekend")
KINDS = ("Questions", "Answers", "Comments")


def author_history(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user and day with activity: questions, answers and comments of earlier days, sign-up day.

    Rows are counted per user and day first, so the running sums of the busiest author go
    over days, not over rows.
    """
    kind = F.when(F.col("PostTypeId") == 1, "Questions").when(F.col("PostTypeId") == 2, "Answers")
    written = (posts.select(F.col("OwnerUserId").alias("_user"), F.to_date("CreationDate").alias("_day"),
                            kind.alias("_kind"))
               .unionByName(comments.select(F.col("UserId").alias("_user"), F.to_date("CreationDate").alias("_day"),
                                            F.lit("Comments").alias("_kind")))
               .dropna())
    daily = written.groupBy("_user", "_day").agg(*[F.count_if(F.col("_kind") == k).alias(k) for k in KINDS])
    before = Window.partitionBy("_user").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    joined = users.select(F.col("Id").alias("_user"), F.to_date("CreationDate").alias("_joined"))
    return (daily.select("_user", "_day", *[F.sum(k).over(before).alias(f"_{k}") for k in KINDS])
            .join(joined, "_user", "left"))


def question_features(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per dated question: Id, CreationDate, Label and the feature columns.

    Questions meet their author's history by user and day, which also spreads the questions
    without an author.
    """
    questions = (posts.where((F.col("PostTypeId") == 1) & F.col("CreationDate").isNotNull())
                 .withColumn("_asked", F.to_date("CreationDate")))
    history = author_history(posts, users, comments)
    joined = questions.join(history, (questions.OwnerUserId == history._user)
                            & (questions._asked == history._day), "left")
    body = F.coalesce(F.col("Body"), F.lit(""))
    return joined.select(
        "Id", "CreationDate",
        F.col("AcceptedAnswerId").isNotNull().cast("double").alias("Label"),
        F.coalesce(F.length(F.trim("Title")), F.lit(0)).cast("double").alias("TitleLength"),
        F.log1p(F.length(body)).alias("BodyLength"),
        F.coalesce(F.size(tag_list("Tags")), F.lit(0)).cast("double").alias("Tags"),
        (body.contains("<code>") | body.contains("<pre>")).cast("double").alias("HasCode"),
        F.coalesce(F.datediff("_asked", "_joined"), F.lit(0)).cast("double").alias("OwnerAgeDays"),
        *[F.log1p(F.coalesce(f"_{k}", F.lit(0))).alias(f"Earlier{k}") for k in KINDS],
        F.hour("CreationDate").cast("double").alias("Hour"),
        F.dayofweek("CreationDate").isin(1, 7).cast("double").alias("Weekend"))


def accepted_answer_model(posts: DataFrame, users: DataFrame, comments: DataFrame,
                          train_share: float = 0.8) -> DataFrame:
    """Score every dated question with the probability of getting an accepted answer.

    Questions up to the ``train_share`` quantile of creation time train the model; the
    later ones are held out.  The features are stored once in the session's working folder
    and read from there for fitting and scoring.  Output: Id, CreationDate, Split ('train' or
    'test'), Label, Probability, Prediction.
    """
    spark = posts.sparkSession
    target = fresh_dir(spark, "question-features")
    write_table(question_features(posts, users, comments), target)
    features = spark.read.parquet(target)
    age = F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("CreationDate"))
    cutoff = features.select(age.alias("_age")).approxQuantile("_age", [train_share], 0.001)
    split = F.when(age <= F.lit(cutoff[0] if cutoff else 0), "train").otherwise("test")
    features = features.withColumn("Split", split)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="Label", maxIter=100, regParam=0.01,
                           probabilityCol="_probability", rawPredictionCol="_raw_prediction"),
    ])
    model = pipeline.fit(features.where(F.col("Split") == "train"))
    scored = model.transform(features)
    return scored.select("Id", "CreationDate", "Split", F.col("Label").cast("int").alias("Label"),
                         vector_to_array("_probability")[1].alias("Probability"),
                         F.col("prediction").cast("int").alias("Prediction"))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the held-out questions."""
    test = scored.where(F.col("Split") == "test").select(
        F.col("Label").cast("double").alias("label"), F.col("Probability").alias("score"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(test)
