"""The likelihood ratio against trusted text, on rows made up for the tests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from forumlens.llm import quality_rules
from forumlens.llm.texts import text_blocks


def test_rare_trusted_text_counts_in_a_large_corpus(spark):
    rare = [chr(0x4E00 + 40 * i) * 6 for i in range(40)]  # each a script of its own, in one document
    common = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("plain words of the usual kind here").alias("text"))
    documents = common.union(spark.createDataFrame([(50_000 + i, text) for i, text in enumerate(rare)], common.schema))
    labels = documents.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    ratios = quality_rules.likelihood_ratios(documents, labels)
    for block in text_blocks(pa.array(rare)):
        means = block.per_document(ratios[quality_rules.sequence_buckets(block)]) / 15
        assert means.min() > quality_rules.MIN_RATIO
