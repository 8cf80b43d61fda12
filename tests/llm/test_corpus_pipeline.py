"""Each stage of the corpus pipeline, and all of them in a row, on rows with odd values and extra columns."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the of and to in is that for with as on are this be at by from have or one had not but what all were".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er".split()}
CONTACT = "write to ann@example.org or pay with 4111 1111 1111 1111"  # invented


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    texts = [(" ".join(rng.choices(WORDS[lang], k=rng.randint(30, 90))), lang) for lang in ("en", "de") * 60]
    rows = [(i, text, lang, f"s{i % 3}") for i, (text, lang) in enumerate(texts)]
    long_text = " ".join(rng.choices(WORDS["en"], k=200))
    rows += [(200, texts[0][0], "en", "s1"), (201, long_text, "en", "s0"), (202, long_text + " end", None, "s2"),
             (203, None, "en", "s0"), (204, "", None, None), (205, "12 34 !!", "en", "s1"), (206, f"{' '.join(rng.choices(WORDS['en'], k=40))} {CONTACT}", "en", None),
             (1, texts[1][0], "de", "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Columns that the operators use as names of their own.
    return frame.select("*", F.length("text").cast("int").alias("n_chars"), F.lit("m").alias("mix"), F.lit(7).alias("col")).persist()


def test_languages_drop_only_texts_without_letters(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema == docs.schema
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {203, 204, 205}


def test_one_document_of_each_group_of_copies_stays(spark, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {200, 202}


def test_personal_data_is_masked_and_other_texts_stay(spark, docs):
    masked = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert masked[206].text.endswith("write to <email> or pay with <card>") and masked[206].n_chars == len(masked[206].text)
    assert {i: r for i, r in masked.items() if i != 206} == {i: r for i, r in before.items() if i != 206}


def test_the_mix_repeats_whole_rows_three_times_at_most(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    counts = {r.doc_id: r["count"] for r in mixed.where("doc_id <> 1").groupBy("doc_id").count().collect()}
    assert mixed.columns == docs.columns and max(counts.values()) <= 3
    assert mixed.exceptAll(docs.join(spark.range(3).select(F.lit(0).alias("again")), F.lit(True)).drop("again")).isEmpty()


def test_all_stages_from_a_stored_table(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result and {r.doc_id for r in result}.isdisjoint({200, 202, 203, 204, 205})
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in result:
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert r.n_tokens == len(ids)
        if r.doc_id != 206:
            assert ids == model.encode(texts[r.doc_id], add_bos=True, add_eos=True)


def test_an_empty_table_passes_every_stage(spark, docs):
    none = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").isEmpty()
