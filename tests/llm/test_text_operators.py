"""Text operators against libraries, round trips and brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlens.llm import (language, mixing, near_duplicates, personal_data, pieces, quality_model,
                           quality_rules, records, sketches, substrings)
from forumlens.llm.suffixes import repeated_starts
from forumlens.llm.texts import text_blocks

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
BYTES = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "a", "a ", "  two  spaces\n \n b", "▁ mark", "é ü 日本 🙂\x00", "x" * 5000, "the " * 3000,
             "same words here", "same words here", "<s> </s> <|endoftext|>"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None if i % 3 else "en", f"s{i % 2}" if i else None, 7) for i, text in enumerate(ODD_TEXTS)]
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("doc_id < 0")


def random_texts(count, seed=1):
    rng = random.Random(seed)
    alphabet = "abcdethein  \n\t.,'éüñ12389▁日本🙂\x1f "
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(count)]


def test_agenda_segments_like_the_library():
    with open(PIECES, "rb") as file:
        codec = pieces.PieceCodec(file.read())
    texts = random_texts(1500) + [t or "" for t in ODD_TEXTS]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == codec.library.encode(text, add_bos=True, add_eos=True)
    chunks = sorted({c for t in texts for c in t.split(" ")} - {""})
    assert codec.vocabulary.segment(chunks) == codec.library.encode(chunks)


def test_pieces_of_odd_rows(odd, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    coded = odd.select("text", pieces.encode_and_decode(F.col("text"), PIECES).alias("c")).collect()
    for row in coded:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.c.ids, "<u4").tolist() == ids and row.c.decoded == library.decode(ids)
    assert empty.select(pieces.encode_and_decode(F.col("text"), PIECES)).count() == 0


def test_token_files_round_trip(odd, empty, scratch):
    tokenizer = Tokenizer.from_file(BYTES)
    index = records.write_records(odd, f"{scratch}/a", BYTES)
    start = 0
    for row in records.read_records(index, f"{scratch}/a").orderBy("doc_id").collect():
        ids = tokenizer.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert records.write_records(empty, f"{scratch}/b", BYTES).count() == 0


def test_damaged_records_are_found():
    record = bytearray(records.frame(b"token ids"))
    assert records.unframe(bytes(record)) == b"token ids"
    record[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(record))


def test_language_families_and_members(odd, empty):
    rng = random.Random(2)
    # Made-up vocabularies, one per language.
    words = {"en": "the thing with that other".split(), "de": "der schnitt und nicht über".split(),
             "fr": "le étreau qui dans pour".split(), "es": "el ción que año para".split()}
    texts = [(lang, " ".join(rng.choices(pool, k=20))) for lang, pool in words.items() for _ in range(30)]
    model = language.LanguageModel([t for _, t in texts], [lang for lang, _ in texts])
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    names, scores = model.predict(pa.array([" ".join(rng.choices(pool, k=9)) for pool in words.values()]))
    assert names.tolist() == list(words) and ((scores > 0.5) & (scores <= 1)).all()
    found = odd.select("text", language.detect_language(F.col("text"), model).alias("f")).collect()
    assert all((row.f.lang == "und") == (not re.search(r"[^\W\d_]", row.text or "")) for row in found)
    nothing = language.fit_language_model(empty)
    assert {r[0].lang for r in odd.select(language.detect_language(F.col("text"), nothing)).collect()} == {"und"}


def test_quality_counts_match_plain_python(odd):
    texts = [*(t or "" for t in ODD_TEXTS), *random_texts(300, 5), "a b c\na b c\n\n a b c\nx | y #", "u v w u v w u"]
    columns = zip(*(quality_rules._count_rules(block) for block in text_blocks(pa.array(texts))))
    for text, counts in zip(texts, np.concatenate([np.column_stack(list(c)) for c in [
            [np.concatenate(part) for part in columns]]])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert counts.tolist() == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(repeated)]
    assert odd.select(quality_rules.judge_quality(F.col("text"), np.zeros(quality_rules.BUCKETS + 1))).count() == len(ODD_TEXTS)


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(4)
    rows = rng.random((3000, 3))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)
    model = quality_model.AdditiveModel(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert (0, 1) in model.pairs
    assert quality_model.AdditiveModel(rows[:0], labels[:0]).score(rows[:2]).tolist() == [0.5, 0.5]


def test_patterns_and_redaction(spark):
    # Invented personal data.
    text = "x a.b@c.de_f@g.h 1.2.3.4 300.1.1.1 card 4111 1111 1111 1111 +1 (017) 555-7713 end"
    kinds = [(kind, text[start:end]) for kind, start, end in personal_data.pattern_spans(text)]
    assert kinds == [("email", "a.b@c.de"), ("email", "_f@g.h"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert personal_data.pattern_spans("9" * 100_000 + "a" * 100_000 + "@") == []


def test_tagger_finds_held_out_tokens(odd, empty):
    tagger = personal_data.fit_tagger(odd)
    rng = random.Random(8)
    texts, values = [], []
    for _ in range(60):  # invented access tokens
        values.append("".join(rng.choices("0123456789abcdef", k=40)))
        texts.append(f'some words token = "{values[-1]}" and more words')
    found = [[t[a:b] for _, a, b in added] for t, (_, added) in zip(texts, personal_data.find_spans(texts, tagger))]
    assert sum(f == [v] for f, v in zip(found, values)) >= 54
    assert personal_data.find_spans(["no numbers here", "page 12 of 30"], tagger) == [([], []), ([], [])]
    # Invented passwords and telephone numbers: letters only, short, and without a plus sign.
    for kind, before, value in [("secret", "password: ", "qzkvhwtrbxnd"), ("secret", "password=", "k7xq2w9"),
                                ("phone", "call ", "(017) 555-7713"), ("phone", "call ", "017-555-7713")]:
        text = f"some words and {before}{value} and more words"
        assert [(k, text[a:b]) for k, a, b in personal_data.find_spans([text], tagger)[0][1]] == [(kind, value)]
    masked = odd.select("text", personal_data.redact(F.col("text"), tagger).alias("m")).collect()
    assert all(row.m == row.text for row in masked)
    assert empty.select(personal_data.personal_data(F.col("text"), tagger)).count() == 0


def brute_removal(texts, length):
    places = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        covered = [any(places[text[j:j + length]] > 1 for j in range(max(0, i - length + 1), min(i, len(text) - length) + 1))
                   for i in range(len(text))]
        yield bytes(b for b, gone in zip(text, covered) if not gone)


@pytest.mark.parametrize("passages", [16_000, 2])
def test_repeated_strings_match_brute_force(spark, passages):
    rng = random.Random(passages)
    passage = ["".join(rng.choices("abcd é", k=90)) for _ in range(4)]
    texts = [None, "", "short", "z" * 120] + [
        "".join(rng.choices("abcd é", k=rng.randint(0, 60))) + rng.choice(passage)[rng.randint(0, 20):]
        + "".join(rng.choices("xyz", k=rng.randint(0, 40))) for _ in range(40)]
    texts += texts[-3:]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(df, 50, passages).collect()}
    assert [got[i] for i in range(len(texts))] == list(brute_removal([(t or "").encode() for t in texts], 50))


def test_strings_that_overlap_themselves_are_removed(spark):
    """A short run of repeated bytes holds the same string at neighbouring places, though nothing else does."""
    texts = ["-" * 51, "a line\n" + "=" * 55 + "\nunder it", "so " * 18 + "it goes", "*" * 50, "é" * 26, "ab" * 25 + "a",
             "0123456789abcdefghijklmnopqrstuvwxyz" * 2]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(df, 50).collect()}
    assert [got[i] for i in range(len(texts))] == list(brute_removal([t.encode() for t in texts], 50))
    assert got[0] == b"" and got[3] == b"*" * 50


def test_common_prefixes_count_every_equal_byte():
    """The first seven bytes that differ are each other's complement, the hardest case for a rounded number."""
    data = np.frombuffer(b"abcdefghi" + b"\x00" * 9 + b"abcdefghi" + b"\xff" * 9, np.uint8)
    begins, ends = np.array([0, 18]), np.array([18, 36])
    groups = repeated_starts(data, begins, ends, 9)
    assert groups[0] == groups[18] and groups[1] != groups[19]


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 2**63, 900, dtype=np.uint64)) for _ in range(2))
    one, two, both = sketches.sketch_sets(np.concatenate([a, b, a, b]), np.array([len(a), len(b), len(a) + len(b)]))
    assert (np.maximum(one, two) == both).all()
    size = np.array([len(a)])
    assert sketches.likely_at_least(0.9, one[None], one[None], size, size)[0]
    assert not sketches.likely_at_least(0.3, one[None], two[None], size, np.array([len(b)]))[0]


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)  # large groups meet in blocks
    rng = random.Random(6)
    texts = [None, "", "One", "one", "one two"]
    for family in range(6):
        base = [f"w{rng.randrange(5000)}" for _ in range(60)]
        for _ in range([1, 2, 3, 8, 12, 30][family]):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(60)] = f"n{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else set(words))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(df, 2).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(df.where("doc_id < 0")).count() == 0


def test_mix_comes_near_its_targets(spark, odd, empty):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.document_sizes(df)
    plan = mixing.mix_plan(sizes, mixing.source_targets(sizes))
    taken = mixing.with_plan(sizes, plan).groupBy("mix.target", "mix.source_size").agg(
        F.sum(F.col("size") * F.col("mix.copies")).alias("taken"), F.max("mix.copies").alias("most")).collect()
    total = sum(len(text.split()) for _, text, _ in rows)
    assert len(taken) == 4 and sum(r.target for r in taken) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 30 and r.most <= 3 and r.target <= 3 * r.source_size for r in taken)
    assert mixing.mix_documents(odd).columns == odd.columns
    assert mixing.mix_documents(empty).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, "two words", "ab"[i % 2], i, i, i) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int, col int, document int")
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() and mixed.where("mix <> doc_id OR col <> doc_id OR document <> doc_id").count() == 0
