"""Language identification: the family first, then the language within it.

Texts are read as hashed three-byte sequences of their letters.  Linear support vector
machines, one for each pair of classes, first choose among language families and then,
inside the winning family, among its closely related languages.  A text is scored by adding
up one weight per position, so whole texts are read at the speed of a table lookup.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.samples import bounded_sample, held_out
from forumlens.llm.texts import Texts, read_table, slices, text_blocks

UNKNOWN = "und"
# Families of languages by ISO 639-1 code; a language without an entry is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "ne"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

GRAMS = 1 << 13
TRAINING_DOCUMENTS = 2000
TRAINING_CHARACTERS = 3000
SHARPNESS = 3.0  # turns a margin into a probability

# ASCII characters that are no letters count as a blank, letters in lower case.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def gram_codes(texts: Texts) -> np.ndarray:
    """A hashed code for each position's three bytes; ``GRAMS`` where they leave the document."""
    folded = _FOLD[texts.data]
    codes = np.full(len(folded), GRAMS, np.int32)
    if len(folded) > 2:
        mixed = (folded[:-2] * 0x9E3779B1 + folded[1:-1] * 0x85EBCA77 + folded[2:] * 0xC2B2AE3D).astype(np.uint32)
        codes[:-2] = (mixed ^ (mixed >> 15)) % GRAMS
    for back in (1, 2):
        ends = texts.offsets[1:] - back
        codes[ends[ends >= texts.offsets[:-1]]] = GRAMS
    return codes


def _fit_margin(rows: np.ndarray, positive: np.ndarray, steps: int = 150, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by accelerated gradient descent."""
    target = np.where(positive, 1.0, -1.0).astype(np.float32)
    cost = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    probe = np.ones(rows.shape[1], np.float32)
    for _ in range(8):  # largest curvature, for the step length
        probe = rows.T @ (cost * (rows @ probe))
        size = float(np.linalg.norm(probe)) or 1.0
        probe /= size
    weights = previous = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - previous)
        short = np.maximum(0, 1 - target * (rows @ ahead))
        gradient = ridge * ahead - rows.T @ (cost * target * short)
        previous, weights = weights, ahead - gradient / (size + ridge)
    return weights


class LanguageModel:
    """Weights per byte sequence for every duel between two families or two languages."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.families.setdefault(FAMILY_OF.get(language, language), []).append(language)
        column = pc.utf8_lower(pa.array(texts, pa.string()))
        counts = np.concatenate([
            np.bincount(np.repeat(np.arange(len(block)), np.diff(block.offsets)) * (GRAMS + 1) + gram_codes(block),
                        minlength=len(block) * (GRAMS + 1)).reshape(len(block), -1)[:, :GRAMS].astype(np.float32)
            for block in text_blocks(column)]) if texts else np.zeros((0, GRAMS), np.float32)
        rows = counts  # scaled in place: this is the largest array of the training
        rows /= np.maximum(rows.sum(1, keepdims=True), 1)
        scale = (1 / np.sqrt(rows.mean(0) + 1e-5)).astype(np.float32) if texts else np.ones(GRAMS, np.float32)
        rows *= scale
        spoken = np.array(languages, object)
        family = np.array([FAMILY_OF.get(language, language) for language in languages], object)
        self.duels: list[tuple[str, str]] = []
        weights = []
        for labels, classes in [(family, sorted(self.families)), *((spoken, m) for m in self.families.values())]:
            for first, second in combinations(classes, 2):
                taking_part = (labels == first) | (labels == second)
                self.duels.append((first, second))
                weights.append(_fit_margin(rows[taking_part], labels[taking_part] == first) * scale)
        # One more entry of zeros for positions whose bytes leave their document.
        self.weights = np.zeros((len(weights), GRAMS + 1), np.float32)
        if weights:
            self.weights[:, :GRAMS] = weights

    def _choose(self, classes: list[str], chance: dict[tuple[str, str], np.ndarray], n: int) -> np.ndarray:
        """Chance of each class: its mean chance over its duels, scaled to sum to one."""
        totals = np.ones((len(classes), n))
        if len(classes) > 1:
            totals[:] = 0
            for (i, first), (j, second) in combinations(enumerate(classes), 2):
                totals[i] += chance[first, second]
                totals[j] += 1 - chance[first, second]
        return totals / totals.sum(0)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of every text, whatever it holds."""
        names, scores = [], []
        for block in (block for part in slices(texts) for block in text_blocks(pc.utf8_lower(part))):
            codes = gram_codes(block)
            length = np.maximum(block.per_document(codes < GRAMS), 1)
            chance = {duel: 1 / (1 + np.exp(-SHARPNESS * np.clip(block.per_document(w[codes]) / length, -9, 9)))
                      for duel, w in zip(self.duels, self.weights)}
            families = sorted(self.families)
            of_family = self._choose(families, chance, len(block))
            winner = of_family.argmax(0)
            name, score = np.empty(len(block), object), of_family.max(0)
            for i, family in enumerate(families):
                members = self.families[family]
                within = self._choose(members, chance, len(block))
                here = winner == i
                name[here] = np.array(members, object)[within.argmax(0)][here]
                score[here] *= within.max(0)[here]
            names.append(name)
            scores.append(score)
        return (np.concatenate(names), np.concatenate(scores)) if names else (np.empty(0, object), np.empty(0))


def fit_language_model(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of documents that are not held out.

    At most about ``limit`` documents are used, evenly over the languages, with up to
    ``TRAINING_CHARACTERS`` characters each, from a place chosen by a hash of the id; that
    bounds what comes to the driver.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    place = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(1)))
    rows = bounded_sample(known.select("doc_id", "lang", "text"), "doc_id", "lang", limit).select(
        "lang", F.substring("text", place.cast("int") + 1, F.lit(TRAINING_CHARACTERS)).alias("text")).collect()
    rows = sorted((row.lang, row.text) for row in rows)
    return LanguageModel([text for _, text in rows], [language for language, _ in rows])


def detect_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if
    the model knows no language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        readable = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not model.families:
            readable = np.zeros(len(texts), bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        else:
            names, scores = model.predict(texts)
        return pa.StructArray.from_arrays(
            [pa.array(np.where(readable, names, UNKNOWN), pa.string()), pa.array(np.where(readable, scores, 0.0))],
            ["lang", "score"])

    return run(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a mark on those never learned from."""
    documents = read_table(spark, folder, "documents")
    found = detect_language(F.col("text"), fit_language_model(documents))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
