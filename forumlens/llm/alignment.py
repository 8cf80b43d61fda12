"""Which tokens of two tokenizers cover the same bytes of a text.

A tokenizer's tokens and the bytes of a text form a sparse 0/1 matrix: one row per token,
one column per byte.  The product of one tokenizer's matrix with the other's transpose counts
the bytes that each two tokens share, so its entries are the links between overlapping
tokens.  Where both tokenizers end a token they part the text into groups, and the product
of the matrices of tokens and groups links all tokens of a group.

Neither vocabulary joins a space with the character before it, so a text is aligned chunk by
chunk, and each different chunk only once for as long as a task remembers it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from forumlens.llm.chunks import LONG_CHUNK, cut
from forumlens.llm.pieces import SPACE
from forumlens.llm.records import ByteTokenizer
from forumlens.llm.tables import stored
from forumlens.llm.texts import read_table, text_groups
from forumlens.operators.joins import join_frequent_apart

MEMORY = 200_000  # chunks and words that a task remembers
TOGETHER = 1 << 18  # bytes of chunks whose matrices are multiplied at once
FREQUENT_PAIRS = 200_000  # a pair with a larger share of all links than one in so many is frequent


class Incidence:
    """A sparse 0/1 matrix by rows: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, width: int):
        self.starts, self.columns, self.width = starts, columns, width

    @classmethod
    def of_lengths(cls, lengths: np.ndarray) -> Incidence:
        """Rows that cover so many columns each, one row behind the other."""
        starts = np.append(0, np.cumsum(lengths))
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.append(0, np.cumsum(counts)), self.rows[order], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product, by row and column.

        A row of the product is the sum of those rows of ``other`` that this row has ones
        for, so the work is the number of ones met and not the size of the matrices.
        """
        first = other.starts[self.columns]
        met = other.starts[self.columns + 1] - first
        row = np.repeat(self.rows, met)
        column = other.columns[np.arange(len(row)) + np.repeat(first - (np.cumsum(met) - met), met)]
        entry, value = np.unique(row * other.width + column, return_counts=True)
        return *np.divmod(entry, max(other.width, 1)), value


class Alignment:
    """Tokens of both tokenizers over the same bytes, by place: how long, and what they share."""

    def __init__(self, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a, self.b = Incidence.of_lengths(a_lengths), Incidence.of_lengths(b_lengths)
        ends = np.intersect1d(self.a.starts[1:], self.b.starts[1:], assume_unique=True)
        self.groups = len(ends)
        self.a_group, self.b_group = (np.searchsorted(ends, side.starts[1:]) for side in (self.a, self.b))

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token places in both, and the number of bytes they share."""
        return self.a.times(self.b.transposed())

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Token places in both for all tokens of the same group."""
        a, b = (Incidence(np.arange(len(of) + 1), of, self.groups) for of in (self.a_group, self.b_group))
        return a.times(b.transposed())[:2]


class Aligner:
    """Aligns texts in a byte-level vocabulary and in a vocabulary of pieces."""

    def __init__(self, definition: str, model: bytes):
        self.byte_level = ByteTokenizer(definition, MEMORY)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces):
            raise ValueError("expected a model without pieces that span two words")
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.b_bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == byte else p.piece.replace(SPACE, " ").encode()
                        for p in proto.pieces]
        self.space = self.library.piece_to_id(SPACE)
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        tokenizer = self.byte_level.tokenizer
        # A byte-level token has one character for each byte.
        self.a_sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, i in tokenizer.get_vocab().items():
            self.a_sizes[i] = len(token)
        self.known: dict[str, tuple | None] = {}

    def _align(self, chunks: list[str]) -> None:
        """Remember the alignment of new chunks; None for those that the pieces change."""
        a_ids = [np.frombuffer(ids, self.byte_level.kind) for ids in self.byte_level.encode_following(chunks)]
        # A text that ends with a space leaves an empty chunk, which the library would skip.
        b_ids = [ids or [self.space] for ids in self.library.encode(chunks, num_threads=1)]
        read = self.b_bytes
        same = [i for i, (chunk, ids) in enumerate(zip(chunks, b_ids))
                if b"".join([read[one] for one in ids]) == b" " + chunk.encode()]
        if len(same) < len(chunks):
            self.known.update(dict.fromkeys(chunks))
            if not same:
                return
            chunks, a_ids, b_ids = ([side[i] for i in same] for side in (chunks, a_ids, b_ids))
        a_counts, b_counts = ([len(ids) for ids in side] for side in (a_ids, b_ids))
        a, b = np.concatenate(a_ids).astype(np.int64), np.concatenate([np.array(ids, np.int64) for ids in b_ids])
        both = Alignment(self.a_sizes[a], self.b_sizes[b])
        a_place, b_place, _ = both.overlaps()
        pairs = a[a_place] * len(self.b_bytes) + b[b_place]
        # Texts of all groups: the ids of a side joined by commas, and a bar between the sides.
        a_words, b_words = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_cuts, b_cuts = (np.searchsorted(of, np.arange(both.groups + 1)).tolist() for of in (both.a_group, both.b_group))
        groups = [f"{','.join(a_words[i:j])}|{','.join(b_words[k:l])}"
                  for i, j, k, l in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
        a_ends, b_ends = np.cumsum(a_counts), np.cumsum(b_counts)
        link_cuts = np.append(0, np.searchsorted(a_place, a_ends)).tolist()
        group_cuts = np.append(0, both.a_group[a_ends - 1] + 1).tolist()
        pairs = pairs.tobytes()
        for i, chunk in enumerate(chunks):
            self.known[chunk] = (";".join(groups[group_cuts[i]:group_cuts[i + 1]]),
                                 pairs[8 * link_cuts[i]:8 * link_cuts[i + 1]], a_counts[i], b_counts[i],
                                 group_cuts[i + 1] - group_cuts[i])

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray] | None]:
        """Numbers of tokens and groups, the groups in order, and the pair of every link, for each text.

        None for an empty text and for one that does not come out of both tokenizers unchanged.
        """
        split = [cut(text) for text in texts]
        if len(self.known) > MEMORY:
            self.known = {}
        known = self.known
        new, held = [], 0
        for chunk in {chunk for parts in split for chunk in parts if chunk not in known}:
            new.append(chunk)
            held += len(chunk)
            if held >= TOGETHER:
                self._align(new)
                new, held = [], 0
        if new:
            self._align(new)
        result = []
        for parts in split:
            found = [known[chunk] for chunk in parts]
            if not found or None in found:
                result.append(None)
                continue
            groups, pairs, n_a, n_b, n_groups = zip(*found)
            result.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(pairs), np.int64)))
        for chunk in {chunk for parts in split for chunk in parts if len(chunk) > LONG_CHUNK}:
            del known[chunk]
        return result


_aligners: dict[int, Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker and pair of vocabularies."""
    key = hash((definition, model))
    if key not in _aligners:
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def align_tokens(text: Column, byte_tokenizer_path: str, piece_model_path: str) -> Column:
    """Align the tokens of each text; both read it with a space in front.

    Returns a struct of ``n_a`` and ``n_b`` (tokens of the byte-level and of the piece
    vocabulary), ``n_groups``, ``groups`` (as ``a1,a2|b1;a3|b2``) and ``pairs``: every
    different pair of linked ids as ``a * size of the piece vocabulary + b`` with ``n``, how
    often the text links it.  NULL and empty texts, and those that a vocabulary cannot give
    back unchanged, have no tokens.
    """
    with open(byte_tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("struct<n_a: long, n_b: long, n_groups: long, groups: string, "
                 "pairs: array<struct<pair: long, n: int>>>")
    def run(texts: pa.Array) -> pa.Array:
        aligner = _aligner(definition, model)
        rows, pairs, times, sizes = [], [], [], []
        for group in text_groups(texts):
            for found in aligner.align(group):
                rows.append(found[:4] if found else (0, 0, 0, ""))
                pair, count = np.unique(found[4], return_counts=True) if found else (np.zeros(0, np.int64),) * 2
                pairs.append(pair)
                times.append(count.astype(np.int32))
                sizes.append(len(pair))
        linked = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *pairs])),
             pa.array(np.concatenate([np.zeros(0, np.int32), *times]))], ["pair", "n"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), linked)
        counts = np.array([row[:3] for row in rows], np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays(
            [*(pa.array(counts[:, i]) for i in range(3)), pa.array([row[3] for row in rows], pa.string()), lists],
            ["n_a", "n_b", "n_groups", "groups", "pairs"])

    return run(text)


def rate_pairs(links: DataFrame, pieces: int) -> DataFrame:
    """Over the whole corpus, how often each pair is linked and whether no other pair of its piece is so more often."""
    counts = links.groupBy("pair").agg(F.sum("n").alias("count"))
    peaks = counts.groupBy((F.col("pair") % pieces).alias("piece")).agg(F.max("count").alias("peak"))
    return counts.join(peaks, counts["pair"] % pieces == peaks["piece"]).select(
        "pair", "count", (F.col("count") == F.col("peak")).alias("best"))


def score_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """Per ``row``: its links, how many are the best of their piece, and the sum of their pairs' counts.

    Frequent pairs hold most of the links; only the links of the other pairs are shuffled.
    """
    links = aligned.select("row", F.explode("pairs").alias("link")).select("row", "link.*")
    rated = stored(rate_pairs(links, pieces), "alignment-pairs")
    return join_frequent_apart(links, rated, ["pair"], "count", FREQUENT_PAIRS).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))


def aligned_tokens(spark: SparkSession, folder: str, byte_tokenizer_path: str | None = None,
                   piece_model_path: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are.

    The paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    the environment variable TOKENIZER_DIR names.  Rows that repeat a document, or have no
    id, count as documents of their own; an empty table gives an empty result.
    """
    byte_tokenizer_path = byte_tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_model_path = piece_model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model_path).get_piece_size()
    documents = read_table(spark, folder, "documents").select(
        "doc_id", align_tokens(F.col("text"), byte_tokenizer_path, piece_model_path).alias("found"))
    aligned = stored(documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "found.n_a", "found.n_b", "found.n_groups",
        F.when(F.col("found.n_a") > 0, F.sha2(F.col("found.groups").cast("binary"), 256)).otherwise("").alias(
            "groups_sha256"), "found.pairs"), "alignment-documents")
    scores = score_links(aligned, pieces)
    return aligned.drop("pairs").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")), "groups_sha256")
