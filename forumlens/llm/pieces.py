"""SentencePiece encoding and decoding of text columns with a merge-type (BPE) vocabulary.

A chunk starts as single characters.  An agenda holds every pair of neighbours that forms
a piece of the vocabulary; the pair with the best score, leftmost among equals, is merged
and its new neighbours join the agenda, until no pair is left.  Characters without a piece
become their UTF-8 bytes.  Short chunks of one length run in lockstep as rows of numpy
arrays; long ones use a heap.  Each batch of new chunks is checked against the
sentencepiece library, whose ids count should they ever differ.
"""

from __future__ import annotations

import heapq
import os
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from forumlens.llm.chunks import LONG_CHUNK, ChunkMemo
from forumlens.llm.texts import read_table, text_groups

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
_SYMBOL_BITS = 22  # room for the vocabulary and one symbol for each other character


class PieceVocabulary:
    """The merges of a BPE model and the segmentation they give."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE
                or not proto.trainer_spec.byte_fallback or rules.name != "identity"
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces
                or any(p.type == kinds.USER_DEFINED for p in proto.pieces)
                or any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)):
            raise ValueError("expected a BPE model with byte fallback, a leading space mark, "
                             "no normalisation and no piece that spans two words")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces)
                      if p.type == kinds.BYTE}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.size = len(proto.pieces)
        # Symbol of every character: its piece, or a number beyond the vocabulary.
        self.characters = np.arange(self.size, self.size + 0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        # Pieces by score: the position in this order is what the agenda compares.
        ordered = sorted(self.ids.items(), key=lambda item: -proto.pieces[item[1]].score)
        self.by_rank = np.array([i for _, i in ordered], np.int64)
        pairs = {}
        for rank, (piece, _) in enumerate(ordered):
            for cut in range(1, len(piece)):
                left, right = self.symbol(piece[:cut]), self.symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[(left << _SYMBOL_BITS) | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def symbol(self, piece: str) -> int | None:
        return int(self.characters[ord(piece)]) if len(piece) == 1 else self.ids.get(piece)

    def symbols_of(self, text: str) -> np.ndarray:
        return self.characters[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << _SYMBOL_BITS) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge_rows(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Merge rows of equally many symbols in lockstep."""
        done: list[np.ndarray] = [None] * len(symbols)
        rows = np.arange(len(symbols))
        agenda = self.rank(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            best = agenda.argmin(1) if agenda.shape[1] else np.zeros(len(rows), np.int64)
            rank = agenda[np.arange(len(rows)), best] if agenda.shape[1] else np.full(len(rows), NO_PAIR)
            live = rank < NO_PAIR
            for row, ids in zip(rows[~live].tolist(), symbols[~live]):
                done[row] = ids
            rows, symbols, agenda, best = rows[live], symbols[live], agenda[live], best[live]
            if not len(rows):
                break
            here = np.arange(len(rows))
            symbols[here, best] = self.by_rank[rank[live]]
            column = np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, column + (column > best[:, None]), 1)
            column = column[:-1]
            agenda = np.take_along_axis(agenda, column + (column >= best[:, None]), 1)
            for at in (best - 1, best):
                ok = (at >= 0) & (at < agenda.shape[1])
                r, c = here[ok], at[ok]
                agenda[r, c] = self.rank(symbols[r, c], symbols[r, c + 1])
        return done

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long row with a heap of (rank, position) and links between neighbours."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            rank = self.pairs.get((symbols[left] << _SYMBOL_BITS) | symbols[right])
            if rank is not None:
                heapq.heappush(heap, (rank, left, symbols[left], symbols[right]))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if symbols[left] != a or right >= n or symbols[right] != b:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = int(self.by_rank[rank]), -1
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
                offer(left, after[right])
            if before[left] >= 0:
                offer(before[left], left)
        return [s for s in symbols if s >= 0]

    def to_ids(self, symbols: list[int]) -> list[int]:
        ids = []
        for s in symbols:
            ids.extend([s] if s < self.size else [self.bytes[b] for b in chr(s - self.size).encode()])
        return ids

    def segment(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks, each read with a space mark in front."""
        result: list[list[int]] = [None] * len(chunks)
        by_length: dict[int, list[int]] = {}
        marked = [(SPACE + chunk).replace(" ", SPACE) for chunk in chunks]
        for i, chunk in enumerate(marked):
            by_length.setdefault(len(chunk), []).append(i)
        for length, members in by_length.items():
            if length > LONG_CHUNK:
                for i in members:
                    result[i] = self.to_ids(self.merge_long(self.symbols_of(marked[i]).tolist()))
                continue
            for first in range(0, len(members), 8192):
                some = members[first:first + 8192]
                symbols = self.symbols_of("".join([marked[i] for i in some])).reshape(-1, length)
                for i, row in zip(some, self.merge_rows(symbols)):
                    ids = row.tolist()
                    result[i] = ids if max(ids) < self.size else self.to_ids(ids)
        return result


class PieceCodec:
    """Encodes and decodes whole texts with begin and end ids."""

    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.memo = ChunkMemo(lambda firsts, others: (self._new(firsts), self._new(others)))
        self.begin, self.end = (np.array([i], "<u4").tobytes()
                                for i in (self.library.bos_id(), self.library.eos_id()))

    def _new(self, chunks: list[str]) -> list[bytes]:
        own = self.vocabulary.segment(chunks)
        filled = [i for i, chunk in enumerate(chunks) if chunk]
        for i, ids in zip(filled, self.library.encode([chunks[i] for i in filled], num_threads=1)):
            if own[i] != ids:
                own[i] = ids
        return [array("I", ids).tobytes() for ids in own]

    def encode(self, texts: list[str]) -> list[bytes]:
        marked_as_spaces = [text.replace(SPACE, " ") for text in texts]  # the library reads both alike
        return [self.begin + ids + self.end for ids in self.memo.encode(marked_as_spaces)]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model: its remembered chunks serve later tasks too."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_and_decode(text: Column, model_path: str) -> Column:
    """Encode texts with begin and end ids, and decode the ids again.

    Returns a struct of ``ids`` (little-endian unsigned 32-bit integers, one after the
    other) and ``decoded`` (the text that the ids stand for).  NULL counts as empty text,
    which has a begin and an end id only.  The model file is read once here and travels
    with the job, so executors need no copy of it.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        ids, decoded = [], []
        for group in text_groups(texts):
            encoded = codec.encode(group)
            ids.append(pa.array(encoded, pa.binary()))
            decoded.append(pa.array([codec.decode(one) for one in encoded], pa.string()))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(ids) if ids else pa.array([], pa.binary()),
             pa.concat_arrays(decoded) if decoded else pa.array([], pa.string())], ["ids", "decoded"])

    return run(text)


def piece_round_trip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = read_table(spark, folder, "documents").select(
        "doc_id", encode_and_decode(F.col("text"), model_path).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))
