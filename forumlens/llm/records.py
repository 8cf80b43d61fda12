"""Token ids of a corpus as length-delimited binary files with an offset index.

A file starts with the eight bytes ``TOKENS`` + the bytes per id + a zero byte.  Then comes
one record per document: the payload's length (8 bytes), the masked checksum of those
8 bytes (4), the payload of ids (2 bytes each for vocabularies up to 65,536 ids, else 4),
and its masked checksum (4).  All numbers are little-endian.  A checksum is CRC-32, rotated
by 15 bits plus a constant, so that records nested in records do not verify by accident.

Documents stand in ascending order of their id, within and across files.  The index, a
Parquet table, names for each document its file, its record's place, its length and the
number of ids before it, so a training job can read any documents in any order.

Each attempt of a task writes a file of its own, and only files of attempts that succeeded
are in the index; a lost executor leaves at most an unused file behind.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlens.llm.chunks import LONG_CHUNK, ChunkMemo
from forumlens.llm.texts import read_table, text_groups
from forumlens.session import fresh_dir

HEADER = 8
SPACE = "Ġ"
FRAME = 16  # bytes of a record besides its payload

# Latin letters, then ASCII marks other than the apostrophe, which may open a word of its own.
_LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
_BYTE_ALPHABET = {byte: 256 + place for place, byte in enumerate(_HIDDEN)}


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_checksum(length).to_bytes(4, "little"), payload,
                     masked_checksum(payload).to_bytes(4, "little")))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if length or checksums do not fit."""
    length, payload = record[:8], record[12:-4]
    if (int.from_bytes(length, "little") != len(payload)
            or int.from_bytes(record[8:12], "little") != masked_checksum(length)
            or int.from_bytes(record[-4:], "little") != masked_checksum(payload)):
        raise ValueError("damaged token record")
    return payload


class ByteTokenizer:
    """A byte-level BPE tokenizer that encodes whole texts by their distinct chunks.

    Tokens added to the vocabulary, such as an end-of-text mark, get their own ids wherever a
    text holds them.  They may take blanks around them or stand for whole words only, so the
    library encodes such texts as a whole.
    """

    def __init__(self, definition: str, memory: int = 600_000):
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.normalizer is not None or "ByteLevel" not in repr(self.tokenizer.pre_tokenizer):
            raise ValueError("expected a byte-level tokenizer without normalisation")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = "H" if self.width == 2 else "I"
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = memory
        self.words: dict[str, bytes] = {}
        self.memo = ChunkMemo(lambda firsts, others: ([self._split(chunk) for chunk in firsts],
                                                      self.encode_following(others)), memory)

    def _word(self, word: str) -> bytes:
        """Ids of one word as the tokenizer splits them, written in its alphabet of bytes."""
        ids = self.words.get(word)
        if ids is None:
            ids = array(self.kind, [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()
            if len(word) <= LONG_CHUNK:
                self.words[word] = ids
        return ids

    def _split(self, text: str) -> bytes:
        return b"".join([self._word(word) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)])

    def encode_following(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks that each follow a space, which is read as part of them."""
        if len(self.words) > self.size:
            self.words = {}
        word, split, result = self._word, self._split, []
        for chunk in chunks:
            # Most chunks are letters with marks behind them, which the tokenizer reads as two words.
            plain = _LETTERS_AND_MARKS.fullmatch(chunk)
            if not plain:
                result.append(split(" " + chunk))
                continue
            letters, marks = plain.groups()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(_BYTE_ALPHABET)
            result.append(word(SPACE + letters) + word(marks) if marks else word(SPACE + letters))
        return result

    def encode(self, texts: list[str]) -> list[bytes]:
        marked = [i for i, text in enumerate(texts) if any(token in text for token in self.added)]
        if not marked:
            return self.memo.encode(texts)
        plain = list(texts)
        for i in marked:
            plain[i] = ""
        result = self.memo.encode(plain)
        for i in marked:
            ids = self.tokenizer.encode(texts[i], add_special_tokens=False).ids
            result[i] = array(self.kind, ids).tobytes()
        return result


_tokenizers: dict[int, ByteTokenizer] = {}


def _tokenizer(definition: str) -> ByteTokenizer:
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = ByteTokenizer(definition)
    return _tokenizers[key]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """A shared folder by its path or URI, for reading and writing files inside tasks."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_records(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` by ``doc_id``, append ``end_id`` to each and write token files to ``folder``.

    ``folder`` is a new folder that all executors reach: a path or a URI that pyarrow's
    file systems open.  There are as many files as input partitions.  NULL text is empty
    and gives a record of the end id alone; a NULL id sorts first; rows that repeat an id
    keep a record each; an empty table gives an empty index.  Other columns are ignored.
    Returns the index: doc_id, file, position, n_bytes, start, n_tokens.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    files, index = f"{folder.rstrip('/')}/tokens", f"{folder.rstrip('/')}/index"
    out = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("position", pa.int64()),
                     ("n_bytes", pa.int64()), ("start_in_file", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        end = end_id.to_bytes(tokenizer.width, "little")
        store, where = open_folder(files)
        store.create_dir(where, recursive=True)
        name, sink, position, before = f"{uuid.uuid4().hex}.tokens", None, HEADER, 0
        for batch in batches:
            if sink is None:
                sink = store.open_output_stream(f"{where}/{name}")
                sink.write(b"TOKENS" + bytes([tokenizer.width, 0]))
            sizes = []
            for group in text_groups(batch.column(1)):
                encoded = [ids + end for ids in tokenizer.encode(group)]
                sink.write(b"".join(map(frame, encoded)))
                sizes += map(len, encoded)
            sizes = np.array(sizes, np.int64)
            counts, lengths = sizes // tokenizer.width, sizes + FRAME
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * len(sizes), pa.string()),
                 pa.array(position + np.cumsum(lengths) - lengths), pa.array(lengths),
                 pa.array(before + np.cumsum(counts) - counts), pa.array(counts)], schema=out)
            position, before = position + int(lengths.sum()), before + int(counts.sum())
        if sink is not None:
            sink.close()

    parts = max(1, texts.rdd.getNumPartitions())
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "doc_id long, file string, position long, n_bytes long, "
                              "start_in_file long, n_tokens long").write.parquet(index)
    placed = spark.read.parquet(index)
    # One row per file, in the order of their documents.
    totals = placed.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start_of_file"))
    return placed.join(starts, "file").select(
        "doc_id", "file", "position", "n_bytes",
        (F.col("start_of_file") + F.col("start_in_file")).alias("start"), "n_tokens")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the documents of ``index`` from their files in ``folder``: doc_id, start and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, one after the other.  The checksums
    of each record are verified.
    """
    files = f"{folder.rstrip('/')}/tokens"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = open_folder(files)
        name, source, width = None, None, 0
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                ids = []
                for file, position, length in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, store.open_input_file(f"{where}/{file}")
                        width = source.read_at(HEADER, 0)[6]
                    payload = unframe(source.read_at(length, position))
                    ids.append(payload if width == 4 else np.frombuffer(payload, "<u2").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(4), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return index.select("doc_id", "file", "position", "n_bytes", "start").mapInArrow(
        read, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of ``documents``, read them back and describe what they hold.

    The files go to the session's shared working folder.  ``tokenizer_path`` defaults to
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = fresh_dir(spark, "token-files")
    index = write_records(read_table(spark, folder, "documents"), target, tokenizer_path)
    return read_records(index, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
