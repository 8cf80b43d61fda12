"""Array views of text columns: bytes, words and lines of many documents at once.

The text operators work on the UTF-8 bytes of a whole Arrow batch with numpy instead of
looping over words in Python.  A batch is cut into blocks of about a megabyte, always
between documents, so the working arrays stay small however large the batch is; only a
single longer document makes a longer block.

Words are runs of characters other than the ASCII blanks (space and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 1 << 20

BLANKS = b" \t\n\v\f\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(BLANKS)] = False

# Odd base of the rolling hash and one random 64-bit value per byte; fixed, so that every
# task and every run hashes alike.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Have the session send at most ``BATCH_ROWS`` rows at once to Python.

    Spark's default suits short rows.  Ten thousand documents at once would take memory
    several times over, in the executor's buffers and in each of its Python workers.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` below ``folder``, for operators that read it in Python."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = np.asarray(values, np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(kind: str, base: int, length: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= 2 * BLOCK_BYTES:
            _powers[kind] = table
    return table[:length]


class RollingHash:
    """Hashes of any byte ranges of a buffer from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table("up", _BASE, len(data) + 1)[:-1],
                  dtype=np.uint64, out=self.sums[1:])
        self.down = _power_table("down", pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]


class Texts:
    """The bytes of several documents in a row; ``offsets`` has one entry more than documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_document(self, values: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Sums per document of ``values``, one per byte or one per (sorted) position in ``at``."""
        kind = np.float64 if values.dtype.kind == "f" else np.int64
        sums = np.zeros(len(values) + 1, kind)
        np.cumsum(values, dtype=kind, out=sums[1:])
        cuts = self.offsets if at is None else np.searchsorted(at, self.offsets)
        return sums[cuts[1:]] - sums[cuts[:-1]]

    @cached_property
    def rolling(self) -> RollingHash:
        return RollingHash(self.data)

    @cached_property
    def in_word(self) -> np.ndarray:
        return _IS_WORD[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end positions of all words; words never cross documents."""
        inner = np.zeros(len(self.data) + 1, bool)
        inner[:-1] = self.in_word
        begins = inner.copy()
        begins[1:] &= ~inner[:-1]
        edges = self.offsets[self.offsets < len(self.data)]
        begins[edges] = inner[edges]
        starts = np.flatnonzero(begins)
        stops = np.zeros(len(self.data) + 1, bool)
        stops[1:] = inner[:-1] & (~inner[1:] | begins[1:])
        return starts, np.flatnonzero(stops)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.words[0], self.offsets))

    @cached_property
    def word_documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.word_counts)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return mix(self.rolling.of(*self.words))


def slices(column: pa.Array, rows: int = 1000) -> Iterator[pa.Array]:
    """Short slices of a string column, NULL as empty text, so that copies of them stay small."""
    for first in range(0, len(column), rows):
        yield column.slice(first, rows).cast(pa.large_string()).fill_null("")
    pa.default_memory_pool().release_unused()


def text_groups(column: pa.Array, characters: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of a column as Python strings, in lists of about so many characters."""
    group, held = [], 0
    for part in slices(column):
        for text in part:
            group.append(text.as_py())
            held += len(group[-1])
            if held >= characters:
                yield group
                group, held = [], 0
    if group:
        yield group


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of documents; NULL counts as empty text."""
    for part in slices(column):
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(part):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(part))
            yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last
