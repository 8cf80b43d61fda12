"""SetSketch: small mergeable summaries of word-shingle sets that estimate their similarity.

Each set element starts a Poisson process of its own, seeded by its hash, that hits random
registers.  A register keeps the earliest hit by any element, on an exponential scale and
truncated to 16 bits.  Elements whose next hit comes too late to matter are dropped, so a
sketch costs about the same for small and large sets.  The registers of a union are the
register-wise maxima of its parts, and two sets agree in a register about as often as they
share elements.
"""

from __future__ import annotations

import numpy as np

from forumlens.llm.texts import Texts, mix

REGISTERS = 128
SCALE = 1.001  # neighbouring register values stand for hit times that differ by this factor
LATEST = 40.0  # hit time that gives the lowest register value
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct shingles, ascending, and how many each document has.

    A-Z count as lower case.  A document with fewer words than a shingle has one shingle of
    all its words; without words it has none.
    """
    texts = Texts(_LOWER[texts.data], texts.offsets)
    hashes, counts = texts.word_hashes, texts.word_counts
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if not len(hashes):
        return hashes, counts
    padded = np.concatenate([hashes, np.zeros(words - 1, np.uint64)])
    document = np.concatenate([texts.word_documents, np.full(words - 1, -1)])
    keys = np.zeros(len(hashes), np.uint64)
    for ahead in range(words):
        same = document[ahead:ahead + len(hashes)] == document[:len(hashes)]
        keys = mix(keys + _STEP + np.where(same, padded[ahead:ahead + len(hashes)], 0))
    kept = np.zeros(len(keys), bool)
    firsts = bounds[:-1]
    for first, count in zip(firsts.tolist(), np.where(counts, np.maximum(counts - words + 1, 1), 0).tolist()):
        if count:
            part = keys[first:first + count]
            part.sort()
            kept[first] = True
            kept[first + 1:first + count] = part[1:] != part[:-1]
    return keys[kept], np.diff(np.concatenate([[0], np.cumsum(kept)])[bounds])


def sketch_sets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Registers of several sets in a row; one row each, zeros for an empty set."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    earliest = np.full(len(sizes) * REGISTERS, np.inf)
    state, time = mix(elements + _STEP), np.zeros(len(elements))
    # By this time all registers have been hit with near certainty; if not, go on further.
    patience = (np.log(REGISTERS) + 7) / np.maximum(sizes, 1)
    limit = patience.copy()
    waiting = [(state, time, owner)]
    while True:
        late = []
        for state, time, owner in waiting:
            while len(state):
                state = mix(state + _STEP)
                time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * 2.0**-53) / REGISTERS
                register = (state & np.uint64(REGISTERS - 1)).astype(np.int64)
                np.minimum.at(earliest, owner * REGISTERS + register, time)
                going_on = time < limit[owner]
                if not going_on.all():
                    stop = ~going_on
                    late.append((state[stop], time[stop], owner[stop]))
                    state, time, owner = state[going_on], time[going_on], owner[going_on]
        open_sets = np.isinf(earliest).reshape(-1, REGISTERS).any(1) & (sizes > 0)
        if not open_sets.any():
            break
        limit = np.where(open_sets, limit + patience, 0)
        state, time, owner = (np.concatenate(part) for part in zip(*late))
        more = open_sets[owner]
        waiting = [(state[more], time[more], owner[more])]
    with np.errstate(divide="ignore"):
        values = np.floor(1 - np.log(earliest / LATEST) / np.log(SCALE))
    return np.where(np.isinf(earliest), 0, np.clip(values, 1, 65535)).astype(np.uint16).reshape(-1, REGISTERS)


def agreements(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many registers does each pair of sketches agree?"""
    # Eight comparisons are added up at once, each in a byte of its own, and then the bytes.
    sums = (left == right).view(np.uint64).sum(1, dtype=np.uint64)
    return ((sums * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.int64)


def likely_at_least(similarity: float, left: np.ndarray, right: np.ndarray,
                    left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """For pairs of non-empty sets: is their most likely Jaccard similarity at least so high?

    The joint likelihood of a similarity J follows from the sizes and from how many registers
    each side is ahead in: with shares u and v of the summed sizes, a register favours the
    left set with chance u - vJ, the right one with v - uJ, and neither with J.  It has one
    peak, so its slope at ``similarity`` tells on which side the peak lies.
    """
    ahead, behind = (left > right).sum(1), (left < right).sum(1)
    equal = REGISTERS - ahead - behind
    u = left_size / (left_size + right_size)
    v = 1 - u
    only_left, only_right = u - v * similarity, v - u * similarity
    possible = (only_left >= 0) & (only_right >= 0)
    slope = (equal / similarity - ahead * v / np.maximum(only_left, 1e-9)
             - behind * u / np.maximum(only_right, 1e-9))
    return possible & (slope >= 0)
