"""Suffix arrays of many short passages at once, in numpy.

The passages of a shard lie in one buffer.  Suffixes are sorted by their first eight bytes,
then groups of equal rank are refined by the rank of the suffix ``depth`` bytes further on,
which doubles the depth each time (Larsson and Sadakane); sorted suffixes drop out.  Common
prefixes follow Kasai's rule: going one byte to the right in a passage shortens the common
prefix by at most one.  All passages take their steps together.
"""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and for each place in that order where its run of equal keys starts."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.zeros(len(keys), np.int64)
    new = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    starts[new] = new
    return order, np.maximum.accumulate(starts)


def _eight_bytes(data: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each position on as one number, for ``beyond`` more positions too."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[:-1].copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``data`` in order; bytes after the end count as zero."""
    n = len(data)
    suffixes, starts = _ranks(_eight_bytes(data, 0))
    rank = np.zeros(n + 1, np.int64)
    rank[suffixes] = starts + 1  # rank 0 is the empty suffix
    sorted_to = 8
    while sorted_to < n:
        tied = np.zeros(n, bool)
        equal = starts[1:] == starts[:-1]
        tied[1:] |= equal
        tied[:-1] |= equal
        places = np.flatnonzero(tied)
        if not len(places):
            break
        members = suffixes[places]
        ahead = rank[np.minimum(members + sorted_to, n)]
        order, runs = _ranks((starts[places] << 32) | ahead)
        suffixes[places] = members[order]
        # Ties keep the place where their run starts, counted over all suffixes.
        starts[places] = places[runs]
        rank[suffixes[places]] = starts[places] + 1
        sorted_to *= 2
    return suffixes


def common_prefixes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, suffixes: np.ndarray,
                    most: int) -> np.ndarray:
    """Common prefix, up to ``most``, of each suffix with the one before it in the array."""
    n = len(data)
    place = np.empty(n, np.int64)
    place[suffixes] = np.arange(n)
    before = np.where(place > 0, suffixes[place - 1], n)
    words = _eight_bytes(data, most + 8)
    result = np.zeros(n, np.int64)
    by_length = np.argsort(begins - ends, kind="stable")
    begins, lengths = begins[by_length], (ends - begins)[by_length]
    height = np.zeros(len(begins), np.int64)
    for step in range(int(lengths.max(initial=0))):
        alive = int(np.searchsorted(-lengths, -step, "left"))
        here = begins[:alive] + step
        other = before[here]
        height = np.clip(height[:alive] - 1, 0, n - np.maximum(here, other))
        going = np.flatnonzero(other < n)
        while len(going):
            at = height[going]
            differ = words[here[going] + at] ^ words[other[going] + at]
            # Leading equal bytes: eight less the bytes that the highest different bit needs.  The bit
            # below it is cleared, as a long row of ones would be rounded up to the next power of two.
            highest = differ & ~(differ >> np.uint64(1))
            height[going] += 8 - (np.frexp(highest.astype(np.float64))[1] + 7) // 8
            going = going[(differ == 0) & (height[going] < most)]
        height = np.minimum(height, np.minimum(most, n - np.maximum(here, other)))
        result[here] = height
    return result[suffixes]


def repeated_starts(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Mark each position of a passage whose next ``length`` bytes, all inside the passage, start elsewhere too.

    Returns a group number for every position: equal strings share it.  Positions too close
    to the end of their passage have -1.
    """
    inside = np.zeros(len(data) + 1, np.int64)
    whole = ends - begins >= length
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, ends[whole] - length + 1, -1)
    judged = np.cumsum(inside)[:-1] > 0
    suffixes = suffix_array(data)
    groups = np.cumsum(common_prefixes(data, begins, ends, suffixes, length) < length)
    result = np.full(len(data), -1, np.int64)
    result[suffixes] = groups
    result[~judged] = -1
    return result
