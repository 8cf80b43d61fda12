"""Alignment of two vocabularies against a plain walk over all tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from forumlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def brute_force(texts):
    """Token ids with their byte ranges, all overlapping pairs and the groups, one text at a time."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(
        b for b in range(256) if b not in visible)}

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in pieces.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append(None)
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
        links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, last = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if last < e <= end) for side in spans))
            last = end
        found.append((len(a), len(b), groups, links))
    return found


def expected(texts):
    found = brute_force(texts)
    counts = Counter(link for one in found if one for link in one[3])
    peaks = {}
    for (_, j), n in counts.items():
        peaks[j] = max(peaks.get(j, 0), n)
    return [(len_a, len_b, len(groups), len(links), sum(counts[link] == peaks[link[1]] for link in links),
             sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
            if one else (0, 0, 0, 0, 0, 0, "")
            for one in found for len_a, len_b, groups, links in [one or (0, 0, [], [])]]


def check(spark, folder, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, pairs string").write.parquet(f"{folder}/documents.parquet")
    found = {row.doc_id: tuple(row)[1:] for row in alignment.aligned_tokens(spark, folder).collect()}
    for i, want in enumerate(expected(texts)):
        assert found[i] == want, texts[i]


def test_odd_texts_agree_with_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 40)  # so that most pairs take the shuffled way
    rng = random.Random(2)
    parts = ["the", "Überraschung", "naïve", " ", "  ", "\n", "\t ", "1234", "don't", "...", "中文字", "😀", "é", "<0x41>",
             "<|endoftext|>", "</s>", "internationalization", "==========", " ", "x" * 90]
    texts = [None, "", " ", "   ", "▁", "a ▁ b", "a\x00b", "the " * 300]
    check(spark, scratch, texts + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)])


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert alignment.aligned_tokens(spark, scratch).count() == 0


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(1)
    one, two = rng.random((7, 9)) < 0.3, rng.random((9, 5)) < 0.3
    sparse = [alignment.Incidence(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1], m.shape[1]) for m in (one, two)]
    dense = np.zeros((7, 5), int)
    row, column, value = sparse[0].times(sparse[1])
    dense[row, column] = value
    assert (dense == one.astype(int) @ two.astype(int)).all()
    turned = sparse[1].transposed()
    assert (np.nonzero(two.T)[1] == turned.columns).all() and turned.width == 9


def test_links_within_groups():
    both = alignment.Alignment(np.array([2, 3, 1]), np.array([1, 4, 1]))
    assert both.groups == 2
    assert list(zip(*map(np.ndarray.tolist, both.group_links()))) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]
    assert [part.tolist() for part in both.overlaps()] == [[0, 0, 1, 2], [0, 1, 1, 2], [1, 1, 3, 1]]
