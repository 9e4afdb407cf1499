"""Prefix token counts against the library, and hashes of very long words; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from planledger.llm.textops import BLOCK_BYTES, piece_hashes, words
from planledger.llm.tokens import piece_counts


def test_every_budget_has_an_exact_prefix():
    counter = piece_counts(os.environ["TOKENIZER_DIR"])
    choose = random.Random(1)
    texts = ["日本語の文章を書くのは楽しい" * 20, "aGVsbG8gd29ybGQ" * 30, "ﬁne ½ Ａｂｃ", "😀😀 ok😀", "   ", ""]
    texts += ["".join(choose.choices("ab é日😀\n\t▁x ", k=choose.randint(1, 40))) for _ in range(300)]
    for text, (ends, tokens) in zip(texts, counter.prefixes(pa.array(texts)), strict=True):
        assert [len(counter.model.encode(text[:end])) for end in ends[:40]] == tokens[:40].tolist()
        assert (tokens[-1] if text else 0) == len(counter.model.encode(text)) and (not text or ends[-1] == len(text))
        assert (np.diff(ends) > 0).all()
    # A text without spaces can be cut nearly everywhere, too.
    assert (np.diff(next(counter.prefixes(pa.array(texts[:1])))[0]) < 4).all()


def test_long_words_that_differ_have_different_hashes():
    pattern = "a"
    while len(pattern) < 4096:  # sums of powers cannot tell this pattern from its mirror image
        pattern += pattern.translate({97: 98, 98: 97})
    mirror = pattern.translate({97: 98, 98: 97})
    moved = ["x" * 70_000 + "y" + "x" * 70_000, "x" * (70_000 - 65_536) + "y" + "x" * (70_000 + 65_536)]
    several = [pattern, mirror, *moved, "short", pattern[:BLOCK_BYTES], pattern]
    data = np.frombuffer(" ".join(several).encode(), np.uint8)
    found = words(data, np.array([0, len(data)]))[0].tolist()
    assert len(set(found)) == 6 and found[0] == found[-1]
    alone = np.frombuffer(b" short", np.uint8)
    assert words(alone, np.array([0, len(alone)]))[0].tolist() == found[4:5]
    assert piece_hashes(alone, np.array([0, 1])).size == 2
