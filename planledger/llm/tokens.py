"""Exact, fast token ids and counts of whole texts.

Public byte-pair tokenizers never merge across the start of a word, so a text
can be cut before its spaces, each distinct piece encoded once, and the results
joined.  Pieces repeat, which makes this faster than encoding each text, with
the same ids.  Texts in which such a cut could change the result (runs of white
space, special tokens' strings) are encoded whole.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from planledger.llm.textops import piece_hashes, text_slices

#: The split pattern of the byte-level vocabulary.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                r"""|\s+(?!\S)|\s+""")

#: First bytes of characters that may be white space.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_folder() -> str:
    """Folder of the public vocabulary files: environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


class PieceMemory:
    """Token ids of pieces of text by the pieces' hashes, in bounded memory."""

    SLOTS_LOG2 = 20
    MOST_IDS = 12_000_000

    def __init__(self, encode):
        self.encode, self.shift = encode, np.uint64(64 - self.SLOTS_LOG2)
        self.keys = np.zeros(1 << self.SLOTS_LOG2, np.uint64)
        self.places = np.zeros(1 << self.SLOTS_LOG2, np.int64)
        self.counts = np.zeros(1 << self.SLOTS_LOG2, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _keep(self, ids: list[int]) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids)), np.uint32)])
        self.ids[self.used: self.used + len(ids)] = ids
        self.used += len(ids)

    def of(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of each piece's ids in ``ids``, number of its ids), good until the next call."""
        if self.used > self.MOST_IDS:
            self.keys[:], self.used = 0, 0
        hashes = piece_hashes(data, starts)
        slots = (hashes >> self.shift).astype(np.int64)
        places, counts = self.places[slots], self.counts[slots]
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            ends = np.append(starts, len(data))
            raw, encode = data.tobytes(), self.encode
            found = [encode(raw[a:b].decode()) for a, b in zip(ends[at].tolist(), ends[at + 1].tolist(), strict=True)]
            number = np.fromiter(map(len, found), np.int64, len(found))
            place = self.used + np.cumsum(number) - number
            self._keep([*chain.from_iterable(found)])
            slot = slots[at]
            self.keys[slot], self.places[slot], self.counts[slot] = hashes[at], place, number
            places[new], counts[new] = place[which], number[which]
        return places, counts


def _cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts of the pieces: each text's start and each space, index of each text's first piece and the end)."""
    begins = data == 32
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


class ByteLevelIds:
    """Ids that ``tokenizers`` gives for byte_bpe_50k.json without added special tokens.

    Pieces are encoded with the same vocabulary's rank file, which is faster.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.memory = PieceMemory(self.plain.encode_ordinary)

    def _whole(self, text: str) -> list[int]:
        if "<|" in text:
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.plain.encode_ordinary(text)

    def encode(self, column: pa.Array):
        """The ids of each text of the column, in order."""
        for low, high, data, offsets in text_slices(column):
            starts, bounds = _cuts(data, offsets)
            places, counts = self.memory.of(data, starts)
            ends = np.concatenate([[0], np.cumsum(counts)])
            joined = self.memory.ids[np.arange(ends[-1]) + np.repeat(places - ends[:-1], counts)]
            unsafe = np.zeros(len(data) + 1, bool)
            unsafe[1:-1] = (data[:-1] == 32) & _MAYBE_SPACE[data[1:]] | (data[:-1] == 60) & (data[1:] == 124)
            unsafe[offsets[1:]] |= np.append(data, 0)[offsets[1:] - 1] == 32
            whole = np.searchsorted(np.flatnonzero(unsafe), offsets)
            at, ends = offsets.tolist(), ends[bounds].tolist()
            for row in range(high - low):
                if whole[row + 1] > whole[row] or unsafe[at[row + 1]]:
                    yield np.asarray(self._whole(data[at[row]: at[row + 1]].tobytes().decode()), np.uint32)
                else:
                    yield joined[ends[row]: ends[row + 1]]


class PieceCounts:
    """Token counts that ``sentencepiece`` gives for piece_bpe_32k.model at every token's end.

    No merge crosses the end of a token, so what lies before it has the same
    tokens when it stands alone.
    """

    def __init__(self, folder: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(folder, "piece_bpe_32k.model"))
        # The model puts a space before a text, so a word alone counts as it does after a space.
        self.memory = PieceMemory(lambda piece: self.model.encode(piece.removeprefix(" "), num_threads=1))
        # Bytes of text that a token stands for; its own sign for a space is one byte there.
        self.sizes = np.array([1 if self.model.is_byte(k) else len(self.model.id_to_piece(k).replace("▁", " ").encode())
                               for k in range(self.model.get_piece_size())])

    def _ends(self, data: np.ndarray, starts: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(end of each prefix in bytes, its number of tokens since the first piece, index of each piece's first prefix and the end).

        ``starts`` are those of the pieces, ``ids`` their tokens in a row and ``counts`` the number of each.
        """
        stops = np.append(starts[1:], len(data))
        begins = starts - (data[starts] != 32)  # the model's own space before a text's first word
        before = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        last = np.cumsum(counts)
        piece = np.repeat(np.arange(len(starts)), counts)
        ends = before[1:] + (begins - before[last - counts])[piece]
        # Where the model changes a text's characters, sizes do not add up and only the whole piece has a known end.
        known = (begins + before[last] - before[last - counts] == stops)[piece]
        within = np.append(data, 0)[np.clip(ends, 0, len(data))] & 0xC0 == 0x80
        kept = known & ~within & (ends > starts[piece])
        some = counts > 0
        kept[last[some] - 1], ends[last[some] - 1] = True, stops[some]
        places = np.flatnonzero(kept)
        return ends[places], places + 1, np.searchsorted(places, np.append(last - counts, last[-1:]))

    def _runs_of_spaces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The same for a text with runs of spaces, each run taken with the word behind it."""
        spaces = len(text) - len(text.rstrip(" "))
        parts = re.findall(r" *[^ ]+", " " + text[: len(text) - spaces])
        ends, tokens = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if parts:
            ids = [self.model.encode(part[1:]) for part in parts]
            data = np.frombuffer("".join(parts).encode(), np.uint8)
            size = np.array([len(part.encode()) for part in parts])
            ends, tokens, _ = self._ends(data, np.cumsum(size) - size, np.array([*chain.from_iterable(ids)], np.int64), np.array([*map(len, ids)]))
            ends = np.cumsum((data & 0xC0) != 0x80)[ends - 1] - 1
        if spaces:
            n = spaces + (not parts)
            more = 1 if n == 1 else len(self.model.encode(" " * (n - 1)))
            ends, tokens = np.append(ends, len(text)), np.append(tokens, (tokens[-1] if len(tokens) else 0) + more)
        kept = ends > 0
        return ends[kept], tokens[kept]

    def prefixes(self, column: pa.Array):
        """For each text: ends (in code points) of the prefixes that close a token, and each one's token count.

        The count of a prefix is that of the prefix one token shorter plus one,
        so every text is gone through once.
        """
        for low, high, data, offsets in text_slices(column):
            starts, bounds = _cuts(data, offsets)
            places, counts = self.memory.of(data, starts)
            total = np.concatenate([[0], np.cumsum(counts)])
            ids = self.memory.ids[np.arange(total[-1]) + np.repeat(places - total[:-1], counts)]
            ends, tokens, firsts = self._ends(data, starts, ids, counts) if len(starts) else (starts, starts, np.zeros(1, np.int64))
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            ends = points[ends]
            raw, at = data.tobytes(), offsets.tolist()
            for row in range(high - low):
                text = raw[at[row]: at[row + 1]]
                a, b = bounds[row], bounds[row + 1]
                if text[:1] == b" " or text[-1:] == b" " or b"  " in text or b"\xe2\x96\x81" in text:
                    # U+2581 is the model's own sign for a space.
                    yield self._runs_of_spaces(text.decode().replace("▁", " "))
                else:
                    inside = slice(firsts[a], firsts[b])
                    yield ends[inside] - points[at[row]], tokens[inside] - total[a]


@lru_cache(maxsize=1)
def byte_level_ids(folder: str) -> ByteLevelIds:
    return ByteLevelIds(folder)


@lru_cache(maxsize=1)
def piece_counts(folder: str) -> PieceCounts:
    return PieceCounts(folder)
