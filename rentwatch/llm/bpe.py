"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is what BPE merging gives exactly if every two neighbours are: merging the
bytes of both must give those two tokens again. So instead of merging, the encoder walks over the
text from longest match to longest match, keeps a match only if it is compatible with the token
before it, and otherwise tries a shorter one or steps back. Compatibility of two tokens is looked
up once and remembered. All matches come from one pass of an Aho-Corasick automaton, which takes
strings; bytes are given to it as Latin-1 characters.

The method is that of the "bpe" crate, described in "So many tokens, so little time" (van Antwerpen
and Neubeck, 2024).
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How a text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces and token pairs remembered per Python worker before their memory is started afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file (base64 token and rank per line), to hand to the column functions."""
    with open(path, "rb") as file:
        return file.read()


def read_tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of every token id."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


class Remembered(dict):
    """Packed token ids by text, found on first use."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        ids = self.find(text)
        if len(text) < 100:
            self[text] = ids
        return ids


class Encoder:
    """BPE by backtracking over longest matches, for one table of token ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.token = read_tokens(rank_file)
        self.ranks = {token: rank for rank, token in self.token.items()}
        self.sizes = [len(self.token.get(rank, b"")) for rank in range(max(self.token) + 1)]
        self.split = regex.compile(pattern)
        self.shorter: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces = Remembered(lambda piece: np.array(self._encode_bytes(piece.encode()), "<u4").tobytes())
        self._learn_merges()
        self.automaton = ahocorasick.Automaton()
        for rank, token in self.token.items():
            if len(token) == 1 or rank in self.halves:
                self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def _made(self, token: bytes) -> int | None:
        """The rank of a token that merging can give, else null."""
        rank = self.ranks.get(token)
        return rank if len(token) == 1 or rank in self.halves else None

    def _learn_merges(self) -> None:
        """The last merge that makes each token, and the longest shorter token that it starts with.

        Tokens are taken in rank order, so each is made of tokens already known. A token that no
        merge leads to stays out; it is only ever given for a piece equal to it.
        """
        for rank in sorted(self.token):
            token = self.token[rank]
            for cut in range(len(token) - 1, 0, -1):
                left, right = self._made(token[:cut]), self._made(token[cut:])
                if left is not None and right is not None and self._fits(left, right):
                    self.halves[rank] = left, right
                    self.merged[left, right] = rank
                    break
        for rank, token in self.token.items():
            starts = (self._made(token[:cut]) for cut in range(len(token) - 1, 0, -1))
            if (start := next((s for s in starts if s is not None), None)) is not None:
                self.shorter[rank] = start

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves the border between them.

        The merges that made the two tokens are undone from the last one back. If at any point the
        parts that touch at the border would have merged before the next part was complete, the
        border would have gone.
        """
        limit = float("inf")
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < limit:
                return False
            undo_left = left if left in self.halves else -1
            undo_right = right if right in self.halves else -1
            if undo_left < 0 and undo_right < 0:
                return True
            if undo_left > undo_right:
                limit, left = left, self.halves[left][1]
            else:
                # At equal rank the merge further left comes first, so the border wins a tie.
                limit, right = right + 1, self.halves[right][0]

    def _encode_bytes(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        size = len(data)
        longest = [0] * (size + 1)
        for end, (length, rank) in self.automaton.iter(data.decode("latin-1")):
            longest[end - length + 1] = rank  # later ends are longer matches
        sizes, compatible = self.sizes, self.compatible
        if len(compatible) > REMEMBERED:
            compatible.clear()
        closed: set[int] = set()
        out: list[int] = []
        at, rank, before = 0, longest[0], None
        while at < size:
            end = at + sizes[rank]
            fits = end not in closed
            if fits and before is not None:
                pair = before, rank
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._fits(*pair)
            if fits:
                out.append(rank)
                at, before, rank = end, rank, longest[end]
            elif rank in self.shorter:
                rank = self.shorter[rank]
            else:
                # No token fits here: the one before must end elsewhere.
                closed.add(at)
                rank = out.pop()
                before = out[-1] if out else None
                at -= sizes[rank]
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))


def token_table(token: dict[int, bytes]) -> pa.Array:
    """The bytes of every token, at the place of its id."""
    return pa.array([token.get(i) for i in range(max(token) + 1)], pa.large_binary())


def unpack(packed: list[bytes], table: pa.Array) -> pa.Array:
    """The bytes that each list of packed token ids stands for."""
    ids = np.frombuffer(b"".join(packed), "<u4")
    found = table.take(pa.array(ids))
    starts = np.frombuffer(found.buffers()[1], "<i8")[np.cumsum([0, *(len(x) // 4 for x in packed)])].tolist()
    data = memoryview(found.buffers()[2] or b"")
    return pa.array([bytes(data[a:b]) for a, b in zip(starts, starts[1:])], pa.binary())


@functools.lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


def encode_text(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers (binary).

    Special tokens are ordinary text. A null text counts as empty and gives no ids.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file, pattern)
        for texts in batches:
            yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(text.cast("string"))


def encode_and_decode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of ``ids``, as :func:`encode_text` gives them, and ``decoded``, the bytes they stand for.

    Both come from one pass, so a task needs one Python worker and one token table.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file, pattern)
        table = token_table(encoder.token)
        for texts in batches:
            ids = [encoder.encode(t or "") for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), unpack(ids, table)], ["ids", "decoded"])

    return both(text.cast("string"))


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of packed token ids stands for; null gives no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_table(read_tokens(rank_file))
        for packed in batches:
            yield unpack([x or b"" for x in packed.to_pylist()], table)

    return decode(ids)
