"""Encode and decode text with a SentencePiece merge vocabulary.

Merging in score order gives one sequence of pieces. The encoder finds it directly: it
takes the longest piece at each position (an Aho-Corasick automaton lists them), accepts
it only if merging it together with its left neighbour gives back the same two pieces,
else tries shorter ones, and steps back when none fits; a bitfield remembers positions
from which no encoding exists. No piece continues over the start of a word or over two
characters that no piece holds side by side, so texts are encoded part by part, and parts
are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tessera.llm.words import SMALL_SLICE, slices

SPACE = "▁"
_NO_PIECE = float("-inf")
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encoder and decoder for one model file of the merge type with byte fallback."""

    def __init__(self, model_file: str, remembered: int = 1 << 17):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece continues over the start of a word")
        self.pairs = {pair for piece in self.ids for pair in map(add, piece, piece[1:])}
        self.packed = {piece: np.array([i], "<u4").tobytes() for piece, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, len(piece))
        self.finder.make_automaton()
        # The next choice after each piece: the longest one that it begins with, or one character.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[0])
                        for piece in self.ids if len(piece) > 1}
        self.spelled = [b""] * len(size)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.spelled[model.unk_id()] = " ⁇ ".encode()
        self.edges: dict[str, tuple[list | None, list | None]] = {}
        self.fits = lru_cache(1 << 18)(self._fits)
        self.part = lru_cache(remembered)(self._part)
        self.unit = lru_cache(remembered)(self._unit)

    def forget(self) -> None:
        """Free the memory of the words, pairs and pieces met so far; a few pieces that stay
        would hold the memory around them too."""
        self.unit.cache_clear()
        self.part.cache_clear()
        self.fits.cache_clear()
        self.edges.clear()

    def encode(self, text: str) -> bytes:
        """All ids, begin and end included, as little-endian unsigned 32-bit integers."""
        units = _UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return b"".join((self.begin, *map(self.unit, units), self.end))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids; control ids are silent and the space before the first
        word, which encoding adds, goes."""
        return b"".join(map(self.spelled.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")

    def _unit(self, unit: str) -> bytes:
        """No piece continues over two characters that stand together in none."""
        cuts = [i for i, pair in enumerate(map(add, unit, unit[1:]), 1) if pair not in self.pairs]
        if not cuts:
            return self.part(unit)
        return b"".join([self.part(unit[a:b]) for a, b in zip([0, *cuts], [*cuts, len(unit)])])

    def _part(self, part: str) -> bytes:
        return b"".join([self.packed.get(piece) or self._spelt(piece) for piece in self.split(part)])

    def _spelt(self, character: str) -> bytes:
        return np.array([self.bytes[b] for b in character.encode()], "<u4").tobytes()

    def split(self, unit: str) -> list[str]:
        """The pieces of one unit; a character outside the vocabulary stands alone."""
        longest = [unit[end + 1 - length:end + 1] for end, length in self.finder.iter_long(unit)]
        if sum(map(len, longest)) == len(unit) and all(map(self.fits, longest, longest[1:])):
            return longest  # the first choice fits everywhere
        return self._search(unit)

    def _search(self, unit: str) -> list[str]:
        """Longest pieces first, stepping back where no choice fits."""
        size, at, dead = len(unit), 0, 0  # a bit of ``dead`` for each position without a way on
        fits, shorter, matches = self.fits, self.shorter, self.finder.iter_long
        taken, last, piece = [], "", ""
        while at < size:
            if not piece:
                end, length = next(matches(unit, at), (at, 1))
                piece = unit[at:end + 1] if end + 1 - length == at else unit[at]
            while piece and (dead and dead >> at + len(piece) & 1 or last and not fits(last, piece)):
                piece = shorter.get(piece)
            if piece:
                taken.append(piece)
                at += len(piece)
                last, piece = piece, ""
            while piece is None:  # no choice fits here
                dead |= 1 << at
                back = taken.pop()
                at -= len(back)
                last, piece = taken[-1] if taken else "", shorter.get(back)
        return taken

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters from scratch gives these two pieces.

        Both are merged again only along the boundary: it falls if the parts that meet there
        join before one of them joins its other neighbour."""
        ends, starts = self._edges(left)[1], self._edges(right)[0]
        if ends is None or starts is None:
            return self.merge(left + right) == [left, right]
        i = j = 0
        while True:
            (a, a_goes), (b, b_goes) = ends[i], starts[j]
            joined = self.scores.get(a + b, _NO_PIECE)
            if joined > a_goes and joined >= b_goes and joined != _NO_PIECE:
                return False
            if a_goes == b_goes == _NO_PIECE:
                return True
            if a_goes >= b_goes:
                i += 1
            else:
                j += 1

    def _edges(self, piece: str) -> tuple[list | None, list | None]:
        """The first and last parts of a piece while it is merged, each with the score at which
        it joins its neighbour; None if the piece doesn't come about by falling scores."""
        if piece not in self.edges:
            first, last, scores = [], [], []
            for parts, score in self._merges(piece):
                scores.append(score)
                for edge, part in ((first, parts[0]), (last, parts[-1])):
                    if edge and edge[-1][0] == part:
                        edge.pop()
                    edge.append((part, score))
            regular = parts == [piece] and all(a >= b for a, b in zip(scores, scores[1:]))
            self.edges[piece] = (first, last) if regular else (None, None)
        return self.edges[piece]

    def merge(self, text: str) -> list[str]:
        """Join the best-scored adjacent pair, the leftmost among equals, until none is left."""
        for parts, _ in self._merges(text):
            pass
        return parts

    def _merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """The parts before every merge with its score, and at last those that remain."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, _NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != _NO_PIECE:
            yield parts, best
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], _NO_PIECE)
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], _NO_PIECE)
        yield parts, _NO_PIECE


@lru_cache(1)
def _codec(model_file: str) -> PieceCodec:
    """One codec for each worker process; building it takes longer than a small task."""
    return PieceCodec(model_file)


def encoded_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers, begin
    and end included) and ``decoded``, the text that the ids spell. Null counts as empty."""
    keep = [c for c in docs.columns if c not in ("n_tokens", "ids", "decoded")]
    schema = docs.select(*keep).limit(0).selectExpr("*", "0L as n_tokens", "binary('') as ids", "'' as decoded").schema

    def encode(batches):
        codec = _codec(model_file)
        try:
            for part in slices(batches, "text", SMALL_SLICE):
                ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([codec.decode(np.frombuffer(i, "<u4").tolist()) for i in ids], pa.string())], names=schema.names)
        finally:
            codec.forget()  # the worker process goes on to other tasks

    return docs.mapInArrow(encode, schema)
