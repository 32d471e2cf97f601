"""SentencePiece encoding and decoding as weighted transducers.

A model file is compiled once into three transducers: the normaliser (spaces
become a visible mark, with one in front), the pieces, and byte fallback for
characters that no piece has.  An input is composed with them, which leaves a
lattice of pieces over its characters, and its encoding is the path of least
weight in the tropical semiring (weights add along a path, the least path
wins).  For unigram models a piece weighs its negative score.  For BPE models
a piece weighs nothing if its border with the piece before would outlast all
merges and infinitely much otherwise, so exactly one path has a finite weight:
the one that merging finds.

No piece reaches over the start of a run of spaces, so the lattice falls apart
into words; the paths of words are remembered.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import merges, text_arrays

MARK = "▁"
SLICE_BYTES = 1 << 18
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or varint()
        yield tag >> 3, message[at : at + size]
        at += size


class PieceTransducer:
    """Encodes and decodes texts with the model in ``definition`` (the content of a .model file)."""

    def __init__(self, definition: bytes):
        model = [*_fields(definition)]
        trainer = dict(_fields(b"".join(body for number, body in model if number == 2)))
        normalizer = dict(_fields(b"".join(body for number, body in model if number == 3)))
        if normalizer.get(2):
            raise ValueError("models that rewrite characters are not supported")
        if normalizer.get(4, 1) or not normalizer.get(5, 1):
            raise ValueError("models that drop spaces are not supported")
        self.prefix = MARK if normalizer.get(3, 1) else ""
        self.kind = trainer.get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.ids: dict[str, int] = {}
        self.byte_ids, self.unknown = [0] * 256, 0
        weights: dict[str, float] = {}
        spelled = []
        for number, body in enumerate(body for field, body in model if field == 1):
            piece = dict(_fields(body))
            text, kind = piece[1].decode(), piece.get(3, NORMAL)
            spelled.append(text.replace(MARK, " ").encode() if kind in (NORMAL, USER_DEFINED) else b"")
            if kind == BYTE:
                self.byte_ids[int(text[3:5], 16)] = number
                spelled[-1] = bytes([int(text[3:5], 16)])
            elif kind in (NORMAL, USER_DEFINED):
                self.ids[text] = number
                weights[text] = -struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0]
            elif kind == 2:
                self.unknown = number
        self.fallback = bool(trainer.get(35, 0))
        self.weights = weights
        self.longest = max(map(len, weights), default=1)
        self.dearest = max(weights.values(), default=0.0) + 10
        joined = {char for piece in weights if len(piece) > 1 for char in piece}
        self.joins = np.zeros(0x110000, bool)  # characters that can be inside a longer piece
        self.joins[[*map(ord, joined)]] = True
        if any(MARK in piece.lstrip(MARK) for piece in weights):
            raise ValueError("pieces that span words are not supported")
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.array([len(x) for x in spelled])
        self.spelled_at = np.cumsum(self.spelled_size) - self.spelled_size
        halves: dict[str, tuple[str, str]] = {}
        if self.kind == BPE:
            for piece in weights:
                made = merges.merge_all(
                    list(piece), lambda a, b, whole=piece: merges.NEVER if a + b == whole else weights.get(a + b, merges.NEVER)
                )
                if len(made) == 2:
                    halves[piece] = (made[0], made[1])
        self.neighbours = merges.Neighbours(lambda a, b: weights.get(a + b, merges.NEVER), halves)
        self._forget()

    def _forget(self) -> None:
        self.words = text_arrays.Remembered(20)
        self.paths, self.used = np.zeros(1 << 20, np.int32), 0

    def shortest_path(self, word: str) -> list[int]:
        """The ids on the path of least weight through one normalised word's lattice."""
        if self.kind == BPE:  # all finite weights are zero: the first path found is the shortest
            found = merges.path(word, self.ids, self.neighbours.kept, self.longest)
        else:
            found = self._relax(word)
        out = []
        for piece in found:
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.fallback:
                out += [self.byte_ids[byte] for byte in piece.encode()]
            else:
                out.append(self.unknown)
        return out

    def _relax(self, word: str) -> list[str]:
        """The least path where weights differ: each position's best weight, from left to right."""
        best, last = [0.0] + [merges.NEVER] * len(word), [""] * (len(word) + 1)
        for start in range(len(word)):
            for end in range(start + 1, min(start + self.longest, len(word)) + 1):
                piece = word[start:end]
                if piece in self.weights:
                    weight = best[start] + self.weights[piece]
                elif end == start + 1:  # byte fallback costs more than any path of pieces
                    weight = best[start] + self.dearest
                else:
                    continue
                if weight < best[end]:
                    best[end], last[end] = weight, piece
        found, at = [], len(word)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start (and the last end)."""
        parts = [self.prefix + text.replace(" ", MARK) if text else "" for text in texts]
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        borders = np.cumsum([0, *map(len, parts)])
        alone = ~self.joins[points]
        mark = points == ord(MARK)
        first = mark | alone
        first[1:] &= ~mark[:-1] | ~mark[1:]
        first[1:] |= alone[:-1]
        first[borders[:-1][borders[:-1] < len(points)]] = True
        starts = np.flatnonzero(first)
        raw = np.frombuffer(joined.encode(), np.uint8)
        at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        spans = np.append(starts, len(points))
        (hashes,) = text_arrays.span_hashes(raw, at[starts], at[spans[1:]], fold=False)
        places, known = self.words.find(hashes)
        if not known.all():
            if 2 * (self.words.size + int((~known).sum())) > len(self.words.keys):
                self._forget()
                known[:] = False
            new, where, again = np.unique(hashes[~known], return_index=True, return_inverse=True)
            where = np.flatnonzero(~known)[where]
            found = [self.shortest_path(joined[a:b]) for a, b in zip(starts[where].tolist(), spans[where + 1].tolist())]
            sizes = np.array([len(x) for x in found])
            flat = np.array([number for x in found for number in x], np.int32)
            while self.used + len(flat) > len(self.paths):
                self.paths = np.concatenate((self.paths, np.zeros_like(self.paths)))
            self.paths[self.used : self.used + len(flat)] = flat
            packed = (self.used + np.cumsum(sizes) - sizes) << 32 | sizes
            self.used += len(flat)
            places[~known] = packed[again]
            if 2 * len(new) <= len(self.words.keys):
                self.words.add(new, packed)
        sizes = places & 0xFFFFFFFF
        ids = self.paths[text_arrays.ranges(places >> 32, sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return ids, ends[np.searchsorted(starts, borders)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that the ids between each two offsets spell."""
        sizes = self.spelled_size[ids]
        raw = self.spelled[text_arrays.ranges(self.spelled_at[ids], sizes)].tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes)))[offsets].tolist()
        texts = [raw[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])]
        return [text.removeprefix(" ") for text in texts] if self.prefix else texts


@lru_cache(1)
def _transducer(definition: bytes) -> PieceTransducer:
    return PieceTransducer(definition)


def _model(frame: DataFrame, path: str):
    with open(path, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, model: str, text: str = "text", name: str = "pieces") -> DataFrame:
    """Add the array of piece ids of every whole text (null or empty: no ids), without begin or end ids.

    ``model`` is the path of a .model file that the driver can read; executors
    get its content.  All other columns stay.
    """
    definition = _model(documents, model)

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(definition.value)
        for batch in batches:
            table = pa.RecordBatch.from_arrays([batch.fill_null("")], ["text"])
            found = []
            for part in text_arrays.slices(table, "text", SLICE_BYTES):
                ids, offsets = transducer.encode(part.column("text").to_pylist())
                found.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return documents.withColumn(name, run(F.col(text)))


def decoded(frame: DataFrame, model: str, pieces: str = "pieces") -> Column:
    """The text that an array of piece ids spells; null ids give null."""
    definition = _model(frame, model)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(definition.value)
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            texts = transducer.decode(batch.flatten().to_numpy(zero_copy_only=False), offsets)
            yield pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return run(F.col(pieces))
