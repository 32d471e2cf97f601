"""How two tokenizers cut the same texts, and which of their tokens usually meet.

Both token sequences spell the same bytes, so byte offsets align them: a token
of one is linked to every token of the other whose bytes it overlaps, and
offsets where tokens of both end cut a text into groups.

Links are counted with an inverted index.  For every pair of token ids, 64
documents at a time have bitmaps that say which of them hold the pair: one plane
per binary digit of how often.  The planes joined by OR give numbers of
documents, and their set bits, weighted by digit, numbers of links.  With the
counts of the whole corpus, the same bitmaps then return scores to documents,
so no text is cut into tokens twice.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.llm import text_arrays

GROUP = 64
# How byte-level BPE splits texts into words before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_SHIFT = 32
FIGURES = ("n_a", "n_b", "n_groups", "n_links")


@dataclass(frozen=True)
class Tokens:
    """A tokenizer as a function from texts to arrays of ids, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[np.ndarray]]
    spelled: list[bytes]

    def __post_init__(self):
        sizes = np.array([len(x) for x in self.spelled])
        object.__setattr__(self, "sizes", sizes)
        object.__setattr__(self, "_at", np.cumsum(sizes) - sizes)
        object.__setattr__(self, "_flat", np.frombuffer(b"".join(self.spelled), np.uint8))

    def spell(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, one after the other."""
        return self._flat[text_arrays.ranges(self._at[ids], self.sizes[ids])].tobytes()


def byte_level(definition: bytes) -> Tokens:
    """A byte-level BPE tokenizer from its tokenizer.json; its special tokens are plain text."""
    spec = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    rest = [b for b in range(256) if b not in plain]
    back = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(back[char] for char in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    spelled = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, k in ranks.items():
        spelled[k] = token
    made = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda texts: [made.encode_to_numpy(text, disallowed_special=()) for text in texts], spelled)


def pieces(definition: bytes) -> Tokens:
    """A SentencePiece model; it puts a space in front of every text itself, so it is given texts without theirs."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    names = [model.id_to_piece(k) for k in range(len(model))]
    spelled = [bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in model.encode([text[1:] for text in texts], num_threads=1)]

    return Tokens(encode, spelled)


@lru_cache(1)
def _digits(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every number below ``n`` in decimal digits and a comma: all bytes, where each starts, and its length."""
    texts = [b"%d," % k for k in range(n)]
    sizes = np.array([len(x) for x in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


@dataclass(frozen=True)
class Aligned:
    """The alignment of several texts: per-text figures, and the links as pairs of ids with the text of each."""

    figures: list[np.ndarray]
    groups: list[str]
    a: np.ndarray
    b: np.ndarray
    owners: np.ndarray


def align(texts: list[str], left: Tokens, right: Tokens) -> Aligned:
    """Align the tokens of both sides in each text, with a space in front.

    A text that is empty, or that one of the tokenizers does not spell again,
    counts as having no tokens.
    """
    texts = [" " + text if text else "" for text in texts]
    sides = []
    for tokens in (left, right):
        found = [ids if text else ids[:0] for text, ids in zip(texts, tokens.encode(texts))]
        sides.append(found)
    for k, text in enumerate(texts):
        raw = text.encode()
        if any(tokens.spell(side[k]) != raw for tokens, side in zip((left, right), sides)):
            for side in sides:
                side[k] = side[k][:0]
    counts = [np.array([len(ids) for ids in side], np.int64) for side in sides]
    a, b = (np.concatenate([np.empty(0, np.int64), *side]).astype(np.int64) for side in sides)
    ends_a, ends_b = np.cumsum(left.sizes[a]), np.cumsum(right.sizes[b])
    first = np.searchsorted(ends_b, ends_a - left.sizes[a], side="right")
    last = np.searchsorted(ends_b, ends_a)  # the token of b that holds the last byte of each a
    links = last - first + 1
    closes = ends_b[last] == ends_a
    owners = np.repeat(np.arange(len(texts)), counts[0])
    figures = [*counts, np.bincount(owners[closes], minlength=len(texts)), np.bincount(owners, links, len(texts)).astype(np.int64)]

    # Written in order of groups, and within a group a's tokens before b's.
    through_a, through_b = np.flatnonzero(closes) + 1, last[closes] + 1  # tokens up to the end of each group
    group_a = np.searchsorted(through_a, np.arange(len(a)), side="right")
    group_b = np.searchsorted(through_b, np.arange(len(b)), side="right")
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, through_b)[group_a]] = a
    order[np.arange(len(b)) + np.append(through_a, 0)[group_b]] = b
    flat, at, sizes = _digits(max(len(left.spelled), len(right.spelled)))
    written = flat[text_arrays.ranges(at[order], sizes[order])]
    ends = np.append(0, np.cumsum(sizes[order]))
    written[ends[through_a + np.append(0, through_b[:-1])[: len(through_a)]] - 1] = ord("|")
    written[ends[through_a + through_b] - 1] = ord(";")
    borders = ends[np.append(0, np.cumsum(counts[0] + counts[1]))].tolist()
    groups = [hashlib.sha256(written[x : y - 1].tobytes()).hexdigest() if y > x else "" for x, y in zip(borders, borders[1:])]
    return Aligned(figures, groups, np.repeat(a, links), b[text_arrays.ranges(first, links)], np.repeat(owners, links))


def bitmaps(aligned: Aligned, n: int) -> pa.ListArray:
    """For every ``GROUP`` of the ``n`` texts, the pairs of ids in them and their bitmap planes."""
    pairs, which = np.unique(aligned.a << ID_SHIFT | aligned.b, return_inverse=True)
    groups, bits = aligned.owners // GROUP, aligned.owners % GROUP
    keys, times = np.unique((groups * len(pairs) + which) * GROUP + bits, return_counts=True)
    cells, first = np.unique(keys // GROUP, return_index=True)
    size = int(times.max(initial=1)).bit_length()
    held = np.uint64(1) << (keys % GROUP).astype(np.uint64)
    planes = np.zeros((len(cells), size), np.uint64)
    for digit in range(size if len(cells) else 0):
        planes[:, digit] = np.bitwise_or.reduceat(np.where(times >> digit & 1, held, np.uint64(0)), first)
    used = size - np.argmax(planes[:, ::-1] > 0, axis=1)  # higher planes of a pair are empty
    flat = planes[np.arange(size) < used[:, None]].view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used)), pa.int32()), pa.array(flat))
    found = pa.StructArray.from_arrays([pa.array(pairs[cells % max(len(pairs), 1)]), lists], ["pair", "planes"])
    borders = np.searchsorted(cells, np.arange(-(-n // GROUP) + 1) * len(pairs))
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), found)


def _scores(table: pa.Table) -> pa.Table:
    """What the bitmaps of one group of documents return to each of them."""
    planes = table.column("planes").combine_chunks()
    sizes = planes.value_lengths().to_numpy()
    digits = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = np.unpackbits(planes.flatten().to_numpy().view(np.uint8), bitorder="little").reshape(-1, GROUP).astype(np.int64)
    links, best = table.column("links").to_numpy(), table.column("best").to_numpy(zero_copy_only=False)
    sums = [np.repeat(weights, sizes) * (1 << digits) @ held for weights in (best.astype(np.int64), links)]
    group = table.column("group")[:1]
    return pa.table([group, *(pa.array([x.tolist()], pa.list_(pa.int64())) for x in sums)], ["group", "n_best", "count_sum"])


def pair_counts(index: DataFrame) -> DataFrame:
    """For each pair of ids in an index: its links and documents, and whether no pair of its second id has more links."""
    cells = index.select(F.explode("cells").alias("cell")).select("cell.*")
    links = F.aggregate(F.reverse("planes"), F.lit(0).cast("long"), lambda total, plane: 2 * total + F.bit_count(plane))
    held = F.aggregate("planes", F.lit(0).cast("long"), lambda some, plane: some.bitwiseOR(plane))
    counts = cells.groupBy("pair").agg(F.sum(links).alias("links"), F.sum(F.bit_count(held)).alias("documents"))
    second = F.col("pair").bitwiseAND(F.lit((1 << ID_SHIFT) - 1))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(second)))


def index_alignments(documents: DataFrame, left: str, right: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every text and store the inverted index: a row per group of documents, with ``documents`` and ``cells``.

    ``left`` is the path of a byte-level tokenizer.json and ``right`` of a
    SentencePiece .model, both readable by the driver.
    """
    spark = documents.sparkSession
    definitions = []
    for path in (left, right):
        with open(path, "rb") as file:
            definitions.append(file.read())
    sent = spark.sparkContext.broadcast(definitions)
    kind = documents.schema[key].dataType.simpleString()
    figures = ", ".join(f"{name}: long" for name in FIGURES)
    schema = f"group long, documents array<struct<id: {kind}, {figures}, groups_sha256: string>>, cells array<struct<pair: long, planes: array<long>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(*sent.value)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                n = part.num_rows
                aligned = align([x or "" for x in part.column("text").to_pylist()], *sides)
                cells = [part.column("id"), *map(pa.array, aligned.figures), pa.array(aligned.groups, pa.string())]
                rows = pa.StructArray.from_arrays(cells, ["id", *FIGURES, "groups_sha256"])
                borders = pa.array([*range(0, n, GROUP), n], pa.int32())
                found = bitmaps(aligned, n)
                numbers = pa.array(np.arange(number, number + len(found)))
                number += len(found)
                yield pa.RecordBatch.from_arrays([numbers, pa.ListArray.from_arrays(borders, rows), found], ["group", "documents", "cells"])

    folder = session.new_work_dir(spark, "alignments")
    documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema).write.parquet(folder)
    return spark.read.parquet(folder)


@lru_cache(1)
def _sides(left: bytes, right: bytes) -> tuple[Tokens, Tokens]:
    return byte_level(left), pieces(right)


def alignments(documents: DataFrame, left: str, right: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the two tokenizers' tokens line up in every document; other columns are dropped.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups that common token
    ends cut a text into, and ``n_links`` overlapping pairs of tokens.
    ``groups_sha256`` is the hash of all groups written out as ids.  ``n_best``
    counts links whose pair is, in the whole corpus, the most frequent one of
    its second id (ties included), and ``count_sum`` adds up all links' corpus
    counts.  Texts without tokens (null, empty, or not spelled again by both
    tokenizers) have zeros and an empty hash.  Repeated rows and null keys are
    documents like others.
    """
    index = index_alignments(documents, left, right, key, text)
    counts = pair_counts(index).checkpoint()
    cells = index.select("group", F.explode("cells").alias("cell")).select("group", "cell.*")
    scores = cells.join(counts, "pair").select("group", "planes", "links", "best")
    scores = scores.groupBy("group").applyInArrow(_scores, "group long, n_best array<long>, count_sum array<long>")
    rows = index.select("group", "documents").join(scores, "group", "left")
    rows = rows.select("n_best", "count_sum", F.posexplode("documents").alias("at", "document"))
    sums = [F.coalesce(F.get(name, F.col("at")), F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return rows.select(F.col("document.id").alias(key), *(f"document.{name}" for name in FIGURES), *sums, "document.groups_sha256")
