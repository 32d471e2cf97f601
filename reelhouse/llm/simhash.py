"""Near copies by bit fingerprints: documents whose SimHashes differ in few bits.

Fingerprints that differ in at most ``DISTANCE`` bits agree in all but as many
of any blocks their bits are cut into.  So each fingerprint goes into one bucket
per choice of blocks that could agree, and close ones meet in a bucket.  In a
task, every bucket is a tree over its fingerprints in Gray order, where
neighbours share most bits.  A node holds the bits that all below it share and
its parent does not, so a search adds up differences on its way down and leaves
a whole group behind once they exceed the limit, or once the group is known to
belong to the searching fingerprint's class.  The latter keeps large classes
from being compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.llm import text_arrays
from reelhouse.llm.components import components

WORDS = 4
SEED = 42
BITS = 64
DISTANCE = 4
FAN_OUT = 8
BUCKET_CODES = 8192  # buckets are made narrower when random fingerprints would fill them beyond this
TASK_CODES = 100_000
BROADCAST_ROWS = 500_000
SPREAD = 16
_COMPARED = 1 << 21
_SUMMED = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles of four words, repeats included.

    Words lie between white space and ignore the case of A-Z.  A text of fewer
    words is one shingle; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    spans = zip(starts.tolist(), ends[min(WORDS, len(words)) - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(_SUMMED, len(hashes), _SUMMED)):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Where each code stands in Gray order, in which neighbouring codes differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Trees over the codes of many buckets, and the classes of close codes found so far.

    ``codes`` are sorted by bucket, then by Gray rank; ``borders`` has the
    first code of each bucket, and the number of codes.
    """

    def __init__(self, codes: np.ndarray, borders: np.ndarray):
        self.codes, self.sizes = codes, np.diff(borders)
        self.buckets = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.top = np.arange(len(codes))  # each code's class, named by its first code
        ones, some = codes, codes
        self.levels = [(np.arange(len(codes) + 1), ones, np.full(len(codes), ~np.uint64(0)))]
        while len(ones) > len(self.sizes):
            counts = -(-np.diff(borders) // FAN_OUT)
            after = np.concatenate(([0], np.cumsum(counts)))
            firsts = np.repeat(borders[:-1], counts) + FAN_OUT * (np.arange(after[-1]) - np.repeat(after[:-1], counts))
            ones, some = np.bitwise_and.reduceat(ones, firsts), np.bitwise_or.reduceat(some, firsts)
            self.levels.append((np.append(firsts, borders[-1]), ones, ones | ~some))
            borders = after

    def _classes(self) -> list[np.ndarray]:
        """For every node, the class that all codes below it belong to, or -1."""
        found = [self.top]
        for firsts, _, _ in self.levels[1:]:
            low, high = (pick.reduceat(found[-1], firsts[:-1]) for pick in (np.minimum, np.maximum))
            found.append(np.where(low == high, low, -1))
        return found

    def _close(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked code and a close one of another class."""
        classes = self._classes()
        nodes, differing, known = self.buckets[asked], 0, np.uint64(0)
        for depth in range(len(self.levels) - 1, -1, -1):
            _, ones, shared = self.levels[depth]
            differing = differing + np.bitwise_count((self.codes[asked] ^ ones[nodes]) & shared[nodes] & ~known)
            left = (differing <= DISTANCE) & (classes[depth][nodes] != self.top[asked])
            asked, nodes, differing = asked[left], nodes[left], differing[left]
            if depth:
                below = self.levels[depth][0]
                counts = below[nodes + 1] - below[nodes]
                known = np.repeat(shared[nodes], counts)
                nodes, asked, differing = text_arrays.ranges(below[nodes], counts), np.repeat(asked, counts), np.repeat(differing, counts)
        return asked, nodes

    def _merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.top[a], self.top[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            onto = np.arange(len(self.codes))
            np.minimum.at(onto, np.maximum(a, b), np.minimum(a, b))
            while (onto[onto] != onto).any():
                onto = onto[onto]
            self.top = onto[self.top]

    def link_all(self) -> np.ndarray:
        """Search for every code's close codes; returns the class of each code."""
        order = np.argsort(self.sizes[self.buckets], kind="stable")
        work = np.cumsum(self.sizes[self.buckets][order]) // _COMPARED
        for asked in np.split(order, np.flatnonzero(np.diff(work)) + 1):
            self._merge(*self._close(asked))
        return self.top


def _linked(table: pa.Table) -> pa.Table:
    """A link from every document of this task's buckets to the first of its class there."""
    text_arrays.release()
    codes, buckets, ids = (table.column(name).to_numpy() for name in ("code", "bucket", "first"))
    codes = codes.view(np.uint64)
    order = np.lexsort((gray_rank(codes), buckets))
    codes, buckets, ids = codes[order], buckets[order], ids[order]
    borders = np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(codes))
    top = GrayIndex(codes, borders).link_all()
    apart = np.flatnonzero(top != np.arange(len(top)))
    return pa.table({"a": ids[apart], "b": ids[top[apart]]})


def _block_masks(n: int) -> list[int]:
    """Bits that could agree: one mask for every choice of blocks, narrow enough for ``n`` codes."""
    for blocks in range(DISTANCE + 1, 2 * DISTANCE + 1):
        cuts = [BITS * k // blocks for k in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        if n >> (BITS * (blocks - DISTANCE) // blocks) <= BUCKET_CODES:
            break
    return [sum(chosen) for chosen in combinations(parts, blocks - DISTANCE)]


def close_codes(codes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ids ``first`` of distinct 64-bit ``code`` values, enough to connect all close ones."""
    n = codes.count()
    masks = [mask - (1 << 64 if mask >> 63 else 0) for mask in _block_masks(n)]
    shared = F.array(*(F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(mask))) for k, mask in enumerate(masks)))
    members = codes.select("code", "first", F.explode(shared).alias("bucket"))
    # Each two blocks of a large bucket meet in a task of their own; all other buckets share tasks.
    large = members.groupBy("bucket").count().where(F.col("count") > TASK_CODES)
    large = large.select("bucket", F.ceil(F.col("count") / TASK_CODES).cast("int").alias("blocks")).checkpoint()
    members = members.join(F.broadcast(large) if large.count() <= BROADCAST_ROWS else large, "bucket", "left")
    own, other = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    members = members.withColumn("own", own).withColumn("other", F.explode(other))
    tasks = max(8, len(masks) * n // TASK_CODES)
    task = F.when(F.col("blocks").isNull(), F.pmod("bucket", F.lit(tasks))).otherwise(F.col("bucket"))
    members = members.select("code", "first", "bucket", task.alias("task"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return members.groupBy("task", "low", "high").applyInArrow(_linked, "a long, b long")


def fingerprint_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (64 bits as a long) and ``component_id`` of every row; other columns are dropped.

    Fingerprints that differ in at most four bits are linked; a component is
    everything reachable by links, named by its smallest key.  Texts without
    words, nulls included, have fingerprint zero and are linked like others.
    Rows with equal keys are rows of their own.  A null key links nothing and
    has a null component.
    """
    spark = documents.sparkSession

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                raw, offsets = text_arrays.utf8(part.column("text"))
                cuts = offsets.tolist()
                codes = np.array([fingerprint(raw[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(codes.view(np.int64))], ["id", "code"])

    folder = session.new_work_dir(spark, "simhash")
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(describe, "id long, code long").write.parquet(folder)
    rows = spark.read.parquet(folder)
    codes = rows.where("id is not null").groupBy("code").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    linked = components(close_codes(codes.select("code", "first"))).withColumnRenamed("id", "first")
    classes = codes.join(linked, "first", "left").where("n > 1 or component is not null")
    # A fingerprint may belong to any number of documents, so they are spread over several tasks.
    classes = classes.select("code", F.coalesce("component", "first").alias("component"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    rows = rows.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")).join(classes, ["code", "spread"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(key), F.col("code").alias("fingerprint"), component.alias("component_id"))
