"""Joining documents whose word shingles overlap: exact Jaccard similarity with token-combination prefixes.

Two sets that are similar enough miss only few of each other's shingles.  So
if every set lists more shingles than it can miss, always taking the first in
one global order, similar sets have a listed shingle in common.  Rare shingles
come first in that order and are listed one by one.  Where a set must go on
into frequent shingles, which would bring together far too many documents, its
list is extended and holds pairs of them instead: frequent shingles fall into
small classes, and of n in a class all but one can be relied on to form a
common pair.  Which shingles count as frequent only matters for speed.

Most entries are listed by one document only and end there.  Documents that
share an entry form a group named by the first of them, so that near copies,
which share most of their entries, meet in few groups.  Within groups they are
compared by a bit sketch whose distance never exceeds that of the sets, which
leaves clusters of documents that are similar or nearly so.  Within clusters,
whole sets are compared.  All steps pass on spanning trees of the links found,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from reelhouse import session
from reelhouse.llm import text_arrays
from reelhouse.llm.components import components

WORDS = 5
PERCENT = 80
# A shingle in at least this share of all documents is frequent, so at most (mean set size / share) are.
FREQUENT_SHARE = 1 / 1000
COUNTED_BYTES = 10 << 20
DOCUMENTS_PER_PART = 12_000
BLOCK = 4096
BROADCAST_ROWS = 500_000
_FACTORS = np.random.default_rng(9).integers(1 << 62, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def shingles(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingle sets of all texts in one array, each ascending, and where each starts (and the last ends).

    A text of fewer than ``WORDS`` words has its whole sequence as its only
    shingle; one without words, or a null, has an empty set.
    """
    raw, offsets = text_arrays.utf8(texts)
    starts, ends, first = text_arrays.word_spans(raw, offsets)
    (words,) = text_arrays.span_hashes(raw, starts, ends)
    sums = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        sums[: len(words) - k] += words[k:] * _FACTORS[k]
    sums = text_arrays.mix(sums)
    found, sizes = [], np.zeros(len(texts), np.int64)
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= WORDS:
            own = np.sort(sums[a : b - WORDS + 1])
            new = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            own = own[new]
        elif b > a:
            own = text_arrays.mix((words[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            continue
        found.append(own)
        sizes[k] = len(own)
    return np.concatenate(found) if found else np.empty(0, np.uint64), np.concatenate(([0], np.cumsum(sizes)))


def frequent_shingles(documents: DataFrame, text: str, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Shingles that about ``share`` of all documents or more have, ascending; their number is bounded.

    Tasks count blocks of documents and report only what is frequent in a block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, rows = [], 0, 0

        def report() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, share * rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(tokens[often].view(np.int64)), pa.array(counts[often]), pa.array([rows] + [0] * int(often.sum() - 1), pa.int64())]
                if often.any()
                else [pa.array([0]), pa.array([0]), pa.array([rows])],
                ["token", "n", "documents"],
            )

        for batch in batches:
            for part in text_arrays.slices(batch, text):
                tokens, _ = shingles(part.column(text))
                held.append(tokens)
                size += tokens.nbytes
                rows += part.num_rows
                if size > COUNTED_BYTES:
                    yield report()
                    held, size, rows = [], 0, 0
        if rows:
            yield report()

    counts = documents.select(text).mapInArrow(count, "token long, n long, documents long")
    counts = counts.groupBy("token").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).checkpoint()
    total = counts.agg(F.sum("documents")).first()[0] or 0
    rows = counts.where(F.col("n") >= max(2, share * total)).select("token").toArrow()
    return np.sort(rows.column("token").to_numpy().view(np.uint64))


def _families(size: int) -> set[int]:
    """How many classes frequent shingles fall into, for every size a similar set can have; 0: no classes."""
    sizes = {-(-size * PERCENT // 100), size, size * 100 // PERCENT}
    return {0 if n < 16 else 1 << (n.bit_length() - 2) for n in sizes}


def signature(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The entries a set is listed under; ``frequent`` marks its frequent shingles."""
    needed = len(tokens) * (100 - PERCENT) // 100 + 1
    rare = tokens[~frequent]
    if len(rare) >= needed:
        return rare[:needed]
    entries, often, needed = [rare], tokens[frequent], needed - len(rare)
    for classes in _families(len(tokens)):
        if not classes:
            entries.append(often[:needed])
            continue
        group = often % np.uint64(classes)
        order = np.argsort(group, kind="stable")
        group, inside = group[order], often[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = np.searchsorted(np.cumsum(place > 0), needed) + 1  # the first of a class can't be relied on
        for step in range(1, int(place[:last].max(initial=0)) + 1):
            later = np.flatnonzero(place[:last] >= step)
            entries.append(text_arrays.mix(inside[later] * _FACTORS[0] + inside[later - step] * _FACTORS[1] + np.uint64(classes)))
    return np.concatenate(entries)


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """One bit per shingle or more: whether an odd number of shingles fall on it."""
    bits = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


class Trees:
    """Disjoint sets of numbers; each set's root is its smallest."""

    def __init__(self, size: int):
        self.up = list(range(size))

    def root(self, k: int) -> int:
        while self.up[k] != k:
            self.up[k] = k = self.up[self.up[k]]
        return k

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.up[b] = a

    def links(self, ids: np.ndarray) -> pa.Table:
        """A link from every number to its root, by ``ids``."""
        roots = np.array([self.root(k) for k in range(len(self.up))], np.int64)
        apart = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids[apart], "b": ids[roots[apart]]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


class Sketches:
    """Sketches of many sets, compared many at a time; wide ones are folded to the width of narrow ones."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes = sizes
        self.width = np.maximum(1, 1 << np.maximum(0, np.ceil(np.log2(np.maximum(sizes, 1))).astype(int) - 6))
        starts = np.cumsum(self.width) - self.width
        self.tables: dict[int, np.ndarray] = {}
        self.rows = np.zeros((2, len(sizes)), np.int64)  # of a set in its own table, and in the next narrower one
        for width in np.unique(self.width).tolist():
            own, wide = np.flatnonzero(self.width == width), np.flatnonzero(self.width == 2 * width)
            halves = words[starts[wide][:, None] + np.arange(2 * width)].reshape(len(wide), 2, width)
            self.tables[width] = np.concatenate((words[starts[own][:, None] + np.arange(width)], halves[:, 0] ^ halves[:, 1]))
            self.rows[0, own], self.rows[1, wide] = np.arange(len(own)), len(own) + np.arange(len(wide))

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the sets ``a`` and ``b`` (numbers, pair by pair) can be similar; never false for similar sets."""
        small, large = np.minimum(self.sizes[a], self.sizes[b]), np.maximum(self.sizes[a], self.sizes[b])
        good = 100 * small >= PERCENT * large
        total = small + large
        allowed = total - 2 * -(-total * PERCENT // (100 + PERCENT))  # shingles that only one of two similar sets has
        width = np.minimum(self.width[a], self.width[b])
        for w in np.unique(width[good]).tolist():
            at = np.flatnonzero(good & (width == w))
            x, y = (self.tables[w][self.rows[(self.width[side[at]] > w).astype(int), side[at]]] for side in (a, b))
            good[at] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64) <= allowed[at]
        return good


def _sharing(table: pa.Table) -> pa.Table:
    """The documents of this part that share entries: each with the smallest id that an entry brings it together with.

    Of equal sets only the one with the smallest id is listed.
    """

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(cell.as_buffer() for cell in table.column(name)), kind)

    text_arrays.release()
    ids, keys, counts = column("ids", np.int64), column("keys", np.uint64), column("counts", np.int32)
    order = np.lexsort((ids, keys))
    single = np.zeros(len(ids), bool)
    single[order] = np.append(True, np.diff(keys[order]) != 0)[: len(ids)]
    listed = np.repeat(single, counts)
    entries, holders = column("entries", np.uint64)[listed], np.repeat(ids[single], counts[single])
    order = np.argsort(entries, kind="stable")
    entries, holders = entries[order], holders[order]
    starts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[: len(entries)])
    sizes = np.diff(np.append(starts, len(entries)))
    firsts = np.minimum.reduceat(holders, starts) if len(starts) else holders
    shared = np.repeat(sizes > 1, sizes)
    firsts, holders = np.repeat(firsts[sizes > 1], sizes[sizes > 1]), holders[shared]
    order = np.lexsort((holders, firsts))
    firsts, holders = firsts[order], holders[order]
    new = np.append(True, (firsts[1:] != firsts[:-1]) | (holders[1:] != holders[:-1]))[: len(firsts)]
    return pa.table({"cluster": firsts[new], "id": holders[new]})


def _near_in_groups(table: pa.Table) -> pa.Table:
    """Spanning trees of the links between documents of a group whose sketches are close."""
    text_arrays.release()
    table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
    ids, clusters = table.column("id").to_numpy(), table.column("cluster").to_numpy()
    sketches = Sketches(table.column("size").to_numpy(), np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64))
    trees = Trees(len(ids))
    starts = np.flatnonzero(np.append(True, clusters[1:] != clusters[:-1]))
    counts = np.diff(np.append(starts, len(ids)))
    pairs = starts[counts == 2]
    for at in np.split(pairs, range(BLOCK, len(pairs), BLOCK)):
        for k in at[sketches.near(at, at + 1)].tolist():
            trees.join(k, k + 1)
    for start, count in zip(starts[counts > 2].tolist(), counts[counts > 2].tolist()):
        left = np.arange(start, start + count)
        waiting: list[int] = []
        while len(left):  # walk from set to near set; each is reached once
            if not waiting:
                waiting, left = [int(left[0])], left[1:]
            at = waiting.pop()
            good = sketches.near(np.full(len(left), at), left)
            for other in left[good].tolist():
                trees.join(at, other)
                waiting.append(other)
            left = left[~good]
    return trees.links(ids)


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """A spanning tree of the links between sets, from exact overlaps."""
    left = np.arange(len(sets))
    sizes = np.array([len(x) for x in sets])
    tokens = np.unique(np.concatenate(sets)) if sets else np.empty(0, np.uint64)
    numbers = [np.searchsorted(tokens, x) for x in sets]
    indexed = 0
    waiting: list[int] = []
    while len(left):
        if not indexed or 2 * len(left) < indexed:  # index those not reached yet
            flat = np.concatenate([numbers[k] for k in left])
            order = np.argsort(flat, kind="stable")
            holders = np.repeat(left, sizes[left])[order]
            starts = np.searchsorted(flat[order], np.arange(len(tokens) + 1))
            indexed = len(left)
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
        at = waiting.pop()
        spans = starts[numbers[at]], starts[numbers[at] + 1] - starts[numbers[at]]
        common = np.bincount(holders[text_arrays.ranges(*spans)], minlength=len(sets))[left]
        good = 100 * common >= PERCENT * (sizes[at] + sizes[left] - common)
        for other in left[good].tolist():
            yield at, other
            waiting.append(other)
        left = left[~good]


def _linked_in_clusters(table: pa.Table) -> pa.Table:
    text_arrays.release()
    table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
    ids, clusters = table.column("id").to_numpy(), table.column("cluster").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    trees = Trees(len(ids))
    cuts = np.flatnonzero(np.append(True, clusters[1:] != clusters[:-1])).tolist()
    for start, end in zip(cuts, [*cuts[1:], len(ids)]):
        for a, b in linked(sets[start:end]):
            trees.join(start + a, start + b)
    return trees.links(ids)


def similarity_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked when their sets of five-word shingles (words
    between white space, A-Z in lower case) have a Jaccard similarity of at
    least 0.8; a component is everything reachable by links, named by its
    smallest key.  Texts without words are linked with nothing.  Rows with
    equal keys count as one document with several texts; a null key is never
    linked and has itself (null) as component.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(rows, "text"))
    parts = max(8, -(-rows.count() // DOCUMENTS_PER_PART))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                tokens, offsets = shingles(part.column("text"))
                sets = np.split(tokens, offsets[1:-1])
                cells = [pa.array(_keys(tokens, offsets).view(np.int64)), pa.array([_sketch(x).tobytes() for x in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(offsets)), *cells], ["id", "size", "set", "sketch"])

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequent.value
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                tokens, offsets = shingles(part.column("text"))
                at = np.minimum(np.searchsorted(often, tokens), max(len(often) - 1, 0))
                known = often[at] == tokens if len(often) else np.zeros(len(tokens), bool)
                ids, keys = part.column("id").to_numpy(), _keys(tokens, offsets)
                spans = [slice(a, b) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                entries = [signature(tokens[span], known[span]) for span in spans]
                owner = np.repeat(np.arange(len(ids)), [len(x) for x in entries])
                entries = np.concatenate(entries)
                where = (entries >> np.uint64(20)) % np.uint64(parts)
                for p in range(parts):
                    chosen = where == p
                    own, counts = np.unique(owner[chosen], return_counts=True)
                    if len(own):
                        cells = (ids[own], keys[own], counts.astype(np.int32), entries[chosen])
                        arrays = [pa.array([p], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in cells)]
                        yield pa.RecordBatch.from_arrays(arrays, ["part", "ids", "keys", "counts", "entries"])

    folder = session.new_work_dir(spark, "sketches")
    rows.mapInArrow(describe, "id long, size long, set long, sketch binary").write.parquet(folder)
    sets = spark.read.parquet(folder)
    entries = rows.where("id is not null and text is not null").mapInArrow(
        list_entries, "part int, ids binary, keys binary, counts binary, entries binary"
    )
    groups = entries.groupBy("part").applyInArrow(_sharing, "cluster long, id long").distinct().checkpoint()
    groups = _sized(groups).join(sets.select("id", "size", "sketch"), "id")
    near = _by_block(groups, groups.count()).applyInArrow(_near_in_groups, "a long, b long")
    clusters = _sized(components(near).select("id", F.col("component").alias("cluster")).checkpoint())
    found = components(_exact_links(rows, clusters, clusters.count())).checkpoint()

    sets = sets.drop("sketch")
    copies = sets.where("size > 0 and id is not null").groupBy("set", "size").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    # A set may belong to any number of documents, so they are spread over several tasks.
    copies = copies.where("n > 1").drop("n").withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(15))))
    sets = sets.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(16)).cast("int")).join(copies, ["set", "size", "spread"], "left")
    sets = sets.withColumn("first", F.when(F.col("id").isNotNull(), F.coalesce("first", "id")))
    sets = sets.join(found.withColumnRenamed("id", "first"), "first", "left")
    return sets.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def _keys(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    return np.array([x.sum() for x in np.split(text_arrays.mix(tokens), offsets[1:-1])], np.uint64)


def _sized(clusters: DataFrame) -> DataFrame:
    """Add ``n``, the number of documents in a cluster."""
    return clusters.join(clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")), "cluster")


def _by_block(members: DataFrame, n: int) -> GroupedData:
    """Deal ``n`` members of clusters out so that each two of a cluster meet in a task.

    Small clusters share tasks.  A cluster of more than ``BLOCK`` documents is
    cut into blocks, and each two of its blocks are compared in a task.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    members = members.withColumns({"_blocks": blocks, "_own": own})
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    bucket = F.when(F.col("_blocks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(max(8, n // BLOCK))))
    members = members.withColumns({"bucket": bucket, "low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")})
    return members.drop("n", "_blocks", "_own", "_other").groupBy("bucket", "low", "high")


def _exact_links(rows: DataFrame, clusters: DataFrame, n: int) -> DataFrame:
    """Spanning trees of the exact links within clusters."""
    rows = rows.join(F.broadcast(clusters) if n <= BROADCAST_ROWS else clusters, "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                tokens, offsets = shingles(part.column("text"))
                cells = pa.array([tokens[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in ("id", "cluster", "n")), cells], ["id", "cluster", "n", "shingles"])

    sets = rows.select("id", "cluster", "n", "text").mapInArrow(cut, "id long, cluster long, n long, shingles binary")
    return _by_block(sets, n).applyInArrow(_linked_in_clusters, "a long, b long")
