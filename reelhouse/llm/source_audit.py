"""How the sources of a corpus differ in vocabulary, language by language.

Terms that enough documents of a language have are its vocabulary.  It is
compiled, in shards of bounded size, to minimal transducers that give each term
its place in byte order; all texts are streamed through them to count terms by
source.  Smoothed shares of terms then give the distance between each two
sources, and the terms that set a source apart from its language.  Shares are
whole numbers of billionths, so results are exact and never depend on the order
of additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import text_arrays
from reelhouse.llm.term_transducer import Transducer, terms
from reelhouse.operators.positions import with_positions

MIN_DOCUMENTS = 30
ADDED = 5  # to every count, so that unseen terms have a share
TOP_TERMS = 50
SHARD_TERMS = 200_000
PASS_BYTES = 64 << 20  # of transducers sent to all tasks at once; a larger vocabulary takes several passes over the texts
BLOCK_TERMS = 4096
_HELD = 200_000
_SHARD = "lang string, shard long, start int, keys binary, targets binary, skipped binary, final binary"
_TYPES = (np.int64, np.int32, np.int32, np.bool_)


def document_frequencies(documents: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``n``, the number of documents of that language that have the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def report() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                found = [pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), *found], ["lang", "term", "n"])
            held.clear()

        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                    found = set(terms(text))
                    found.discard(b"")
                    held.setdefault(lang, Counter()).update(found)
                if sum(map(len, held.values())) > _HELD:
                    yield from report()
        yield from report()

    counts = documents.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _compile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The transducer of one shard of a language's vocabulary."""
    ordered = table.sort_by("ordinal").column("term").cast(pa.binary()).to_pylist()
    made = Transducer.build(ordered)
    parts = [x.tobytes() for x in (made.keys, made.targets, made.skipped, made.final)]
    names = [part.split()[0] for part in _SHARD.split(", ")]
    return pa.table([[x] for x in (key[0].as_py(), key[1].as_py(), made.start, *parts)], names).cast(
        pa.schema(zip(names, [pa.string(), pa.int64(), pa.int32(), *[pa.binary()] * 4]))
    )


def _passes(shards: DataFrame) -> Iterator[list[tuple[str, int, Transducer]]]:
    """The shards in groups of bounded size; one group at a time is held here."""
    size = sum((F.length(name) for name in ("keys", "targets", "skipped", "final")), F.lit(0))
    sizes = shards.select("lang", "shard", size.alias("size")).orderBy("lang", "shard").collect()
    groups, total = [[]], 0
    for row in sizes:
        if groups[-1] and total + row.size > PASS_BYTES:
            groups.append([])
            total = 0
        groups[-1].append((row.lang, row.shard))
        total += row.size
    for group in filter(None, groups):
        wanted = F.struct("lang", "shard").isin([F.struct(F.lit(lang), F.lit(shard).cast("long")) for lang, shard in group])
        yield [
            (row.lang, row.shard * SHARD_TERMS, Transducer(row.start, *(np.frombuffer(x, kind) for x, kind in zip(row[3:], _TYPES))))
            for row in shards.where(wanted).collect()
        ]


def recount(documents: DataFrame, shards: list[tuple[str, int, Transducer]]) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``n``: occurrences of vocabulary terms, in partial counts."""
    sent = documents.sparkSession.sparkContext.broadcast(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list[np.ndarray]] = {}

        def merge() -> int:
            for group, (ordinals, counts, *more) in held.items():
                ordinals, places = np.unique(np.concatenate([ordinals, *more]), return_inverse=True)
                counts = np.append(counts, np.ones(len(places) - len(counts), np.int64))
                held[group] = [ordinals, np.bincount(places, counts, len(ordinals)).astype(np.int64)]
            return sum(len(x[0]) for x in held.values())

        def report() -> Iterator[pa.RecordBatch]:
            merge()
            for (lang, source), (ordinals, counts) in held.items():
                cells = [pa.repeat(lang, len(counts)), pa.repeat(source, len(counts)), pa.array(ordinals), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(cells, ["lang", "source", "ordinal", "n"])
            held.clear()

        waiting = 0
        for batch in batches:
            for part in text_arrays.slices(batch, "text"):
                langs, sources = part.column("lang").to_pylist(), part.column("source").to_pylist()
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for lang, first, transducer in sent.value:
                    chosen = [k for k, other in enumerate(langs) if other == lang]
                    ordinals, owners = transducer.read([texts[k] for k in chosen])
                    names = np.array([sources[k] for k in chosen], object)
                    order = np.argsort(owners, kind="stable")
                    groups: dict[str, list[np.ndarray]] = {}
                    cuts = np.searchsorted(owners[order], np.arange(len(chosen) + 1)).tolist()
                    for name, a, b in zip(names, cuts, cuts[1:]):
                        groups.setdefault(name, []).append(ordinals[order[a:b]])
                    for name, found in groups.items():
                        empty = [np.empty(0, np.int64), np.empty(0, np.int64)]
                        held.setdefault((lang, name), empty).append(np.concatenate(found) + first)
                    waiting += len(ordinals)
                if waiting > 10 * _HELD:
                    waiting = 0
                    if merge() > 5 * _HELD:
                        yield from report()
        yield from report()

    return documents.mapInArrow(count, "lang string, source string, ordinal long, n long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), digit by digit so that no step overflows."""
    found, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def _compare(key: tuple[pa.Scalar, ...], counts: pa.Table, sources: pa.Table) -> pa.Table:
    """For a block of terms: its part of every distance between sources, and the terms that stand out most."""
    sources = sources.sort_by("source")
    names, size = sources.column("source").combine_chunks(), len(sources)
    ordinals, rows = np.unique(counts.column("ordinal").to_numpy(), return_inverse=True)
    columns = pa.compute.index_in(counts.column("source").combine_chunks(), names).to_numpy()
    n = np.zeros((len(ordinals), size), np.int64)
    n[rows, columns] = counts.column("n").to_numpy()
    added = ADDED * sources.column("terms").to_numpy()
    own = shares(n + ADDED, sources.column("total").to_numpy() + added)
    whole = shares(n.sum(axis=1, keepdims=True) + ADDED, sources.column("lang_total").to_numpy() + added)
    found = []
    for k in range(size):
        apart = np.abs(own - own[:, k : k + 1]).sum(axis=0)
        found.append((np.full(size, k), np.arange(size), np.full(size, -1), apart))
        more = own[:, k] - whole[:, k]
        high = np.flatnonzero((n[:, k] > 0) & (more > 0))
        high = high[np.argsort(-more[high], kind="stable")[:TOP_TERMS]]
        found.append((np.full(len(high), k), np.full(len(high), k), ordinals[high], more[high]))
    source, other, ordinal, value = (np.concatenate(x) for x in zip(*found))
    return pa.table(
        {
            "lang": pa.repeat(key[0], len(value)).cast(pa.string()),
            "source": names.take(pa.array(source)),
            "other": names.take(pa.array(other)),
            "ordinal": pa.array(ordinal, mask=ordinal < 0),
            "value": value,
        }
    )


def audit(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms each source uses more than its language.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has a row for every other source of the language; ``value``
    sums the differences in the shares of all vocabulary terms (0 without a
    vocabulary).  Part ``term`` has up to 50 terms and how far their share is
    above the language's.  A term's share is 1 + floor(10^9 * (n + 5) / (N + 5 V))
    for n of the N counted occurrences and V vocabulary terms.  Ranks go from
    the highest value down, ties in byte order.  Nulls count as empty text, and
    repeated rows as documents of their own; other columns are ignored.
    """
    documents = documents.select(*(F.coalesce(F.col(name), F.lit("")).alias(to) for name, to in ((lang, "lang"), (source, "source"), (text, "text"))))
    kept = document_frequencies(documents).where(F.col("n") >= MIN_DOCUMENTS).select("lang", "term")
    vocabulary = with_positions(kept, [F.col("term")], ["lang"], "ordinal").withColumn("ordinal", F.col("ordinal") - 1).checkpoint()
    shards = vocabulary.groupBy("lang", F.floor(F.col("ordinal") / SHARD_TERMS).alias("shard")).applyInArrow(_compile, _SHARD).checkpoint()
    counts = documents.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    for group in _passes(shards):
        counts = counts.union(recount(documents, group))
    counts = counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")).checkpoint()

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = groups.join(sizes, "lang", "left").fillna(0, ["terms"])
    groups = groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))).checkpoint()
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("terms") - 1) / BLOCK_TERMS)))
    wanted = groups.where("terms > 0").withColumn("block", blocks).groupBy("lang", "block")
    found = counts.withColumn("block", F.floor(F.col("ordinal") / BLOCK_TERMS)).groupBy("lang", "block").cogroup(wanted)
    found = found.applyInArrow(_compare, "lang string, source string, other string, ordinal long, value long").checkpoint()

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    apart = found.where("ordinal is null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("other")), "lang").where("source <> other")
    pairs = pairs.join(apart, ["lang", "source", "other"], "left").fillna(0, ["value"]).withColumn("place", F.col("other"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(ranked).alias("rank"))
    high = found.where("ordinal is not null").withColumn("place", F.col("ordinal")).withColumn("rank", F.row_number().over(ranked))
    high = high.where(F.col("rank") <= TOP_TERMS).join(vocabulary, ["lang", "ordinal"])
    return pairs.union(high.select("lang", "source", F.lit("term"), F.col("term"), "value", "rank"))
