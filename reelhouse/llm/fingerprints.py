"""Homomorphic document fingerprints.

A text's fingerprint is the sum of a wide vector for each of its paragraphs, so
it does not depend on their order, and a paragraph is added or taken out by
adding or subtracting its vector.  A paragraph's vector has two parts:

- eight hashes of the whole paragraph, summed modulo 2**32.  Texts with the
  same paragraphs have equal sums; other texts do not, for all practical
  purposes.
- counts of hash bits over its phrases, summed modulo 2**32.  Phrases are all
  pairs of neighbouring words, or of characters in scripts without spaces, so
  an edit changes only those around it, also in short texts, and the angle
  between two such vectors tells how much two texts share.

Groups of phrases become rows that are summed up again at once, so a text's
vectors never leave the task that reads it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.positions import with_positions

LINE_ENDS = r"\s*\n\s*"
WORD_END = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
PARAGRAPH_SEEDS = 4
PHRASE_SEEDS = 2
LANE_BITS = 32  # two counts share a long
GROUP_BITS = 4  # so do fifteen counts over a group of phrases; the topmost bits stay free for the sign
GROUP = (1 << GROUP_BITS) - 1
NEIGHBOURHOOD = 1024
BROADCAST_ROWS = 1_000_000


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column, part) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + part(value))


def fingerprints(frame: DataFrame, texts: Mapping[str, str], by: Sequence[str]) -> DataFrame:
    """The columns ``by`` and a fingerprint of each text column: ``texts`` maps new names to text columns.

    ``by`` must tell rows apart.  A fingerprint is an array of longs: eight
    paragraph sums, the number of phrases, and counts of phrase-hash bits,
    two to a long.  A null text has the fingerprint of an empty one.
    """
    whole = {name: F.coalesce(F.col(text), F.lit("")) for name, text in texts.items()}
    phrases = [_phrase_groups(text) for text in whole.values()]
    rows = frame.select(
        *by,
        *(_once(F.split(text, "\n"), _paragraph_sums).alias(f"_sums_{name}") for name, text in whole.items()),
        F.array(*phrases).alias("_phrases"),
    )
    # All texts' groups of phrases follow each other; where a group stands tells whose it is.
    sizes = F.transform("_phrases", F.size)
    borders = {name: F.aggregate(F.slice(sizes, 1, k + 1), F.lit(0), lambda a, b: a + b) for k, name in enumerate(texts)}
    sums = [f"_sums_{name}" for name in texts]
    rows = rows.select(*by, *sums, *(border.alias(f"_end_{name}") for name, border in borders.items()), F.flatten("_phrases").alias("_all"))
    ends = [f"_end_{name}" for name in texts]
    rows = rows.select(*by, *sums, *ends, F.posexplode_outer("_all").alias("_at", "_phrase"))
    rows = rows.select(*by, *sums, *ends, "_at", F.size("_phrase").alias("_size"), *_group_counts(F.col("_phrase")))
    each = F.lit(GROUP * (1 | 1 << LANE_BITS))
    totals, start = [], F.lit(0)
    for name in texts:
        own = (F.col("_at") >= start) & (F.col("_at") < F.col(f"_end_{name}"))
        start = F.col(f"_end_{name}")
        lanes = [F.col("_size").cast("long")] + [
            F.shiftrightunsigned(f"_bits{seed}_{k}", by_).bitwiseAND(each)
            for seed in range(PHRASE_SEEDS)
            for k in range(GROUP_BITS)
            for by_ in range(0, LANE_BITS, GROUP_BITS)
        ]
        totals += [F.sum(F.when(own, lane).otherwise(F.lit(0).cast("long"))).alias(f"_{k}_{name}") for k, lane in enumerate(lanes)]
    found = rows.groupBy(*by, *sums, *ends).agg(*totals)
    counts = {name: F.array(*(f"_{k}_{name}" for k in range(1 + PHRASE_SEEDS * LANE_BITS))) for name in texts}
    return found.select(*by, *(F.concat(f"_sums_{name}", count).alias(name) for name, count in counts.items()))


def _phrase_groups(text: Column) -> Column:
    """The hashes of a text's phrases, in arrays of up to ``GROUP``.

    A line end is a word too, so no phrase reaches from one paragraph into the next.
    """
    # White space separates words, so another character stands for the line end.
    lines = F.regexp_replace(F.concat(F.lit("\n"), text, F.lit("\n")), LINE_ENDS, " \x01 ")
    words = F.split(F.trim(lines), WORD_END)

    def pairs(hashes: Column) -> Column:
        n = F.size(hashes) - 1
        return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))

    def groups(phrases: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(phrases), F.lit(GROUP))
        return F.when(F.size(phrases) > 0, F.transform(starts, lambda at: F.slice(phrases, at, GROUP))).otherwise(F.array().cast("array<array<bigint>>"))

    return _once(_once(F.transform(words, lambda word: F.xxhash64(word)), pairs), groups)


def _group_counts(group: Column) -> list[Column]:
    """Counts of hash bits over a group of phrases, fifteen to a long."""
    each = F.lit(sum(1 << by for by in range(0, 2 * LANE_BITS - GROUP_BITS, GROUP_BITS)))
    found = []
    for seed in range(PHRASE_SEEDS):
        for k in range(GROUP_BITS):
            bits = _total(group, lambda h: F.shiftrightunsigned(F.xxhash64(h, F.lit(seed)) if seed else h, k).bitwiseAND(each))
            found.append(bits.alias(f"_bits{seed}_{k}"))
    return found


def _paragraph_sums(paragraphs: Column) -> Column:
    low = F.lit((1 << 32) - 1)

    def sums(seed: Column) -> Column:
        hashes = F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph, seed))
        halves = _total(hashes, lambda h: h.bitwiseAND(low)), _total(hashes, lambda h: F.shiftrightunsigned(h, 32))
        return F.array(*(half.bitwiseAND(low) for half in halves))

    return F.flatten(F.transform(F.array(*map(F.lit, range(PARAGRAPH_SEEDS))), sums))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of a text with ``b``'s paragraphs added to ``a``'s, or taken out again (``sign`` -1)."""
    low = F.lit((1 << 32) - 1)
    added = F.zip_with(a, b, lambda x, y: x + sign * y)
    head = F.transform(F.slice(added, 1, 2 * PARAGRAPH_SEEDS), lambda x: x.bitwiseAND(low))
    return F.concat(head, F.slice(added, 2 * PARAGRAPH_SEEDS + 1, 1 + PHRASE_SEEDS * LANE_BITS))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprinted texts share, from 0 to 1: the cosine of their phrase counts, at least 0.

    Equal fingerprints have 1.  Otherwise a text without phrases is like none.
    """
    at = 2 * PARAGRAPH_SEEDS + 1

    def centred(print_: Column) -> Column:
        size = F.element_at(print_, at).cast("double")
        counts = F.slice(print_, at + 1, PHRASE_SEEDS * LANE_BITS)
        low = F.lit((1 << LANE_BITS) - 1)

        def lane(by: int) -> Column:
            # Every eighth long has only its lower count.
            held = F.filter(counts, lambda _, k: (k + 1) % (LANE_BITS // GROUP_BITS) != 0) if by else counts
            return F.transform(held, lambda x: F.shiftrightunsigned(x, by).bitwiseAND(low))

        lanes = [lane(k * LANE_BITS) for k in range(2)]
        return F.transform(F.concat(*lanes), lambda x: 2.0 * x - size)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, value: total + value)

    def cosine(sides: Column) -> Column:
        x, y = sides[0], sides[1]
        length = F.sqrt(dot(x, x) * dot(y, y))
        return F.when(length > 0, F.least(F.greatest(dot(x, y) / length, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)

    return F.when(a == b, 1.0).otherwise(_once(F.array(centred(a), centred(b)), cosine))


def as_text(print_: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    sums = F.transform(F.slice(print_, 1, 2 * PARAGRAPH_SEEDS), lambda x: F.lpad(F.hex(x), 8, "0"))
    rest = F.transform(F.slice(print_, 2 * PARAGRAPH_SEEDS + 1, 1 + PHRASE_SEEDS * LANE_BITS), F.hex)
    return F.lower(F.concat(F.array_join(sums, ""), F.lit("-"), F.array_join(rest, "-")))


def in_key_order(documents: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """Rows with the next larger ``key`` beside each other, and the window to look at them.

    Rows are dealt out by ranges of ``NEIGHBOURHOOD`` keys.  Each range's first
    row also goes to the range before it, marked by ``_copy``, so every row but
    those finds its successor in the window; the last row's is the first.
    Drop the copies after the last look.  ``_range`` and ``_row`` tell rows
    apart.  Rows with equal keys follow each other in the order of their hashed
    columns, and a null key comes first.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 62)))
    rows = documents.withColumns({"_place": place, "_range": F.floor(place / NEIGHBOURHOOD)})
    firsts = rows.groupBy("_range").agg(F.min("_place").alias("_place"))
    firsts = with_positions(firsts, [F.col("_range")], name="_at", partitions=8).checkpoint()
    n = max(firsts.count(), 1)
    before = firsts.select((F.col("_at") % n + 1).alias("_at"), F.col("_range").alias("_before"))
    before = firsts.join(before, "_at").select("_place", "_before")
    rows = rows.join(F.broadcast(before) if n <= BROADCAST_ROWS else before, "_place", "left")
    own = F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range"))
    copy = F.struct(F.lit(True).alias("copy"), F.col("_before").alias("range"))
    rows = rows.withColumn("_to", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    rows = rows.withColumns({"_copy": F.col("_to.copy"), "_range": F.col("_to.range")})
    order = Window.partitionBy("_range").orderBy("_copy", "_place", F.xxhash64(*documents.columns))
    rows = rows.withColumn("_row", F.row_number().over(order)).drop("_place", "_before", "_to")
    return rows, Window.partitionBy("_range").orderBy("_row")
