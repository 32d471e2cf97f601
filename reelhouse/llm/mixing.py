"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts are summed for every combination of source, language and topic.
Raking then scales these cells, one dimension after the other, until the sums
along each dimension have the wanted proportions; what it leaves alone is how
the dimensions go together.  Documents are then dropped or repeated at the rates
that turn the present counts into the raked ones.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

TOLERANCE = 1e-4
SWEEPS_PER_CHECK = 4
MOST_CHECKS = 15
LEAST_RATE = 0.01
MISSED = 0.01  # of all weight, before a target counts as missed
BROADCAST_CELLS = 100_000


def rake(cells: DataFrame, weight: str, targets: Mapping[str, Column], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``raked``: cell weights whose sums over each dimension are in proportion to its targets.

    ``targets`` has, for each dimension, the wanted weight of the cell's value
    in it; only the proportions count.  A null is a value like any other.
    Sweeps go on until one moves no more than ``tolerance`` of the total
    weight.  Targets can contradict each other, as when a rare source holds
    most of a rare language; then sweeps end after a fixed number, and a warning
    says how far the sums stay off.
    """
    checkpoint_root(cells.sparkSession)
    frame = cells.withColumns({f"_to_{name}": target.cast("double") for name, target in targets.items()})
    frame = frame.withColumn("raked", F.col(weight).cast("double"))
    for _ in range(MOST_CHECKS):
        for sweep in range(SWEEPS_PER_CHECK):
            if sweep == SWEEPS_PER_CHECK - 1:
                frame = frame.withColumn("_before", F.col("raked"))
            for name in targets:
                now = F.sum("raked").over(Window.partitionBy(name))
                frame = frame.withColumn("raked", F.when(now > 0, F.col("raked") * F.col(f"_to_{name}") / now).otherwise(0.0))
        frame = frame.checkpoint()
        moved = F.sum(F.abs(F.col("raked") - F.col("_before"))) / F.sum("raked")
        if (frame.agg(moved).first()[0] or 0.0) <= tolerance:
            break
    _warn_of_missed_targets(frame, list(targets))
    return frame.drop("_before", *(f"_to_{name}" for name in targets))


def _warn_of_missed_targets(frame: DataFrame, dimensions: list[str]) -> None:
    for name in dimensions:
        sums = frame.groupBy(name).agg(F.sum("raked").alias("now"), F.first(f"_to_{name}").alias("to"))
        totals = sums.agg(F.sum("now").alias("all_now"), F.sum("to").alias("all_to"))
        off = F.abs(F.col("now") / F.col("all_now") - F.col("to") / F.col("all_to"))
        worst = sums.join(F.broadcast(totals)).select(F.max(F.struct(off.alias("off"), F.col(name).cast("string").alias("value")))).first()[0]
        if worst is not None and (worst["off"] or 0.0) > MISSED:
            warnings.warn(f"the targets cannot all be met: {name} {worst['value']!r} is off by {worst['off']:.1%} of all weight", stacklevel=3)


def tempered(cells: DataFrame, weight: str, powers: Mapping[str, float]) -> tuple[DataFrame, dict[str, Column]]:
    """Targets that are the present sums to a power: 1 keeps a dimension's proportions, 0 makes them equal."""
    sums = {f"_sum_{name}": F.sum(weight).over(Window.partitionBy(name)).cast("double") for name in powers}
    return cells.withColumns(sums), {name: F.pow(f"_sum_{name}", F.lit(power)) for name, power in powers.items()}


def mix(
    documents: DataFrame,
    powers: Mapping[str, float],
    tokens: str,
    key: str = "doc_id",
    seed: int = 0,
    rate: str = "rate",
) -> DataFrame:
    """Sample documents so that their tokens have the tempered proportions in every dimension of ``powers``.

    The sample has about as many tokens as ``documents``.  Each row gets the
    ``rate`` of its kind, which is how many copies of it are expected: the whole
    part is certain, one more is drawn for the rest.  So documents of kinds that
    are rarer than wanted are repeated, and others are kept with a probability.
    A row's fate depends on its key and ``seed`` alone, so a repeated task or run
    draws the same sample and rows with equal keys stay or go together.
    Documents without tokens (null or 0) have no weight to calibrate and are
    kept once.  No kind of document disappears: rates are at least
    ``LEAST_RATE``, and the document of each kind that would be drawn first
    always stays.  An existing column named like ``rate`` is replaced.
    """
    dimensions = [*powers]
    drawn = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / F.lit(float(1 << 53))
    cells = documents.where(F.col(tokens) > 0).groupBy(*dimensions).agg(F.sum(tokens).alias("_tokens"), F.min(drawn).alias("_least"))
    cells, targets = tempered(cells, "_tokens", powers)
    cells = rake(cells.checkpoint(), "_tokens", targets)
    scale, n = cells.agg(F.sum("_tokens") / F.sum("raked"), F.count(F.lit(1))).first()
    wanted = F.col("raked") / F.col("_tokens") * F.lit(scale)
    rates = cells.select(*(F.col(name).alias(f"_{name}") for name in dimensions), F.greatest(wanted, F.lit(LEAST_RATE)).alias("_rate"), "_least")
    same = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in dimensions))
    found = documents.join(F.broadcast(rates) if n <= BROADCAST_CELLS else rates, same, "left")
    found = found.withColumn(rate, F.when(F.col(tokens) > 0, F.col("_rate")).otherwise(1.0))
    copies = F.floor(rate) + (drawn < F.col(rate) - F.floor(rate)).cast("int")
    copies = F.greatest(copies, F.coalesce(drawn <= F.col("_least"), F.lit(False)).cast("int"))
    found = found.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return found.drop("_copy", "_rate", "_least", *(f"_{name}" for name in dimensions))


def topic(text: Column, rules: Mapping[str, str], default: str) -> Column:
    """The first topic whose marker the text contains, or ``default``."""
    found = [F.when(F.contains(text, F.lit(marker)), F.lit(name)) for name, marker in rules.items()]
    return F.coalesce(*found, F.lit(default))
