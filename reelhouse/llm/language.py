"""Language identification from rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams, most frequent
first.  A text's own most frequent n-grams are compared with every profile by
how far each n-gram is out of place; the language with the smallest total
wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 300
SAMPLE_PER_LANGUAGE = 500
LONGEST_GRAM = 3
SAMPLE_GROUPS = 8
_TABLE = 0x34000  # no letters beyond


@lru_cache(1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter in 16 bits; 0 for anything else."""
    table = np.zeros(_TABLE, np.uint16)
    for code in range(_TABLE):
        char = chr(code)
        if char.isalpha():
            table[code] = (ord(char.lower()[0]) & 0xFFFF) or 1
    return table


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams of 1 to 3 letters or word ends, ascending, and their counts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.zeros(len(points) + 2, np.uint64)
    letters[1:-1] = _letters()[np.minimum(points, _TABLE - 1)]
    letters = letters[np.concatenate(([True], (letters[1:] > 0) | (letters[:-1] > 0)))]  # one 0 between words
    if len(letters) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    found = [letters[letters > 0]]
    pairs = (letters[:-1] << np.uint64(16)) | letters[1:]
    found += [pairs, (pairs[:-1] << np.uint64(16)) | letters[2:]]
    return np.unique(np.concatenate(found), return_counts=True)


def most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent keys, ties in key order."""
    order = np.sort((counts.astype(np.uint64) << np.uint64(32)) | np.arange(len(keys), 0, -1, dtype=np.uint64))
    return keys[len(keys) - (order[::-1][:size] & np.uint64(0xFFFFFFFF)).astype(np.int64)]


def learn_profiles(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    size: int = PROFILE_SIZE,
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, from at most ``per_language`` of its texts.

    The sample is the texts with the smallest hashed keys, so it does not
    depend on how the table is partitioned.  Rows without a text or a
    language are left out.
    """
    order = Window.partitionBy("language").orderBy("hash", "key")
    rows = labelled.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    rows = rows.where("language is not null and text is not null").withColumn("hash", F.xxhash64("key"))
    # Ranked within groups first, so that no task gets every partition's candidates for a language.
    within = Window.partitionBy("language", "group").orderBy("hash", "key")
    chosen = (
        rows.select("language", "key", "hash", F.pmod("hash", F.lit(SAMPLE_GROUPS)).alias("group"))
        .withColumn("rank", F.row_number().over(within))
        .where(F.col("rank") <= per_language)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_language)
        .select("language", "key")
        .distinct()
    )
    sample = rows.select("language", "key", "text").join(F.broadcast(chosen), ["language", "key"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
                keys, counts = grams(body)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                    ["language", "gram", "n"],
                )

    by_count = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = (
        sample.select("language", "text")
        .mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_count))
        .where(F.col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda row: (row.language, row.rank)):  # ``size`` rows per language
        profiles.setdefault(row.language, []).append(row.gram)
    return profiles


class Profiles:
    """Profiles as one table of ranks: a row per n-gram, a column per language."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages = sorted(profiles)
        self.size = size
        listed = [np.array(profiles[name], np.int64).view(np.uint64) for name in self.languages]
        self.grams = np.unique(np.concatenate(listed)) if listed else np.empty(0, np.uint64)
        self.ranks = np.full((len(self.grams) + 1, len(listed)), 2 * size)  # far from every rank: not in the profile
        for column, keys in enumerate(listed):
            self.ranks[np.searchsorted(self.grams, keys), column] = np.arange(len(keys))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and one minus its distance as a share of the greatest possible."""
        keys, counts = grams(text or "")
        if not len(keys) or not self.languages:
            return UNDETERMINED, 0.0
        top = most_frequent(keys, counts, self.size)
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        apart = np.minimum(np.abs(self.ranks[at] - np.arange(len(top))[:, None]), self.size).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(top)))


def identify(
    documents: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    A null text, or one without letters, gets ``und`` and 0.  Equal distances
    go to the first language in alphabetical order.  All other columns stay;
    existing columns with the two names are replaced.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Profiles(profiles, size)
        for batch in batches:
            found = [model.predict(body.as_py()) for body in batch]
            names, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

    found = predict(F.col(text))
    return (
        documents.withColumn("_language", found)
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
        .drop("_language")
    )


def held_out(key: Column) -> Column:
    """A fixed quarter of the rows, never learned from."""
    return F.crc32(key.cast("string")) % 4 == 2
