"""Toxicity with a classifier chain.

The categories are predicted one after the other: each has a logistic model
over the text's words, and every model after the first also sees the earlier
categories' probabilities.  For training, those probabilities come from models
that did not see the row (out-of-fold predictions), so that a later model
learns how reliable the earlier ones really are.

A feature is a whole word, a word's first letters, or what stands between two
words, hashed.  It counts once however often it occurs; one insult in a very
long text weighs as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import text_arrays
from reelhouse.llm.logistic import fit

LABELLED_ROWS = 10_000
FEATURES = 600
FOLDS = 3
STEM_BYTES = 5


def features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every text and the number of the text each belongs to, repeats included."""
    raw, offsets = text_arrays.utf8(texts)
    inside = ((raw | 32) >= 97) & ((raw | 32) <= 122) | (raw >= 128)  # letters; all else separates words
    starts, ends, first = text_arrays.word_spans(np.where(inside, raw, np.uint8(32)), offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    words, stems = text_arrays.span_hashes(raw, starts, ends, np.minimum(ends, starts + STEM_BYTES))
    between = np.flatnonzero(owner[1:] == owner[:-1])
    (gaps,) = text_arrays.span_hashes(raw, ends[between], starts[between + 1])
    found = (np.concatenate((words, stems, gaps)) >> np.uint64(32)).astype(np.uint32)
    return found, np.concatenate((owner, owner, owner[between]))


@dataclass(frozen=True)
class Chain:
    """Trained models: one weight column per category; the last rows weigh earlier probabilities, then the bias."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.StringArray) -> np.ndarray:
        """The probability of each category (columns) for each text (rows)."""
        keys, owner = features(texts)
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == keys if len(self.vocabulary) else np.zeros(len(keys), bool)
        pairs = np.unique(owner[known] * len(self.vocabulary) + at[known])
        out = np.empty((len(texts), len(self.categories)))
        size = len(self.vocabulary)
        for k in range(len(self.categories)):
            sums = np.bincount(pairs // max(size, 1), self.weights[pairs % max(size, 1), k], minlength=len(texts))
            sums = sums + out[:, :k] @ self.weights[size : size + k, k] + self.weights[-1, k]
            out[:, k] = 1 / (1 + np.exp(-np.clip(sums, -40, 40)))
        return out


def train(
    labelled: DataFrame,
    categories: Sequence[str],
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = LABELLED_ROWS,
    max_features: int = FEATURES,
    folds: int = FOLDS,
    documents: DataFrame | None = None,
) -> Chain:
    """Fit a chain over the 0/1 label columns ``categories``, in that order.

    The texts are in ``labelled``, or in ``documents`` under the same keys.
    At most ``max_rows`` labelled rows are used: those with the smallest
    hashed keys.  They are chosen by keys alone, so no other text is moved, and
    only their hashed features reach the driver.  Rows with a null label or
    text are left out.  The vocabulary is the ``max_features``
    features whose share of rows differs most between a category's rows and
    the others.  Without any rows every probability is 0.5.
    """
    present = " and ".join(f"`{name}` is not null" for name in categories)
    texts = (labelled if documents is None else documents).where(F.col(text).isNotNull())
    rows = (texts if documents is None else labelled.join(texts.select(key), key, "left_semi")).where(present)
    chosen = rows.select(key, *categories).orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = texts.select(key, text).join(F.broadcast(chosen), key)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch, text):
                found, owner = features(part.column(text))
                order = np.lexsort((found, owner))
                found, owner = found[order], owner[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                ends = np.searchsorted(owner[new], np.arange(part.num_rows + 1)).astype(np.int32)
                values = pa.BinaryArray.from_buffers(
                    pa.binary(), part.num_rows, [None, pa.py_buffer(ends * 4), pa.py_buffer(found[new].tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), *(part.column(name).cast("double") for name in categories), values],
                    [key, *categories, "features"],
                )

    kind = dict(rows.dtypes)[key]
    schema = f"`{key}` {kind}, " + ", ".join(f"`{name}` double" for name in categories) + ", features binary"
    table = rows.select(key, *categories, text).mapInArrow(extract, schema).toArrow()
    if not table.num_rows:
        return Chain(tuple(categories), np.empty(0, np.uint32), np.zeros((len(categories), len(categories))))
    table = table.sort_by(key)
    found = [np.frombuffer(cell, np.uint32) for cell in table.column("features").to_pylist()]
    labels = np.column_stack([table.column(name).to_numpy() > 0 for name in categories]).astype(np.float32)
    flat = np.concatenate(found)
    keys, counts = np.unique(flat, return_counts=True)
    keys = keys[counts > 1]  # a feature of one row says nothing about others
    owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])
    at = np.minimum(np.searchsorted(keys, flat), max(len(keys) - 1, 0)).astype(np.int32)
    known = keys[at] == flat if len(keys) else np.zeros(len(flat), bool)
    at, owner = at[known], owner[known]
    telling = np.zeros(len(keys))
    for y in labels.T:
        if 0 < y.sum() < len(y):
            inside, outside = (np.bincount(at, side[owner], len(keys)) / side.sum() for side in (y, 1 - y))
            telling = np.maximum(telling, np.abs(inside - outside) / np.sqrt(inside + outside + 10 / len(y)))
    columns = np.sort(np.argsort(-telling, kind="stable")[:max_features])
    place = np.full(len(keys), -1)
    place[columns] = np.arange(len(columns))
    x = np.zeros((len(found), len(columns) + len(categories)), np.float32)
    kept = place[at] >= 0
    x[owner[kept], place[at[kept]]] = 1
    x[:, -1] = 1
    fold = np.arange(len(found)) % folds
    weights = np.zeros((x.shape[1], len(categories)))
    size = len(columns)
    for k in range(len(categories)):
        weights[:, k] = fit(x, labels[:, k])
        if k + 1 < len(categories):
            out = np.empty(len(found), np.float32)
            for f in range(folds):
                part = fit(x[fold != f], labels[fold != f, k]) if (fold != f).any() else weights[:, k]
                out[fold == f] = 1 / (1 + np.exp(-(x[fold == f] @ part)))
            x[:, size + k] = out
    return Chain(tuple(categories), keys[columns], weights)


def score(documents: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Add a probability column ``p_<category>`` for each category, from every whole text.

    Null texts count as empty.  All other columns stay; columns with the
    added names are replaced.
    """
    names = [f"p_{name}" for name in chain.categories]

    @F.arrow_udf("struct<" + ", ".join(f"`{name}`: double" for name in names) + ">")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            table = pa.RecordBatch.from_arrays([batch], [text])
            found = [chain.predict(part.column(text)) for part in text_arrays.slices(table, text)]
            found = np.concatenate(found) if found else np.empty((0, len(names)))
            yield pa.StructArray.from_arrays([pa.array(column) for column in found.T], names)

    return (
        documents.withColumn("_toxicity", predict(F.col(text)))
        .withColumns({name: F.col("_toxicity").getField(name) for name in names})
        .drop("_toxicity")
    )
