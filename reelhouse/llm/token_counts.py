"""Token counts from a byte-level BPE tokenizer compiled to finite-state transducers.

Two deterministic transducers follow each other.  The first reads character
classes and marks where the tokenizer's split pattern starts a new word.  A
text is cut into chunks; for every chunk it is run from each possible state at
once, which gives a map from entry to exit state; composing those maps in order
yields each chunk's true entry state.  The second reads a word's bytes; its
state is the last token, and its transitions emit token counts.  Counts of
words are remembered, so each distinct word is read once per task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import merges, text_arrays

CHUNK = 256

# Character classes.  The letters of the endings 's 't 'm 'd 're 've 'll have their own.
LETTER, ONE, R_V, E, L, NUMBER, SPACE, BLANK, QUOTE, OTHER, STOP = range(11)
# States: a new word begins; inside a word of one class; after one or more blanks; inside an ending.
FRESH, WORD, DIGITS, MARKS, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK, TICK, TICK_RV, TICK_L = range(11)
# Emissions: a word starts at this character, at the one before it, or both.
NONE, HERE, BEFORE, BOTH = range(4)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and emission for each state and class."""
    letters = (LETTER, ONE, R_V, E, L)
    kind = {NUMBER: DIGITS, QUOTE: MARKS, OTHER: MARKS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, STOP: FRESH} | dict.fromkeys(letters, WORD)
    start = kind | {QUOTE: TICK}  # a quote that begins a word may begin an ending
    step = np.zeros((11, 11), np.uint8)
    emit = np.zeros((11, 11), np.uint8)
    for state in range(11):
        for c in range(11):
            after, mark = start[c], HERE
            if state in (WORD, DIGITS, MARKS) and kind[c] == state:
                after, mark = state, NONE
            elif state in (ONE_SPACE, MORE_SPACE, ONE_BLANK, MORE_BLANK) and c in (SPACE, BLANK):
                after, mark = (MORE_SPACE if c == SPACE else MORE_BLANK), NONE
            elif state in (ONE_SPACE, MORE_SPACE) and c != STOP:  # the last space joins the word
                after, mark = kind[c], (NONE if state == ONE_SPACE else BEFORE)
            elif state == MORE_BLANK and c != STOP:
                mark = BOTH
            elif state == TICK and c in (ONE, R_V, L):
                after, mark = {ONE: FRESH, R_V: TICK_RV, L: TICK_L}[c], NONE
            elif state == TICK and c in (QUOTE, OTHER):
                after, mark = MARKS, NONE
            elif (state, c) in ((TICK_RV, E), (TICK_L, L)):
                after, mark = FRESH, NONE
            elif state in (TICK_RV, TICK_L):  # no ending after all: its letter begins a word
                after, mark = (WORD, BEFORE) if c in letters else (start[c], BOTH)
            step[state, c], emit[state, c] = after, mark
    return step, emit


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, c in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", BLANK)):
        for found in regex.finditer(pattern, every):
            first, last = ord(every[found.start()]), ord(every[found.end() - 1])
            table[first : last + 1] = np.where((np.arange(first, last + 1) >> 11) == 0x1B, OTHER, c)
    for chars, c in (("stmd", ONE), ("rv", R_V), ("e", E), ("l", L), (" ", SPACE), ("'", QUOTE)):
        table[[*map(ord, chars)]] = c
    return table


def word_starts(classes: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Where the split pattern starts words; ``classes`` must end in STOP, as does each text in it."""
    step, emit = (table.ravel() for table in _tables())
    n = -(-len(classes) // chunk)
    padded = np.full(n * chunk, STOP, np.uint8)
    padded[: len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(n, chunk).T).astype(np.intp)
    ends = np.repeat(np.arange(11, dtype=np.uint8)[:, None], n, axis=1)  # from each state, all chunks at once
    active = np.arange(11)[:, None].repeat(n, axis=1)
    for column in columns:
        active = step[active * 11 + column]
        active = active.astype(np.intp)
        if (active == active[0]).all():  # every entry state leads here: follow one
            active = active[:1]
    ends = np.broadcast_to(active, (11, n))
    reach = 1  # compose neighbours' maps in doubling steps
    maps = ends.copy()
    while reach < n:
        later = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        maps[:, reach:] = later
        reach *= 2
    state = np.concatenate(([FRESH], maps[FRESH, :-1])).astype(np.intp)
    marks = np.empty((chunk, n), np.uint8)
    for row, column in enumerate(columns):
        at = state * 11 + column
        marks[row] = emit[at]
        state = step[at].astype(np.intp)
    marks = marks.T.ravel()[: len(classes)]
    starts = (marks & HERE).astype(bool)
    starts[:-1] |= marks[1:] >= BEFORE
    return np.flatnonzero(starts & (classes != STOP))


_tables = lru_cache(1)(_transitions)


class TokenCounter:
    """Counts tokens as the tokenizer described by ``definition`` (a tokenizer.json of byte-level BPE) does.

    Special tokens spelled out in a text count as one token each, which is
    that library's default; none are added.
    """

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        rest = [b for b in range(256) if b not in plain]
        back = {chr(b): chr(b) for b in plain} | {chr(256 + k): chr(b) for k, b in enumerate(rest)}
        text = str.maketrans(back)
        pairs = [tuple(p.split(" ")) if isinstance(p, str) else p for p in spec["model"]["merges"]]
        ranks = {(a.translate(text), b.translate(text)): k for k, (a, b) in enumerate(pairs)}
        parts: dict[str, tuple[str, str]] = {}
        for pair in ranks:
            parts.setdefault("".join(pair), pair)
        self.rank = lambda a, b: ranks.get((a, b), merges.NEVER)
        self.pieces = {*parts, *map(chr, range(256))}
        self.longest = max(map(len, self.pieces))
        self.neighbours = merges.Neighbours(self.rank, parts)
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.counts = text_arrays.Remembered()

    def word(self, word: str) -> int:
        """Tokens of one word; ``word`` has a character for each byte."""
        return len(merges.path(word, self.pieces, self.neighbours.kept, self.longest))

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        parts, owner = texts, np.arange(len(texts))
        if self.cut and any(x in text for x in self.special for text in texts):
            cut = [self.cut.split(text) for text in texts]
            sizes = np.array([len(x) for x in cut])
            parts, owner, total = [x for part in cut for x in part], np.repeat(owner, sizes), sizes - 1
        joined = "\0".join(parts) + "\0"
        classes = _classes()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(part) + 1 for part in parts]) - 1
        classes[ends] = STOP
        starts = word_starts(classes)
        stops = np.minimum(np.append(starts[1:], len(joined)), ends[np.searchsorted(ends, starts)])
        raw = np.frombuffer(joined.encode(), np.uint8)
        at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # characters to bytes
        counts = self._words(raw, at[starts], at[stops])
        by_part = np.diff(np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, np.append(-1, ends))])
        return total + np.bincount(owner, by_part, len(texts)).astype(np.int64)


    def _words(self, raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Tokens of each word, given as byte spans."""
        (hashes,) = text_arrays.span_hashes(raw, starts, stops, fold=False)
        counts, known = self.counts.find(hashes)
        if not known.all():
            new, first, back = np.unique(hashes[~known], return_index=True, return_inverse=True)
            first = np.flatnonzero(~known)[first]
            read = raw.tobytes().decode("latin-1")
            found = [self.word(read[a:b]) for a, b in zip(starts[first].tolist(), stops[first].tolist())]
            counts[~known] = np.array(found)[back]
            self.counts.add(new, np.array(found))
        return counts


@lru_cache(1)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; a null text counts as empty and has none.

    ``tokenizer`` is the path of a tokenizer.json that the driver can read;
    executors get its content.  All other columns stay.
    """
    with open(tokenizer, "rb") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for batch in batches:
            table = pa.RecordBatch.from_arrays([batch.fill_null("")], ["text"])
            found = [counter(part.column("text").to_pylist()) for part in text_arrays.slices(table, "text")]
            yield pa.array(np.concatenate(found) if found else [], pa.int64())

    return documents.withColumn(name, count(F.col(text)))
