"""A sorted vocabulary as a minimal acyclic transducer from terms to their ordinals.

Equal endings share states, so the automaton is far smaller than the terms.
Every transition says how many terms it skips; added up along a term, they
give its place in byte order.  Texts are read with all their terms side by
side: each step takes the next byte of every term that is still on a path.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# What each byte is read as: A-Z as a-z, other ASCII characters that are not letters as the end of a term.
FOLDED = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20 for byte in range(256)
)
_FOLDED = np.frombuffer(FOLDED, np.uint8)
_END = 0x20


def terms(text: bytes) -> list[bytes]:
    """The terms of a text: runs of letters and of anything beyond ASCII, with A-Z in lower case."""
    return text.translate(FOLDED).split(b" ")


@dataclass(frozen=True)
class Transducer:
    """Transitions in order of state and byte, held in flat arrays.

    ``keys`` has state * 256 + byte; ``targets`` and ``skipped`` belong to the
    same transitions; ``final`` tells which states end a term.
    """

    start: int
    keys: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    final: np.ndarray

    @classmethod
    def build(cls, ordered: Iterable[bytes]) -> Transducer:
        """Compile distinct terms given in ascending byte order."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []  # terms that can still follow from a state
        path: list[list] = [[False]]  # states of the last term, not yet shared: whether final, then byte and target in turn
        last = b""

        def share(depth: int) -> None:
            while len(path) > depth:
                state = tuple(path.pop())
                number = known.setdefault(state, len(known))
                if number == len(sizes):
                    sizes.append(state[0] + sum(sizes[target] for target in state[2::2]))
                if path:
                    path[-1].append(number)

        for term in ordered:
            common = next((k for k, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            share(common + 1)
            for byte in term[common:]:
                path[-1].append(byte)
                path.append([False])
            path[-1][0] = True
            last = term
        share(0)
        keys, targets, skipped, final = [], [], [], np.zeros(len(known), bool)
        for number, state in enumerate(known):
            final[number] = before = state[0]
            for byte, target in zip(state[1::2], state[2::2]):
                keys.append(number << 8 | byte)
                targets.append(target)
                skipped.append(before)
                before += sizes[target]
        return cls(len(known) - 1, np.array(keys, np.int64), np.array(targets, np.int32), np.array(skipped, np.int32), final)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ordinal of every term occurrence that the vocabulary has, and the number of its text."""
        raw = _FOLDED[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
        inside = np.append(False, raw != _END)
        at = np.flatnonzero(inside[1:] & ~inside[:-1])
        owners = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), at, side="right")
        states, places = np.full(len(at), self.start, np.int64), np.zeros(len(at), np.int64)
        found, of = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(at) and len(self.keys):
            wanted = states << 8 | raw[at]
            edges = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            on = self.keys[edges] == wanted
            edges, at, owners = edges[on], at[on] + 1, owners[on]
            states, places = self.targets[edges].astype(np.int64), places[on] + self.skipped[edges]
            ended = raw[at] == _END
            hits = ended & self.final[states]
            found.append(places[hits])
            of.append(owners[hits])
            at, owners, states, places = (x[~ended] for x in (at, owners, states, places))
        return np.concatenate(found), np.concatenate(of)
