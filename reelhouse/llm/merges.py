"""Which pieces may stand next to each other in a byte-pair encoding.

A byte-pair encoding is found by merging neighbours, lowest rank first.  The
same result can be read off locally: a text cut into pieces is its encoding
exactly if every two neighbouring pieces, encoded together, stay as they are.
That turns the encoding into a path through a finite automaton whose states
are the pieces, which the two tokenizer operators build on.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping

NEVER = float("inf")
REMEMBERED_PAIRS = 150_000


class Neighbours:
    """Answers whether two pieces keep the border between them.

    ``rank(a, b)`` is when the neighbours ``a`` and ``b`` merge (lower is
    earlier; ``NEVER`` if they don't), and ``parts`` has the two halves that
    each merged piece is made of.  A merged piece must rank after its halves,
    as it does in every vocabulary learned by merging.
    """

    def __init__(self, rank: Callable[[str, str], float], parts: Mapping[str, tuple[str, str]]):
        self.rank, self.parts = rank, parts
        self._kept: dict[tuple[str, str], bool] = {}
        self._edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of a piece while it is merged, and when that is merged further."""
        found = self._edges.get((piece, side))
        if found is None:
            found, until = [], NEVER
            while True:
                found.append((piece, until))
                halves = self.parts.get(piece)
                if halves is None:
                    break
                until = self.rank(*halves)
                piece = halves[side]
            found.reverse()
            self._edges[found[-1][0], side] = found
        return found

    def kept(self, left: str, right: str) -> bool:
        """Whether the encoding of ``left + right`` is those two pieces."""
        answer = self._kept.get((left, right))
        if answer is None:
            if len(self._kept) >= REMEMBERED_PAIRS:
                self._kept.clear()
            answer = self._kept[left, right] = self._follow(self._edge(left, 1), self._edge(right, 0))
        return answer

    def _follow(self, before: list[tuple[str, float]], after: list[tuple[str, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            across = self.rank(a, b)
            if across < a_until and across <= b_until and across != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:  # of equal ranks the leftmost merges first
                i += 1
            else:
                j += 1


def path(text: str, pieces: Container[str], kept: Callable[[str, str], bool], longest: int) -> list[str]:
    """The encoding of ``text``: the one way to cut it into pieces whose borders are all kept.

    Single characters always count as pieces.
    Longer pieces are tried first.  What leads to a position is unique too, so
    a position that turns out to lead nowhere is never tried again, and the
    search takes time in proportion to the text.
    """
    found, ends, sizes, dead = [""], [0], [min(longest, len(text))], set()
    while ends[-1] < len(text):
        at, size, last = ends[-1], sizes[-1], found[-1]
        while size:
            piece = text[at : at + size]
            if (piece in pieces or size == 1) and (not at or kept(last, piece)) and at + size not in dead:
                break
            size -= 1
        if size:
            sizes[-1] = size - 1
            found.append(piece)
            ends.append(at + size)
            sizes.append(min(longest, len(text) - at - size))
        else:
            dead.add(at)
            del found[-1], ends[-1], sizes[-1]
    return found[1:]


def merge_all(symbols: list[str], rank: Callable[[str, str], float]) -> list[str]:
    """Encode by merging, lowest rank first and leftmost among equals."""
    symbols = list(symbols)
    while len(symbols) > 1:
        ranks = [rank(a, b) for a, b in zip(symbols, symbols[1:])]
        lowest = min(ranks)
        if lowest == NEVER:
            break
        at = ranks.index(lowest)
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols
