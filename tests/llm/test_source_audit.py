"""The vocabulary transducer and the source audit against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import source_audit
from reelhouse.llm.term_transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))


def test_transducers_give_every_term_its_place():
    draw = random.Random(2)
    words = {"".join(draw.choice("abcé漢") for _ in range(draw.randrange(1, 7))) for _ in range(3000)} | {"ab", "abc"}
    kept = sorted(word.encode() for word in words if len(word) % 3 or word == "abc")
    made = Transducer.build(kept)
    endings = {}
    for word in kept:
        for cut in range(len(word) + 1):
            endings.setdefault(word[:cut], set()).add(word[cut:])
    assert len(made.final) == len({frozenset(x) for x in endings.values()})  # no automaton has fewer states
    texts = [" ".join(draw.choice(sorted(words)) for _ in range(50)).encode() for _ in range(20)] + [b"", b"ABC,ab 12ab-Abc!"]
    found, owners = made.read(texts)
    expected = [(number, kept.index(word)) for number, text in enumerate(texts) for word in text.lower().replace(b",", b" ").split() if word in kept]
    expected += [(21, kept.index(b"ab")), (21, kept.index(b"abc"))]
    assert sorted(zip(owners.tolist(), found.tolist())) == sorted(expected)
    empty = Transducer.build([])
    assert len(empty.read(texts)[0]) == 0 and len(made.read([])[0]) == 0


def test_shares_are_exact_beyond_64_bits():
    counts, totals = np.array([10**13, 7, 123456789012345]), np.array([10**13, 10**15, 987654321098765])
    assert source_audit.shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]


def by_definition(rows: list[tuple]) -> set[tuple]:
    rows = [tuple(x or "" for x in row) for row in rows]
    found = set()
    for lang in {row[0] for row in rows}:
        seen = Counter(term for row in rows if row[0] == lang for term in set(terms(row[2])))
        kept = [term for term, n in seen.items() if n >= 30]
        counts = {source: Counter(t for r in rows if r[:2] == (lang, source) for t in terms(r[2]) if seen[t] >= 30) for source in {r[1] for r in rows if r[0] == lang}}

        def share(of: Counter, term: str) -> int:
            return 1 + 10**9 * (of[term] + 5) // (of.total() + 5 * len(kept))

        whole = sum(counts.values(), Counter())
        for source, own in counts.items():
            pairs = [(-sum(abs(share(own, t) - share(other, t)) for t in kept), name.encode()) for name, other in counts.items() if name != source]
            high = [(share(whole, t) - share(own, t), t.encode()) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(high)[:50])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def test_audit_equals_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeé") for _ in range(3)) for _ in range(150)]
    rows = []
    for k in range(900):
        source = draw.choice(["s1", "s1", "s2", "s10", None, "é"])
        liked = words[: 60 + 10 * len(source or "")]
        rows.append((draw.choice(["xx", "yy", None]), source, " ".join(draw.choice(liked if k % 3 else words).title() + draw.choice([" ", "7", ", "]) for _ in range(30))))
    rows += [("zz", "only", "rare words"), ("zz", "none", None), ("yy", "silent", ""), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("clash"))
    expected = by_definition(rows)
    assert {tuple(row) for row in source_audit.audit(table).collect()} == expected
    for name, value in (("SHARD_TERMS", 20), ("PASS_BYTES", 4000), ("BLOCK_TERMS", 7), ("_HELD", 10)):  # many shards, passes and blocks
        monkeypatch.setattr(source_audit, name, value)
    assert sorted(map(tuple, source_audit.audit(table).collect())) == sorted(expected)
    assert source_audit.audit(table.limit(0)).count() == 0
