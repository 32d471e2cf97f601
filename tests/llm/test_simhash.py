"""Bit fingerprints against brute force, on codes and texts made up for the tests."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from reelhouse.llm import simhash


def classes(codes: list[int]) -> list[int]:
    """The smallest position that links of at most four bits reach from each code."""
    values, top = np.array(codes, np.uint64), list(range(len(codes)))
    for a in range(len(codes)):
        if top[a] == a:
            waiting = [a]
            while waiting:
                near = np.flatnonzero(np.bitwise_count(values ^ values[waiting.pop()]) <= 4)
                new = [int(k) for k in near if top[k] != a]
                for k in new:
                    top[k] = a
                waiting += new
    return top


def scattered(seed: int, sizes: list[int]) -> list[int]:
    """Groups of random codes, each code a few flipped bits away from an earlier one of its group."""
    draw, found = random.Random(seed), []
    for size in sizes:
        group = [draw.getrandbits(64)]
        while len(group) < size:
            code = draw.choice(group)
            for bit in draw.sample(range(64), draw.choice([1, 3, 4, 5, 6])):
                code ^= 1 << bit
            group.append(code)
        found += group
    return found


def test_close_codes_are_connected_like_brute_force(spark, monkeypatch):
    codes = sorted({*scattered(1, [1] * 300 + [2, 3, 9] * 30 + [700]), 0, 15, (1 << 64) - 1})
    rows = [(code - (1 << 64 if code >> 63 else 0), k) for k, code in enumerate(codes)]
    table = spark.createDataFrame(rows, "code long, first long")
    for limit in (simhash.TASK_CODES, 100):  # the second deals large buckets out in blocks
        monkeypatch.setattr(simhash, "TASK_CODES", limit)
        found = {r.id: r.component for r in simhash.components(simhash.close_codes(table)).collect()}
        assert [found.get(k, k) for k in range(len(codes))] == classes(codes)


def test_narrow_buckets_still_bring_close_codes_together():
    for n in (1000, 10**8, 10**10, 10**13):
        masks = simhash._block_masks(n)
        for seed in range(200):
            flipped = sum(1 << bit for bit in random.Random(seed).sample(range(64), 4))
            assert any(mask & flipped == 0 for mask in masks)
    assert len(simhash._block_masks(1000)) == 5 and len(simhash._block_masks(10**10)) == 15


def by_definition(text: str | None) -> int:
    found = (text or "").translate({k: k + 32 for k in range(65, 91)}).encode().split()
    shingles = [b" ".join(found[k : k + 4]) for k in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_documents_get_the_class_of_their_fingerprint(spark):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(50)] + ["ÄB C", "É"]
    texts = [None, "", " \t\n", "One two", "one  TWO", "a b c d", "A\x0bb c D"]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(400)]
        for change in range(5):
            texts.append(" ".join(base[:200] + ["new"] * (change // 2) + base[200:]))
    texts.append("long text " * 90_000)
    codes = [by_definition(text) for text in texts[:-1]] + [simhash.fingerprint(texts[-1].encode())]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("code", F.lit("clash"))
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.fingerprint_classes(table).collect()}
    assert found == dict(enumerate(zip(codes, classes(codes))))
    assert len({component for _, component in found.values()}) < 30

    odd = spark.createDataFrame([(7, "x y"), (7, "x y"), (None, "x y"), (9, "x y"), (9, None)], "doc_id long, text string")
    found = sorted(map(str, (r.component_id for r in simhash.fingerprint_classes(odd).collect())))
    assert found == ["7", "7", "7", "9", "None"]
    assert simhash.fingerprint_classes(table.limit(0)).count() == 0
