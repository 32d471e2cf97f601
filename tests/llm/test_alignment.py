"""Token alignment against a byte-by-byte version, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import alignment

sentencepiece = pytest.importorskip("sentencepiece")
tokenizers = pytest.importorskip("tokenizers")


def by_definition(texts: list[str | None], left: str, right: str) -> list[tuple]:
    a_side, b_side = tokenizers.Tokenizer.from_file(left), sentencepiece.SentencePieceProcessor(model_file=right)
    a_side.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    back = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    rows, links = [], []
    for text in texts:
        raw = (" " + text).encode() if text else b""
        a = [(k, bytes(back[x] for x in a_side.id_to_token(k))) for k in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, bytes([int(p[3:5], 16)]) if b_side.is_byte(k) else p.replace("▁", " ").encode()) for k in b_side.encode(text or "") for p in [b_side.id_to_piece(k)]]
        if b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            a = b = []
        owners = [[k for k, (_, x) in enumerate(side) for _ in x] for side in (a, b)]
        met = sorted(set(zip(*owners)))
        groups, rest_a, rest_b, at_a, at_b = [], list(a), list(b), 0, 0
        while rest_a:
            ids = [[], []]
            while not ids[0] or at_a != at_b:
                side, rest = (0, rest_a) if at_a <= at_b else (1, rest_b)
                number, spelled = rest.pop(0)
                ids[side].append(str(number))
                at_a, at_b = at_a + len(spelled) * (side == 0), at_b + len(spelled) * (side == 1)
            groups.append("|".join(map(",".join, ids)))
        links.append([(a[x][0], b[y][0]) for x, y in met])
        rows.append((len(a), len(b), len(groups), len(met), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(pair for pairs in links for pair in pairs)
    highest = {b: max(n for pair, n in counts.items() if pair[1] == b) for _, b in counts}
    sums = [(sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs)) for pairs in links]
    return [(*row[:4], *own, row[4]) for row, own in zip(rows, sums)]


def test_alignments_equal_the_byte_by_byte_version(spark):
    left, right = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    draw = random.Random(6)
    words = "the onthe tokenization, 漢字 🙂 naïve  12345 don't \n\n <|endoftext|> </s> <0x0A> supercalifragilistic".split(" ")
    texts = [None, "", " ", "a ▁ b", "\x00\t", "é" * 700, "<s>"] + [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(150)]
    texts.append("the onthe " * 4000)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("group", F.lit("clash")).coalesce(2)
    found = {row[0]: tuple(row[1:]) for row in alignment.alignments(rows, left, right).collect()}
    assert found == dict(enumerate(by_definition(texts, left, right)))
    counts = alignment.pair_counts(alignment.index_alignments(rows, left, right)).agg(F.sum("links"), F.max("documents")).first()
    assert counts[0] == sum(row[3] for row in found.values()) and 100 < counts[1] < len(texts)
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id int, text string")
    assert len({tuple(row[1:]) for row in alignment.alignments(odd, left, right).collect()}) == 1
    assert alignment.alignments(rows.limit(0), left, right).count() == 0
