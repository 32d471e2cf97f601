"""Operators on documents, against brute force on small rows made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import fingerprints, jobs, language, mixing, similar_documents, toxicity


def words(seed: int, n: int, of: str = "lorem ipsum dolor sit amet elit sed do magna aliqua ut enim minim veniam quis".split()) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(of) + str(draw.randrange(40)) for _ in range(n)]


def shingle_set(text: str | None) -> set:
    found = (text or "").lower().split()
    return {tuple(found[k : k + 5]) for k in range(len(found) - 4)} if len(found) >= 5 else ({tuple(found)} if found else set())


def test_similar_documents_equal_brute_force(spark):
    texts = [None, "", " \n", "one two", "One TWO", "two one"]
    for group in range(6):
        base = words(group, 60 + 40 * group)
        for copy in range(12):
            near = list(base)
            for at in random.Random(copy).sample(range(len(base)), copy // 3):
                near[at] = f"changed{copy}"
            texts.append(" ".join(near))
    shared = words(99, 60)
    texts += [" ".join(words(200 + k, 60) + shared) for k in range(30)]
    sets = [shingle_set(text) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if x == old else x for x in root]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similarity_classes(rows).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in range(len(texts))}
    assert similar_documents.similarity_classes(rows.limit(0)).count() == 0


def test_fingerprints_ignore_paragraph_order_and_can_be_combined(spark):
    a, b, c = (" ".join(words(k, 80)) for k in range(3))
    rows = spark.createDataFrame([(1, f"{a}\n{b}"), (2, f"{b}\n{a}"), (3, a), (4, b), (5, f"{a}\n{c}"), (6, None), (7, "")], "k int, text string")
    prints = fingerprints.fingerprints(rows, {"print": "text"}, ["k"])
    one = {r.k: r.print for r in prints.collect()}
    assert one[1] == one[2] != one[3] and one[6] == one[7] and len({tuple(x) for x in one.values()}) == 5
    pair = prints.alias("x").join(prints.alias("y"), F.expr("x.k < y.k"))
    near = {(r[0], r[1]): r[2:] for r in pair.select("x.k", "y.k", fingerprints.likeness(F.col("x.print"), F.col("y.print")), fingerprints.combine(F.col("x.print"), F.col("y.print"))).collect()}
    assert near[3, 4][1] == one[1]
    assert near[1, 2][0] == 1 and near[1, 5][0] > 0.3 > near[4, 5][0]


def test_likeness_holds_for_very_long_texts(spark):
    # A fingerprint combined with itself 22 times over is that of a text four million times as long.
    rows = spark.createDataFrame([(k, " ".join(words(k, 300))) for k in range(2)], "k int, text string")
    prints = fingerprints.fingerprints(rows, {"print": "text"}, ["k"]).checkpoint()
    for _ in range(22):
        prints = prints.select("k", fingerprints.combine(F.col("print"), F.col("print")).alias("print")).checkpoint()
    a, b = (prints.where(F.col("k") == k).select(F.col("print").alias(f"p{k}")) for k in range(2))
    assert a.join(b).select(fingerprints.likeness(F.col("p0"), F.col("p1"))).first()[0] < 0.4


def test_texts_stay_alike_when_their_last_quarter_changes(spark):
    # Made-up words that all end in a vowel, without punctuation; and characters without spaces.
    draw, rows = random.Random(5), []
    for k in range(60):
        n = [8, 12, 40, 400][k % 4]
        made = ["".join(draw.choice("klmnprst") + draw.choice("aeio") for _ in range(3)) for _ in range(n + n // 4)]
        if k % 3 == 0:
            made = [chr(0x4E00 + draw.randrange(3000)) for _ in made]
        join = ("" if k % 3 == 0 else " ").join
        rows.append((k, join(made[:n]), join(made[: n - n // 4] + made[n:])))
    table = spark.createDataFrame(rows, "k int, a string, b string")
    prints = fingerprints.fingerprints(table, {"x": "a", "y": "b"}, ["k"])
    near = [r[0] for r in prints.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()]
    assert len(near) == 60 and min(near) > 0.3 and 0.6 < sum(near) / 60 < 0.9


def test_edited_copies_take_the_next_documents_start(spark, tmp_path):
    texts = {5: "abcdefgh", 9000: "XY", 3: None, 70: "é" * 9}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    order = sorted(texts)
    for row in jobs.edited_fingerprints(spark, str(tmp_path)).collect():
        own, after = texts[row.doc_id] or "", texts[order[(order.index(row.doc_id) + 1) % 4]] or ""
        cut = len(own) // 4
        assert row.edited_sha256 == hashlib.sha256((own[: len(own) - cut] + after[:cut]).encode()).hexdigest()
        assert row.n_chars == len(own) and 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_languages_are_told_apart(spark):
    # Invented words in two invented languages.
    kinds = {"aa": "kala mana tapa lano kipa".split(), "bb": "strug drosk vrent zglo prusk".split()}
    rows = [(k, " ".join(w.rstrip("0123456789") for w in words(k, 30, kinds[name])), name) for k in range(40) for name in [["aa", "bb"][k % 2]]]
    flag = "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"  # an emoji spelled with invisible tags
    rows += [(100, None, None), (101, "12 %% 34", "aa"), (102, "kala " * 40_000, None), (103, flag, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    profiles = language.learn_profiles(table.where("doc_id < 20"))
    found = {r.doc_id: r for r in language.identify(table, profiles).collect()}
    assert all(found[k].lang_pred == name for k, _, name in rows[:40])
    assert found[100].lang_pred == found[101].lang_pred == found[103].lang_pred == "und" and found[102].lang_pred == "aa"
    assert {r.lang_pred for r in language.identify(table, language.learn_profiles(table.limit(0))).collect()} == {"und"}


def test_insults_are_found_in_held_out_texts(spark):
    insult = "nitwit dunce".split()  # made up for the test
    rows = [(k, " ".join(words(k, 50) + [insult[k % 4 // 2]] * (k % 2)), k % 2, int(k % 5 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, odd int")
    chain = toxicity.train(table.where("doc_id < 300"), ("odd", "toxic"))
    scored = toxicity.score(table.where("doc_id >= 300").union(spark.createDataFrame([(999, None, 0, 0)], table.schema)), chain)
    found = scored.select("doc_id", "toxic", "p_toxic").collect()
    assert len(found) == 101 and all((r.p_toxic >= 0.5) == bool(r.toxic) for r in found)
    apart = toxicity.train(table.where("doc_id < 300").drop("text"), ("odd", "toxic"), documents=table.drop("odd", "toxic"))
    assert (apart.weights == chain.weights).all() and (apart.vocabulary == chain.vocabulary).all()
    empty = toxicity.score(table, toxicity.train(table.limit(0), ("toxic",)))
    assert {r.p_toxic for r in empty.select("p_toxic").collect()} == {0.5}


def test_raked_cells_have_the_wanted_sums(spark):
    cells = spark.createDataFrame([("a", "x", 80), ("a", None, 10), ("b", "x", 5), ("b", None, 5)], "source string, lang string, n long")
    cells, targets = mixing.tempered(cells, "n", {"source": 0.0, "lang": 1.0})
    raked = mixing.rake(cells, "n", targets).collect()
    total = sum(r.raked for r in raked)
    assert abs(sum(r.raked for r in raked if r.source == "a") / total - 0.5) < 1e-3
    assert abs(sum(r.raked for r in raked if r.lang == "x") / total - 0.85) < 1e-3


def test_mixing_draws_the_same_sample_again(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"), F.lit(10).alias("n"))
    first = mixing.mix(rows, {"source": 0.5}, "n")
    assert sorted(first.collect()) == sorted(mixing.mix(rows.repartition(7), {"source": 0.5}, "n").collect())
    assert first.count() > 3000 and mixing.mix(rows.limit(0), {"source": 0.5}, "n").count() == 0


def test_conflicting_targets_end_soon_and_keep_every_kind(spark):
    # The small source holds most of language y, so both cannot have their shares.
    kinds = [("small", "y")] * 1000 + [("big", "y")] * 200 + [("big", "x")] * 8800 + [("big", "z")]
    rows = [(k, *kind, 10, "clash") for k, kind in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long, rate string")
    with pytest.warns(UserWarning, match="cannot all be met"):
        mixed = mixing.mix(table, {"source": 0.0, "lang": 1.0}, "n")
    assert {(r.source, r.lang) for r in mixed.select("source", "lang").distinct().collect()} == set(kinds)
    assert dict(mixed.dtypes)["rate"] == "double"


def test_mixed_tokens_have_the_wanted_sums_in_every_dimension(spark):
    # One source holds over half of all tokens, the smallest under a hundredth.
    sizes = {"huge": 11_000, "large": 6_000, "small": 2_800, "tiny": 200}
    sources = [name for name, n in sizes.items() for _ in range(n)]
    rows = [(k, name, "x" if k % 10 < (8 if name == "huge" else 5) else None, 5 + k % 7) for k, name in enumerate(sources)]
    table = spark.createDataFrame([*rows, (-1, "tiny", "x", 0)], "doc_id long, source string, lang string, n long")
    powers = {"source": 0.5, "lang": 1.0}
    mixed = mixing.mix(table, powers, "n").collect()
    assert sum(r.doc_id == -1 for r in mixed) == 1
    for at, (name, power) in enumerate(powers.items(), 1):
        before, after = Counter(), Counter()
        for row in rows:
            before[row[at]] += row[3]
        for row in mixed:
            after[row[name]] += row.n
        whole = sum(n**power for n in before.values())
        for value, n in before.items():
            assert abs(after[value] / after.total() - n**power / whole) < 0.01
    assert abs(after.total() / before.total() - 1) < 0.02
