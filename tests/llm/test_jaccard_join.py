"""Groups of similar documents against comparing all pairs, on texts made up for the test."""

import random
from itertools import combinations

import numpy as np

from cinderlake.llm import jaccard_join
from cinderlake.llm.jaccard_join import TokenGroupMatrix, group_similar, row_bytes


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def plainly(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    return sorted((i, len(s), min(rows[k][0] for k, other in enumerate(group) if other == g) if s else i)
                  for (i, _), s, g in zip(rows, sets, group, strict=True))


def corpus():
    """Random words with copies, near copies on both sides of the threshold, chains and a shared passage."""
    make = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = make.sample(vocabulary, 60)
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d e", "A  b\tc d e", "é" * 9000]
    for size in (6, 20, 43, 44, 120, 700):
        words = make.choices(vocabulary, k=size)
        for _ in range(8):
            texts.append(" ".join(words))
            words = [make.choice(vocabulary) if make.random() < 0.02 else w for w in words][make.randint(0, size // 9):]
    texts += [" ".join(make.sample(vocabulary, make.randint(3, 25)) + passage) for _ in range(60)]
    order = list(range(100, 100 + len(texts)))
    make.shuffle(order)
    return list(zip(order, texts, strict=True))


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, key int, band string").repartition(3)
    assert sorted(map(tuple, group_similar(docs).collect())) == plainly(rows)
    monkeypatch.setattr(jaccard_join, "GROUP_BYTES", 1)  # every group in parts of a few documents
    assert sorted(map(tuple, group_similar(docs).collect())) == plainly(rows)
    assert group_similar(docs.limit(0)).count() == 0


def test_repeated_rows_stay(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (9, None)]
    assert sorted(map(tuple, group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == [
        (2, 2, 2), (3, 2, 2), (3, 2, 2), (9, 0, 9)]


def test_matrix_leaves_no_similar_set_out():
    make = np.random.default_rng(3)
    base = make.integers(0, 1 << 62, 300)
    sets = [np.unique(np.concatenate((base[:size], make.integers(0, 1 << 62, 300 - size)))) for size in make.integers(0, 301, 50)]
    rows = []
    for grams in sets:
        bits = np.zeros(row_bytes(8) * 8, bool)
        bits[grams % len(bits)] = True
        rows.append(np.packbits(bits, bitorder="little").tobytes())
    matrix = TokenGroupMatrix(rows, np.array([len(s) for s in sets]), 8, 80)
    everything, found = np.arange(len(sets)), 0
    for one, mine in enumerate(sets):
        near = set(matrix.near(one, everything).tolist())
        similar = {i for i, other in enumerate(sets) if len(np.intersect1d(mine, other)) >= 0.8 * len(np.union1d(mine, other))}
        assert similar <= near
        found += len(near)
    assert found < len(sets) ** 2 / 2
