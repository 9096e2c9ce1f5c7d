"""The LSH forest behind the join of near copies, on texts and labels made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lectern.llm import near_copies
from lectern.llm.components import connected_components
from lectern.llm.words import split_words

DOCS = "doc_id long, text string, component string"


def changed(draw: random.Random, words: list[str], changes: int) -> list[str]:
    out = list(words)
    for i in draw.sample(range(len(words)), changes):
        out[i] = f"new{draw.random()}"
    return out


def test_recall_near_the_threshold(spark):
    """Made-up pairs of texts whose similarity is mostly between 0.8 and 0.9."""
    draw = random.Random(6)
    rows, pairs = [], 0
    for k in range(400):
        base = [f"w{draw.randint(0, 10**6)}" for _ in range(300)]
        other = changed(draw, base, draw.choice([1, 4, 5, 6, 7]))
        a, b = (set(x) for x in near_copies.ngram_sets(split_words(pa.array([" ".join(base), " ".join(other)]))))
        pairs += len(a & b) >= 0.8 * len(a | b)
        rows += [(2 * k, " ".join(base), "x"), (2 * k + 1, " ".join(other), "x")]
    got = near_copies.join_near_copies(spark.createDataFrame(rows, DOCS)).where("n_links > 0 and doc_id % 2 = 1").collect()
    assert pairs > 300 and pairs >= len(got) >= 0.99 * pairs
    assert all(r.class_id == r.doc_id - 1 for r in got)


def test_prefixes_shorten_until_the_recall_is_reached():
    close, apart = np.full(1000, 0.99), np.full(1000, 0.8)
    assert near_copies.prefix_length(close) == near_copies.DEPTH
    length = near_copies.prefix_length(apart)
    assert near_copies.meeting_chance(apart[0], length) >= near_copies.RECALL > near_copies.meeting_chance(apart[0], length + 1)
    assert near_copies.prefix_length(np.append(close, apart[:20])) == length


def test_loose_copies_are_found_among_many_close_ones(spark):
    """Made-up labels: 300 pairs agree in all trees, one pair only in five hashes of one tree."""
    draw, rows = np.random.RandomState(3), []
    for k in range(301):
        labels, other = draw.randint(0, 256, (2, near_copies.TREES, near_copies.DEPTH + 1)).astype(np.uint8)
        labels[:, 0] = other[:, 0] = np.arange(near_copies.TREES)
        other[5, :6] = labels[5, :6]
        for side, x in enumerate((labels, labels if k else other)):
            rows.append((b"%d-%d" % (k, side), [tree.tobytes() for tree in x]))
    links = near_copies.candidate_links(spark.createDataFrame(rows, "node binary, labels array<binary>"), 0.8, near_copies.RECALL)
    assert {frozenset((bytes(r.a), bytes(r.b))) for r in links.collect()} == {frozenset((b"%d-0" % k, b"%d-1" % k)) for k in range(301)}


def test_runs_of_labels_reach_over_parts(spark):
    """Made-up labels in two trees, cut into more parts than there are runs."""
    labels = [bytes([tree, i // 40, i // 20, i]) for tree in (0, 1) for i in range(80)]
    rows = [(b"%03d" % (i % 80), x) for i, x in enumerate(labels)]
    forest = spark.createDataFrame(rows, "node binary, label binary").repartitionByRange(7, "label").sortWithinPartitions("label").checkpoint()
    for length, runs in ((0, 1), (1, 2), (2, 4)):
        classes = connected_components(near_copies._meet(forest, length))
        assert classes.select("component").distinct().count() == runs and classes.count() == 80


def test_rows_are_judged_by_their_own_text(spark):
    """Made-up rows that share ids or texts; empty texts and rows without an id."""
    a, b, c = ("word " * 3 + " ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a, "x"), (1, a, "x"), (5, a, "y"), (5, b, None), (None, b, None), (None, c, None), (7, None, None), (7, None, None), (8, "", None)]
    got = near_copies.drop_near_copies(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["doc_id", "text", "component"]
    kept = [(r.doc_id, r.text) for r in got.collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (5, b), (None, c), (7, None), (7, None), (8, "")], key=str)


def test_components_with_a_hub(spark):
    """A made-up graph in which one node has nearly all links."""
    links = spark.range(1, 5000).select(F.lit(0).alias("a"), F.col("id").alias("b")).union(spark.createDataFrame([(6001, 6000)], "a long, b long"))
    got = connected_components(links).groupBy("component").count().collect()
    assert sorted(map(tuple, got)) == [(0, 5000), (6000, 2)]
