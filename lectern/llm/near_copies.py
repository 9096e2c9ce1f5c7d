"""Similarity join of documents on their word n-grams with a MinHash LSH forest.

Each tree of the forest gives every document a label of several min-hashes, one byte of each. The sorted
labels of a tree are a prefix trie: documents that share a prefix stand next to each other. The prefix is
shortened until it finds even pairs that are just similar enough with the target chance, so how many copies
are found does not depend on how similar most of them are.

Documents that meet form candidate groups, in which every pair is then verified on the exact n-grams.
Texts with the same n-grams are one node with a weight, so thousands of copies cost one comparison. A
large group is cut into blocks, and each pair of blocks is a task's work: the output is one row for each node
and block pair, never one for each pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.academy import checkpointed
from lectern.llm.components import connected_components
from lectern.llm.words import Words, mix, rolling, slices, split_words

WORDS, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 24, 10, 0.9999
BLOCK_NODES, BLOCK_BYTES, CELL_BYTES = 1000, 8 << 20, 4 << 20


def meeting_chance(similarity: np.ndarray, length: int) -> np.ndarray:
    """How likely documents share a prefix in some tree."""
    return 1 - (1 - similarity**length) ** TREES


def prefix_length(similarities: np.ndarray, recall: float = RECALL) -> int:
    """The longest prefix that finds each pair of these similarities with at least this chance."""
    length = DEPTH
    while length > 1 and meeting_chance(similarities, length).min() < recall:
        length -= 1
    return length


def ngram_sets(words: Words, width: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted; a shorter text is one n-gram, an empty one has none."""
    hashes = words.hashes()
    grams = rolling(hashes, width)
    for a, b in zip(words.first, words.first[1:]):
        if b - a >= width:
            yield np.unique(grams[a : b - width + 1])
        else:
            yield rolling(hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)


def node_key(grams: np.ndarray) -> bytes:
    """128 bits that name a set of n-grams."""
    return np.array([grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)]).tobytes()


LABELLED = "doc_id long, text_key long, size long, node binary, labels array<binary>"


def _labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's label in every tree, after a byte that names the tree."""
    draw = np.random.RandomState(11)
    factor = draw.randint(0, 2**31, (TREES * DEPTH, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.randint(0, 2**31, (TREES * DEPTH, 1)).astype(np.uint32)
    for batch in (x for whole in batches for x in slices(whole, "text")):
        nodes = []
        labels = np.zeros((batch.num_rows, TREES, DEPTH + 1), np.uint8)
        labels[:, :, 0] = np.arange(TREES)
        for row, grams in enumerate(ngram_sets(split_words(batch.column("text")))):
            nodes.append(node_key(grams) if len(grams) else None)
            low = (grams >> np.uint64(32)).astype(np.uint32)
            least = np.full(TREES * DEPTH, 2**32 - 1, np.uint32)
            for i in range(0, len(low), 1024):
                np.minimum(least, ((low[i : i + 1024] ^ shift) * factor).min(1), out=least)
            labels[row, :, 1:] = (mix(least.astype(np.uint64)) >> np.uint64(56)).reshape(TREES, DEPTH)
        offsets = np.arange(batch.num_rows * TREES + 1, dtype=np.int32) * (DEPTH + 1)
        each = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(labels)])
        size = pc.binary_length(batch.column("text")).cast(pa.int64())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "text_key": batch.column("text_key"), "size": size, "node": pa.array(nodes, pa.binary()),
                                          "labels": pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * TREES, each)})


MEETING = "a binary, b binary, first binary, last binary"


def shared_prefix(labels: np.ndarray) -> np.ndarray:
    """How many min-hashes each label (a row of bytes) shares with the one before it; -1 in another tree."""
    return np.cumprod(labels[1:] == labels[:-1], axis=1).sum(1) - 1


def _meeting(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Link documents (a) to the first one (b) with the same prefix in a sorted part of the forest.

    Two more rows name the part's first and last label, with the document to link there.
    """
    run, label, begin = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = np.stack([np.frombuffer(x, np.uint8) for x in batch.column("label").to_pylist()])
        nodes = np.array(batch.column("node").to_pylist(), object)
        begin = begin or (nodes[0], held[0].tobytes())
        before = held[:1] if label is None else np.frombuffer(label, np.uint8)[None]
        follows = shared_prefix(np.concatenate([before, held])) >= length
        first = np.maximum.accumulate(np.where(follows, -1, np.arange(len(held))))
        run = nodes[0] if run is None else run
        roots = np.where(first < 0, run, nodes[first])
        run, label = roots[-1], held[-1].tobytes()
        apart = nodes != roots
        empty = pa.nulls(int(apart.sum()), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(nodes[apart], pa.binary()), pa.array(roots[apart], pa.binary()), empty, empty], ["a", "b", "first", "last"])
    if begin:
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (begin[0], run, begin[1], label)], ["a", "b", "first", "last"])


def _meet(forest: DataFrame, length: int) -> DataFrame:
    """Links (a, b) that connect all documents with a common prefix of that length in some tree."""
    links = checkpointed(forest.mapInArrow(lambda batches: _meeting(batches, length), MEETING))
    parts = sorted(links.where("first is not null").collect(), key=lambda r: bytes(r["first"]))  # one for each part of the forest
    across = [(bytes(y["a"]), bytes(x["b"])) for x, y in zip(parts, parts[1:])
              if shared_prefix(np.array([list(x["last"]), list(y["first"])], np.uint8))[0] >= length]
    return links.where("first is null").select("a", "b").union(forest.sparkSession.createDataFrame(across, "a binary, b binary"))


def candidate_links(nodes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (a, b) between nodes (node, labels) that may be similar; chains of links join those that meet."""
    entries = nodes.select("node", F.explode("labels").alias("label"))
    forest = checkpointed(entries.repartitionByRange("label").sortWithinPartitions("label", "node"))
    return _meet(forest, prefix_length(np.array([similarity]), recall))


def similar(sets: list[np.ndarray], others: list[np.ndarray] | None, least: float) -> np.ndarray:
    """Which sets (rows) have a Jaccard similarity of at least `least` with which others (columns)."""
    both = sets if others is None else sets + others
    sizes = np.array([len(x) for x in both], np.float64)
    _, gram = np.unique(np.concatenate(both), return_inverse=True)
    owner = np.repeat(np.arange(len(both)), sizes.astype(int))
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    shared = np.bincount(gram)[gram] > 1
    gram, owner = np.unique(gram[shared], return_inverse=True)[1], owner[shared]
    n, m = len(sets), len(both)
    common, step = np.zeros((n, m if others is None else m - n), np.float32), max(256, (2 << 20) // m)
    cuts = np.searchsorted(gram, np.arange(0, (gram[-1] + 1 if len(gram) else 0) + step, step))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        has = np.zeros((m, step), np.float32)
        has[owner[a:b], gram[a:b] - k * step] = 1
        common += has[:n] @ (has if others is None else has[n:]).T
    union = sizes[:n, None] + (sizes if others is None else sizes[n:])[None] - common
    out = common >= least * union - 1e-9
    if others is None:
        np.fill_diagonal(out, False)
    return out


def _least_reached(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the first node that paths lead to."""
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None], len(root)).min(1, initial=len(root)))
        new = new[new]
        if (new == root).all():
            return root
        root = new


LINKS = "node binary, other binary, links long"


def _verify(cell: pa.Table, width: int, least: float) -> pa.Table:
    """Links of a cell's groups: for each node its number of linked documents and the first linked node."""
    nodes, groups, sides, weights, sets = [], [], [], [], []
    for batch in slices(cell, "text"):
        keys = batch.column("node").to_pylist()
        for i, grams in enumerate(ngram_sets(split_words(batch.column("text")), width)):
            if node_key(grams) == keys[i] if len(grams) else False:
                sets.append(grams)
                nodes.append(keys[i])
                groups.append(batch.column("component")[i].as_py())
                sides.append(batch.column("own")[i].as_py() != batch.column("low")[i].as_py())
                weights.append(batch.column("weight")[i].as_py())
    out = {"node": [], "other": [], "links": []}
    members: dict[bytes, dict[bytes, int]] = {}
    for i, group in enumerate(groups):
        members.setdefault(group, {}).setdefault(nodes[i], i)
    apart = len(cell) > 0 and cell["low"][0].as_py() != cell["high"][0].as_py()
    for group in members.values():
        at = np.array(sorted(group.values(), key=lambda i: (sides[i], nodes[i])))
        if apart:
            n = int(sum(not sides[i] for i in at))
            if n in (0, len(at)):
                continue
            linked = np.zeros((len(at), len(at)), bool)
            linked[:n, n:] = similar([sets[i] for i in at[:n]], [sets[i] for i in at[n:]], least)
            linked |= linked.T
        else:
            linked = similar([sets[i] for i in at], None, least)
        counts = linked @ np.array([weights[i] for i in at], np.int64)
        for i, count, root in zip(at, counts, _least_reached(linked)):
            if count:
                out["node"].append(nodes[i])
                out["other"].append(nodes[at[root]])
                out["links"].append(int(count))
    return pa.table({"node": pa.array(out["node"], pa.binary()), "other": pa.array(out["other"], pa.binary()), "links": pa.array(out["links"], pa.int64())})


def _cells(members: DataFrame) -> DataFrame:
    """Deal candidate groups into cells: many small groups share one, a large group has one for each pair of its blocks."""
    groups = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    total = members.agg(F.sum("size")).first()[0] or 0
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_NODES), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int")
    rows = members.join(groups.select("component", blocks.alias("blocks")), "component")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("own", "with"), "high": F.greatest("own", "with")})
    few = F.pmod(F.xxhash64("component"), F.lit(total // CELL_BYTES + 1))
    return rows.withColumn("cell", F.when(F.col("blocks") == 1, few).otherwise(F.xxhash64("component", "low", "high")))


def _classified(docs: DataFrame, similarity: float, width: int, recall: float) -> DataFrame:
    """(doc_id, text_key, component, class_id, n_links) for every row; component is null for texts without words."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    labelled = checkpointed(keyed.mapInArrow(_labels, LABELLED))
    nodes = labelled.where("node is not null").groupBy("node").agg(
        F.count("*").alias("weight"), F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), F.first("labels").alias("labels"))
    candidates = connected_components(candidate_links(nodes.select("node", "labels"), similarity, recall))

    nodes = nodes.drop("labels")
    members = checkpointed(nodes.join(candidates, "node"))
    texts = docs.select("doc_id", "text").join(_cells(members), "doc_id")
    cells = texts.select("cell", "component", "node", "weight", "own", "low", "high", "text").groupBy("cell")
    links = checkpointed(cells.applyInArrow(lambda cell: _verify(cell, width, similarity), LINKS))
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node", "left")

    known = nodes.select("node", "weight", F.col("doc_id").alias("first_id")).join(counts, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    first = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = known.join(first, "component").select("node", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return labelled.select("doc_id", "text_key", "node").join(known, "node", "left").drop("node")


def join_near_copies(docs: DataFrame, similarity: float = SIMILARITY, width: int = WORDS, recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of `docs` (doc_id, text; other columns are dropped).

    Two documents are linked if the Jaccard similarity of their sets of `width` consecutive words is
    at least `similarity`. n_links counts the documents linked to one, copies included; class_id is
    the least doc_id that links lead to. A text of fewer words is one n-gram; a null or empty text has
    no links and is its own class. Rows that repeat a doc_id each count as a document; a row without
    one has no class.
    """
    out = _classified(docs, similarity, width, recall)
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """Class and number of links of every document."""
    return join_near_copies(spark.read.parquet(f"{path}/documents.parquet"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies, the one with the least doc_id.

    Each row is judged by its own text, so rows that share a doc_id may differ in their fate, and a repeated
    row stays once. Rows without a doc_id come last in their class. Null and empty texts all stay.
    """
    rows = checkpointed(_classified(docs, SIMILARITY, WORDS, RECALL).where("component is not null").groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = rows.groupBy("component").agg(F.min_by(F.struct("doc_id", "text_key"), order).alias("kept"))
    is_first = F.struct("doc_id", "text_key").eqNullSafe(F.col("kept"))
    judged = rows.join(first, "component").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), is_first.alias("first"), "n").where("not first or n > 1")
    marked = docs.join(judged, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key")), "left")
    once = marked.where("first").dropDuplicates(["id", "key"])
    return marked.where("first is null").select(docs.columns).union(once.select(docs.columns))
