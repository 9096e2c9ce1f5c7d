"""Removing passages that repeat across documents, found by difference-cover anchors.

A passage is any run of `width` words. Comparing all of them is costly, so shorter anchors are
hashed, and only at the places whose offset modulo a period lies in a difference cover: a set that
holds, for every shift, two places that far apart. Two equal passages at any offsets therefore have
an equal anchor at the same place of both. Only passages around an anchor that several documents
share are then compared as a whole.

Documents are dealt into blocks of bounded size. A block sends each hash once, so a passage that
stands in a third of all documents costs one row for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lectern.llm.words import Words, rolling, slices, split_words, whole_windows

#: Difference covers by period: every residue is the difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
WIDTH = 50
BLOCK_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max


def cover_for(width: int) -> tuple[int, tuple[int, ...], int]:
    """Period, cover and anchor length with which equal passages of `width` words share an anchor."""
    period = max(p for p in COVERS if p == 1 or p <= 0.65 * width)
    return period, COVERS[period], width - period + 1


def in_blocks(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """Deal documents into blocks of about `size` bytes of text by a hash of id and text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // size + 1)))


def doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Ids as numbers; a document without one counts as the last."""
    return batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _owners(words: Words, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ids[np.searchsorted(words.first, at, "right") - 1]


def _anchors(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors."""
    period, cover, length = cover_for(width)
    found = rolling(hashes, length)
    chosen = np.zeros(period, bool)
    chosen[list(cover)] = True
    offset = np.arange(len(found)) - np.repeat(words.first[:-1], words.counts)[: len(found)]
    at = np.flatnonzero(whole_windows(words.first, length, len(found)) & chosen[offset % period])
    return at, found[at]


def _summed_up(block: int, keys: list[np.ndarray], ids: list[np.ndarray]) -> pa.Table:
    """Each hash of a block once, with the least and the greatest id of its documents."""
    keys, ids = (np.concatenate([np.zeros(0, t), *x]) for x, t in ((keys, np.uint64), (ids, np.int64)))
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    low, high = (f.reduceat(ids, begins) if len(ids) else ids for f in (np.minimum, np.maximum))
    return pa.table({"block": np.full(len(begins), block), "hash": keys[begins].view(np.int64), "low": low, "high": high})


HASHES = "block long, hash long, low long, high long"


def _block_anchors(docs: pa.Table, width: int) -> pa.Table:
    keys, ids = [], []
    for batch in slices(docs, "text"):
        words = split_words(batch.column("text"))
        at, found = _anchors(words, words.hashes(), width)
        keys.append(found)
        ids.append(_owners(words, doc_ids(batch), at))
    return _summed_up(docs["block"][0].as_py(), keys, ids)


def _within(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Places of keys in sorted_keys, -1 if missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[place] == keys, place, -1)


def _block_passages(docs: pa.Table, shared: pa.Table, width: int) -> pa.Table:
    """Hashes of the passages around anchors that several documents share."""
    keys, ids = [], []
    known = np.sort(shared["hash"].to_numpy().view(np.uint64))
    for batch in slices(docs, "text"):
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        at, found = _anchors(words, hashes, width)
        at = at[_within(found, known) >= 0]
        passages = rolling(hashes, width)
        near = np.zeros(len(passages) + 1, np.int64)  # an anchor's passages begin up to period - 1 words before it
        np.add.at(near, np.clip(at - cover_for(width)[0] + 1, 0, len(passages)), 1)
        np.add.at(near, np.minimum(at + 1, len(passages)), -1)
        at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & whole_windows(words.first, width, len(passages)))
        keys.append(passages[at])
        ids.append(_owners(words, doc_ids(batch), at))
    return _summed_up(docs["block"][0].as_py() if len(docs) else 0, keys, ids)


def _without(words: Words, removed: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts' remaining words, joined by one space."""
    kept = np.flatnonzero(~removed)
    text = np.searchsorted(words.first, kept, "right") - 1
    more = np.append(text[1:] == text[:-1], False)[: len(kept)]
    mark = np.zeros(len(words.data) + 2, np.int8)
    mark[words.starts[kept]] += 1
    np.add.at(mark, words.ends[kept] + more, -1)
    inside = np.cumsum(mark[:-2], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.ends[kept[more]]] = 0x20
    at = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[inside]))


def _block_removal(docs: pa.Table, repeats: pa.Table, width: int, schema: pa.Schema) -> pa.Table:
    order = np.argsort(repeats["hash"].to_numpy().view(np.uint64))
    known, least = repeats["hash"].to_numpy().view(np.uint64)[order], repeats["least"].to_numpy()[order]
    out = [schema.empty_table()]
    for batch in slices(docs, "text"):
        column = batch.column("text")
        words = split_words(column)
        passages = rolling(words.hashes(), width)
        at = np.flatnonzero(whole_windows(words.first, width, len(passages)))
        place = _within(passages[at], known)
        at, place = at[place >= 0], place[place >= 0]
        at = at[least[place] < _owners(words, doc_ids(batch), at)]
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        removed = np.cumsum(cover[:-1]) > 0
        gone = np.concatenate([[0], np.cumsum(removed)])
        lengths = column.fill_null("").cast(pa.large_string())
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(lengths).to_numpy(zero_copy_only=False))]).astype(np.int64)
        rest = {c: batch.column(c) for c in batch.schema.names if c != "block"}
        made = {"n_words": words.counts, "n_removed": gone[words.first[1:]] - gone[words.first[:-1]], "kept_text": _without(words, removed, offsets)}
        out.append(pa.table(rest | made).select(schema.names).cast(schema))
    return pa.concat_tables(out)


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add n_words, n_removed and kept_text to the documents.

    Removed is each word covered by `width` consecutive words that also stand, in the same order, in
    a document with a smaller doc_id; the input decides, not what is left of it. So the first
    document keeps a passage. Kept words are joined by one space. A null text is empty; a null
    doc_id counts as the greatest; rows with the same doc_id do not remove from each other. Columns
    of `docs` named as a new one are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "block")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_text": F.lit("")}).schema
    blocks = in_blocks(docs)
    same = Window.partitionBy("hash")
    anchors = blocks.groupBy("block").applyInArrow(lambda docs: _block_anchors(docs, width), HASHES)
    shared = anchors.withColumns({"least": F.min("low").over(same), "most": F.max("high").over(same)}).where("least < most").select("block", "hash")
    passages = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(lambda docs, shared: _block_passages(docs, shared, width), HASHES)
    repeats = passages.withColumn("least", F.min("low").over(same)).where("least < high").select("block", "hash", "least")
    arrow = to_arrow_schema(schema)
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(lambda docs, repeats: _block_removal(docs, repeats, width, arrow), schema)


def passage_removals(spark: SparkSession, path: str) -> DataFrame:
    """What is removed from every document, with a digest of what stays."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
