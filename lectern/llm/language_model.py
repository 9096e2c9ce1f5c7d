"""Scoring texts with an n-gram model smoothed by deleted interpolation.

A token's probability after its predecessor mixes two maximum-likelihood estimates, from pairs of
tokens and from single ones, with a weight that depends on how often the predecessor was seen. Tokens
never seen are one event with its own share. Weights and share are learned on the counts of training
documents that are held back for it, the weights by expectation-maximisation.

All tokens and all pairs are counted. Documents are dealt into blocks; a block sends each of its tokens
and pairs once, sorted by hash and cut into ranges. Where a range is summed up, every block gets its
totals back in the order in which it asked, so that hashes travel only one way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.academy import checkpointed
from lectern.llm.passages import BLOCK_BYTES
from lectern.llm.words import mix, slices, split_words

BUCKETS = 64  # of predecessors' frequencies, by powers of two; 0: never seen
END = np.uint64(0)  # stands for the end of a text, and before its first word
TRAINING, HELD_BACK, HELD_OUT = 0, 1, 2  # parts of the documents; a block has documents of one part


@dataclass
class Tokens:
    """Tokens of consecutive texts, an end after each, with the text of each. Hashes of tokens are even."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def pairs(self) -> np.ndarray:
        """Odd hashes of each token and what stands before it."""
        before = np.concatenate([[END], self.hashes[:-1]])
        return mix(before * np.uint64(0x9E3779B97F4A7C15) + self.hashes) | np.uint64(1)


def tokens(texts: pa.Array) -> Tokens:
    """Words with A-Z in lower case, as hashes, and ends."""
    words = split_words(texts)
    upper = (words.data >= 65) & (words.data <= 90)
    words.data = np.where(upper, words.data | 32, words.data)
    hashes = np.insert(words.hashes() & ~np.uint64(1), words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Tokens(hashes, text, first)


def part_of(doc_id: Column) -> Column:
    """By the crc32 of the id as text: last digit 0 is never learned from, the digit before it 0 is held back."""
    digits = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
    return F.when(digits % 10 == 0, HELD_OUT).when(F.floor(digits / 10) % 10 == 0, HELD_BACK).otherwise(TRAINING)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def count_keys(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Each token and pair of the texts once, sorted by hash, and how often it stands there."""
    found = []
    for batch in slices(docs, "text"):
        t = tokens(batch.column("text"))
        found.append(np.unique(np.concatenate([t.hashes, t.pairs()]), return_counts=True))
    keys, times = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[begins], np.add.reduceat(times, begins)


COUNTS = "range long, block long, part int, n long, keys binary, times binary"


def _block_counts(docs: pa.Table, ranges: int) -> pa.Table:
    keys, times = count_keys(docs)
    of = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(of)) + 1), len(keys)]
    block, part = docs["block"][0].as_py(), docs["part"][0].as_py()
    rows = [(int(of[a]), block, part, b - a, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(times[a:b])) for a, b in zip(cuts, cuts[1:])]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["range", "block", "part", "n", "keys", "times"])


TOTALS = "range long, block long, part int, n long, seen binary, kept binary, tokens long, known long, tuned long, unseen long"


def _range_totals(counts: pa.Table) -> pa.Table:
    """For each block the totals of its keys: in all learned documents (seen), for held-back blocks also without those held back (kept).

    The first row also sums up the range's single tokens.
    """
    sizes = counts["n"].to_numpy()
    keys = np.concatenate([np.cumsum(unpack(x.as_py(), n), dtype=np.uint64) for x, n in zip(counts["keys"], sizes)])
    times = np.concatenate([unpack(x.as_py(), n) for x, n in zip(counts["times"], sizes)])
    parts = counts["part"].to_numpy()
    part = np.repeat(parts, sizes)
    distinct, which = np.unique(keys, return_inverse=True)
    kept, tuned = (np.bincount(which, times * (part == x), len(distinct)).astype(np.int64) for x in (TRAINING, HELD_BACK))
    seen, single = kept + tuned, distinct % np.uint64(2) == 0
    places = np.split(which, np.cumsum(sizes)[:-1])
    sums = {"tokens": seen[single].sum(), "known": (seen[single] > 0).sum(), "tuned": tuned[single].sum(), "unseen": tuned[single & (kept == 0)].sum()}
    return pa.table({c: counts[c] for c in ("range", "block", "part", "n")} | {
        "seen": pa.array([pack(seen[x]) for x in places], pa.binary()),
        "kept": pa.array([pack(kept[x]) if p == HELD_BACK else None for x, p in zip(places, parts)], pa.binary()),
    } | {name: np.array([x, *[0] * (len(sizes) - 1)], np.int64) for name, x in sums.items()})


@dataclass
class Counts:
    """What a block's tokens and pairs count in total."""

    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, totals: pa.Table, column: str) -> Counts:
        rows = sorted(zip(*(totals[c].to_pylist() for c in ("range", "n", column))))
        keys, found = count_keys(docs)[0], np.concatenate([unpack(x, n) for _, n, x in rows]).view(np.int64)
        if len(keys) != len(found):
            raise ValueError("the documents changed while they were read")
        return cls(keys, found)

    def estimate(self, t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its count, the pairs' estimate and its predecessor's bucket; 0 and 0 if that was never seen."""
        single, pair = (self.totals[np.searchsorted(self.keys, x)] for x in (t.hashes, t.pairs()))
        before = np.concatenate([single[-1:], single[:-1]])  # the last token is an end, as is what stands before the first
        bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(int) + 1, 0)
        return single, pair / np.maximum(before, 1), bucket


def _block_odds(docs: pa.Table, totals: pa.Table, n: int, known: float) -> pa.Table:
    """Held-back tokens by bucket and by how much likelier the pairs make them than single tokens do."""
    counts, found = Counts.of(docs, totals, "kept"), []
    for batch in slices(docs, "text"):
        single, share, bucket = counts.estimate(tokens(batch.column("text")))
        with np.errstate(divide="ignore", invalid="ignore"):
            odds = np.where(share > 0, np.log(share / (known * single / n)), -40)
        found.append(bucket * 1000 + np.clip(np.round(odds * 8), -320, 320).astype(int) + 400)
    keys, times = np.unique(np.concatenate(found), return_counts=True)
    return pa.table({"key": keys, "n": times})


def learn_weights(table: np.ndarray, rounds: int = 100) -> np.ndarray:
    """By bucket, the weight under which held-back tokens (bucket, log odds, number) are likeliest."""
    weights = np.zeros(BUCKETS)
    for b in np.unique(table[:, 0]).astype(int) if len(table) else []:
        _, odds, n = table[table[:, 0] == b].T
        w = 0.5
        for _ in range(rounds):
            own = w * np.exp(odds)
            w = float((n * own / (own + 1 - w)).sum() / n.sum())
        weights[b] = min(w, 0.999) if b else 0
    return weights


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _block_scores(docs: pa.Table, totals: pa.Table, weights: np.ndarray, n: int, v: int, unknown: float) -> pa.Table:
    counts, out = Counts.of(docs, totals, "seen"), []
    for batch in slices(docs, "text"):
        t = tokens(batch.column("text"))
        c, share, bucket = counts.estimate(t)
        own = weights[bucket]
        p = own * share + (1 - own) * np.where(c > 0, (1 - unknown) * c / max(n, 1), unknown)
        sums = [np.bincount(t.text, x, batch.num_rows) for x in (c > 0, np.log10((c + 0.1) / (n + 0.1 * (v + 1))), np.log10(p))]
        out.append(pa.table({"doc_id": batch.column("doc_id").cast(pa.int64()), "held_out": np.full(batch.num_rows, docs["part"][0].as_py() == HELD_OUT), "n_tokens": np.diff(t.first),
                             "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]}))
    return pa.concat_tables(out)


def _in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Deal the documents of each part into blocks of about BLOCK_BYTES of text; also the number of blocks."""
    docs = docs.withColumn("part", part_of(F.col("doc_id")))
    sizes = dict(docs.groupBy("part").agg(F.sum(F.octet_length("text"))).collect())
    blocks = [(sizes.get(part) or 0) // BLOCK_BYTES + 1 for part in (TRAINING, HELD_BACK, HELD_OUT)]
    own = F.get(F.array(*map(F.lit, blocks)), F.col("part"))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), own) * 3 + F.col("part")), sum(blocks)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all documents (doc_id, text; other columns are dropped).

    Tokens are the words, A-Z in lower case, and one end for each text. Documents whose crc32 of the id
    ends in the digit 0 are never learned from (held_out). base_score comes from single-token counts
    with 0.1 added, score from the model; n_known counts tokens seen in training, of which there are
    train_tokens. A null text is empty and has only its end; a null id counts as an empty one; repeated
    rows each count.
    """
    blocks, ranges = _in_blocks(docs.select("doc_id", "text"))
    counts = blocks.select("block", "part", "text").groupBy("block").applyInArrow(lambda docs: _block_counts(docs, ranges), COUNTS)
    totals = checkpointed(counts.groupBy("range").applyInArrow(_range_totals, TOTALS))
    n, v, tuned, unseen = (x or 0 for x in totals.agg(*map(F.sum, ("tokens", "known", "tuned", "unseen"))).first())
    unknown = (unseen + 1) / (tuned + 2)

    back = totals.where(F.col("part") == HELD_BACK).select("block", "range", "n", "kept").groupBy("block")
    odds = blocks.where(F.col("part") == HELD_BACK).select("block", "text").groupBy("block").cogroup(back).applyInArrow(
        lambda docs, totals: _block_odds(docs, totals, max(n - tuned, 1), 1 - unknown), "key long, n long").groupBy("key").agg(F.sum("n")).collect()
    weights = learn_weights(np.array([(k // 1000, (k % 1000 - 400) / 8, times) for k, times in odds], float).reshape(-1, 3))

    seen = totals.select("block", "range", "n", "seen").groupBy("block")
    scored = blocks.groupBy("block").cogroup(seen).applyInArrow(lambda docs, totals: _block_scores(docs, totals, weights, n, v, unknown), SCORES)
    return scored.withColumn("train_tokens", F.lit(n).cast("long"))


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of every document."""
    return score_texts(spark.read.parquet(f"{path}/documents.parquet"))
