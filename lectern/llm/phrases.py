"""Phrases whose words stand together more often than apart, mined in the manner of Toivonen.

A sample of the documents proposes phrases that look frequent. One pass over all documents then counts
these and their negative border: the phrases that were not proposed although all shorter ones within them
were. Where a phrase of the border turns out frequent, longer ones around it may have been missed. Any such
phrase holds a missed one of the border, so the next pass counts all phrases that do, and nothing
frequent is left out, whatever the sample held.

The first pass counts hashes, and tasks know phrases by their bits in an array of fixed size. Two phrases
may share a bit; then some more phrases are counted than need be. The last pass spells out the frequent
phrases and counts them word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.academy import checkpointed
from lectern.llm.language_model import pack, unpack
from lectern.llm.words import Words, mix, rolling, slices, split_words, text_bytes

LONGEST, FREQUENT = 4, 30  # words of a phrase; occurrences
SAMPLE = 4  # one of this many documents is in the sample
SLICE_BYTES = 1_000_000  # of text that a task holds as arrays
TALLIED = 3_000_000  # hashes counted at once
COUNTED = np.uint64(2**64 - 2**24)  # bits of a hash that tell phrases apart before they are spelled out
RANGE_BYTES = 16 << 20  # of text for each range of hashes
BITS = 27  # of a phrase's hash, which name its bit in an array of 16 MB
ENOUGH, REPORTED = 80, 2000  # percent of a phrase's occurrences within a longer one that make it a part; phrases of each language

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[_BREAK] = 32


@dataclass
class Pieces:
    """Words of consecutive texts with A-Z in lower case. Hashes depend on the language too."""

    words: Words
    hashes: np.ndarray
    piece: np.ndarray  # ascends with each piece of text between marks
    text: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Pieces:
        data, offsets = text_bytes(batch.column("text"))
        clean = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_CLEAN[data]))
        words = split_words(clean)
        text = np.repeat(np.arange(batch.num_rows), words.counts)
        marks = np.concatenate([[0], np.cumsum(_BREAK[data])])
        languages = batch.column("lang_hash").to_numpy().view(np.uint64)
        return cls(words, mix(words.hashes() ^ languages[text]), marks[words.starts] + text, text)

    def within(self, width: int) -> np.ndarray:
        """Whether the `width` words from each word on lie in one piece."""
        n = max(0, len(self.piece) - width + 1)
        return self.piece[:n] == self.piece[width - 1 :]

    def phrases(self, width: int) -> np.ndarray:
        """Hashes of the `width` words from each word on."""
        return rolling(self.hashes, width) if width > 1 else self.hashes

    def spelled(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The words from each first to each last one, joined by spaces."""
        packed, offsets = _cut(self.words.data, self.words.starts, self.words.ends + 1)
        packed[offsets[1:] - 1] = 32
        spelled, offsets = _cut(packed, offsets[first], offsets[last + 1] - 1)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(spelled)).cast(pa.string())


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of bytes one after the other, and the offsets between them."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return data[np.minimum(at, len(data) - 1)], offsets


def has_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    at = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Hashes of all phrases that might lie within longer ones."""
    for batch in (x for whole in batches for x in slices(whole, "text", SLICE_BYTES)):
        pieces = Pieces.of(batch)
        found = [pieces.phrases(width)[pieces.within(width)] for width in range(1, LONGEST)]
        yield np.concatenate(found)


def _bordering(batches: Iterator[pa.RecordBatch], proposed: Broadcast) -> Iterator[np.ndarray]:
    """Hashes of the proposed phrases and their border: the shorter ones that each begins and ends with are proposed."""
    for batch in (x for whole in batches for x in slices(whole, "text", SLICE_BYTES)):
        pieces, known = Pieces.of(batch), None
        for width in range(1, LONGEST + 1):
            hashes, keep = pieces.phrases(width), pieces.within(width)
            if width > 1:
                keep &= known[:-1][: len(keep)] & known[1:]
            known = has_bits(proposed.value, hashes)
            yield hashes[keep]


TALLY = "range long, n long, keys binary, times binary"


def _tallied(found: Iterator[np.ndarray], ranges: int) -> Iterator[pa.RecordBatch]:
    """Count hashes, a few million at once, and pack those of each range of hashes into one row."""
    held: list[np.ndarray] = []
    for hashes in chain(found, [None]):
        if hashes is not None:
            held.append(hashes)
        if held and (hashes is None or sum(map(len, held)) > TALLIED):
            keys, times = np.unique(np.concatenate(held) & COUNTED, return_counts=True)
            held = []
            of = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(of, prepend=ranges, append=ranges)) if len(keys) else []
            rows = [(int(of[a]), b - a, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(times[a:b])) for a, b in zip(cuts, cuts[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["range", "n", "keys", "times"])


def _frequent(tally: pa.Table, least: int) -> pa.Table:
    """Hashes of a range that occur often enough."""
    sizes = tally["n"].to_pylist()
    keys = np.concatenate([np.cumsum(unpack(x, n), dtype=np.uint64) for x, n in zip(tally["keys"].to_pylist(), sizes)])
    times = np.concatenate([unpack(x, n) for x, n in zip(tally["times"].to_pylist(), sizes)])
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return pa.table({"hash": keys[begins][np.add.reduceat(times, begins) >= least].view(np.int64)})


NAMED = "lang string, phrase string, words int, n long"


def _named(batches: Iterator[pa.RecordBatch], frequent: Broadcast, missed: Broadcast) -> Iterator[pa.RecordBatch]:
    """Frequent phrases and all that hold a missed one, in words, with their number in each slice.

    A phrase of no words counts all words.
    """
    for batch in (x for whole in batches for x in slices(whole, "text", SLICE_BYTES)):
        pieces, around = Pieces.of(batch), None
        yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "phrase": pa.array([""] * batch.num_rows), "words": np.zeros(batch.num_rows, np.int32), "n": pieces.words.counts})
        for width in range(1, LONGEST + 1):
            hashes = pieces.phrases(width)
            holds = around[:-1][: len(hashes)] | around[1:] if width > 1 else np.zeros(len(hashes), bool)
            at = np.flatnonzero((has_bits(frequent.value, hashes) | holds) & pieces.within(width))
            around = holds | has_bits(missed.value, hashes)
            _, first, times = np.unique(hashes[at], return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang").take(pa.array(pieces.text[at])), "phrase": pieces.spelled(at, at + width - 1), "words": np.full(len(at), width, np.int32), "n": times})


def phrase_bits(phrases: DataFrame) -> np.ndarray:
    """The bit array of phrases (hash), built by Spark in parts of fixed size."""
    at = F.shiftrightunsigned("hash", 64 - BITS) + 1  # Spark counts bits from 1
    pages = phrases.groupBy(F.bitmap_bucket_number(at).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    bits = np.zeros(1 << BITS - 3, np.uint8)
    for page, held in zip(pages["page"].to_pylist(), pages["bits"].to_pylist()):
        bits[(page - 1) * len(held) : page * len(held)] = np.frombuffer(held, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, frequent: int = FREQUENT, sample: int = SAMPLE) -> DataFrame:
    """(lang, phrase, words, n) for all phrases of up to LONGEST words that occur `frequent` times in a language.

    The phrase of no words counts all words of the language.
    """
    share = docs.sparkSession.sparkContext.broadcast
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(sample)).alias("part"))
    texts = docs.drop("part")
    expected = frequent / sample
    likely = max(1, int(expected - 1.5 * expected**0.5))
    ranges = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1

    def frequent_hashes(texts: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int) -> DataFrame:
        tally = texts.mapInArrow(lambda batches: _tallied(hashes(batches), ranges), TALLY)
        return tally.groupBy("range").applyInArrow(lambda tally: _frequent(tally, least), "hash long")

    proposed = phrase_bits(frequent_hashes(docs.where("part = 0").drop("part"), _sampled, likely))
    known = share(proposed)
    counted = phrase_bits(frequent_hashes(texts, lambda batches: _bordering(batches, known), frequent))
    found, missed = share(counted), share(counted & ~proposed)
    named = texts.mapInArrow(lambda batches: _named(batches, found, missed), NAMED)
    return named.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= frequent) | (F.col("words") == 0))


def rank_phrases(docs: DataFrame, frequent: int = FREQUENT, most: int = REPORTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that most seem to be one expression.

    `docs` has doc_id, lang and text; other columns are dropped. Texts are cut into pieces at `.,;:!?` and line
    breaks and these into words, A-Z in lower case. A phrase of 2 to LONGEST words that occurs a times is cut
    after each of its words: with l occurrences of the first part and r of the rest, the score is
    2,000,000 a / (l + r), rounded down. The lowest-scoring cut counts, the first of several. Phrases that
    mostly stand within a longer one are left out. n counts the words of the language. A null lang is
    `und`, a null text is empty, repeated rows each count; ties go to the more frequent phrase, then to the
    first in byte order.
    """
    phrases = checkpointed(frequent_phrases(docs, frequent))
    parts = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    split = F.split("phrase", " ")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), split.alias("split"))

    cuts = candidates.select("lang", "phrase", "a", "words", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left, right = (F.concat_ws(" ", x) for x in (F.slice("split", F.lit(1), F.col("k")), F.slice("split", F.col("k") + 1, F.col("words"))))
    cuts = cuts.select("lang", "phrase", "a", "k", left.alias("left"), right.alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    span = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda width: F.transform(
        F.sequence(F.lit(1), F.col("words") - width + 1), lambda start: F.concat_ws(" ", F.slice("split", start, width))))))
    longer = candidates.where("words > 2").select("lang", "a", span.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    part = F.expr(f"cast(100 as decimal(3, 0)) * cast(within as decimal(20, 0)) >= cast({ENOUGH} as decimal(3, 0)) * cast(a as decimal(20, 0))")
    whole = lowest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(part, F.lit(False)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = whole.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    words = phrases.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark: SparkSession, path: str) -> DataFrame:
    """The most telling phrases of each language in the documents."""
    return rank_phrases(spark.read.parquet(f"{path}/documents.parquet"))
