"""Token files: wavelet matrices of token ids.

Documents are sorted by id, encoded, and cut into shards of about a million ids. A shard keeps its
ids as bit planes, the highest bit first; each plane is in the order that results from moving, plane
by plane, the ids with a 0 before those with a 1. With counts of ones every 512 bits this gives any
id by its place, the number of times an id occurs and the places where it does, without unpacking
the shard. A shard is one row of a Parquet table, so Spark's writer commits it once, also when tasks
are repeated.
"""

from __future__ import annotations

import io
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.academy import work_dir
from lectern.llm.words import mix, powers, slices, text_bytes

SHARD_TOKENS = 1 << 20
BLOCK = 512


class WaveletMatrix:
    """Ids as bit planes with access, count and occurrence lookup."""

    def __init__(self, planes: np.ndarray, n: int):
        self.planes, self.n = planes, n  # planes: packed bits, a row for each
        ones = np.bitwise_count(np.pad(planes, ((0, 0), (0, -planes.shape[1] % (BLOCK // 8)))))
        sums = ones.reshape(len(planes), -1, BLOCK // 8).sum(2, dtype=np.int64).cumsum(1)
        self.before = np.pad(sums, ((0, 0), (1, 0)))
        self.zeros = n - self.before[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            one = (ids >> bit) & 1 == 1
            planes.append(np.packbits(one))
            ids = np.concatenate([ids[~one], ids[one]])
        return cls(np.array(planes), len(ids))

    def rank(self, plane: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        block, rest = divmod(i, BLOCK)
        bits = np.unpackbits(self.planes[plane, block * BLOCK // 8 : -(-i // 8)], count=rest)
        return int(self.before[plane, block] + bits.sum())

    def access(self, i: int) -> int:
        """The id at place i."""
        value = 0
        for p in range(len(self.planes)):
            one = self.planes[p, i >> 3] >> (7 - (i & 7)) & 1
            value = value << 1 | int(one)
            i = int(self.zeros[p]) + self.rank(p, i) if one else i - self.rank(p, i)
        return value

    def _range(self, value: int) -> tuple[int, int]:
        a, b = 0, self.n if value >> len(self.planes) == 0 else 0
        for p in range(len(self.planes)):
            ones = self.rank(p, a), self.rank(p, b)
            one = value >> (len(self.planes) - 1 - p) & 1
            a, b = (int(self.zeros[p]) + x for x in ones) if one else (a - ones[0], b - ones[1])
        return a, b

    def count(self, value: int) -> int:
        """How many times an id occurs."""
        a, b = self._range(value)
        return b - a

    def places(self, value: int) -> list[int]:
        """Where an id occurs, in order."""
        return [self._back(i) for i in range(*self._range(value))]

    def _back(self, i: int) -> int:
        for p in reversed(range(len(self.planes))):
            one = i >= self.zeros[p]
            k = i - int(self.zeros[p]) if one else i
            low, high = 0, self.n - 1
            while low < high:  # the k-th bit of its kind
                mid = (low + high) // 2
                ones = self.rank(p, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > k else (mid + 1, high)
            i = low
        return i

    def ids(self) -> np.ndarray:
        """All ids."""
        ids = np.zeros(self.n, np.uint32)
        for p, packed in reversed(list(enumerate(self.planes))):
            one = np.unpackbits(packed, count=self.n).view(bool)
            back = np.empty_like(ids)
            back[~one] = ids[: self.zeros[p]]
            back[one] = ids[self.zeros[p] :] | np.uint32(1 << (len(self.planes) - 1 - p))
            ids = back
        return ids


#: Byte-level vocabularies write each byte as one character: printable ones of Latin-1 as themselves, the rest from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece between spaces only once.

    Such tokenizers never join a word with what stands before the single space in front of it. A
    worker keeps the ids of up to `keep` pieces.
    """

    def __init__(self, model: str, keep: int = 2_000_000):
        self.tokenizer, self.keep = Tokenizer.from_str(model), keep
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self._empty()

    def _empty(self) -> None:
        self.keys, self.at, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece.

        A space and letters go straight to the vocabulary's merges, as no pattern splits them. Other
        pieces without white space at their end are encoded as lines of one text.
        """
        out, lines, merges = [[]] * len(pieces), [], self.tokenizer.model
        for i, piece in enumerate(pieces):
            if piece[:1] == " " and piece[1:].isalpha():
                out[i] = [t.id for t in merges.tokenize(piece.encode().decode("latin-1").translate(BYTE_NAMES))]
            elif "\n" in piece or piece[-1:].isspace() or piece[:1] != " " or piece[1:2].isspace() or len(self.line) != 1:
                out[i] = self.tokenizer.encode(piece, add_special_tokens=False).ids
            else:
                lines.append(i)
        for i in range(0, len(lines), 1000):
            some = lines[i : i + 1000]
            ids = np.array(self.tokenizer.encode("\n".join(pieces[k] for k in some), add_special_tokens=False).ids)
            for k, part in zip(some, np.split(ids, np.flatnonzero(ids == self.line[0])), strict=True):
                out[k] = part[k != some[0] :]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of each text's ids."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        # A piece begins at a space before a character that is surely not white space.
        plain = np.ones(256, bool)
        plain[:0x21] = plain[0x7F:0xC3] = plain[0xE1:0xE4] = False
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 0x20) & plain[data[1:]]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        n = len(data)
        terms = mix(np.arange(1, 257, dtype=np.uint64))[data] * powers(0x9E3779B97F4A7C15, n)
        keys = mix(np.add.reduceat(terms, starts) * powers(0x9E3779B97F4A7C15, n, inverse=True)[starts])
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)

        place = np.minimum(np.searchsorted(self.keys, distinct), max(0, len(self.keys) - 1))
        new = self.keys[place] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if new.any():
            if len(self.keys) + new.sum() > self.keep:
                self._empty()
                new[:] = True
            raw = data.tobytes()
            made = self._encode([raw[starts[i] : ends[i]].decode() for i in first[new]])
            size = np.fromiter(map(len, made), np.int64, len(made))
            at = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, *(np.asarray(x, np.uint32) for x in made)]) if size.sum() else self.ids
            keys = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(keys, kind="stable")
            self.keys, self.at, self.size = keys[order], np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]
            place = np.searchsorted(self.keys, distinct)
        at, size = self.at[place][which], self.size[place][which]
        ends_at = np.cumsum(size)
        ids = self.ids[np.arange(ends_at[-1]) + np.repeat(at - (ends_at - size), size)]
        total = np.concatenate([[0], ends_at])[np.searchsorted(starts, offsets)]
        return ids, np.diff(total)


_ENCODERS: dict[int, Encoder] = {}


def encoder(model: str) -> Encoder:
    """The worker's encoder for a tokenizer's JSON text."""
    key = zlib.crc32(model.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(model)
    return _ENCODERS[key]


SHARD = "part int, shard int, n_tokens long, content binary"


def _shards(batches: Iterator[pa.RecordBatch], model: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    part, shard, held = TaskContext.get().partitionId(), 0, []

    def pack() -> pa.RecordBatch:
        docs, counts, ids = (np.concatenate(x) for x in zip(*held))
        matrix = WaveletMatrix.of(ids)
        np.savez(out := io.BytesIO(), docs=docs, counts=counts, planes=matrix.planes, n=matrix.n)
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "n_tokens": [len(ids)], "content": [out.getvalue()]})

    for batch in (x for whole in batches for x in slices(whole, "text")):
        ids, counts = encoder(model).encode(batch.column("text"))
        ends = np.cumsum(counts)
        ids, counts = np.insert(ids, ends, end_id), counts + 1
        docs = np.ma.filled(np.ma.array(batch.column("doc_id").fill_null(0), mask=batch.column("doc_id").is_null()), np.iinfo(np.int64).min)
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // size)) + 1
        for d, c, i in zip(np.split(docs, cuts), np.split(counts, cuts), np.split(ids, np.cumsum(counts)[cuts - 1])):
            held.append((d, c, i))
            if sum(len(x[2]) for x in held) >= size:
                yield pack()
                shard, held = shard + 1, []
    if held:
        yield pack()


def write_token_files(docs: DataFrame, out: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts and write them to the new folder `out` in ascending doc_id order.

    `tokenizer` is the path of a byte-level tokenizer's JSON file. `end_id` follows each document. A
    null text is empty; a null doc_id sorts first; rows with equal ids sort by text and all stay.
    A document is never split, so one of over `shard_tokens` ids makes a larger shard.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = rows.mapInArrow(partial(_shards, model=model, end_id=end_id, size=shard_tokens), SHARD)
    shards.write.option("compression", "zstd").parquet(out)


DOCUMENT = "part int, shard int, doc_id long, start_in_shard long, n_tokens long, ids_crc32 long"


def open_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """A shard's doc_ids, the number of ids of each, and the wavelet matrix of all ids."""
    with np.load(io.BytesIO(content)) as x:
        return x["docs"], x["counts"], WaveletMatrix(x["planes"], int(x["n"]))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            docs, counts, matrix = open_shard(batch.column("content")[i].as_py())
            ends, ids = np.cumsum(counts), matrix.ids().astype("<u4")
            crc = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends, counts)]
            same = lambda c: pa.array(np.full(len(docs), batch.column(c)[i].as_py(), np.int32))
            yield pa.RecordBatch.from_pydict({"part": same("part"), "shard": same("shard"), "doc_id": pa.array(docs, mask=docs == np.iinfo(np.int64).min),
                                              "start_in_shard": ends - counts, "n_tokens": counts, "ids_crc32": pa.array(crc, pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: doc_id, start among all ids, n_tokens and the CRC-32 of its ids."""
    shards = spark.read.parquet(path)
    order = Window.orderBy("part", "shard")
    starts = shards.select("part", "shard", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("before"))
    docs = shards.select("part", "shard", "content").mapInArrow(_documents, DOCUMENT)
    return docs.join(starts, ["part", "shard"]).select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write documents as token files to a new shared folder and list what the files hold.

    `tokenizer` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    out = work_dir(spark, "tokens")
    write_token_files(docs, out, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, out)


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenize_documents(spark.read.parquet(f"{path}/documents.parquet"))
