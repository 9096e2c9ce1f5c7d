"""Quality rules as a short-circuit cascade.

Every rule rejects documents by one measure of the text. On a sample of documents each rule's cost
and its share of rejections are estimated; the cascade then runs the rules in order of rejections
per second, and a document leaves it at its first rejection. The order changes only the speed:
a document is kept if no rule rejects it, whatever the order.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import rolling, slices, split_words, whole_windows

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED = 50, 50  # words; percent of the words

_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")


@dataclass(frozen=True)
class Rule:
    """Rejects a text of at least `least` words if `share(text, words)` is above `limit`."""

    name: str
    share: Callable[[str, list[str]], float]
    limit: float
    least: int = 1


def _has_letter(word: str) -> bool:
    return any(map(str.isalpha, word))


def letterless_share(text: str, words: list[str]) -> float:
    """Words without any letter, as in tables, lists of numbers and rulings."""
    return sum(not _has_letter(w) for w in words) / len(words)


def marked_word_share(text: str, words: list[str]) -> float:
    """Words with both letters and symbols, as in markup and garbled text."""
    return sum(_has_letter(w) for w in words if _SYMBOL.search(w)) / len(words)


def capitals_share(text: str, words: list[str]) -> float:
    return sum(map(str.isupper, words)) / len(words)


def exclamation_share(text: str, words: list[str]) -> float:
    return text.count("!") / len(words)


def repeated_line_share(text: str, words: list[str]) -> float:
    lines = [x for x in text.split("\n") if x.strip()]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0


def long_word_share(text: str, words: list[str]) -> float:
    return sum(len(w) > 40 for w in words) / len(words)


RULES = (
    Rule("words without letters", letterless_share, 0.2),
    Rule("marked words", marked_word_share, 0.1),
    Rule("capitals", capitals_share, 0.5),
    Rule("exclamations", exclamation_share, 0.5),
    Rule("repeated lines", repeated_line_share, 0.5),
    Rule("long words", long_word_share, 0.3),
)


def _try_rules(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    """For each rule, how many of the texts it rejects and how long that takes."""
    for batch in batches:
        sample = [(t, w) for t in batch.column(0).to_pylist() if t and (w := t.split())]
        for rule in rules:
            began = time.perf_counter()
            rejected = sum(len(w) >= rule.least and rule.share(t, w) > rule.limit for t, w in sample)
            yield pa.RecordBatch.from_pydict({"rule": [rule.name], "rejected": [rejected], "seconds": [time.perf_counter() - began]})


def order_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejections per second over a sample of texts (its only column), the best first; ties keep their order."""
    tried = texts.mapInArrow(partial(_try_rules, rules=rules), "rule string, rejected long, seconds double")
    gain = {name: rejected / max(seconds, 1e-9) for name, rejected, seconds in tried.groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect()}
    return tuple(sorted(rules, key=lambda r: -gain.get(r.name, 0)))


def first_rejection(text: str, rules: tuple[Rule, ...]) -> str | None:
    """The name of the first rule that rejects the text."""
    words = text.split()
    return next((r.name for r in rules if len(words) >= max(1, r.least) and r.share(text, words) > r.limit), None)


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a 3-word window found twice or more in that text."""
    marked = np.zeros(len(hashes) + 1, np.int64)
    windows = rolling(hashes, 3)
    at = np.flatnonzero(whole_windows(first, 3, len(windows)))
    if len(at):
        text = np.searchsorted(first, at, "right") - 1
        key = windows[at] ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        twice = at[times[which] > 1]
        np.add.at(marked, twice, 1)
        np.add.at(marked, twice + 3, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(marked[:-1]) > 0)])
    return covered[first[1:]] - covered[first[:-1]]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    return sum(n - 1 for line, n in Counter(text.split("\n")).items() if n > 1 and line.strip(" \t\v\f\r"))


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, rejected_by string, kept boolean"


def _measure(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...], text: str) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, text)):
        column = batch.column(text)
        words = split_words(column)
        n = words.counts
        repeats = repeated_words(words.hashes(), words.first)
        letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(letters[words.ends] - letters[words.starts])])
        failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED * n)
        texts = [x or "" for x in column.to_pylist()]
        why = ["length or repetition" if bad else first_rejection(t, rules) for t, bad in zip(texts, failed)]
        made = {
            "n_words": n, "word_chars": chars[words.first[1:]] - chars[words.first[:-1]],
            "n_symbols": [len(_SYMBOL.findall(t)) for t in texts], "n_dup_lines": list(map(repeated_lines, texts)),
            "n_repeat_words": repeats, "base_failed": failed, "rejected_by": pa.array(why, pa.string()), "kept": [x is None for x in why],
        }
        rest = {c: batch.column(c) for c in batch.schema.names if c not in made and c != text}
        yield pa.RecordBatch.from_pydict(rest | {text: column} | made)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000, text: str = "text") -> DataFrame:
    """Add each document's measures and verdict.

    `base_failed` marks texts of under 50 words or with over half of their words in repeated 3-word
    windows. The others run through the cascade; `rejected_by` names the first rule that rejects
    one, null if it is kept; where several would, it depends on the order. A null text counts as empty and fails. Columns of `docs` named as a
    measure are replaced; all other columns and every row stay. The order of the rules is estimated on a
    random sample of about `sample_rows` rows.
    """
    ordered = order_rules(docs.select(text).sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1), rules)
    new = {x.split()[0] for x in MEASURES.split(", ")}
    docs = docs.select(*(c for c in docs.columns if c not in new and c != text), text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), MEASURES])
    return docs.mapInArrow(partial(_measure, rules=ordered, text=text), schema)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Measures and verdict of every document, without its text and the rule that happened to come first."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).drop("text", "rejected_by")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the cascade keeps, with their own columns. Each row is judged by itself; null texts go."""
    own = docs.columns
    return judge_quality(docs).where(F.col("kept")).select(own)
