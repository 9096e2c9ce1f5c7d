"""Repair of conversations whose turns are damaged, by the cheapest edits.

A repaired conversation may begin with a system turn; after it, user and assistant turns alternate and
the assistant has the last word. Turns are kept, given another role, deleted or inserted. Every choice
of edits is a path through a graph, and the weight of each step is one integer. Its high digits are the
cost. Each turn owns a fixed place among the low digits, which holds the letters of the edits made there,
padded with zeros at the end. An ordinary search for the least sum thus finds the cheapest edits and,
among equally cheap ones, those whose letters come first in ASCII.

That comparison is the same as comparing the letters without padding: what stands in a turn's place is
some I and one of D, K and R, so no content of a place is the beginning of another.

Long conversations are cut into sections. A section's least weights between any two states are found by
itself; sections are then joined like single steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.academy import checkpointed

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs; a truncated turn that stays costs its own
ROLES = {"u": "user", "a": "assistant"}
#: States name the last role so far: none, system, user or assistant. Which roles may follow each:
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LETTERS = " DIKR"  # as digits 0 to 4, in ASCII order
PLACE = 9  # bits for the letters of one turn: three digits of three bits
SECTION_BITS = 10  # at most 1024 turns in a section
GONE = "-"  # code of a turn that has to be deleted

Weights = dict[tuple[str, str], int]


def _digits(letters: str) -> int:
    """A place's content: letters as digits, padded with zeros at the end."""
    value = 0
    for letter in letters.ljust(3):
        value = value << 3 | LETTERS.index(letter)
    return value


def _insertions(state: str) -> Iterator[tuple[str, int]]:
    """States that can be reached from one by inserting turns, with how many; more than two are never cheapest."""
    yield state, 0
    for n in (1, 2):
        state = FOLLOW[state][-1]
        yield state, n


@lru_cache(maxsize=None)
def steps(code: str) -> list[tuple[str, str, int, int]]:
    """What may be done at a turn, as (state before, state after, cost, digits).

    A turn's code is its role's initial (s, u, a, or o for any other), upper-case if the turn is truncated,
    or GONE.
    """
    best: dict[tuple[str, str], tuple[int, int]] = {}
    for before in FOLLOW:
        for state, n in _insertions(before):
            edits = [(state, DELETE, "D")]
            if code != GONE:
                extra = TRUNCATED if code.isupper() else 0
                edits.append((FOLLOW[state][-1], REROLE + extra, "R"))
                if code.lower() in FOLLOW[state]:
                    edits.append((code.lower(), KEEP + extra, "K"))
            for after, cost, letter in edits:
                weight = (n * INSERT + cost, _digits("I" * n + letter))
                best[before, after] = min(weight, best.get((before, after), weight))
    return [(*key, *weight) for key, weight in best.items()]


def join(left: int, n_left: int, right: int, n_right: int) -> int:
    """The weight of a path of n_left turns followed by one of n_right turns."""
    cost = right >> PLACE * n_right
    return (left << PLACE * n_right) + (cost << PLACE * (n_left + n_right)) + (right & (1 << PLACE * n_right) - 1)


@lru_cache(maxsize=1024)
def section_weights(codes: str) -> Weights:
    """The least weight of all edits of consecutive turns, for each state before and after them."""
    n = len(codes)
    least: Weights = {(state, state): 0 for state in FOLLOW}
    for i, code in enumerate(codes):
        moved: Weights = {}
        place = PLACE * (n - 1 - i)
        for before, after, cost, digits in steps(code):
            step = (cost << PLACE * n) + (digits << place)
            for start in FOLLOW:
                if (start, before) in least:
                    weight = least[start, before] + step
                    if weight < moved.get((start, after), weight + 1):
                        moved[start, after] = weight
        least = moved
    return least


def read_letters(weight: int, n: int) -> str:
    """The letters in the places of n turns."""
    held = weight & (1 << PLACE * n) - 1
    digits = f"{held:0{3 * n}o}" if n else ""
    return digits.replace("0", "").translate(str.maketrans("1234", LETTERS[1:]))


def cheapest_edits(sections: list[tuple[int, Weights]]) -> tuple[int, list[str]]:
    """The least cost of repairing consecutive sections (number of turns, weights), and the letters for each."""
    best, n = {"": 0}, 0
    for turns, weights in sections:
        moved: dict[str, int] = {}
        for (before, after), weight in weights.items():
            if before in best:
                total = join(best[before], n, weight, turns)
                moved[after] = min(total, moved.get(after, total))
        best, n = moved, n + turns
    ends = []
    for state, weight in best.items():
        ends += [join(weight, n, (k * INSERT << PLACE) + _digits("I" * k), 1) for end, k in _insertions(state) if end in COMPLETE]
    weight, letters = min(ends), []
    for turns, _ in [*sections, (1, {})]:
        n -= turns
        letters.append(read_letters(weight >> PLACE * (n + 1), turns))
    return weight >> PLACE * (sum(t for t, _ in sections) + 1), letters


def _rows(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield from zip(*(c.to_pylist() for c in batch.slice(i, rows).columns))


def _batched(rows: Iterable[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in chain(rows, [None]):
        if row is not None:
            held.append(row)
        if held and (row is None or len(held) == size):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []


SECTION = "conv_id long, section long, codes string"
AUDIT = "conv_id long, section long, cost long, audit string"
_SECTION = pa.schema([("conv_id", pa.int64()), ("section", pa.int64()), ("codes", pa.string())])
_AUDIT = pa.schema([("conv_id", pa.int64()), ("section", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


def _code_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = groupby(_rows(batches), itemgetter(0, 1))
    yield from _batched(((*key, "".join(row[2] for row in run)) for key, run in runs), _SECTION)


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audits() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            sections = [(section, codes) for _, section, codes in rows]
            cost, letters = cheapest_edits([(len(codes), section_weights(codes)) for _, codes in sections])
            letters[-2:] = [letters[-2] + letters[-1]]
            for (section, _), audit in zip(sections, letters):
                yield conv, section, cost, audit

    yield from _batched(audits(), _AUDIT)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])
_TURN = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
TURN = "conv_id long, turn long, role string, text string"


def _edited(rows: Iterable[tuple]) -> Iterator[tuple[int | None, str, str]]:
    """Repaired turns of one conversation, whose sections each begin with a row that holds the section's letters.

    An inserted turn has no number.
    """
    letters, last = iter(""), ""

    def inserted(roles: str) -> tuple[None, str, str]:
        return None, ROLES[roles[-1]], ""

    for _, turn, role, text, _, audit, _ in rows:
        if role is None:
            if audit is not None:
                for _ in letters:
                    last = FOLLOW[last][-1]
                    yield inserted(last)
                letters = iter(audit)
            continue
        letter = next(letters)
        while letter == "I":
            last = FOLLOW[last][-1]
            yield inserted(last)
            letter = next(letters)
        if letter == "R":
            last = FOLLOW[last][-1]
            yield turn, ROLES[last], text
        elif letter == "K":
            last = role[:1]
            yield turn, role, text
    for _ in letters:
        last = FOLLOW[last][-1]
        yield inserted(last)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = ((conv, *turn) for conv, rows in groupby(_rows(batches), itemgetter(0)) for turn in _edited(rows))
    yield from _batched(turns, _TURN)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            seen = {"turns": 0, "first": None, "last": None, "before": None, "illegal": 0, "cost": 0}
            audits: list[str] = []

            def watched() -> Iterator[tuple]:
                for row in rows:
                    _, turn, role, _, fault, audit, cost = row
                    if role is None:
                        if audit is not None:
                            audits.append(audit)
                            seen["cost"] = cost
                    else:
                        if fault:
                            faults[fault] += 1
                        if turn is not None and turn != seen["last"]:
                            seen["turns"] += 1
                            seen["first"] = turn if seen["first"] is None else seen["first"]
                            seen["last"] = turn
                        if seen["before"] is not None and seen["before"] + role[:1] not in ("su", "ua", "au"):
                            seen["illegal"] += 1
                        seen["before"] = role[:1]
                    yield row

            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(_edited(watched())):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            gaps = seen["last"] - seen["first"] + 1 - seen["turns"] if seen["turns"] else 0
            yield conv, gaps, *faults.values(), seen["illegal"], seen["cost"], "".join(audits), digest.hexdigest()

    yield from _batched(reports(), _REPORT)


SPACE = " \t\n\x0b\x0c\r"


def _judged_turns(turns: DataFrame) -> DataFrame:
    """Turns in order over all partitions, each with its fault, its code and its section of the conversation."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("copy"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    first = F.substring("role", 1, 1)
    initial = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    rows = rows.withColumn("copy", copy).withColumn("fault", fault).withColumn("code", code)
    # All rows of one turn number stay together, so that only numbers are sampled for the ranges.
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return checkpointed(rows.drop("copy").withColumn("at", F.monotonically_increasing_id()))


def _with_audits(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation's turns in one partition and in order, with the letters of a section before its turns."""
    rows = _judged_turns(turns).withColumn("section", F.shiftright("at", SECTION_BITS))
    sections = rows.select("conv_id", "section", "code").mapInArrow(_code_sections, SECTION)
    audits = sections.repartition("conv_id").sortWithinPartitions("conv_id", "section").mapInArrow(_audit, AUDIT)
    absent = {"turn": "long", "role": "string", "text": "string", "fault": "string"}
    notes = audits.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in absent.items()), "audit", "cost", "section", F.lit(-1).alias("at"))
    rows = rows.select("conv_id", *absent, F.lit(None).cast("string").alias("audit"), F.lit(None).cast("long").alias("cost"), "section", "at").union(notes)
    if ids is not None:
        named = ids.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(named.withColumns({"section": F.lit(-1), "at": F.lit(-1)}), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "section", "at").drop("section", "at")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of all conversations after their repair, in order within each.

    Turns are taken in the order of `turn`, nulls first, equal ones by role and text. Blank turns and later
    copies of a turn with the same role and text are deleted; all other edits are the cheapest ones. Null
    roles and texts count as one space; a null conv_id is a conversation of its own. Inserted turns have an
    empty text and no number. Other columns are dropped; a conversation may lose all its turns.
    """
    return _with_audits(turns, None).mapInArrow(_repair, TURN)


def report_repairs(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, and the edits that repair it.

    gaps counts turn numbers missing between the least and the greatest; blank, duplicate and truncated
    count turns by their first fault (a truncated text ends without `.`, `!` or `?`); illegal counts
    neighbours whose roles may not follow each other. cost and audit belong to the cheapest edits: K keep,
    R give another role, D delete, I insert. repaired_sha256 digests the lines `role:text` of the result.
    `ids` may name conversations (conv_id) to report even if `turns` has none of their rows. Nulls, ties
    and repeated rows count as in `repair_conversations`.
    """
    return _with_audits(turns, ids).mapInArrow(_report, REPORT)
