"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled by a hash of their id and text. Each gets a virtual
finish time: the words of its source up to and including it, divided by the source's target. In
order of finish time all sources advance in proportion to their targets, and the mix is cut where
its words reach the budget. A source whose target exceeds its size goes round again, so each of its
documents is taken once or twice.

Because every source is taken in shuffled order, the cut comes down to the last shuffle key taken
per source and round. Texts are therefore never moved to decide on them, and with up to FEW_SOURCES
sources they are not moved at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.academy import checkpointed
from lectern.llm.joins import broadcast_if_few
from lectern.llm.words import WORD

SHARE, ROUNDS, WEIGHTS = 1.5, 2, (5.0, 2.0, 1.0)
ROWS_PER_BIN = 20_000
FEW_SOURCES = 20_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, rounds: int = ROUNDS) -> DataFrame:
    """Words to take per source, from (source, source_size): one row per source.

    Sources in code point order, null last, take the weights in turn. They split `share` times all
    words by weight. A target stops at `rounds` times the source's size; what is above goes to the
    others by weight until none is above. That is the level L at which the sum of
    min(rounds * size, L * weight) is the budget, found from the sources in the order in which they
    fill up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    s = sizes.withColumn("weight", weight).withColumn("most", rounds * F.col("source_size").cast("double"))
    full_at = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    s = s.withColumn("level", (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                     / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    fits = F.col("level") * F.col("weight") <= F.col("most")
    s = s.withColumn("level", F.min(F.when(fits, F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"])
    return s.select("source", "source_size", "weight",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))


def running_sum(rows: DataFrame, group: list[str], bin: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` up to each row of its group, in the order of `bin`, then `order`.

    Each bin is summed by itself and the bins' totals are added up first, so a group of any size is
    shared out among as many tasks as it has bins.
    """
    totals = rows.groupBy(*group, bin).agg(F.sum(value).alias("in_bin"))
    up_to = Window.partitionBy(*(group or [F.lit(0)])).orderBy(bin)
    totals = totals.withColumn("before", F.sum("in_bin").over(up_to) - F.col("in_bin")).drop("in_bin")
    within = Window.partitionBy(*group, bin).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in [*group, bin]]
    return (rows.alias("r").join(totals.alias("t"), same).select("r.*", "before")
            .withColumn(name, F.col("before") + F.sum(value).over(within)).drop("before"))


def _shuffled(docs: DataFrame, seed: int) -> DataFrame:
    """Documents with their place in the shuffle of their source, from 0 up to 1."""
    return docs.withColumn("shuffle_key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0**53))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 1) -> DataFrame:
    """All rows of `docs` with source_size, target and `times`, how often the mix takes each.

    `docs` has doc_id, text and source; a null source is a source of its own. Rows without words
    are taken as often as their neighbours in the shuffle and add nothing. Equal rows are taken
    together. The same rows give the same mix, however they are partitioned. Columns of `docs` named as
    a new one are replaced.
    """
    docs = docs.drop("source_size", "target", "times", "shuffle_key")
    keyed = _shuffled(docs, seed).select("source", "shuffle_key", word_count(F.col("text")).alias("size"))
    keyed = checkpointed(keyed.groupBy("source", "shuffle_key").agg(F.sum("size").alias("size")))
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, share)
    about = sources.select("source", "n").alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    about = about.select("t.*", F.ceil(F.col("n") / ROWS_PER_BIN).alias("bins"))
    everything = Window.partitionBy(F.lit(0))
    about = checkpointed(about.withColumns({"budget": F.sum("target").over(everything), "all_bins": F.sum("bins").over(everything)}))
    about = broadcast_if_few(about, FEW_SOURCES)

    rows = keyed.alias("k").join(about.alias("a"), F.col("k.source").eqNullSafe(F.col("a.source")))
    rows = rows.select("k.*", "source_size", "target", "budget", "all_bins", F.floor(F.col("shuffle_key") * F.col("bins")).alias("bin"))
    rows = running_sum(rows, ["source"], "bin", ["shuffle_key"], "size", "up_to").where("target > 0")
    again = F.explode(F.array(*(F.lit(i) for i in range(ROUNDS)))).alias("round")
    queue = rows.select("source", "shuffle_key", "size", "source_size", "target", "budget", "all_bins", "up_to", again)
    queue = queue.withColumn("finish", (F.col("round") * F.col("source_size") + F.col("up_to")) / F.col("target"))
    queue = queue.withColumn("part", F.floor(F.col("finish") * F.col("all_bins")))
    queue = running_sum(queue, [], "part", ["finish", "source", "shuffle_key", "round"], "size", "mixed")
    taken = queue.where(F.col("mixed") <= F.col("budget"))
    last = taken.groupBy("source").agg(*(F.max(F.when(F.col("round") == i, F.col("shuffle_key"))).alias(f"last_{i}") for i in range(ROUNDS)))
    cuts = about.alias("a").join(last.alias("l"), F.col("a.source").eqNullSafe(F.col("l.source")), "left").select("a.*", *(f"last_{i}" for i in range(ROUNDS)))
    cuts = checkpointed(cuts.select(F.col("source").alias("of_source"), "source_size", "target", *(f"last_{i}" for i in range(ROUNDS))))

    taken_in = (F.coalesce(F.col("d.shuffle_key") <= F.col(f"c.last_{i}"), F.lit(False)).cast("int") for i in range(ROUNDS))
    out = _shuffled(docs, seed).alias("d").join(broadcast_if_few(cuts, FEW_SOURCES).alias("c"), F.col("d.source").eqNullSafe(F.col("c.of_source")))
    return out.select(*(F.col(f"d.`{c}`") for c in docs.columns), "c.source_size", "c.target", sum(taken_in, F.lit(0)).alias("times"))


def mixture_report(spark: SparkSession, path: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "source", "text")
    size = word_count(F.col("text"))
    return mix_sources(docs).select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("times")).alias("taken"))


def take_mixture(docs: DataFrame) -> DataFrame:
    """The mixed documents: a row for each time that a document is taken, with its own columns."""
    own = docs.columns
    taken = mix_sources(docs).where("times > 0")
    return taken.withColumn("again", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select(own)
