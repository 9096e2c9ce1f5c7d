"""Finding test items inside documents by containment MinHash, with column functions only.

An item is short and a document may be long, so their similarity says little; what counts is the
share of the item's word n-grams that the document contains. The least hashes of an item's n-grams
are a fair sample of them, and each is in a document with a probability equal to that share. Items
are partitioned by size, and each size has the sample it needs: so many that a document with
enough of the item cannot lack them all, or, for long items, enough to make that very unlikely.
Documents with a sampled n-gram are candidates, and these are verified on all n-grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.academy import checkpointed
from lectern.llm.joins import broadcast_if_few
from lectern.llm.words import WORD

WORDS, CONTAINMENT = 5, 0.8
SAMPLE = 16  # (1 - 0.8) ** 16 is below 1e-11


def with_ngrams(rows: DataFrame, width: int = WORDS) -> DataFrame:
    """Add `grams`: a hash for each `width` consecutive words; empty for a shorter or null text.

    Take them apart with explode_outer: for explode, Spark adds a filter on the array below this
    projection, which then finds the words anew for each n-gram.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    rows = rows.withColumn("words", F.coalesce(words, F.array().cast("array<long>")))

    def gram(i: Column) -> Column:
        return F.xxhash64(*(F.get("words", i + k) for k in range(width)))

    places = F.sequence(F.lit(0), F.size("words") - width)
    grams = F.when(F.size("words") >= width, F.transform(places, gram)).otherwise(F.array().cast("array<long>"))
    return rows.withColumn("grams", grams).drop("words")


def item_samples(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(gram, item_id): the n-grams with the least hashes of each item, by the needs of its size class."""
    grams = items.select("item_id", F.explode(F.array_distinct("grams")).alias("gram"), F.size(F.array_distinct("grams")).alias("n"))
    largest = F.pow(F.lit(2), F.ceil(F.log2("n")))  # of the size class
    needed = F.least(F.floor(largest * (1 - containment)) + 1, F.lit(SAMPLE))
    order = Window.partitionBy("item_id").orderBy(F.xxhash64("gram", F.lit(1)), "gram")
    return grams.withColumn("place", F.row_number().over(order)).where(F.col("place") <= needed).select("gram", "item_id")


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, width: int = WORDS) -> DataFrame:
    """(doc_id, item_id, containment) for each item of which a document has enough.

    `docs` has doc_id and text, `items` item_id and text; other columns are dropped. Containment is
    the share of the item's distinct n-grams of `width` words that stand in the document. Null texts
    and items of fewer words are never found; rows without an id neither. Rows that repeat an id
    are judged one by one, and the greatest containment counts.
    """
    items = checkpointed(with_ngrams(items.select("item_id", "text").where("item_id is not null"), width).drop("text")).where("size(grams) > 0")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    samples = broadcast_if_few(checkpointed(item_samples(items, containment)))
    found = with_ngrams(docs, width).select("doc_id", F.explode_outer("grams").alias("gram")).join(samples, "gram")
    candidates = broadcast_if_few(checkpointed(found.select("doc_id", "item_id").distinct()))
    pairs = with_ngrams(docs.join(candidates, "doc_id"), width).select("doc_id", "item_id", F.col("grams").alias("in_doc"))
    item = F.array_distinct("grams")
    share = F.size(F.array_intersect(item, "in_doc")) / F.size(item)
    pairs = pairs.join(items, "item_id").select("doc_id", "item_id", share.alias("containment"))
    return pairs.where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its containment."""
    return find_items(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents whose own text contains no item. Null texts stay; so do rows without an id, or that share one, if they are clean."""
    text = F.xxhash64("text")
    found = find_items(docs.select(text.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("key")).distinct()
    return docs.join(found, text == F.col("key"), "left_anti")
