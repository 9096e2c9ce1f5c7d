"""URL filters: explicit rules first, then a tree of path templates for the urls that no rule fits.

Each host has a tree of path segments. It grows from the host's root as long as a branch holds blocked urls
and unlabelled ones, however deep that is; other branches need no closer look. A segment with many values and few urls below each, such as an
article number, becomes a wildcard; a section of the site does not, however many there are. Labels speak
for values without any only where most values have some. Sister branches whose labelled urls are blocked at about the same rate are merged. What
a url's template says is its labelled purity: the share of blocked among its labelled urls, smoothed
by SMOOTHING urls of either kind, so that few labels or none do not condemn a template.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.academy import checkpointed
from lectern.llm.joins import broadcast_if_few

#: Verdict and place, as host suffix and start of the path.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
MANY = 12  # values that a variable segment has at least
FEW = 2.0  # urls below each value of a variable segment, on average, at most
SMOOTHING, PURITY = 1.0, 0.8
ALIKE = 2.0  # standard deviations
FEW_URLS = 100_000  # or branches, that may be sent to all tasks


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as (length, rule, verdict), or null. A rule fits its host and all subdomains."""
    def fitting(verdict: str, rule: str) -> Column:
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + start)
        return F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))

    return F.array_max(F.array(*(fitting(*r) for r in rules)))


def _branches(urls: DataFrame, many: int) -> DataFrame:
    """For each next segment (`part`) of each branch (host, template): the step it adds to the template.

    A segment is variable if its place under the same template has `many` values or more and at most FEW urls
    for each. It then becomes `*`; but if most values have no labels, only those do. Any other segment with
    labels becomes `|`, with the other merged branches, if they fit the common rate. `open` says whether
    blocked and unlabelled urls lie behind the step.
    """
    branches = urls.groupBy("host", "template", "part").agg(
        F.sum("n").alias("n"), F.sum("labelled").alias("l"), F.sum("blocked").alias("b"), F.count("part").alias("urls"))
    known = F.count_if(F.col("part").isNotNull() & (F.col("l") > 0))
    trees = branches.groupBy("host", "template").agg(
        F.count("part").alias("values"), known.alias("known"), F.sum("urls").alias("all_urls"), F.sum("l").alias("all_l"), F.sum("b").alias("all_b"))
    variable = (F.col("values") >= many) & (F.col("all_urls") <= FEW * F.col("values"))
    spoken_for = (F.col("l") == 0) | (2 * F.col("known") > F.col("values"))
    rate = F.col("all_b") / F.col("all_l")
    apart = F.abs(F.col("b") - F.col("l") * rate) > ALIKE * F.sqrt(F.col("l") * rate * (1 - rate))
    step = (F.when(F.col("part").isNull(), "").when(variable & spoken_for, "/*")
            .when((F.col("l") > 0) & ~apart, "/|").otherwise(F.concat(F.lit("/"), "part")))
    steps = checkpointed(branches.join(broadcast_if_few(trees, FEW_URLS), ["host", "template"]).select("host", "template", "part", step.alias("step"), "n", "l", "b"))
    behind = steps.groupBy("host", "template", "step").agg(((F.sum("b") > 0) & (F.sum("n") > F.sum("l")) & (F.col("step") != "")).alias("open"))
    return steps.select("host", "template", "part", "step").join(broadcast_if_few(behind, FEW_URLS), ["host", "template", "step"])


def path_templates(urls: DataFrame, many: int = MANY) -> DataFrame:
    """Add `template` to rows of (host, path, n, labelled, blocked), one for each host and path.

    Each round adds a segment to the templates of the branches that are still open.
    """
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    mixed = urls.groupBy("host").agg(((F.sum("blocked") > 0) & (F.sum("n") > F.sum("labelled"))).alias("open"))
    urls = checkpointed(urls.join(broadcast_if_few(mixed, FEW_URLS), "host").withColumns({"parts": parts, "template": F.lit("")}))
    settled, level = urls.where("not open"), 0
    urls = urls.where("open")
    while not urls.isEmpty():
        urls = urls.drop("open").withColumn("part", F.get("parts", F.lit(level)))
        steps = broadcast_if_few(_branches(urls, many).select(
            F.col("host").alias("h"), F.col("template").alias("t"), F.col("part").alias("p"), "step", "open"), FEW_URLS)
        same = (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")) & F.col("part").eqNullSafe(F.col("p"))
        urls = checkpointed(urls.join(steps, same).withColumn("template", F.concat("template", "step")).drop("h", "t", "p", "part", "step"))
        settled, urls, level = settled.unionByName(urls.where("not open")), urls.where("open"), level + 1
    return settled.drop("parts", "open")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url: str = "url") -> DataFrame:
    """Add host, path, rule, template, purity and verdict (allow or block) to each row.

    Urls that a rule fits are the labelled ones, and keep the rule's verdict. The others are blocked if
    the purity of their template is above PURITY. A url without `://`, or a null one, has an empty host
    and path and is judged like any other. Columns of `pages` named as a new one are replaced.
    """
    new = ("host", "path", "rule", "template", "purity", "verdict")
    pages = pages.drop(*(c for c in new if c != url))
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    fits = longest_rule(F.col("host"), F.col("path"), rules)
    labelled = pages.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("fits", fits)
    blocked = F.coalesce(F.col("fits.verdict") == "block", F.lit(False))
    labelled = labelled.select("host", "path", "n", F.when(F.col("fits").isNotNull(), F.col("n")).otherwise(0).alias("labelled"), F.when(blocked, F.col("n")).otherwise(0).alias("blocked"))
    urls = checkpointed(path_templates(checkpointed(labelled)))
    purity = (F.sum("blocked") + SMOOTHING) / (F.sum("labelled") + 2 * SMOOTHING)
    leaves = urls.groupBy("host", "template").agg(purity.alias("purity"))
    known = urls.join(broadcast_if_few(leaves, FEW_URLS), ["host", "template"]).select("host", "path", "template", "purity")
    own = F.when(F.col("purity") > PURITY, "block").otherwise("allow")
    return pages.join(broadcast_if_few(known, FEW_URLS), ["host", "path"]).select(*pages.columns, fits["rule"].alias("rule"), "template", "purity", F.coalesce(fits["verdict"], own).alias("verdict"))


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = spark.read.parquet(f"{path}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
