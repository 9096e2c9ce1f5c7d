"""Quality rules and decontamination of documents, made up here."""

from __future__ import annotations

import random
import re

from lectern.llm import contamination, quality

DOCS = "doc_id long, text string, kept string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_equal_plain_counts(spark):
    """Made-up texts with repeated lines and phrases, signs and white space of all kinds."""
    draw = random.Random(9)
    words = ["a", "é#", "$$", "b|c", "of", "the", "x", "<p>", "日本", "\x85"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "\n", "\t", "\n\n", "\r\n"]) for _ in range(draw.choice([0, 3, 60, 200]))) for _ in range(120)]
    texts += [None, "", "\n \n \n", "one two three " * 30, " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49))]
    rows = [(i, t, "old", None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    for i, t, _, _ in rows:
        t = t or ""
        w = WORD.findall(t)
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        repeated = len({k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)})
        lines = t.split("\n")
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines)), repeated)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(w) < 50 or 100 * repeated > 50 * len(w)) and not (got[i].base_failed and got[i].kept)
    good = quality.keep_good(spark.createDataFrame(rows, DOCS))
    assert good.columns == ["doc_id", "text", "kept", "n_words"] and {r.doc_id for r in good.collect()} == {i for i, r in got.items() if r.kept}
    assert quality.judge_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_rules_reject_what_labels_call_bad(spark, sf001):
    """Two rules each find bad documents that no other rule finds, and none rejects a good one."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = quality.judge_quality(docs).where("not base_failed").collect()
    assert not [r.doc_id for r in rows if r.kept != (r.quality == 1)]
    broken = [{x.name for x in quality.RULES if quality.first_rejection(r.text, (x,))} for r in rows if r.quality == 0]
    alone = {next(iter(names)) for names in broken if len(names) == 1}
    assert alone >= {"words without letters", "marked words"}


def test_containment_equals_plain_sets(spark):
    """Made-up items of all lengths, cut into documents whole, in part and not at all."""
    draw = random.Random(10)
    word = lambda: f"w{draw.randint(0, 5000)}"
    items = [(i, " ".join(word() for _ in range(draw.choice([3, 8, 20, 90])))) for i in range(60)] + [(60, None), (61, "")]
    texts = []
    for i in range(150):
        filler = [word() for _ in range(draw.randint(0, 300))]
        part = (draw.choice(items)[1] or "").split()
        part = part[: draw.choice([len(part), len(part) * 9 // 10, len(part) // 2])]
        texts.append(" ".join(filler + part + filler[:9]))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(None, None, None, None)], DOCS)
    width = contamination.WORDS
    grams = lambda t: {tuple(w[k : k + width]) for w in [WORD.findall((t or "").lower())] for k in range(len(w) - width + 1)}
    want = {(d, i) for d, t in enumerate(texts) for i, x in items if (g := grams(x)) and len(g & grams(t)) >= contamination.CONTAINMENT * len(g)}
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_items(docs, table).collect()}
    assert got == want and len(want) > 50
    assert contamination.find_items(docs.limit(0), table).count() == 0 and contamination.find_items(docs, table.limit(0)).count() == 0


def test_only_rows_that_hold_an_item_go(spark):
    """Made-up rows that share an id or have none."""
    item, clean = " ".join(f"i{k}" for k in range(30)), " ".join(f"c{k}" for k in range(30))
    rows = [(1, f"x {item} y", "", ""), (1, clean, "", ""), (None, item, "", ""), (None, clean, "", ""), (2, None, "", "")]
    got = contamination.drop_contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert got.columns == ["doc_id", "text", "kept", "n_words"]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted([(1, clean), (None, clean), (2, None)], key=str)
