"""Phrase mining against brute force, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lectern.llm import phrases

DOCS = "doc_id long, text string, lang string, n long"


def brute_force(rows, frequent, most):
    count, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        words[lang] += 0
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for m in range(1, 5):
                count[lang].update(tuple(w[i : i + m]) for i in range(len(w) - m + 1))
    out = []
    for lang, f in count.items():
        ranked = []
        for p, a in f.items():
            if len(p) < 2 or a < frequent:
                continue
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in f.items() if b >= frequent):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed expressions in two languages, marks without spaces, capitals, nulls and a repeated row."""
    draw = random.Random(2)
    fixed = ["New York City", "ad hoc", "ad\tinfinitum", "été  indien", "a b a b a"]
    word = lambda: draw.choice(fixed) if draw.random() < 0.3 else draw.choice("the of York city x y ad hoc ÉT a b".split(" "))
    texts = ["".join(word() + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "?x "]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, draw.choice(["en", "fr", None, "und"]), 0) for i, t in enumerate(texts)]
    return [*rows, rows[7], (900, None, "en", None), (901, "", "de", None), (None, "New York City " * 3000, "fr", 1)]


@pytest.mark.parametrize("sample", [1, 4, 200])
def test_equals_brute_force(spark, rows, sample, monkeypatch):
    """However little the sample proposes, the passes that follow find all."""
    monkeypatch.setattr(phrases.frequent_phrases, "__defaults__", (30, sample))
    got = phrases.rank_phrases(spark.createDataFrame(rows, DOCS).repartition(3))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 30, 2000)


def test_only_the_first_are_reported(spark, rows):
    got = phrases.rank_phrases(spark.createDataFrame(rows, DOCS), frequent=5, most=7)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 7)


def test_no_documents(spark):
    assert phrases.rank_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.rank_phrases(spark.createDataFrame([(1, None, None, 0)], DOCS)).count() == 0
