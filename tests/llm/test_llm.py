"""Each training-data operator against a plain version of what it computes, on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm import chat, contamination, html_text, language_model, mixing, near_copies, passages, quality, token_files, urls
from lectern.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(["ta", "ri", "mo", "né", "ku"], k=draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, a shared passage, nulls, empty texts and a repeated row."""
    base, passage = made_up_words(1, 200), made_up_words(2, 60)
    near = base[:100] + ["other"] + base[101:]
    texts = [" ".join(base), " ".join(base), "\n".join(near), " ".join(made_up_words(3, 80) + passage), " ".join(passage + made_up_words(4, 90)),
             None, "", "one", "  two\twords \n", " ".join(made_up_words(5, 5000)), "<|endoftext|> x\x0by", " ".join(made_up_words(6, 49))]
    rows = [(i, t, "en", None if i % 4 == 3 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "a b c d e f", None, None, None)], DOCS).repartition(3)


def ids_last(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert passages.remove_repeated_passages(none).count() == 0
    assert near_copies.join_near_copies(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language_model.score_texts(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert token_files.tokenize_documents(none).count() == 0
    assert contamination.find_items(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_own_columns_win_over_clashing_ones(docs):
    clash = docs.withColumns({"n_words": F.lit("x"), "size": F.lit("x"), "block": F.lit("x"), "kept": F.lit(None).cast("string")})
    assert dict(passages.remove_repeated_passages(clash).dtypes)["n_words"] == "bigint"
    assert dict(quality.judge_quality(clash).dtypes)["kept"] == "boolean"
    assert mixing.mix_sources(clash).where("size = 'x'").count() == docs.count()
    assert passages.remove_repeated_passages(clash).count() == docs.count()


def test_repeated_passages(docs):
    last = 2**63 - 1
    rows = [(last if r.doc_id is None else r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    first: dict[tuple, int] = {}
    for i, w in sorted(rows):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    want = []
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = passages.remove_repeated_passages(docs).select(F.coalesce("doc_id", F.lit(last)), "n_words", "n_removed", "kept_text")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert sum(r[2] for r in want) > 200


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_hold_every_shift(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_copies(docs):
    grams = []
    for r in docs.collect():
        w = WORD.findall(r.text or "")
        grams.append((r.doc_id, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    links = [sum(len(a & b) >= 0.8 * len(a | b) for j, (_, b) in enumerate(grams) if i != j and a) for i, (_, a) in enumerate(grams)]
    got = near_copies.join_near_copies(docs).collect()
    assert ids_last((r.doc_id, r.n_links) for r in got) == ids_last((i, n) for (i, _), n in zip(grams, links))
    assert {r.doc_id: r.class_id for r in got}[2] == 0
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()}.isdisjoint({1, 2})


def test_large_groups_are_verified_in_blocks(spark, monkeypatch):
    """Made-up texts that differ in one word each, in more blocks than one."""
    monkeypatch.setattr(near_copies, "BLOCK_NODES", 7)
    base = made_up_words(8, 100)
    rows = [(i, " ".join([*base[: i * 3], f"w{i}", *base[i * 3 + 1 :]])) for i in range(30)]
    grams = [{tuple(w[k : k + 5]) for k in range(96)} for w in (t.split() for _, t in rows)]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for a in grams]
    got = near_copies.join_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r.class_id, r.n_links) for r in got.orderBy("doc_id").collect()] == [(0, n) for n in want]


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (52, 51), (60, 60)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 51: 50, 52: 50}


def test_contamination(spark, docs):
    passage = made_up_words(2, 60)
    items = [(1, " ".join(passage[5:40])), (2, " ".join(passage[:30] + made_up_words(9, 4))), (3, "too short"), (4, None), (5, " ".join(made_up_words(10, 40)))]
    got = contamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(3, 1), (3, 2), (4, 1), (4, 2)]


def test_token_files_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    want, start = [], 0
    for r in rows:
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.tokenize_documents(docs).orderBy("start").collect()
    assert [tuple(r) for r in got] == want


def test_pieces_encode_like_whole_texts():
    """Made-up texts with odd white space, signs and scripts."""
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" a  b\n\n c  d ", "a\n b", "\n", "x \n y", "don't  stop's 12 3a", "é à l'œuvre “quoted” ну да 　日本 語", "a\x1c b\x85 c", "tab\t x", "a  b  c", ""]
    ids, counts = token_files.Encoder(plain.to_str()).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_wavelet_matrix():
    ids = np.random.RandomState(1).randint(0, 300, 2000)
    m = token_files.WaveletMatrix.of(ids)
    assert (m.ids() == ids).all() and all(m.access(i) == ids[i] for i in range(0, 2000, 37))
    for x in (0, 7, 299, 511, 10**6):
        assert m.count(x) == (ids == x).sum() and m.places(x) == np.flatnonzero(ids == x).tolist()


def test_mixture(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), None if i % 5 == 4 else f"s{i % 5}", "extra") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, more string")
    sizes = {s: sum(i % 7 for i, _, x, _ in rows if x == s) for s in ("s0", "s1", "s2", "s3", None)}
    weights, targets, left = dict(zip(sizes, [5, 2, 1, 5, 2])), {}, 1.5 * sum(sizes.values())
    while True:  # hand out by weight; a source that is full leaves the rest to the others
        open_ = {s: w for s, w in weights.items() if s not in targets}
        full = {s for s, w in open_.items() if left * w / sum(open_.values()) > 2 * sizes[s]}
        if not full:
            targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    mixed = mixing.mix_sources(docs)
    got = mixed.groupBy("source").agg(F.first("target"), F.sum(mixing.word_count(F.col("text")) * F.col("times")), F.max("times")).collect()
    for source, target, taken, times in got:
        assert math.isclose(target, targets[source], rel_tol=1e-9) and abs(taken - target) <= 12 and times <= 2
    again = mixing.mix_sources(docs.repartition(5))
    assert sorted(map(str, mixed.select("doc_id", "times").collect())) == sorted(map(str, again.select("doc_id", "times").collect()))


def test_language_model(spark):
    """Made-up texts over a small vocabulary in which some words follow each other more often."""
    draw = random.Random(3)
    rows = [(i, " ".join(itertools.chain(*((w, w.upper()) for w in draw.choices(["ba", "do", "ki", "lu"], k=30)))) + f" x{i}") for i in range(300)]
    out = language_model.score_texts(spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")).toPandas()
    held = out[out.held_out]
    assert len(out) == 301 and held.score.mean() > held.base_score.mean() + 5
    assert (out.score < 0).all() and out.train_tokens.nunique() == 1
    assert out.train_tokens[0] == out[~out.held_out].n_tokens.sum()


def test_pairs_of_rare_words_count(spark):
    """Made-up texts of 12,000 fixed pairs of words, all about equally rare: the second word is certain after the first."""
    draw = random.Random(4)
    rows = [(i, " ".join(f"a{k} b{k}" for k in draw.choices(range(12_000), k=800))) for i in range(300)]
    out = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    held = out[out.held_out]
    assert len(held) and (held.score > 0.6 * held.base_score).all()


def test_quality_cascade(docs):
    good, shout = " ".join(made_up_words(11, 80)), " ".join(w.upper() + "!!" for w in made_up_words(12, 80))
    assert quality.first_rejection(good, quality.RULES) is None and quality.first_rejection(shout, quality.RULES)
    orders = itertools.permutations(quality.RULES)
    assert len({tuple(quality.first_rejection(t, o) is None for t in (good, shout)) for o in orders}) == 1
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert got[0].kept and got[11].base_failed and not got[5].kept and got[9].n_words == 5000


def test_chat_events(spark):
    """A made-up log: a streamed answer is edited, then made anew."""
    log = [(1, 0, 0, "message", "user", "</s>[INST] <\\/s> hi"), (1, 1, 1, "delta", "assistant", "He"), (1, 1, 2, "delta", None, "llo"), (1, 1, 3, "edit", None, "Bye"),
           (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "<|im_end|>"), (1, 1, 6, "delta", None, "\n!"), (1, 2, 7, "delta", "user", "x"), (1, 2, 8, "delete", None, None), (2, 0, 0, None, None, None)]
    rows = chat.format_chats(spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")).collect()
    texts = {c: [m for r in rows if r.conv_id == c for m in chat.parse(r.rendered)] for c in (1, 2)}
    assert texts == {1: [("user", "</s>[INST] <\\/s> hi"), ("assistant", "<|im_end|>\n!")], 2: [("", "")]}
    digest = {r.conv_id: r for r in chat.digest_chats(chat.format_chats(spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string"))).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"<|im_end|>\n!").hexdigest() and digest[1].n_turns == 2


def test_main_text():
    """A made-up page with an article among menus, adverts and comments."""
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav><header><h1>Site</h1></header>
    <div class="cookie-notice">We use cookies, please accept them all.</div><div id=story><h1>Title</h1><p>First <b>bold</b>ly &amp;\n told, <a href=x>linked</a>.
    <div class="ad">Buy this now!</div><p>Short.</div><div class="comments"><p>I disagree with all of that, strongly.</div><form>Name <input></form><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "Title First boldly & told, linked. Short."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_articles_are_kept_whole():
    """Made-up pages: articles with adverts in a row, links alone and a short end, and one page whose article is only a teaser."""
    long, end, ad = "word " * 400 + "first.", "The end is short.", "<div class=ad>Buy!</div>"
    links = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(5))
    for tag in ("article", "main"):
        page = f"<div>Out here.</div><{tag}><p>{long}</p>{ad * 4}<p>{end}</p><ul>{links}</ul><p>Thanks.</p>{ad}<p><a href=/x>More</a></p></{tag}><div>Out there.</div>"
        assert html_text.main_text(page) == f"{long} {end} {' '.join(f'Source {i}' for i in range(5))} Thanks. More"
    assert html_text.main_text(f"<div id=story><p>{long}</p></div><article><a href=/y>Next</a> Teaser.</article>") == f"{long} Next Teaser."


def test_url_verdicts(spark):
    rows = [(1, "https://EXAMPLE.com/en/5?x"), (2, "http://www.example.com/en/5"), (3, "http://a.net/es/1#t"), (4, "http://a.net/de/1"), (5, "http://notexample.com/en/1"), (6, None), (7, "no scheme"), (8, "http://a.org")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {1: ("example.com", "/en/5", "example.com/en/", "block"), 2: ("www.example.com", "/en/5", "www.example.com/en/", "allow"), 3: ("a.net", "/es/1", "net/es/", "block"),
                   4: ("a.net", "/de/1", None, "allow"), 5: ("notexample.com", "/en/1", "com/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("a.org", "", None, "allow")}


def test_templates_condemn_unlabelled_siblings(spark):
    """Made-up hosts: nearly all labelled articles of a shop are blocked, so the rest are too."""
    rules = (*(("block", f"shop.io/p/{i}/") for i in range(20)), ("allow", "news.io/"))
    rows = [(i, f"http://shop.io/p/{i}/") for i in range(25)] + [(100 + i, f"http://news.io/p/{i}/") for i in range(20)]
    got = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert all(got[i] == "block" for i in range(25)) and all(got[100 + i] == "allow" for i in range(20))


@pytest.mark.parametrize("pages", [1, 5])
def test_many_sections_do_not_condemn_clean_ones(spark, pages):
    """Made-up hosts with two blocked sections among more and more clean ones."""
    rules = (("block", "net/es/"), ("block", "net/fr/"))
    rows = [(n, f"http://h{n}.net/{part}/{i}") for n in (4, 11, 12, 40) for part in ["es", "fr", "en", "de", *(f"part{k}" for k in range(n - 4))]
            for i in range(max(pages, 5 * (part in ("es", "fr"))))]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert len(got) == len(rows) and all((r.verdict == "block") == r.path.startswith(("/es/", "/fr/")) for r in got)
