import gzip
import hashlib
import itertools
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cubeflow.llm.html_examples import LABELLED_PAGES, made_up_pages
from cubeflow.llm.html_text import blocks_of, extract_text, features, is_main, train_tree
from cubeflow.llm.urls import UNWANTED_NAMES, WANTED_NAMES, NameModel, Rule, judge_urls, score_names, word_counts
from cubeflow.llm.warc import archive_pages, use_warc
from cubeflow.sinks.storage import run_folder

SCHEMA = "page_id long, url string, html string, text string"
LONG = "<p>" + "payload " * 30


def test_article_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav><article><h1>Caf&eacute;
      &amp; bar</h1><p>It is   <b>open</b>.<br>Come in<p>Yes.</p></article><div class="comments"><p>I went there with all of my friends and liked it.</div>
      <footer>&copy; us</footer></body></html><p"""
    rows = [(1, "u", page, "x"), (2, None, None, None), (None, "u", "", "x"), (4, "u", "<div class='ad'>Buy</div>", "x"), (5, "u", "plain words, not closed <b", "x")]
    found = [(r.doc.page_id, r.text) for r in extract_text(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()]
    assert found == [(1, "Caf\u00e9 & bar\nIt is open. Come in\nYes."), (2, ""), (None, ""), (4, ""), (5, "plain words, not closed")]
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrappers_and_open_heads_do_not_hide_articles(spark):
    text = "The ferry crosses the bay twice a day, and in summer it also calls at the island."
    article = f"<article><h1>Ferry</h1><p>{text}</article>"
    pages = [
        f'<body><div class="site has-sidebar">{article}</div>',
        f"<body><div class=widget>{article}</div>",
        f"<form class=header><main><p>{text}</main></form>",
        f"<html><head><title>T</title><body>{article}</body>",
        f"<head><title>T</title>{article}",
        f'<body><div class="has-social-header"><p>{text}</div>',
        f"<body>{article}<aside><article><p>{text}</article></aside><div class=comments><article class=comment><p>{text}</article></div>",
    ]
    found = extract_text(spark.createDataFrame([(i, "u", p, "") for i, p in enumerate(pages)], SCHEMA)).collect()
    full = f"Ferry\n{text}"
    assert {r.doc.page_id: r.text for r in found} == dict(enumerate([full, full, text, full, full, text, full]))


def share_right(tree, pages):
    judged = [is_main(tree, f) == b.label for page in pages for blocks in [blocks_of(page)] for b, f in zip(blocks, features(blocks))]
    return sum(judged) / len(judged)


def splits(tree):
    return {tree[0]} | splits(tree[2]) | splits(tree[3]) if isinstance(tree, tuple) else set()


def test_tree_is_right_on_layouts_it_has_not_seen(spark):
    tree = train_tree(spark, made_up_pages())
    assert share_right(tree, LABELLED_PAGES) >= 0.9
    assert share_right(tree, made_up_pages(200, seed=2)) >= 0.95
    # Words and links of the neighbours count, not only names and elements.
    assert splits(tree) & {0, 1, 4, 5} and splits(tree) & {2, 3}


def test_frames_and_headings_by_name(spark):
    text = "The ferry crosses the bay twice a day, and in summer it also calls at the island."
    for name in ("user-comments", "post-comments", "google-ads", "ad-slot-1"):
        page = f"<body><article><h1>Ferry</h1><p>{text}</p><div class={name}><p>{text}</p></div></article></body>"
        assert [b.named for b in blocks_of(page)] == [False, False, True]
    page = f'<body><article><h1>Ferry</h1><div class="section-header">Background</div><p>{text}</p><p><a href=/t>Times of all ferries</a></p><p>{text}</p></article></body>'
    found = extract_text(spark.createDataFrame([(1, "u", page, "")] * 2, SCHEMA)).collect()
    assert [r.text for r in found] == [f"Ferry\nBackground\n{text}\nTimes of all ferries\n{text}"] * 2


def test_long_broken_pages_take_time_in_step_with_their_length(spark):
    page = "<div>" * 50_000 + "</table>" * 50_000 + "<p>" + "word " * 200_000
    assert len(blocks_of(page)) == 1


def test_urls_by_rule_and_by_words(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/")]
    urls = ["http://A.org/x/1?q#f", "http://b.a.org/y", "https://casinowin.com", "http://citylibrary.net/p#://x", None, "no scheme", "x://h?p=/"]
    rows = [(i, u, None, "") for i, u in enumerate(urls)]
    found = [tuple(r)[1:] for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).orderBy("doc.page_id").collect()]
    assert found == [
        ("a.org", "/x/1", "a.org/x/", "block"),
        ("b.a.org", "/y", "org/", "allow"),
        ("casinowin.com", "", None, "block"),
        ("citylibrary.net", "/p", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("h", "", None, "allow"),
    ]


def test_names_are_split_into_words():
    model = NameModel()
    assert [word for word, _ in model.split("cheappillsonline")] == ["cheap", "pills", "online"]
    assert model.score("dailynews") < 0 < model.score("freecasinobonus") and model.score("qzxvk") == 0


def test_splits_equal_trying_every_split():
    rng = random.Random(1)
    for _ in range(200):
        name = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 9)))
        corpus = {"".join(rng.choice("ab") for _ in range(rng.randrange(2, 5))): rng.randrange(1, 99) for _ in range(6)}
        model = NameModel("xx", "yy", corpus_words=sum(corpus.values()))
        cost = lambda word: -math.log(corpus[word] / model.total) if word in corpus else len(word) * (math.log(model.total) + 3)
        cuts = [c for n in range(len(name)) for c in itertools.combinations(range(1, len(name)), n)]
        best = min(sum(cost(name[i:j]) for i, j in zip((0, *c), (*c, len(name)))) for c in cuts)
        assert math.isclose(sum(cost(word) for word, _ in model.split(name, corpus)), best)


def test_names_that_are_not_listed(spark):
    # Names made up for the test; the listed ones do not have them.
    unwanted = "gambling-den hotgamblers casinoplanet bestpokersites nakedbabes pornworld cheapviagra fastpaydaycash bitcoinjackpot replicarolex freekeygens spammerstools".split()
    wanted = "gardenersworld citymuseums weatherstation historyteachers riverwalks birdatlas schoolmeals villagenews mathsteacher poetryfestival farmersmarket essexlibraries".split()
    listed = {"".join(name.split()) for name in (UNWANTED_NAMES + "," + WANTED_NAMES).split(",")}
    assert not listed & {n.replace("-", "") for n in unwanted + wanted}
    text = "The gamblers left the den. World station teachers, walks and meals: gardeners, farmers market, planet sites caf\u00e9 essex"
    words = word_counts(spark.createDataFrame([(text,), (None,), ("the",)], "text string"))
    counts = {r.word: r.n for r in words.collect()}
    assert counts["the"] == 3 and "caf" not in counts
    names = spark.createDataFrame([(f"{n}.com", "/1") for n in unwanted + wanted], "host string, path string")
    scores = {r.host[:-4]: r.unwanted for r in score_names(names, words, NameModel(corpus_words=sum(counts.values()))).collect()}
    wrong = [n for n in unwanted if scores[n] <= 0] + [n for n in wanted if scores[n] >= 0]
    assert len(wrong) <= 0.15 * len(scores), wrong


def test_urls_of_odd_tables(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), []).count() == 0
    # A column with the name of a result, a repeated row and a very long part.
    rows = [("http://casinowin.com/" + "win" * 5000, "x"), ("http://casinowin.com/", "x"), ("http://casinowin.com/", "x")]
    found = judge_urls(spark.createDataFrame(rows, "url string, host string"), []).collect()
    assert [r.verdict for r in found] == ["block"] * 3 and {r.doc.host for r in found} == {"x"}


def test_archive_round_trip(spark):
    rows = [(3, "http://c/", LONG, ""), (1, "http://a/\r\nX: y", LONG, ""), (2, None, "short", ""), (4, "d", "short", ""), (5, "e", None, ""), (None, "f", LONG, ""), (1, "g", LONG, ""), (6, "h", "\u00e9" * 99 + "\r\n\r\nWARC/1.1", "")]
    path = run_folder(spark, "test-archive")
    archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    records = spark.read.format("warc").load(path)
    found = records.collect()
    assert sorted(r.record_id for r in found) == sorted(f"<urn:page:{'' if r[0] is None else r[0]}>" for r in rows)
    for record in found:
        if record.record_type == "response":
            assert record.payload_bytes == len(record.payload) and record.payload_digest == "sha256:" + hashlib.sha256(record.payload).hexdigest()
        else:
            assert record.refers_to == "<urn:page:1>" and record.payload is None and record.payload_bytes == len(LONG)
    assert sum(r.record_type == "revisit" for r in found) == 3
    headers = spark.read.format("warc").schema("record_id string, payload_bytes long, record_type string").load(path).where("record_type = 'revisit'")
    assert headers.count() == 3
    use_warc(spark)
    archive_pages(spark.createDataFrame([], SCHEMA), empty := run_folder(spark, "test-archive"))
    assert spark.read.format("warc").load(empty).count() == 0


def record(kind, block, *more):
    """A record as other programs write it."""
    return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *more, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_programs(spark):
    http = "Content-Type: application/http; msgtype=response"
    page = b"<p>WARC/1.0\r\n\r\n" * 9000
    records = [
        record("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        record("response", b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\n" + page, "WARC-Target-URI: http://a/", http),
        record("response", b"HTTP/1.1 204 No Content", http),
        record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", http),
        record("metadata", b""),
    ]
    use_warc(spark)
    folder = tempfile.mkdtemp(prefix="cubeflow-archives-")
    with pytest.raises(Exception, match="no WARC archives"):
        spark.read.format("warc").load(folder).count()
    for name, data in {"plain.warc": b"".join(records), "whole.warc.gz": gzip.compress(b"".join(records)), "each.warc.gz": b"".join(map(gzip.compress, records))}.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)
        found = [(r.record_type, r.payload_bytes, r.payload) for r in spark.read.format("warc").load(f"{folder}/{name}").collect()]
        assert found == [("warcinfo", 13, b"software: x\r\n"), ("request", 0, b""), ("response", len(page), page), ("response", 0, b""), ("revisit", None, None), ("metadata", 0, b"")]
    pages = spark.read.format("warc").load(folder).where(F.col("target_uri") == "http://a/")
    assert [r.payload for r in pages.collect()] == [page] * 3
    with open(f"{folder}/plain.warc", "r+b") as file:
        file.truncate(5000)
    with pytest.raises(Exception, match="ends inside a record"):
        spark.read.format("warc").load(f"{folder}/plain.warc").collect()
