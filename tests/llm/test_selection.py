import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cubeflow.llm.mixing import mix_documents, sample_mixture
from cubeflow.llm.quality import clean_documents, judge_quality
from cubeflow.llm.queries import quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"
WORD = r"[^\x20\x09-\x0D]+"
PROSE = "The river was high that spring, and nobody crossed it before May."


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_over_whole_texts(spark, sf001):
    texts = [None, "", "\n \n", "a b c d e " * 3, "x\nx\n\nx y\nx", "a a a a a a a", PROSE + "\n" + PROSE, "\u00e9\u00a0b <&>"]
    frame = spark.createDataFrame([(i, t, None, None, 0, "") for i, t in enumerate(texts)], SCHEMA)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r[0]: tuple(r[1:]) for r in judge_quality(frame).select("doc.doc_id", *columns).collect()} == {i: counts(t) for i, t in enumerate(texts)}
    expected = {r.doc_id: counts(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r[0]: tuple(r[1:]) for r in quality_verdicts(spark, sf001).select("doc_id", *columns).collect()} == expected


def test_lines_go_before_documents(spark):
    other = "Further up, the valley opens into meadows where sheep graze all summer long."
    texts = [f"{PROSE}\n{other}\nPrivacy policy", f"{PROSE}\nHome | News | Sport | Weather | Travel | Food | Culture | More", "Too short.", None]
    frame = spark.createDataFrame([(i, t, None, None, 0, "w") for i, t in enumerate(texts)], SCHEMA)
    assert [tuple(r) for r in clean_documents(frame).collect()] == [(0, f"{PROSE}\n{other}", None, None, len(PROSE + other) + 1, "w")]
    assert clean_documents(frame.limit(0)).count() == 0


def test_long_articles_of_one_line_stay(spark):
    draw = random.Random(5)
    article = lambda n: " ".join(f"word{draw.randrange(600)}" for _ in range(n))
    long = article(6000)
    assert len(set(long.split())) < 0.2 * 6000
    good = [long, f"{article(200)} privacy policy {article(200)}", " • ".join(article(60) for _ in range(5))]
    bad = ["spam and eggs " * 400, " | ".join(article(2) for _ in range(300)), "Read our privacy policy and our terms of use before you go on to this site"]
    frame = spark.createDataFrame([(i, t, None, None, 0, "w") for i, t in enumerate(good + bad)], SCHEMA)
    assert {r.doc_id: r.text for r in clean_documents(frame).collect()} == dict(enumerate(good))


def test_labelled_documents(spark, sf01):
    judged = quality_verdicts(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_mixture_reaches_its_shares(spark):
    rows = [(i, "a b c d " * (1 + i % 3), ["en", "fr", None][i % 7 % 3], ["web", "books"][i % 4 == 0], 0, "w") for i in range(4000)] + [(1, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_documents(frame, {"source": {"web": 0.5, "books": 0.4, "missing": 0.1}, "lang": 1.0}).cache()
    weight = F.col("probability") * F.col("n_tokens")
    share = {r.source: r.weight for r in mixed.groupBy("source").agg(F.sum(weight).alias("weight")).collect()}
    assert abs(share["web"] / (share["web"] + share["books"]) - 5 / 9) < 0.01
    language = {r.lang: r.now / r.before for r in mixed.where("n_tokens > 0").groupBy("lang").agg(F.sum(weight).alias("now"), F.sum("n_tokens").alias("before")).collect()}
    assert max(language.values()) - min(language.values()) < 0.01
    drawn, expected = mixed.agg(F.sum(F.col("sampled").cast("int")), F.sum("probability")).first()
    assert mixed.count() == 4001 and abs(drawn - expected) < 150 and mixed.agg(F.max("probability")).first()[0] <= 1.0001
    assert sample_mixture(frame.limit(0)).count() == 0 and sample_mixture(frame).columns == frame.columns


def test_small_sources_do_not_shrink_the_others(spark):
    rows = [(i, "a b c d " * 5, "en", ["web", "books"][i % 4 == 0], 0, "w") for i in range(2000)]
    tail = [(-i, "one short note", "en", f"s{i}", 0, "w") for i in range(1, 40)] + [(-40, "one", None, None, 0, "w")]
    for more in ([], tail):
        mixed = mix_documents(spark.createDataFrame(rows + more, SCHEMA), keep=0.8).cache()
        kept, total = mixed.agg(F.sum(F.col("probability") * F.col("n_tokens")), F.sum("n_tokens")).first()
        assert abs(kept / total - 0.8) < 1e-6
        assert mixed.where("source like 's%' or source is null").agg(F.min("probability")).first()[0] in (None, 1.0)


def test_pipeline_over_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, odd)
        assert found.columns == docs.columns
    assert corpus_pipeline.run(spark, odd).agg(F.sum("length")).first()[0] > 100_000
