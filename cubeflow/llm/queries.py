"""One job for each operation, over whole tables of a folder: ``(spark, folder)`` in, a table out.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cubeflow.llm.conversations import repair_conversations
from cubeflow.llm.counts import count_tokens
from cubeflow.llm.exact import mark_exact_duplicates
from cubeflow.llm.html_text import extract_text
from cubeflow.llm.mixing import LEVELLED_KEEP, mix_documents
from cubeflow.llm.near import mark_near_duplicates
from cubeflow.llm.packing import pack_documents
from cubeflow.llm.personal_data import find_personal_data
from cubeflow.llm.quality import judge_quality
from cubeflow.llm.tables import computed_once, read_table, stored
from cubeflow.llm.token_store import read_tokens, write_tokens
from cubeflow.llm.urls import Rule, judge_urls, word_counts
from cubeflow.llm.warc import archive_pages, use_warc
from cubeflow.sinks.storage import run_folder

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select("doc.doc_id", "n_tokens", F.coalesce(F.length("doc.text"), F.lit(0)).cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which near duplicates each document reaches, by runs of four words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_near_duplicates(docs, shingle_words=4, columns=["doc_id"])
    return marked.select("doc.doc_id", "n_shingles", "component_id", F.col("doc.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all token ids to a compressed store and reports each document as read back."""
    path = run_folder(spark, "token-ids")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    size = (F.octet_length("ids") / 4).cast("long")
    return read_tokens(spark, path).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages as WARC and reports each record as read back.

    Digests and sizes of stored payloads are taken from the payloads themselves; of
    revisits, only the headers are read."""
    path = run_folder(spark, "page-archive")
    archive_pages(read_table(spark, folder, "pages"), path)
    archive = spark.read.format("warc")
    responses = archive.load(path).where("record_type = 'response'")
    responses = responses.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}).drop("payload")
    revisits = archive.schema("record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long").load(path)
    revisits = revisits.where("record_type = 'revisit'").withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha256:", ""))
    page = lambda column: F.nullif(F.regexp_extract(column, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), F.col("target_uri").alias("url")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of texts that are equal but for white space."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs, columns=["doc_id"]).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    texts = extract_text(read_table(spark, folder, "pages"))
    return texts.select("doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site of each page may be used."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    words = stored(word_counts(read_table(spark, folder, "documents")), "word-counts")
    return judge_urls(pages, URL_RULES, words=words).select("doc.page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over each document and whether it stays after line-first cleaning."""
    judged = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc.doc_id", *counts, F.length("clean_text").cast("long").alias("clean_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is drawn for the target mixture, and whether it was."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return mix_documents(docs, keep=LEVELLED_KEEP).select("doc.doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def run_digests(marked: DataFrame) -> DataFrame:
    """For each document the number of its runs, the one that repeats most often for its
    period, and digests of all runs and of the text without repeats."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    marked = computed_once(marked, most=most, lines=F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""))
    return marked.select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts of the certain kinds, and all spans."""
    marked = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return marked.select("doc.doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def conversation_reports(turns: DataFrame) -> DataFrame:
    """The report on each conversation, with a digest of its repaired turns."""
    repaired = repair_conversations(turns)
    schema = StructType([repaired.schema["conversation"], repaired.schema["report"]]).add("repaired_sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, separator = hashlib.sha256(), ""
        for batch in batches:
            digests = []
            reported = batch.column("report").is_valid()
            for role, text, last in zip(*[c.to_pylist() for c in (batch.column("role"), batch.column("text"), reported)]):
                if last:
                    digests.append(whole.hexdigest())
                    whole, separator = hashlib.sha256(), ""
                else:
                    whole.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            reports = batch.filter(reported)
            yield pa.RecordBatch.from_arrays([reports.column("conversation"), reports.column("report"), pa.array(digests, pa.string())], schema.names)

    return repaired.mapInArrow(digest, schema).select("conversation", "report.*", "repaired_sha256")
