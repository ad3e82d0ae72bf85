"""Corpus jobs bound to stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm import (
    bpe,
    byte_tokens,
    contamination,
    exact,
    lengths,
    licenses,
    manifest,
    near,
    negatives,
    quality,
    repeats,
    secrets,
    warc,
)
from vantage.session import fresh_dir, materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the best matching run of words."""
    return contamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with coverage and position."""
    return licenses.find_notices(_table(spark, folder, "documents"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and read the archives back: what was stored whole and what refers to it."""
    target = fresh_dir(spark, "archives")
    manifest = warc.write_archives(_table(spark, folder, "pages"), target)
    key = lambda c: F.when(F.col(c) != "", F.col(c)).cast("long")
    return warc.read_archives(manifest, target).select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each document's text is a copy of, up to white space."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def context_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that every context limit keeps and cuts over the whole corpus."""
    counts = bpe.token_counts(_table(spark, folder, "documents"), bpe.read_vocabulary())
    # Two branches read the histogram; stored, it is counted once.
    return lengths.context_limits(materialize(lengths.length_histogram(counts), "lengths"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, for comparing tokenizer releases."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), bpe.read_vocabulary())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    encoded = byte_tokens.encode_documents(_table(spark, folder, "documents"), byte_tokens.read_ranks())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of an embedding table, searched among all its rows."""
    return negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def received_documents(docs: DataFrame) -> DataFrame:
    """Check the texts in ``received_text`` against the manifest of the documents; proofs are given as digests."""
    siblings = F.array_join(F.transform("path", lambda step: step["siblings"]), "")
    return manifest.check_received(docs, received={"text": "received_text"}).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once in the corpus."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    # A cut may split a character; the text marks what is left of it.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 80 percent or more."""
    return near.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and hex keys in every document, also behind URL, Unicode, base64 and compressed layers."""
    spans = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.scan_documents(_table(spark, folder, "documents")).select(
        "doc_id", *map(count, secrets.KINDS), F.sha2(spans("plain"), 256).alias("base_sha256"), spans("found").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that a third of the ids, held out, had no part in."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality.fit(docs.where(~held_out), _table(spark, folder, "labels"), "quality")
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
