"""The training-data operators applied to whole tables of a data folder.

Each function takes a session and a folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``.  Vocabulary
files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import contaminated, find_contamination
from starmart.llm.fill_in_middle import fill_in_middle, restore_texts
from starmart.llm.html_text import extract_main_text
from starmart.llm.language_model import score_texts, train_model
from starmart.llm.packing import pack_documents
from starmart.llm.quality import COUNTS, assess_quality
from starmart.llm.secret_scan import KINDS, find_secrets
from starmart.llm.simhash import near_duplicates
from starmart.llm.substring_dedup import remove_repeats
from starmart.llm.token_counts import count_tokens
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.url_filter import filter_urls
from starmart.session import scratch_folder

# Appended to every document's ids, in packed sequences and in token files.
END_ID = 2
# Documents longer than this do not fit the context of the models trained on them.
CONTEXT_TOKENS = 2048
# Hosts and paths with a settled verdict.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 4096 tokens, one row per piece."""
    return pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), 4096, END_ID)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = count_tokens(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared scratch folder and read each one's place back."""
    out = scratch_folder(spark, "token-files")
    shards = write_token_files(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), out, END_ID)
    return read_token_files(shards, out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies each document belongs to, with its fingerprint in hexadecimal."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of 20 words that occurred before."""
    found = remove_repeats(table(spark, folder, "documents"), 20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document shares with benchmark items, 13 in a row or more, and whether it is contaminated."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them, beside a word-frequency base."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = train_model(docs.where("not held_out"), scratch_folder(spark, "language-model"))
    return score_texts(docs, model, keep=["held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    found = assess_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the words in it."""
    return filter_urls(table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, cuts and digest, and the digest of the text restored from it."""
    found = restore_texts(fill_in_middle(table(spark, folder, "documents")))
    digests = (F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those that stand there as they are, and the places of all."""
    found = find_secrets(table(spark, folder, "documents")).withColumn("plain", F.expr("filter(secrets, s -> not s.decoded)"))
    places = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.expr(places.format("plain")), 256).alias("base_sha256"),
        F.expr(places.format("secrets")).alias("spans"),
    )
