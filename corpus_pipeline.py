"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, folder) that works on all rows the
stage before it kept.  All but the last return the columns of ``documents``:

1. quality: documents that break a quality rule or look anomalous go;
2. near copies: of each group of near-duplicates the one with the least id stays;
3. repeated passages: words in passages of 20 words that occurred before go;
4. benchmark: documents that repeat benchmark items in a twentieth of their words go;
5. packing: what is left becomes training sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import contaminated, find_contamination
from starmart.llm.packing import pack_documents
from starmart.llm.quality import assess_quality
from starmart.llm.queries import END_ID, table, vocabulary
from starmart.llm.simhash import near_duplicates
from starmart.llm.staging import staged
from starmart.llm.substring_dedup import remove_repeats


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    judged = assess_quality(docs, table(spark, folder, "labels"), carry=docs.columns)
    return judged.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group the row with the least id stays, one of them if several have it; rows without an id come last."""
    # Ids can be missing or repeated; keys are written once, so that every step sees the same.
    keyed = staged(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")), "keyed-rows")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    placed = groups.join(keyed.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = placed.groupBy("component_id").agg(first.alias("first"))
    copies = placed.join(kept, "component_id").where("key <> first").select("key")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without repeats stay as they are; documents that lose all their words go."""
    found = remove_repeats(docs, 20, carry=docs.columns).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    columns = {c: F.col(f"row.{c}") for c in docs.columns}
    columns["text"] = F.when(changed, F.col("kept")).otherwise(columns["text"])
    columns["n_chars"] = F.when(changed, F.length("kept").cast("long")).otherwise(columns["n_chars"])
    return found.select(*(x.alias(c) for c, x in columns.items()))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = find_contamination(docs, table(spark, folder, "benchmark"), 13, carry=docs.columns)
    return found.where(~contaminated()).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), 4096, END_ID)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's rows are written before the next reads them."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
