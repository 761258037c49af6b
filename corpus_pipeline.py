"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as written to
Parquet; all but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packing import pack, token_pieces
from ledgerline.llm.quality_rules import judge_quality
from ledgerline.llm.secrets import scan
from ledgerline.llm.simhash_dedup import near_duplicates
from ledgerline.llm.storage import listed, new_folder, remove
from ledgerline.llm.suffix_dedup import remove_repeated_bytes


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Intermediate tables of the stage before: its result is written by the time the next one starts.
_finished: list[str] = []


def _clearing(stage: Stage) -> Stage:
    """Let a stage start by removing the intermediate tables of the one before."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove(spark, _finished)
        with listed(_finished):
            return stage(spark, docs, sf_dir)

    return run_stage


def _documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with n_chars as the text now has it."""
    out = docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs
    return out.select(*(F.col(f"`{c}`") for c in columns))


@_clearing
def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


@_clearing
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates, keep the document with the smallest number; of rows with that number, one."""
    found = near_duplicates(docs)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # where a group has no numbers at all, equal fingerprints tell its copies
    return first.withColumn("copy_of", F.coalesce(F.col("component_id").cast("string"), "fingerprint")).dropDuplicates(["copy_of"]).select(*docs.columns)


@_clearing
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once; documents left without text go."""
    cut = remove_repeated_bytes(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return _documents(cut.where("n_removed = 0 or trim(text) <> ''"), docs.columns)


@_clearing
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _documents(scan(docs).withColumn("text", F.col("clean")), docs.columns)


@_clearing
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise, and pack into sequences of 1024 tokens: each piece's ids with its sequence and offset."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs.select("doc_id", "text"), tokenizer))


STAGES = [
    ("quality rules", drop_junk),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, each stage's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
