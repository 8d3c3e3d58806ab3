"""Turns a table of raw documents into token ids for training.

Toxic documents go first, then exact copies and near duplicates; what is left is
mixed to target shares of its sources and encoded.  Each stage takes
``(spark, docs, tables_dir)``; all but the last return rows with the columns of ``docs``.

Rows without a doc_id leave at the first duplicate stage, and of rows that
repeat a doc_id one stays.  A NULL text counts as empty.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventstate.llm import bpe, exact_dedup, mixing, simhash, toxicity
from eventstate.llm.text import read_table
from eventstate.operators.lineage import shared_folder


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of ``ids``."""
    found = docs.join(ids, "doc_id", "left_semi")
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return found.withColumn("_nth", nth).where("_nth = 1").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; all of them if no labels tell what is toxic."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each different text."""
    return _with_ids(docs, exact_dedup.exact_copies(docs).where("kept").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return _with_ids(docs, groups.where("doc_id = component_id").select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, always whole.

    A last copy that the mix takes in part is kept if that is half of it or
    more, so each source is off its target by at most half a document.
    """
    part = F.col("taken") - F.col("copies") * F.col("size")
    copies = F.col("copies") + F.when((part > 0) & (2 * part >= F.col("size")), 1).otherwise(0)
    taken = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max(copies).cast("int").alias("_copies")).where("_copies > 0")
    return (
        docs.join(taken, "doc_id")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_and_decode(docs, tokenizer).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over ``documents``, each from the table that the one before wrote."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
