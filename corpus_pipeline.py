"""Turn the documents table into packed training sequences, one stored stage after another.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
``run`` writes every stage as Parquet to the session's shared folder and reads it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.llm.encoding import tokenizer_file
from cinderlake.llm.packing import pack_documents
from cinderlake.llm.queries import digest_pieces
from cinderlake.llm.quality import judge_quality
from cinderlake.llm.simhash import group_near_copies
from cinderlake.llm.toxicity import drop_toxic_rows, train_toxicity
from cinderlake.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).where("kept").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labels table.

    Each is judged by its own text, also where ids are missing or name several texts.
    """
    return drop_toxic_rows(docs, train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, or without any if none has one.

    Rows are told apart by a key of their own, stored with them, as ids may repeat or be missing.
    """
    path = f"{work_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = group_near_copies(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every token of the remaining documents in sequences of 1,024."""
    return digest_pieces(pack_documents(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{work_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
