"""The corpus jobs over stored tables: each takes the session and the folder that holds them."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.llm.byte_bpe import decode_ids, encode_texts
from cinderlake.llm.encoding import tokenizer_file
from cinderlake.llm.html_text import extract_text
from cinderlake.llm.jaccard_join import group_similar
from cinderlake.llm.packing import pack_documents
from cinderlake.llm.quality import judge_quality
from cinderlake.llm.simhash import group_near_copies
from cinderlake.llm.source_audit import audit_sources
from cinderlake.llm.token_counts import count_tokens
from cinderlake.llm.token_files import read_token_files, write_token_files
from cinderlake.llm.toxicity import score_toxicity, train_toxicity
from cinderlake.llm.vector_search import top_k
from cinderlake.session import work_dir

HELD_OUT_FOLDS = 5
CONTEXT_TOKENS = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_crc32(rows: DataFrame, kept: list[str]) -> DataFrame:
    """The kept columns, with ids_crc32 and n_tokens of the packed ids instead of the ids themselves."""
    return rows.select(*kept, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def seekable_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files and digest every document as read back from them."""
    files = write_token_files(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), work_dir(spark), end_id=2)
    return with_crc32(read_token_files(spark, files), ["doc_id", "start"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every token of the corpus in sequences of 1,024."""
    return digest_pieces(pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def digest_pieces(pieces: DataFrame) -> DataFrame:
    return with_crc32(pieces, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]).drop("n_tokens")


def held_out() -> Column:
    """One document in five, by its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned without the held-out fold."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "passages")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to find those that exceed a model's context."""
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth vector."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    groups = group_near_copies(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source lies from the others of its language, and which terms set it apart."""
    return audit_sources(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their 5-word sequences."""
    return group_similar(table(spark, data_dir, "documents"))
