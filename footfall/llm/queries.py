"""Ready-made jobs over the tables in one folder; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.byte_pairs import decode_bytes, encode_bytes
from footfall.llm.centroids import cluster_embeddings
from footfall.llm.conversations import repair_conversations, sum_up_repairs
from footfall.llm.credentials import KINDS, find_secrets, fit_randomness, written_spans
from footfall.llm.decontamination import find_leaks
from footfall.llm.embedding_links import link_embeddings
from footfall.llm.language_id import fit_languages, identify_languages
from footfall.llm.near_duplicates import near_duplicate_classes
from footfall.llm.page_text import extract_pages
from footfall.llm.quality import fit_quality, score_quality
from footfall.llm.sentence_pieces import decode_tokens, encode_texts
from footfall.llm.shards import shard_rows
from footfall.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document by the CRC-32 of its id's text; 0 to ``folds`` - 1, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    Fold 1 of 3 is held out. A document with a null id is neither learned from nor held out.
    """
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_fold(3) != 1).select("text", "lang"))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "trusted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones.

    Fold 0 of 5 is held out. A document with a null id is neither learned from nor held out.
    """
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(_fold(5) != 0).select("doc_id", "toxic"))
    found = score_toxicity(docs, model)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether a training corpus would keep it."""
    docs = _table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, _table(spark, tables_dir, "labels")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the written forms, and the spans of all."""
    docs = _table(spark, tables_dir, "documents")
    found = find_secrets(docs, fit_randomness(docs))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    digest = F.sha2(written_spans(F.col("base")), 256)
    return found.select("doc_id", *map(number, KINDS[:3]), digest.alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards of equal row counts."""
    placed = shard_rows(_table(spark, tables_dir, "documents"), shards=8)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_pages(_table(spark, tables_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the group they form."""
    return link_embeddings(_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in which an item of the benchmark stands, and how far it was changed."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece tokens of every document, and whether they decode to its text.

    A text that holds SentencePiece's own mark for a blank comes back with a blank.
    """
    digest = lambda text: F.sha2(text, 256)
    written = F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    encoded = encode_texts(_table(spark, tables_dir, "documents")).select("doc_id", "token_ids", digest(written).alias("written"))
    same = digest(F.col("decoded")) == F.col("written")
    return decode_tokens(encoded).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("round_trip"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair cost, and a digest of the result.

    ``conversations`` names the conversations to report in ``conv_id``; one without any
    turn has no faults and an empty repair.
    """
    found = sum_up_repairs(repair_conversations(turns))
    asked = conversations.select("conv_id").distinct()
    report = asked.join(found.withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return report.select("conv_id", *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in report.columns[1:]])


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster, one of sixteen, and how close the clusters are.

    The first centroids are the vectors whose ids, hashed, come first.
    """
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = cluster_embeddings(_table(spark, tables_dir, "embeddings"), drawn)
    per_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]
    written = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    return found.vectors.select(
        "vec_id",
        "cluster",
        "distance",
        per_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        per_cluster(written, "string").alias("centroid_sha256"),
    )


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and a digest of the bytes they decode to."""
    decoded = decode_bytes(encode_bytes(_table(spark, tables_dir, "documents")))
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
