"""From raw documents to training tokens, in five stages.

Documents of poor quality go, near-duplicates are reduced to one each, documents
that hold benchmark items go, secrets are blanked out, and what is left is
tokenized. Every stage reads what the one before wrote, so a failed run can go on
from the last finished stage.

    spark-submit --py-files footfall.zip corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.credentials import fit_randomness, hide_secrets
from footfall.llm.decontamination import keep_unleaked
from footfall.llm.near_duplicates import keep_one_per_class
from footfall.llm.quality import fit_quality, keep_good
from footfall.llm.sentence_pieces import encode_texts
from footfall.session import shared_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier keeps."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_per_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return keep_unleaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their text replaced by a mark; ``n_chars`` follows the text."""
    return hide_secrets(docs, fit_randomness(docs))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of every document: ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return encode_texts(docs).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; stage results stay in the shared checkpoint folder."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).agg(F.count("*"), F.sum("n_tokens")).show()
