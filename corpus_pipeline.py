"""From raw documents to token ids, in five stages.

1. Quality rules remove damaged and outlying documents.
2. Of each group of near duplicates one document stays.
3. Documents that consist of benchmark passages to a twentieth or more go.
4. Credentials that look live are masked in the text; widely copied examples stay.
5. The remaining texts are encoded into SentencePiece ids, with a digest of the
   text that decoding gives back.

Every stage takes (spark, docs, data_dir) and sees all that the stage before it
kept. ``run`` writes each result to the shared folder and reads it back, so a
stage that loses executors never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffwise.llm import decontamination, near_duplicates, pieces, quality, secret_scan
from staffwise.llm.frames import documents, written


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(docs, model_file).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus_" + name.replace(" ", "_").replace("-", "_"))
    return docs
