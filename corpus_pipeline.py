"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir). `docs` are the documents that the stage before
has kept; `data_dir` holds the labels to learn toxicity from. All stages but the last return documents
with all their columns. `run` writes each stage's result before the next one reads it, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import prepare
from ridescope.llm.exact_duplicates import exact_duplicates
from ridescope.llm.near_duplicates import near_duplicates
from ridescope.llm.packing import pack
from ridescope.llm.secrets import without_secrets
from ridescope.llm.toxicity import toxicity
from ridescope.session import output_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among those dropped; documents without doc_id stay."""
    name = "_dropped"
    while name in docs.columns:
        name += "_"
    return docs.join(dropped.select(F.col("doc_id").alias(name)).distinct(), F.col("doc_id") == F.col(name), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    prepare(spark)
    scored = toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scored.where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    prepare(spark)
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    prepare(spark)
    return _without(docs, near_duplicates(docs).where("not kept"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    prepare(spark)
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 4096 tokens."""
    prepare(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; results are written below the shared output folder."""
    prepare(spark)
    folder = f"{output_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
