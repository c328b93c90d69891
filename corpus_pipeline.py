"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the one before kept, and all but the last return
documents with the same columns. `run` writes every stage's result to the shared
folder and reads it back, so that a lost executor never sets it back further than
to the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.llm.decontamination import mark_leaks
from caskmart.llm.labelled import labelled_sample
from caskmart.llm.line_dedup import drop_repeated_lines
from caskmart.llm.near_duplicates import near_duplicates
from caskmart.llm.quality_network import score_quality, train_quality_network
from caskmart.llm.queries import PIECE_MODEL, QUALITY_SAMPLE, read
from caskmart.llm.sentence_pieces import Pieces, encode_texts
from caskmart.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, fitted on the labels, finds more likely good than not."""
    net = train_quality_network(labelled_sample(docs, read(spark, sf_dir, "labels"), "quality", QUALITY_SAMPLE))
    return score_quality(docs, net).where("score >= 0.5").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with each line that ten or more of them share in the first one only.

    A document that consists mainly of such lines stays whole, since it is a copy of another
    one: the next stage compares it as it was, and keeps one whole text of each group. No row
    goes; NULL texts become empty."""
    cleaned = drop_repeated_lines(docs, min_documents=10, keep_first=True, whole_above=0.5)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies. Rows with one id are one document."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return mark_leaks(docs, read(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as ids of SentencePiece pieces, with the text that these decode to."""
    pieces = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return encode_texts(docs, pieces, decoded=True)


STAGES = [
    ("quality", good_quality),
    ("lines", without_shared_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole pipeline over the table `documents`."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
