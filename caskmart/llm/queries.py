"""Corpus queries: each takes a session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.llm.decontamination import mark_leaks
from caskmart.llm.labelled import fold, labelled_sample
from caskmart.llm.line_dedup import drop_repeated_lines
from caskmart.llm.near_duplicates import near_duplicates
from caskmart.llm.ngram_trie import score_texts
from caskmart.llm.quality_network import score_quality, train_quality_network
from caskmart.llm.quality_rules import apply_quality_rules
from caskmart.llm.secret_scan import BASE_KINDS, find_secrets
from caskmart.llm.sentence_pieces import Pieces, encode_texts
from caskmart.llm.simhash import simhash_groups
from caskmart.llm.suffix_index import remove_repeated_passages
from caskmart.llm.toxic_segments import fit_toxicity, score_toxicity

#: Labelled documents that a classifier is fitted on, at most.
QUALITY_SAMPLE = 6_000
TOXIC_SAMPLE = 15_000
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # Texts are long: smaller batches keep the Python workers' memory low.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics per document, and whether the quality rules keep it."""
    judged = apply_quality_rules(read(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "n_removed_words", F.size("removed_lines").alias("n_removed_lines"))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from two thirds of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    net = train_quality_network(labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "quality", QUALITY_SAMPLE))
    return _scored(score_quality(docs.select("doc_id", "text"), net), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from two thirds of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = fit_toxicity(labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "toxic", TOXIC_SAMPLE))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return _scored(scored, 0.7)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in each document, with counts and a digest of the basic kinds."""

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> F.Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(joined(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents share them, and a digest of the rest."""
    kept = drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one of it is kept."""
    return near_duplicates(read(spark, data_dir, "documents"), similarity=0.85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document contains, where, and with how many edits."""
    marked = mark_leaks(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model learned from six sevenths of the documents finds each document."""
    scores = score_texts(read(spark, data_dir, "documents"), fold("doc_id", 7) != 2)
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of documents that nearly equal ones link it with."""
    found = simhash_groups(read(spark, data_dir, "documents"), bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 200 bytes or more that stand elsewhere too are removed."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return cleaned.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("rest")).cast("long").alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))


def piece_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document as ids of SentencePiece pieces, and the text that these decode to.

    `tokenizer_dir` holds the model file; TOKENIZER_DIR names it by default."""
    pieces = Pieces.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), pieces, decoded=True)
