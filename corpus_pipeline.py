"""From raw documents to token files, in five stages.

Poor texts go, then all but one of each group of near duplicates, then documents that repeat benchmark items. The
rest is mixed to the sources' target weights and written as token ids. Each stage gets the documents that the one
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.llm.decontamination import without_benchmark
from tracklink.llm.mixing import mixed_documents
from tracklink.llm.near_dedup import one_of_each_group
from tracklink.llm.quality import fit_quality, good_documents
from tracklink.llm.queries import tokenizer
from tracklink.llm.tables import read_table, shared_folder, stored
from tracklink.llm.token_files import read_token_files, write_token_files


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    return good_documents(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles."""
    return one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item; shorter items are cut out of their texts."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its target."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the shared folder; returns where each document lies in them, as read back."""
    files = write_token_files(docs, shared_folder(spark, "corpus-tokens"), tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
