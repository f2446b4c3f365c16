"""The operators with production parameters on the tables of a folder.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Tokenizer files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.llm.bpe_codec import decode_ids, encode_texts
from tracklink.llm.decontamination import find_benchmark
from tracklink.llm.exact_dedup import exact_groups
from tracklink.llm.language import fit_languages, identify
from tracklink.llm.main_text import main_texts
from tracklink.llm.mixing import copy_plan
from tracklink.llm.near_dedup import near_groups
from tracklink.llm.periodic import periodic_runs
from tracklink.llm.personal_data import KINDS, find_personal_data
from tracklink.llm.quality import fit_quality, with_quality
from tracklink.llm.resampling import resample
from tracklink.llm.tables import read_table, shared_folder
from tracklink.llm.token_counts import token_counts
from tracklink.llm.token_files import read_token_files, write_token_files


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.filter(~held_out(3, 1)), tokenizer("piece_bpe_32k.model"), by=F.xxhash64("doc_id"))
    return identify(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out(5, 0)))
    scored = with_quality(docs.select("doc_id", "text"), model).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what patterns find, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds a context of 4096."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten-word windows of benchmark items, and of how many items."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    plan = copy_plan(read_table(spark, folder, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts; the largest id of a group stays."""
    return exact_groups(read_table(spark, folder, "documents"), keep="largest")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in token files written for this call."""
    files = write_token_files(read_table(spark, folder, "documents"), shared_folder(spark, "token-files"),
                              tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates by four-word shingles."""
    return near_groups(read_table(spark, folder, "documents"), shingle_words=4)


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = tokenizer("byte_bpe_50k.json")
    back = decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return back.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn so that they resemble the benchmark, with the weight of every document."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def loop_report(docs: DataFrame) -> DataFrame:
    """For every document its number of periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    length, start, period = longest["length"], -longest["before"], -longest["shorter"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
