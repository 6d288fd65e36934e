"""The operators applied to a folder of tables: functions of ``(spark, folder)``.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, ...), ``pages.parquet`` (page_id, url, html) and
``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm import decontaminate, licenses, minhash, mixing, pagetext, passages, quality, repeats, simhash, tokenfiles, urls
from lodgeline.session import load_table

#: Rules for urls: host and start of the path, and what is said of them.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Weights that the sources get in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
SHINGLE_WORDS, MAX_BITS = 4, 4
REPEAT_BYTES = 400
COPY_SHINGLE_WORDS, COPY_PERCENT = 2, 80


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of their names."""
    return licenses.scan_licenses(load_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document as hex digits, and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(load_table(spark, folder, "documents"), words_per_shingle=SHINGLE_WORDS, max_bits=MAX_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that other documents have too, and the group that each belongs to."""
    return passages.repeated_passages(load_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    judged = quality.judge(load_table(spark, folder, "documents"), carry=["doc_id"])
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rates = [c for c in judged.schema["quality"].dataType.names if c not in first]
    return judged.select("doc_id", *(f"quality.{c}" for c in first + rates))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and by which rule."""
    return urls.judge_urls(load_table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    return mixing.mix_report(load_table(spark, folder, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it was found."""
    return decontaminate.benchmark_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in byte strings that occur more than once, and a digest of the rest."""
    left = repeats.drop_repeats(load_table(spark, folder, "documents"), REPEAT_BYTES)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary shards, and read back where each document lies."""
    manifest = tokenfiles.write_tokens(load_table(spark, folder, "documents"), tokenizer_file(), END_ID)
    return tokenfiles.read_tokens(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pagetext.extract_text(load_table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by the word pairs that they share; one of each group is kept."""
    return minhash.near_copies(load_table(spark, folder, "documents"), words_per_shingle=COPY_SHINGLE_WORDS, min_percent=COPY_PERCENT)
