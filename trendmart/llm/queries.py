"""The text operators applied to whole tables: each takes a session and the folder of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.llm.filter_audit import audit_filters
from trendmart.llm.html_text import extract_main_text
from trendmart.llm.language_id import fit_languages, identify_languages
from trendmart.llm.license_scan import scan_licenses
from trendmart.llm.line_dedup import drop_repeated_lines
from trendmart.llm.packing import pack_documents
from trendmart.llm.quality_rules import judge_documents
from trendmart.llm.simhash import near_duplicate_classes
from trendmart.llm.source_mixing import mix_sources
from trendmart.llm.surrogates import replace_entities
from trendmart.llm.vector_search import top_k

QUERY_EVERY = 50
NEIGHBOURS = 5
# Documents are dealt into so many parts by their id; one of them is held out from learning.
FOLDS, HELD_OUT = 3, 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret that surrogates are computed from: the session's ``spark.trendmart.surrogateKey``.

    Without it a fixed key is used, which suits trials only: whoever knows the
    key can test guesses about the replaced values.
    """
    return spark.conf.get("spark.trendmart.surrogateKey", "trial key, not a secret").encode()


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether the base rules and the safe cutoffs keep it."""
    judged = judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols",
        F.col("stats.lines.repeated").alias("n_dup_lines"), "stats.n_repeat_words", "base_failed", "kept",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that a mix of all sources by weight takes from it."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements."""
    replaced = replace_entities(table(spark, folder, "documents"), surrogate_key(spark))
    return replaced.select("doc_id", "text", "n_replaced")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licences that its text names."""
    return scan_licenses(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near-duplicates."""
    classes = near_duplicate_classes(table(spark, folder, "documents"))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of one length."""
    return pack_documents(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, learned from the documents that are not held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out")
    )
    learned = documents.where("doc_id is not null and not held_out")
    return identify_languages(documents.drop("lang"), fit_languages(learned)).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and length."""
    texts = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def filter_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of five filters and step: what the step removes, and each filter's share over all orders."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def texts_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them go because other documents hold them too, and the digest of the rest."""
    shorter = drop_repeated_lines(table(spark, folder, "documents"))
    return shorter.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def rank_file() -> str:
    """The byte-level vocabulary that token counts refer to."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
