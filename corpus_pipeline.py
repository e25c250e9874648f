"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables.  All but the last return the columns of ``documents``,
with whatever columns the table has besides.

In every stage a null text counts as empty, rows without an id are rows like
any others, and an empty table gives an empty result.  Repeated rows are kept
or dropped alike, except by the removal of near-duplicates, which leaves one.
"""

from pyspark.sql import DataFrame, SparkSession

from trendmart.llm.packing import pack_documents
from trendmart.llm.quality_rules import keep_good_documents
from trendmart.llm.queries import surrogate_key, table
from trendmart.llm.simhash import one_of_each_group
from trendmart.llm.source_mixing import mixed_documents
from trendmart.llm.stored import stored
from trendmart.llm.surrogates import replace_entities


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the risk-controlled cutoffs."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with surrogates for personal data; n_chars follows the text, whose length may change."""
    return replace_entities(docs, surrogate_key(spark)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for: never, once or twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", replace_personal_data),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
