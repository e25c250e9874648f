"""Every query and the whole pipeline over small tables with odd rows and clashing column names."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose
from trendmart.llm import queries
from trendmart.llm.language_id import fit_languages, identify_languages
from trendmart.llm.simhash import fingerprint, one_of_each_group
from trendmart.llm.surrogates import replace_entities

# Names that the operators use themselves.
CLASHING = ("group", "fingerprint", "repeated_share", "n_replaced", "lang_pred", "score", "row", "size", "stats", "cutoffs")


def with_clashing_names(frame):
    return frame.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    texts = [prose(i, 80) for i in range(40)] + [prose(3, 80), prose(3, 80) + "\nmail ann@example.com", None, "", "too short"]
    langs = ["en", "fr"] * (len(texts) // 2) + [None]
    frame = documents(spark, texts, ["a", "b", None] * 15, langs)
    tables = {
        "documents": with_clashing_names(frame.unionByName(frame.limit(1))),
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame([(1, "u", "<p>Text é</p>"), (2, None, None)], "page_id long, url string, html string"),
        "embeddings": spark.createDataFrame([(i, [i / 9, 0.5]) for i in range(60)], "vec_id long, embedding array<float>"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows_of(spark, folder, query):
    return getattr(queries, query)(spark, folder).collect()


def test_every_query_returns_its_rows(spark, folder):
    n = 46
    counts = {
        "quality_rules": n, "source_mix": n, "personal_data_surrogates": n, "license_notices": n, "near_duplicates": n,
        "document_languages": n, "page_texts": 2, "filter_steps": 3 * 600, "texts_without_shared_lines": n, "nearest_vectors": 10,
        "packed_sequences": n,
    }
    assert {query: len(rows_of(spark, folder, query)) for query in counts} == counts


def test_forms_of_the_results(spark, folder):
    texts = dict(map(tuple, queries.table(spark, folder, "documents").select("doc_id", "text").collect()))
    for row in rows_of(spark, folder, "near_duplicates"):
        assert row.fingerprint == f"{fingerprint(texts[row.doc_id]) % 2**64:016x}"
    for row in rows_of(spark, folder, "document_languages"):
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
    assert {row.page_id: (row.text, row.n_chars) for row in rows_of(spark, folder, "page_texts")} == {1: ("Text é", 6), 2: ("", 0)}


def test_own_columns_survive_every_stage(spark, folder):
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        row = kept.select(*CLASHING).first()
        assert [row[c] for c in CLASHING] == [f"own {c}" for c in CLASHING], name
    assert replace_entities(docs, b"key").columns == [*docs.columns, "n_replaced_"]
    assert identify_languages(docs, fit_languages(docs)).columns == [*docs.columns, "lang_pred_", "score_", "rejected"]


def test_pipeline_keeps_good_texts_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id for row in packed}
    # One of each group of copies goes on; short and empty texts don't.
    assert kept <= set(range(42)) and not {42, 43, 44} & kept
    assert len({3, 40, 41} & kept) <= 1 and len(kept) > 10
    assert re.fullmatch("[0-9]+", str(packed[0].sequence_id))
    assert one_of_each_group(queries.table(spark, folder, "documents").limit(0)).count() == 0
