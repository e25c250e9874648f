"""Counts against plain Python, the exact binomial test, and the guarantee on labelled rows."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from trendmart.llm.quality_rules import base_failed, binomial_tail, judge_documents, keep_good_documents, text_statistics

LABELS = "doc_id long, quality int, toxic int"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark):
    texts = [
        "a b c a b c a b c", "a b c x a b c", "a a a a", "a a", "one\ntwo\none\n\n \n two\none", "## $x| <b>\n## $x| <b>",
        prose(3, 3000, "to be or not"), " ".join("to be or not to be".split() * 40),
    ]
    frame = documents(spark, texts).unionByName(odd_documents(spark).select("doc_id", "text", "lang", "source", "n_chars"))
    s = text_statistics(F.col("text"))
    rows = frame.select("text", s.alias("s")).collect()
    assert rows
    for row in rows:
        got = row.s
        assert (got.n_words, got.word_chars, got.n_symbols, got.lines.repeated, got.n_repeat_words) == counted(row.text), row.text


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (1, 200), (5, 1000), (60, 8000), (99, 10_000), (3, 3)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p"))
    for k, n, p in rows.collect():
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1.0
        assert math.isclose(p, exact, rel_tol=1e-8)


def test_cutoffs_need_enough_labels_and_reject_junk(spark):
    # 1500 good documents in one language, 20 in another, and junk with a symbol after every word.
    good = [prose(i, 60) for i in range(1500)]
    junk = " ".join(word + "$$$" for word in prose(7, 60).split())
    texts = good + [junk] + good[:20] + [junk]
    langs = ["en"] * 1501 + ["fr"] * 21
    frame = documents(spark, texts, langs=langs)
    labels = spark.createDataFrame([(i, int("$" not in t), 0) for i, t in enumerate(texts)], LABELS)
    gone = {row.doc_id for row in judge_documents(frame, labels).where("not kept").collect()}
    assert gone == {1500}  # the other language has too few labels to reject anything
    kept = keep_good_documents(frame, labels)
    assert kept.columns == frame.columns and kept.count() == len(texts) - 1


def test_copies_of_a_labelled_text_count_once(spark):
    # 1500 rows of one good text prove nothing about other documents.
    texts = [prose(1, 60)] * 1500 + [" ".join(word + "$$$" for word in prose(7, 60).split())]
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1500)], LABELS)
    assert judge_documents(frame, labels).where("not kept").count() == 0
    assert keep_good_documents(frame, labels).count() == len(texts)


def test_repeats_are_exact_in_very_long_texts(spark):
    words = [f"{i:x}" for i in range(1_000_000)]
    texts = [" ".join(words), " ".join([*words, *words[10:15]])]
    rows = documents(spark, texts).select("doc_id", text_statistics(F.col("text"))["n_repeat_words"].alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {0: 0, 1: 10}


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    labels = spark.createDataFrame([(None, None, None), (1, None, 0), (2, 1, None), (2, 1, None)], LABELS)
    assert judge_documents(frame, labels).count() == frame.count()
    kept = keep_good_documents(frame, labels).collect()
    assert [(row.doc_id, row["size"]) for row in kept] == [(None, "own")]
    assert judge_documents(frame.limit(0), labels.limit(0)).count() == 0


def test_base_rules(spark):
    frame = documents(spark, [prose(1, 49), prose(1, 50), "a b c " * 30])
    rows = frame.select("doc_id", base_failed(text_statistics(F.col("text"))).alias("failed")).orderBy("doc_id").collect()
    assert [row.failed for row in rows] == [True, False, True]
