"""Fingerprints and groups against plain Python over all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from trendmart.llm.components import connected_components
from trendmart.llm.simhash import fingerprint, fingerprint_links, near_duplicate_classes, one_of_each_group


def slow_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_definition(spark):
    for text in [None, "", "one", "One TWO", "a b c", "ÄÖ b C d e", prose(1, 500)]:
        assert fingerprint(text) % 2**64 == slow_fingerprint(text)
    same = spark.createDataFrame([("a b c",)], "s string").select(F.xxhash64("s")).first()[0]
    assert fingerprint("A b C") == same


def test_links_equal_all_pairs(spark):
    chosen = random.Random(5)
    base = [chosen.getrandbits(64) for _ in range(40)]
    values = {b ^ sum(1 << i for i in chosen.sample(range(64), k)) for b in base for k in (0, 1, 1, 2, 2, 3, 4)}
    values |= {0, 1, 3, 7, 2**64 - 1}
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    got = {tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_components_of_a_long_path_and_a_star(spark):
    path = list(range(100, 160))
    random.Random(2).shuffle(path)
    links = list(zip(path, path[1:])) + [(0, i) for i in range(1, 40)] + [(7, 7), (5, 0)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 160)} | {i: 0 for i in range(1, 40)}


def test_groups_and_the_kept_rows(spark):
    long = prose(4, 2000)
    texts = [prose(9, 80), long, long + " more", long, "", None, prose(10, 80), long.upper()]
    frame = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(frame).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 1}
    kept = one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 6]


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    assert near_duplicate_classes(frame).count() == frame.count()
    assert one_of_each_group(frame).where("doc_id is null").count() == 1
    assert near_duplicate_classes(frame.limit(0)).count() == one_of_each_group(frame.limit(0)).count() == 0
