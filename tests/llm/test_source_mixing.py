"""Targets against a plain loop, and what the mix takes against the targets."""

from collections import Counter, defaultdict

from tests.llm.rows import documents, odd_documents, prose
from trendmart.llm.source_mixing import (
    BLOCK_WORDS,
    MAX_PASSES,
    TOTAL_SHARE,
    WEIGHTS,
    mix_sources,
    mixed_documents,
    slot_schedule,
    source_targets,
)


def reshared(sizes):
    """Targets by repeated resharing; sizes by source in their order."""
    weights = [WEIGHTS[i % 3] for i in range(len(sizes))]
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), TOTAL_SHARE * sum(sizes)
    while open_:
        level = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level >= MAX_PASSES * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * level
            break
        for i in full:
            targets[i] = float(MAX_PASSES * sizes[i])
            rest -= targets[i]
        open_ -= full
    return targets


def test_targets_equal_repeated_resharing(spark):
    for sizes in ([100, 900, 50, 10, 4000], [5], [10, 10, 10], [1, 10**6, 1]):
        rows = [(f"s{i}" if i else "A", n) for i, n in enumerate(sizes)]
        got = source_targets(spark.createDataFrame(rows, "source string, size long")).orderBy("source_index").collect()
        assert [round(row.target, 6) for row in got] == [round(x, 6) for x in reshared(sizes)]


def test_taken_words_come_near_the_targets(spark):
    texts = [prose(i, 20 + 37 * i % 400) for i in range(300)]
    sources = [("big", "big", "b", "c", None)[i % 5] for i in range(300)]
    rows = mix_sources(documents(spark, texts, sources)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"] == 2 * len(texts[r.doc_id].split())
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert set(target) == {"big", "b", "c", None}
    for source, words in target.items():
        assert abs(taken[source] - words) <= 0.02 * words + 100


def test_sources_shorter_than_a_block_reach_their_targets(spark):
    small = [prose(i, 1 + i) for i in range(40)]
    texts, sources = small + [prose(99, 3000)] * 3, [f"s{i}" for i in range(40)] + ["t", "u", "v"]
    rows = mix_sources(documents(spark, texts, sources)).collect()
    assert {r.doc_id: r.taken for r in rows if r.doc_id < 40} == {i: 2 * (1 + i) for i in range(40)}
    assert all(0 <= r.taken - r.target < BLOCK_WORDS for r in rows)


def test_every_stretch_of_the_schedule_is_close_to_the_targets(spark):
    sizes = spark.createDataFrame([("a", 100_000), ("b", 160_000), ("c", 4_000), ("d", 90_000)], "source string, size long")
    targets = source_targets(sizes)
    order = [r.source_index for r in slot_schedule(targets).orderBy("slot").collect()]
    for index, count in Counter(order).items():
        here = 0
        for i, source in enumerate(order, 1):
            here += source == index
            assert abs(here - i * count / len(order)) < 10


def test_reruns_agree_whatever_the_partitions(spark):
    frame = documents(spark, [prose(i, 30 + i) for i in range(60)], [f"s{i % 4}" for i in range(60)])
    assert sorted(mix_sources(frame).collect()) == sorted(mix_sources(frame.repartition(7)).collect())


def test_mixed_documents_are_whole_and_repeated(spark):
    frame = documents(spark, [prose(i, 100) for i in range(80)], ["a" if i < 10 else "b" for i in range(80)])
    mixed = mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert {r.doc_id: r["count"] for r in mixed.where("source = 'a'").groupBy("doc_id").count().collect()} == {i: 2 for i in range(10)}
    assert set(mixed.collect()) <= set(frame.collect())


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    assert mix_sources(frame).count() == frame.count()
    assert mixed_documents(frame).columns == frame.columns
    for part in (frame.limit(0), frame.where("text = ''")):
        assert mix_sources(part).where("taken > 0").count() == mixed_documents(part).count() == 0
