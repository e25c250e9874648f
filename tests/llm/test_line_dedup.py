"""Dropped lines against plain counts over all documents."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import documents, odd_documents, prose
from trendmart.llm.line_dedup import SeenLines, _places, drop_repeated_lines, suspected_lines


def plain_dedup(rows, min_documents=3, choose=max):
    """Rows of doc_id, kept text, lines and dropped lines."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: doc_id is not None and len(k) >= 20 and len(holders[k]) >= min_documents and choose(holders[k]) != doc_id
        kept = [line for line in lines if not gone(key(line))]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


by_text = lambda row: tuple(str(value) for value in row)


@pytest.mark.parametrize("keep", ["last", "first"])
def test_dropped_lines_equal_plain_counts(spark, keep):
    chosen = random.Random(8)
    shared = [
        "All rights reserved, example site", "  ALL rights RESERVED, example site\t", "short line", "exactly twenty chars",
        "nineteen characters", "Ünïcödé ist zwanzig!", "ünïcödé ist zwanzig!", "", "\x0b all rights reserved, example site", "x" * 5000,
    ]
    texts = []
    for i in range(200):
        lines = [prose(i * 10 + j, 6) for j in range(chosen.randrange(4))] + chosen.choices(shared, k=chosen.randrange(5))
        chosen.shuffle(lines)
        texts.append("\n".join(lines))
    frame = documents(spark, texts).repartition(7)
    got = [tuple(row) for row in drop_repeated_lines(frame, keep=keep).collect()]
    assert sum(row[3] for row in got) > 100
    assert sorted(got) == sorted(plain_dedup(list(enumerate(texts)), choose={"last": max, "first": min}[keep]))


def test_filters_miss_no_repeat_and_suspect_few_others(spark):
    lines = [f"a line of its own, number {i}" for i in range(20_000)]
    rows = documents(spark, ["\n".join(lines[at : at + 100]) for at in range(0, 20_000, 100)] + ["\n".join(lines[:50])] * 2)
    again = suspected_lines(rows.repartition(5))
    assert 50 <= np.count_nonzero(again) < 80


def test_a_task_tells_lines_seen_again():
    seen = SeenLines()
    seen.add(np.array([3, 5, 5], np.uint64))
    seen.add(np.array([3, 9], np.uint64))
    words, bits = _places(np.array([3, 5, 9], np.uint64))
    assert (seen.again[words] & bits == bits).tolist() == [True, True, False]


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in frame.collect()]
    assert sorted(map(tuple, drop_repeated_lines(frame).collect()), key=by_text) == sorted(plain_dedup(rows), key=by_text)
    twice = frame.unionByName(frame)  # the same ids again are the same documents
    assert all(row.n_dropped == 0 for row in drop_repeated_lines(twice, min_documents=2).collect())
    assert drop_repeated_lines(frame.limit(0)).count() == 0
