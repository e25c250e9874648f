"""Pieces against the tokenizer itself, and sequences that are full and without gaps."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose
from trendmart.llm.packing import best_fit_plan, pack_documents, packing_plan
from trendmart.llm.word_tokens import WordTokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_ids_equal_the_tokenizers(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [t for t in ODD_TEXTS if t] + [
        "It's 3.5, isn't it. A.B.C,d ,x .y", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b", "Ça và l'ÉTÉ, naïve… ΣΑΣ", "don'T we'LL .,., a.,b",
    ]
    for text, ids in zip(texts, WordTokens(tokenizer_file).encoded(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def used(plan, size):
    counts = np.zeros(size, int)
    for lengths, times in plan:
        assert times > 0 and sum(lengths) < size
        for n in lengths:
            counts[n] += times
    return counts


def test_plan_uses_each_piece_once_in_few_sequences():
    chosen = random.Random(3)
    for n, full in ((0, 64), (1, 64), (30, 64), (20_000, 256), (200_000, 1024)):
        counts = np.zeros(full + 1, int)
        for _ in range(n):
            counts[min(full, max(1, int(chosen.lognormvariate(3.2, 1))))] += 1
        plan = packing_plan(counts)
        assert (used(plan, full + 1) == counts).all()
        least = -(-int((counts * np.arange(full + 1)).sum()) // full)
        assert sum(times for _, times in plan) <= 1.001 * least + 2


def test_best_fit_fills_the_tightest_room():
    plan = best_fit_plan([0, 1, 0, 1, 1, 0, 1, 1, 0, 0, 0], 10)
    assert sorted((sorted(lengths), times) for lengths, times in plan) == [([1, 3, 6], 1), ([4], 1), ([7], 1)] or sum(t for _, t in plan) <= 3


def test_packed_documents(spark, tokenizer_file):
    texts = [prose(i, 1 + i * i % 300) for i in range(120)] + [prose(5, 2000), None, ""]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = pack_documents(documents(spark, texts), limit=512).collect()
    places = defaultdict(list)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        part = ids[r.start : r.start + r.length]
        assert r.start == 512 * r.piece and len(part) == r.length == min(512, len(ids) - r.start)
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        places[r.sequence_id].append((r.offset, r.length))
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(places) <= -(-sum(r.length for r in rows) // 512) + 1


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    packed = pack_documents(frame)
    assert packed.where("piece = 0").count() == frame.count()
    assert packed.select("sequence_id", "offset").distinct().count() == packed.count()
    assert pack_documents(frame.limit(0)).count() == 0
