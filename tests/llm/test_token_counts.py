"""Counts after edits equal counts of the edited text."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import odd_documents, prose
from trendmart.llm.token_counts import TokenCounter, TokenTree, apply_edits, count_tokens

PIECES = ["a", "B", " ", "  ", "\n", "'", "'re", "'l", "l", "7", ".", " é", "\t\n ", "word", "漢", "́", "x" * 70, " y" * 300]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def check(tree, text, edits):
    for at, removed, inserted in edits:
        tree.edit(at, removed, inserted)
        at = min(at, len(text))
        text = text[:at] + inserted + text[at + removed :]
        assert tree.text == text
        assert tree.n_tokens == len(tree.counter.encoding.encode_ordinary(text))
    return text


TEXTS = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
EDITS = st.lists(st.tuples(st.integers(0, 900), st.integers(0, 400), TEXTS), max_size=6)


@settings(max_examples=150, deadline=None)
@given(text=TEXTS, edits=EDITS)
def test_any_edits(text, edits):
    counter = TokenCounter.shared(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    check(TokenTree(counter.leaves(text), counter), text, edits)


def test_a_small_edit_encodes_little(rank_file):
    counter = TokenCounter.shared(rank_file)
    text = prose(3, 20_000)
    tree = TokenTree(counter.leaves(text), counter)
    chosen = random.Random(4)
    check(tree, text, [(chosen.randrange(len(text)), 3, " new ") for _ in range(20)])
    assert tree.encoded_chars < 20 * 2500 < len(text)


def test_odd_rows_and_empty_tables(spark, rank_file):
    edits = F.expr("array(named_struct('at', 1, 'removed', 1, 'inserted', 'xy'), null, named_struct('at', null, 'removed', 0, 'inserted', null))")
    frame = odd_documents(spark).withColumn("edits", F.when(F.col("doc_id") > 2, edits))
    rows = apply_edits(count_tokens(frame, rank_file), rank_file).collect()
    assert len(rows) == frame.count()
    assert all(r.tokens_after == r.tokens_before and r.encoded_chars == 0 for r in rows if r.doc_id is None or r.doc_id <= 2)
    assert apply_edits(count_tokens(frame.limit(0), rank_file), rank_file).count() == 0
