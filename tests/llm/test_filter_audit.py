"""Every order of the filters against a plain run of that order over the rows."""

import itertools
import random
import re

from tests.llm.rows import documents, odd_documents, prose
from trendmart.llm.filter_audit import audit_filters, potentials

LABELS = "doc_id long, quality int, toxic int"


def failing(rows):
    """Per row the letters of the filters that it fails."""
    found = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text),
            doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in rows),
        ]
        found.append({letter for letter, test in zip("ABCDE", tests) if test})
    return found


def plain_audit(rows, parts, good, toxic):
    """The filters applied one by one, in every order."""
    fails = failing(rows)
    shapley = {}
    steps = {}
    for part in set(parts):
        own = [i for i, p in enumerate(parts) if p == part]
        for order in itertools.permutations("ABCDE"):
            left = list(own)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in fails[i]]
                left = [i for i in left if letter not in fails[i]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                steps[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in fails[i] for i in own) - len(gone),
                    sum(fails[i] == {letter} for i in own), sum(i in good for i in gone), sum(i in toxic for i in gone),
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in steps.items()}


def audited(frame, labels):
    rows = audit_filters(frame, labels).collect()
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_all_orders_equal_plain_runs(spark):
    chosen = random.Random(3)
    texts = []
    for i in range(60):
        text = prose(i, chosen.choice([20, 99, 100, 150]), chosen.choice(["to be or not", " ".join(map(str, range(900)))]))
        text += chosen.choice(["", "", " #", " " + "LOUD " * 40])
        texts.append(chosen.choice([text, texts[-1] if texts else None, None, text]))
    langs = [chosen.choice(["en", "fr", None]) for _ in texts]
    labelled = [(i, chosen.choice([0, 1, None]), chosen.choice([0, 1])) for i in range(0, 60, 2)]
    got = audited(documents(spark, texts, langs=langs), spark.createDataFrame(labelled, LABELS))
    want = plain_audit(list(enumerate(texts)), [lang or "" for lang in langs],
                       {i for i, q, _ in labelled if q == 1}, {i for i, _, t in labelled if t == 1})
    assert got == want


def test_potential_of_a_game_with_known_shares():
    # Three players; only sets with player 0 and one other are worth 6.
    values = [6 if s & 1 and s & 6 else 0 for s in range(8)]
    found = potentials(values, 6)
    assert [found[7] - found[7 ^ 1 << at] for at in range(3)] == [24, 6, 6]


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    labels = spark.createDataFrame([(None, 1, 1), (1, None, 1), (1, 1, None), (1, 1, None)], LABELS)
    got = audited(frame, labels)
    rows = [(r.doc_id, r.text) for r in frame.collect()]
    parts = [r.lang or "" for r in frame.collect()]
    ones = {i for i, (doc_id, _) in enumerate(rows) if doc_id == 1}
    assert got == plain_audit(rows, parts, ones, ones)
    assert audit_filters(frame.limit(0), labels.limit(0)).count() == 0
