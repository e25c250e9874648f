"""Personal data is found and replaced in kind.  All names, numbers and keys here are made up for the test."""

import re

import pytest

from tests.llm.rows import documents, odd_documents
from trendmart.llm import surrogates
from trendmart.llm.surrogates import _luhn, find_entities, replace_entities, surrogate

KEY = b"made up for the test"
FOUND = {
    "write to jo.doe+x@mail.example.com.": ("email", "jo.doe+x@mail.example.com"),
    "from 10.20.30.254, then": ("ip", "10.20.30.254"),
    "call +1 (017) 555-7713 now": ("phone", "+1 (017) 555-7713"),
    "call (212) 555-0199.": ("phone", "(212) 555-0199"),
    "card 4111 1111 1111 1111%%%": ("card", "4111 1111 1111 1111"),
    "4417744280351547": ("card", "4417744280351547"),
    "no. 078-05-1120": ("identity", "078-05-1120"),
    'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"': ("secret", "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"),
    "Password: hunter2-and-more": ("secret", "hunter2-and-more"),
    "IBAN DE89 3704 0044 0532 0130 00": ("account", "DE89 3704 0044 0532 0130 00"),
}


@pytest.mark.parametrize("text", FOUND)
def test_each_kind_is_found_whole_and_replaced_in_its_format(text):
    kind, value = FOUND[text]
    assert [(k, text[a:b]) for a, b, k in find_entities(text)] == [(kind, value)]
    new = surrogate(KEY, kind, value)
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", s)))
    assert new != value and len(new) == len(value) and re.sub(r"\w", "", new) == re.sub(r"\w", "", value)
    assert kind == "secret" or shape(new) == shape(value)
    assert surrogate(KEY, kind, value) == new != surrogate(b"another", kind, value)


def test_numbers_side_by_side_are_told_apart():
    card, amex, phone, abroad, ip = "4417744280351547", "3782 822463 10005", "+1 (826) 555-4081", "+49 30 5550 199", "190.137.223.204"
    for values in [(phone, ip), (abroad, ip, phone), (card, "123", amex, "42"), (phone, card), (card, ip, card)]:
        text = " ".join(values)
        assert [text[a:b] for a, b, _ in find_entities(text)] == [v for v in values if len(v) > 3]


def test_valid_card_and_account_numbers_stay_valid():
    assert _luhn("".join(filter(str.isdigit, surrogate(KEY, "card", "4111 1111 1111 1111")))) == 0
    new = surrogate(KEY, "account", "DE89 3704 0044 0532 0130 00").replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1


def test_plain_text_has_no_entities():
    for text in ["In 2024-01-15 it was 3.14, version 1.2.3 and 12,000 more.", "Maria. And the keys: none", "a@b", "", None]:
        assert find_entities(text) == []


def test_names_keep_gender_script_and_coreference(spark):
    texts = ["Anna Berger met Herr Klein. Berger left; Klein stayed.", "Frau Berger wrote.", "Мария Иванова и Иван Петров"]
    rows = {r.doc_id: r.text for r in replace_entities(documents(spark, texts), KEY).collect()}
    first = re.fullmatch(r"(\w+na) (\w+na) met Herr (\w+n)\. (\w+) left; (\w+) stayed\.", rows[0])
    assert first and first[2] == first[4] and first[3] == first[5] and first[2] != first[3]
    assert rows[1] == f"Frau {first[2]} wrote."
    assert re.fullmatch("[А-я]+на [А-я]+на и [А-я]+н [А-я]+н", rows[2])


def test_surrogates_stay_distinct_when_candidates_collide(spark, monkeypatch):
    # A weak candidate: one digit, so that most values collide at first.
    def weak(key, kind, value, attempt=0):
        return f"{(int(value[-1]) // 4 + attempt) % 40}@x.yy"

    monkeypatch.setattr(surrogates, "surrogate", weak)
    texts = [f"user{n}@x.yy{n}" for n in range(10)]
    values = spark.createDataFrame([("email", t) for t in texts], "kind string, value string")
    moved = {(r.kind, r.value): r.attempt for r in surrogates._corpus_conflicts(values, KEY).collect()}
    final = [weak(KEY, "email", t, moved.get(("email", t), 0)) for t in texts]
    assert len(set(final)) == len(texts)


def test_full_formats_get_longer_surrogates(spark):
    # More one-letter users of a host than there are letters, and addresses of one digit each.
    users = [f"{chr(c)}@mail.example" for c in range(0x430, 0x450)]
    addresses = [f"{a}.{b}.1.1" for a in range(1, 10) for b in range(1, 10)]
    texts = [f"from {value} today" for value in users + addresses]
    rows = [r.text for r in replace_entities(documents(spark, texts), KEY).collect()]
    assert len(set(rows)) == len(texts) and not set(rows) & set(texts)
    names = {surrogate(KEY, "given-f", "Anna", attempt) for attempt in range(40)}
    assert max(map(len, names)) > 20


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    replaced = replace_entities(frame, KEY)
    assert replaced.columns == [*frame.columns, "n_replaced"]
    assert sorted(replaced.drop("n_replaced").collect(), key=str) == sorted(frame.collect(), key=str)
    assert replace_entities(frame.limit(0), KEY).count() == 0
