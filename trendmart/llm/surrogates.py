"""Replace personal data by keyed surrogates of the same type.

Emails, phone numbers, addresses of machines, card and account numbers,
identity numbers, secrets and names are found by pattern.  Each gets a
surrogate computed from a key and its own value, so one value has one surrogate
in every document, and no table of replacements is needed to repeat a run.
A surrogate keeps the format: digits stay digits, letters keep their case and
script, valid card numbers stay valid, and names keep their gender.

A surrogate must not equal another's surrogate or a value that occurs itself.
All distinct values are checked for that across the corpus, and those in
conflict move on to their next candidate until none is left.  Only these few
are handed to the tasks that rewrite the texts; all others are recomputed there.
"""

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.columns import free_name
from trendmart.llm.stored import stored

# Given names that mark the start of a full name, by gender.
FEMALE = "Anna Maria Emma Laura Julia Sarah Lisa Elena Sofia Marie Claire Carmen Lucia Jennifer Linda Susan Karen Анна Мария Елена Ольга Наталья Татьяна Ирина Екатерина"
MALE = "John Michael David James Robert William Thomas Peter Paul Daniel Hans Klaus Pierre Jean Carlos José Juan Miguel Иван Сергей Александр Дмитрий Андрей Михаил Николай Владимир"
# Titles that come before a surname, by gender.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra г-жа"
MALE_TITLES = "Mr Herr Monsieur Señor Sr г-н"
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe fi ga go ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so ta te ti to va ve vi vo".split(),
    "cyrillic": "ба бе би бо ва ве ви во га го да де ди до ка ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се си со та те ти то".split(),
}
# Some formats have few values, and a large corpus may hold them all; after each so many candidates the next are longer.
LONGER_EVERY = 4
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н"}

GENDERS = {name: "f" for name in (FEMALE + " " + FEMALE_TITLES).split()} | {name: "m" for name in (MALE + " " + MALE_TITLES).split()}
CAPITAL = "A-ZÀ-ÖØ-ÞА-ЯЁ"
NAME = rf"[{CAPITAL}][a-zß-öø-ÿа-яё]+(?:-[{CAPITAL}][a-zß-öø-ÿа-яё]+)?"
TITLE = "|".join(sorted((FEMALE_TITLES + " " + MALE_TITLES).split(), key=len, reverse=True))
GIVEN = "|".join(sorted((FEMALE + " " + MALE).split(), key=len, reverse=True))
# A value starts and ends where no longer one could; each run of characters is tried once.
DIGITAL = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<account>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<secret>(?<!\w)(?:[0-9a-fA-F]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:gh[pousr]_|sk-)[A-Za-z0-9]{20,})(?!\w))"
    r"|(?P<card>(?<![\w+])(?:\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{6}(?P=gap)\d{4,5}))(?!\w))"
    r"|(?P<identity>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<!\w)(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|\+\d{1,3}(?:(?:[.-]?| (?!\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)))(?:\(\d{1,4}\)|\d{2,4})){2,5}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w))"
)
ASSIGNED = re.compile(r"(?i:(?<!\w)(?:token|password|passwd|secret|api_?key)\W{0,12}?[=:]\W{0,8}?)(?P<secret>[\w+/=-]{8,})")
PEOPLE = re.compile(rf"(?<!\w)(?:(?P<title>{TITLE})\.? +(?:(?P<first>{NAME}) +)?|(?P<given>{GIVEN}) +)(?P<last>{NAME})(?!\w)")
HAS_CUE = re.compile(r"[0-9@]|(?i:token|passw|secret|api_?key)")


def find_entities(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of each value, in order, without overlaps.

    Parts of names are values of their own, of kind ``given`` or ``family``
    and gender, so that a surname alone has the surrogate that it has in the
    full name.  Once a name is known, the text's other places of it count too.
    """
    if not text:
        return []
    found = []
    if HAS_CUE.search(text):
        found += [(*m.span(), m.lastgroup) for m in DIGITAL.finditer(text)]
        found += [(*m.span("secret"), "secret") for m in ASSIGNED.finditer(text)]
    known = {}
    for m in PEOPLE.finditer(text):
        gender = GENDERS[m["title"] or m["given"]]
        for part, kind in (("first", "given"), ("given", "given"), ("last", "family")):
            if m[part]:
                known.setdefault(m[part], f"{kind}-{gender}")
    if known:
        again = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(map(re.escape, known), key=len, reverse=True))})(?!\w)")
        found += [(*m.span(), known[m[0]]) for m in again.finditer(text)]
    result, end = [], 0
    for start, stop, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= end:
            result.append((start, stop, kind))
            end = stop
    return result


def _stream(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless numbers of 16 bits from the key and the value."""
    block = 0
    while True:
        digest = hmac.digest(key, f"{kind}\0{attempt}\0{block}\0{value}".encode(), hashlib.sha256)
        yield from (int.from_bytes(digest[i : i + 2], "big") for i in range(0, 32, 2))
        block += 1


def _like(value: str, numbers: Iterator[int], hexadecimal: bool = False) -> str:
    """Other characters of the same classes; all others stay."""
    out = []
    for c in value:
        n = next(numbers)
        if c.isdecimal():
            out.append(str(n % 10))
        elif c.isalpha():
            span = 6 if hexadecimal else 26
            out.append(chr((ord("a") if c.islower() else ord("A")) + n % span))
        else:
            out.append(c)
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check sum; 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(int(d) for d in digits[-1::-2])) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The value's candidate number ``attempt``."""
    numbers = _stream(key, kind, value, attempt)
    longer = attempt // LONGER_EVERY
    if kind == "email":
        user, host = value.rsplit("@", 1)
        name, top = host.rsplit(".", 1)
        # Users of one host stay together.
        return f"{_like(user + 'a' * longer, numbers)}@{_like(name, _stream(key, 'host', host, 0))}.{top}"
    if kind == "ip":
        ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        limits = (ranges[min(len(octet) + longer, 3)] for octet in value.split("."))
        return ".".join(str(low + next(numbers) % (high - low + 1)) for low, high in limits)
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", value)[0]
        return code + _like(value[len(code) :] + "0" * longer, numbers)
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        new = _like(digits, numbers)
        if _luhn(digits) == 0:
            new = next(x for x in (new[:-1] + str(d) for d in range(10)) if _luhn(x) == 0)
        rest = iter(new)
        return "".join(next(rest) if c.isdigit() else c for c in value)
    if kind == "account":
        plain = re.sub(" ", "", value)
        body = _like(plain[4:], numbers)
        check = 98 - int("".join(str(int(c, 36)) for c in body + plain[:2] + "00")) % 97
        rest = iter(f"{plain[:2]}{check:02d}{body}")
        return "".join(next(rest) if c != " " else c for c in value)
    if kind == "secret":
        prefix = re.match(r"AKIA|ASIA|gh[pousr]_|sk-|", value)[0]
        return prefix + _like(value[len(prefix) :], numbers, re.fullmatch("[0-9a-fA-F]+", value) is not None)
    if kind.startswith(("given", "family")):
        script = "cyrillic" if re.search("[А-Яа-яЁё]", value) else "latin"
        syllables = SYLLABLES[script]
        stem = "".join(syllables[next(numbers) % len(syllables)] for _ in range(3 + kind.startswith("family") + longer))
        return (stem + ENDINGS[script, kind[-1]]).capitalize()
    return _like(value, numbers)


def _corpus_conflicts(values: DataFrame, key: bytes) -> DataFrame:
    """kind, value and attempt of the values whose first candidate was taken.

    ``values`` holds each distinct kind and value.  A candidate is taken if it
    occurs as a value, or is the candidate of another one that comes first.
    """

    @F.pandas_udf("string")
    def candidate(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, value, attempt)], dtype=object)

    def proposed(rows: DataFrame) -> DataFrame:
        return stored(rows.withColumn("candidate", candidate("kind", "value", "attempt")), "surrogates")

    real = values.select(F.col("value").alias("candidate")).distinct().withColumn("_real", F.lit(True))
    first = Window.partitionBy("candidate").orderBy("attempt", "kind", "value")
    rows = proposed(values.withColumn("attempt", F.lit(0)))
    while True:
        judged = rows.withColumn("_place", F.row_number().over(first)).join(real, "candidate", "left")
        taken = stored(judged.where("_real or _place > 1").select("kind", "value", "attempt"), "surrogates-taken")
        if taken.isEmpty():
            return rows.where("attempt > 0").select("kind", "value", "attempt")
        again = proposed(taken.withColumn("attempt", F.col("attempt") + 1))
        rows = stored(rows.join(taken, ["kind", "value"], "left_anti").unionByName(again), "surrogates")


def replace_entities(documents: DataFrame, key: bytes) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_replaced`` added (``n_replaced_`` if that name is taken).

    A null text stays null, and other columns stay as they are.  Rows that
    share an id, or have none, are rewritten each by its own text.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(i, kind, text[a:b]) for i, text in zip(batch["doc_id"], batch["text"]) for a, b, kind in find_entities(text)}
            yield pd.DataFrame(sorted(rows, key=str), columns=["doc_id", "kind", "value"]).astype({"doc_id": "Int64"})

    found = stored(documents.select("doc_id", "text").mapInPandas(listed, "doc_id long, kind string, value string"), "entities")
    moved = _corpus_conflicts(stored(found.select("kind", "value").distinct(), "entities-distinct"), key)
    moves = stored(
        found.join(moved, ["kind", "value"]).groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("_moves")),
        "surrogates-moved",
    )

    @F.pandas_udf("text string, n_replaced int")
    def rewritten(texts: pd.Series, moves: pd.Series) -> pd.DataFrame:
        rows = []
        for text, moved in zip(texts, moves):
            attempts = {(m["kind"], m["value"]): m["attempt"] for m in moved} if moved is not None else {}
            spans, parts, end = find_entities(text), [], 0
            for start, stop, kind in spans:
                value = text[start:stop]
                parts += [text[end:start], surrogate(key, kind, value, attempts.get((kind, value), 0))]
                end = stop
            rows.append(("".join([*parts, text[end:]]) if spans else text, len(spans)))
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    rows = documents.select(F.struct("*").alias("row"))
    joined = rows.join(moves, F.col("row.doc_id").eqNullSafe(moves["_id"]), "left")
    kept = [F.col("new.text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]
    count = F.col("new.n_replaced").alias(free_name("n_replaced", documents.columns))
    return joined.select("row", rewritten("row.text", "_moves").alias("new")).select(*kept, count)
