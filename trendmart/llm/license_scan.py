"""Find licence notices in texts by a positional index of rare words.

The index holds, for each licence notice, the places of its rarest words, by
their document frequency in the corpus.  The words of a file that are in the
index are looked up, rarest first.  Each place in the file minus the place in
the notice says where the notice would start; a start on which the notice's
rare words agree is a candidate.  It counts if the notice's key phrase stands
there word by word.  Of an SPDX expression with several licences, the first is
found.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that always give their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licences by their SPDX identifiers, which are also the labels.
SPDX = (
    "apache-1.1 apache-2.0 gpl-1.0 gpl-2.0 gpl-3.0 lgpl-2.0 lgpl-2.1 lgpl-3.0 agpl-1.0 agpl-3.0 mit mit-0 isc 0bsd bsd-2-clause"
    " bsd-3-clause bsd-4-clause mpl-1.1 mpl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 cddl-1.0 cddl-1.1 bsl-1.0 zlib unlicense wtfpl"
    " artistic-1.0 artistic-2.0 python-2.0 psf-2.0 postgresql ncsa ofl-1.1 ms-pl ms-rl gfdl-1.2 gfdl-1.3 odbl-1.0 cc0-1.0"
).split()
CC_TERMS = {"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
CC_KINDS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# The GNU licences by label, with the versions that their file headers name.
GNU = {"gpl": ("", "1 2 3"), "lgpl": ("lesser ", "2.1 3"), "agpl": ("affero ", "3")}


def _whole(label: str, notice: str) -> tuple[str, str, str]:
    """A notice that must be there word by word."""
    words = " ".join(WORD.findall(notice))
    return label, words, words


def _tags_and_headers() -> Iterator[tuple[str, str, str]]:
    """SPDX tags, the names and addresses of the Creative Commons licences, and the headers of GNU files."""
    licences = [(f"cc-{kind}-{version}", kind, version) for kind in CC_KINDS for version in CC_VERSIONS]
    for label in (*SPDX, *(label for label, _, _ in licences)):
        yield _whole(label, f"spdx license identifier {label}")
    for label, kind, version in licences:
        terms = " ".join(CC_TERMS[term] for term in kind.split("-"))
        yield _whole(label, f"cc {kind} {version}")
        yield _whole(label, f"creative commons {terms} {version}")
        yield _whole(label, f"creativecommons org licenses {kind} {version}")
    yield _whole("cc0-1.0", "creativecommons org publicdomain zero 1.0")
    for name, (kind, versions) in GNU.items():
        for version in versions.split():
            published = f"gnu {kind}general public license as published by the free software foundation"
            label = f"{name}-{version}" if "." in version else f"{name}-{version}.0"
            yield _whole(label, f"{published} either version {version} of the license")
            yield _whole(label, f"{published} version {version} of the license")
    yield _whole("lgpl-2.0", "gnu library general public license as published by the free software foundation either version 2 of the license")
    yield _whole("bsd", "governed by a bsd style license")
    yield _whole("mpl-2.0", "mozilla public license version 2.0")
    for version in ("1.0", "2.0"):
        for v in ("v ", "v", "version "):
            yield _whole(f"epl-{version}", f"eclipse public license {v}{version}")
    yield _whole("bsl-1.0", "distributed under the boost software license version 1.0")


# Label, notice, and the key phrase in it that must be there.  Words as the scan sees them.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl-3.0", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "use copy modify and or distribute this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc0-1.0", "released under cc0 1 0", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    *_tags_and_headers(),
)
RARE_WORDS = 3
# The share of a notice that a phrase alone stands for.
PHRASE_SCORE = 0.5

RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def _lower(text: str | None) -> str:
    """A-Z in lower case, all else as it is."""
    return (text or "").encode().lower().decode()


def notice_word_frequencies(documents: DataFrame) -> dict[str, int]:
    """In how many documents each word of the notices occurs: one number per word, over the whole corpus."""
    words = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    there = F.array_intersect(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.array(*map(F.lit, words)))
    counts = documents.select(F.explode(there).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(words, 0) | dict(map(tuple, counts))


class NoticeIndex:
    """Per notice, the places of its key words that are rarest in the corpus."""

    def __init__(self, frequencies: dict[str, int]):
        self.words = frozenset(frequencies)
        idf = {word: -math.log((n + 1) / (max(frequencies.values()) + 2)) for word, n in frequencies.items()}
        self.notices = []
        for label, notice, key in NOTICES:
            notice, key = notice.split(), key.split()
            start = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
            rare = sorted(range(start, start + len(key)), key=lambda i: (-idf[notice[i]], i))[:RARE_WORDS]
            self.notices.append((label, notice, start, key, {place: notice[place] for place in rare}))

    def matches(self, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple[str, float]]:
        """Label and matched share of each notice whose key phrase stands in the text; the longest of those that start together.

        The postings of a notice's rare words are intersected from the
        shortest on: only where that word stands are the others looked up.
        """
        longest: dict[int, tuple[int, str, float]] = {}
        for label, text, key_start, key, rare in self.notices:
            if not all(word in places for word in rare.values()):
                continue
            anchor = min(rare, key=lambda place: len(places[rare[place]]))
            for found in places[rare[anchor]]:
                start = found - anchor
                first = start + key_start
                agree = first >= 0 and all(words[start + place : start + place + 1] == [word] for place, word in rare.items())
                if agree and words[first : first + len(key)] == key:
                    here = sum(0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(text))
                    longest[first] = max(longest.get(first, (0, "", 0.0)), (len(key), label, here / len(text)))
        yield from ((label, share) for _, label, share in longest.values())


def scan_text(text: str | None, index: NoticeIndex) -> tuple:
    """One row of the result without its id; a null text counts as empty."""
    words = WORD.findall(_lower(text))
    places: defaultdict[str, list[int]] = defaultdict(list)
    for i, word in enumerate(words):
        if word in index.words:
            places[word].append(i)
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        here = [i for i in places.get(phrase[0], ()) if words[i : i + len(phrase)] == phrase]
        starts += here
        base |= {label} if here else set()
    found = list(index.matches(words, places)) if places else []
    labels = base | {label for label, _ in found}
    score = max([share for _, share in found] + [PHRASE_SCORE if base else 0.0])
    first, last = (min(starts), max(starts)) if starts else (None, None)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, number of words, places of the fixed phrases, labels and score.

    ``score`` is the largest share of a notice's words that stand at their
    places, or one half for a fixed phrase alone.
    """
    frequencies = notice_word_frequencies(documents)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(frequencies)
        names = [column.split()[0] for column in RESULT.split(", ")]
        for batch in batches:
            rows = [(doc_id, *scan_text(text, index)) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(scan, RESULT)
