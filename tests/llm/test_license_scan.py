"""Licence notices and the places of the fixed phrases."""

import random
import tracemalloc

from tests.llm.rows import documents, odd_documents, prose
from trendmart.llm.license_scan import NOTICES, PHRASES, NoticeIndex, scan_licenses, scan_text


def test_every_notice_is_found_inside_a_text(spark):
    texts = [f"{prose(i, 30)}\n{notice.title()}, {prose(i + 50, 30)}" for i, (_, notice, _) in enumerate(NOTICES)]
    for row in scan_licenses(documents(spark, texts)).collect():
        label = NOTICES[row.doc_id][0]
        assert label in row.labels.split(",") and row.score == 1.0
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_phrases_places_and_missing_key_words(spark):
    texts = ["The MIT License. mit   license MIT-LICENSE mit-licenses", "general public", "licensed under the gnu lesser version 3", "Apache License"]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (9, 3, 1, 5, "mit")
    for i in (1, 2):
        assert (rows[i].n_base, rows[i].first_word, rows[i].labels, rows[i].score) == (0, None, "", 0.0)
    assert (rows[3].labels, rows[3].score) == ("apache", 0.5)


def test_labels_equal_a_plain_phrase_search():
    chosen = random.Random(2)
    keys = [(label, key.split()) for label, _, key in NOTICES]
    index = NoticeIndex({word: chosen.randrange(50) for _, notice, _ in NOTICES for word in notice.split()})
    for _ in range(300):
        words = []
        for _ in range(chosen.randrange(12)):
            _, notice, _ = chosen.choice(NOTICES)
            notice = notice.split()
            words += notice[chosen.choice([0, 0, 1]) : chosen.choice([len(notice), len(notice), 3])]
        longest = {}
        for at in range(len(words)):
            here = [(len(key), label) for label, key in keys if words[at : at + len(key)] == key]
            if here:
                longest[at] = max(here)[1]
        base = {label for phrase, label in PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
        assert set(scan_text(" ".join(words), index)[5].split(",")) - {""} == base | set(longest.values())


def test_a_very_long_text_of_one_word_takes_little_memory():
    index = NoticeIndex({word: 1 for _, notice, _ in NOTICES for word in notice.split()})
    tracemalloc.start()
    assert scan_text("spdx " * 2_000_000, index)[5] == ""
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000_000


def test_tags_names_and_file_headers(spark):
    expected = {
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "/* SPDX-License-Identifier: MIT */": "mit",
        "// SPDX-License-Identifier: MIT-0": "mit-0",
        "Text under CC BY-NC-SA 4.0.": "cc-by-nc-sa-4.0",
        "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
        "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd-4.0",
        " * under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2"
        " of the License, or\n * (at your option) any later version.": "gpl,gpl-2.0",
        "GNU Lesser General Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License": "gpl,lgpl-2.1",
        "version 4.0 by cc, 2.0": "",
    }
    rows = scan_licenses(documents(spark, list(expected))).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(expected.values()))


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    assert scan_licenses(frame).count() == frame.count()
    assert scan_licenses(frame.limit(0)).count() == 0
