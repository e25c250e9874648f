"""Held-out accuracy on made-up languages, and texts without a language."""

from tests.llm.rows import documents, odd_documents, prose
from trendmart.llm.language_id import fit_languages, identify_languages, labelled_sample

WORDS = {
    "en": "the and thing with other nothing there when",
    "de": "der und nicht schön über zwischen ich auch",
    "el": "και αυτό είναι δεν για από που στην",
}


def test_held_out_accuracy(spark):
    langs = [list(WORDS)[i % 3] for i in range(240)]
    frame = documents(spark, [prose(i, 10 + i % 50, WORDS[lang]) for i, lang in enumerate(langs)], langs=langs)
    model = fit_languages(frame.where("doc_id % 4 <> 0"))
    rows = identify_languages(frame.where("doc_id % 4 = 0").drop("lang"), model).collect()
    assert all(r.lang_pred == langs[r.doc_id] and 0 < r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) < 0.2 * len(rows)
    strange = documents(spark, ["漢字仮名交じり文 " * 20]).drop("lang")
    assert identify_languages(strange, model).first().rejected


def test_sample_stays_bounded_when_an_id_repeats(spark):
    frame = documents(spark, [prose(i, 5) for i in range(60)], langs=["en"] * 60).selectExpr("doc_id % 2 as doc_id", "text", "lang")
    assert labelled_sample(frame, size=7).count() == 7


def test_sample_holds_the_lowest_hashes_and_copies_once(spark):
    texts = [prose(i, 5) for i in range(3000)]
    frame = documents(spark, texts + texts[:1] * 1000, langs=["en"] * 4000)
    lowest = frame.selectExpr("text", "xxhash64(text) AS hash").distinct().orderBy("hash").limit(50)
    assert {r.text for r in labelled_sample(frame, size=50).collect()} == {r.text for r in lowest.collect()}


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    model = fit_languages(frame)
    rows = identify_languages(frame, model).collect()
    assert len(rows) == frame.count()
    assert {r.lang_pred for r in rows if not any(c.isalpha() for c in r.text or "")} == {"und"}
    assert model.predict("² ½ 12")[0] == "und"
    nothing = fit_languages(frame.limit(0))
    assert {r.lang_pred for r in identify_languages(frame, nothing).collect()} == {"und"}
