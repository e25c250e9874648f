"""Streaming jobs: a restart neither loses nor repeats a file, and the curated fold is order-free."""

import os

from tests.oracle import bag
from trendmart import schemas
from trendmart.operators import curate
from trendmart.sources import tables
from trendmart.sources.tables import read_table, read_table_or_empty
from trendmart.streaming import jobs as streams

# Statistics documents made up for the test.
DOC = """{{"items": [{{"id": "{vid}", "snippet": {{"title": "t", "channelTitle": "c", "categoryId": "10"}},
 "statistics": {{"viewCount": "{views}", "likeCount": 1, "commentCount": "2"}}}}],
 "_pipeline_metadata": {{"region": "us", "ingestion_timestamp": "2024-01-0{day}T00:00:00.000000+00:00"}}}}"""


def land(root, name, vid, views, day):
    path = os.path.join(root, "youtube/raw_statistics/region=us/date=2024-01-01/hour=00", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(DOC.format(vid=vid, views=views, day=day))


def test_restart_resumes_without_repeating(spark, scratch_dir):
    root = os.path.join(scratch_dir, "staging")
    land(root, "a.json", "v1", 10, 1)
    land(root, "b.json", "v2", 20, 2)
    with open(os.path.join(root, "youtube/raw_statistics/region=us/date=2024-01-01/hour=00/broken.json"), "w") as h:
        h.write('{"items": [')
    out, bad, cp = (os.path.join(scratch_dir, n) for n in ("raw", "bad", "cp"))
    streams.stream_staging_to_raw(spark, streams.read_staging_stream(spark, root), out, bad, cp).awaitTermination()
    land(root, "c.json", "v3", 1e3, 3)
    streams.stream_staging_to_raw(spark, streams.read_staging_stream(spark, root), out, bad, cp).awaitTermination()
    rows = streams.read_stream_raw(spark, out).collect()
    assert sorted((r["video_id"], r["views"], r["likes"]) for r in rows) == [("v1", 10, 1), ("v2", 20, 1), ("v3", 1000, 1)]
    assert [r["path"].rsplit("/", 1)[-1] for r in spark.read.parquet(bad).collect()] == ["broken.json"]


def test_curated_fold_ignores_batch_order_and_replays(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "raw_stats_log")
    cleaned = curate.clean_raw_statistics(raw)
    first, second = cleaned.randomSplit([0.5, 0.5], seed=7)
    forward, backward = os.path.join(scratch_dir, "f"), os.path.join(scratch_dir, "b")
    for batch in (first, second, first):
        streams.merge_latest(spark, batch, forward)
    for batch in (second, first):
        streams.merge_latest(spark, batch, backward)
    read = lambda p: bag(tuple(r) for r in read_table_or_empty(spark, p, schemas.CURATED_STATISTICS).collect())
    expected = bag(tuple(r) for r in curate.dedup_latest_statistics(cleaned).collect())
    assert read(forward) == read(backward) == expected


def test_curated_fold_sorts_no_rows_before_they_are_shuffled(spark, sf0001, scratch_dir, monkeypatch):
    cleaned = curate.clean_raw_statistics(read_table(spark, sf0001, "raw_stats_log"))
    written, replace = [], streams.replace_partitions
    monkeypatch.setattr(streams, "SHARE_ROWS", 3)
    monkeypatch.setattr(streams, "replace_partitions", lambda rows, *rest: (written.append(rows), replace(rows, *rest)))
    for _ in range(2):
        streams.merge_latest(spark, cleaned, scratch_dir + "/curated")
    for rows in written:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan.split("Exchange")[-1]
    got = read_table_or_empty(spark, scratch_dir + "/curated", schemas.CURATED_STATISTICS).collect()
    assert bag(tuple(r) for r in got) == bag(tuple(r) for r in curate.dedup_latest_statistics(cleaned).collect())


def test_raw_stream_feeds_the_curated_fold(spark, scratch_dir):
    root = os.path.join(scratch_dir, "staging")
    land(root, "a.json", "v1", 10, 1)
    land(root, "b.json", "v1", 30, 2)
    out, bad = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "bad")
    streams.stream_staging_to_raw(spark, streams.read_staging_stream(spark, root), out, bad,
                                  os.path.join(scratch_dir, "cp1")).awaitTermination()
    curated_path = os.path.join(scratch_dir, "curated")
    streams.stream_upsert_curated(spark, streams.read_raw_stream(spark, out), curated_path,
                                  os.path.join(scratch_dir, "cp2")).awaitTermination()
    rows = read_table_or_empty(spark, curated_path, schemas.CURATED_STATISTICS).collect()
    assert sorted((r["video_id"], str(r["trending_date_parsed"]), r["views"]) for r in rows) == [
        ("v1", "2024-01-01", 10), ("v1", "2024-01-02", 30)]


def test_other_files_are_never_read_as_documents(spark, scratch_dir):
    root = os.path.join(scratch_dir, "staging")
    land(root, "a.json", "v1", 10, 1)
    land(root, "seed.csv", "v2", 10, 1)
    docs = streams.read_staging_stream(spark, root)
    seen = docs.writeStream.format("memory").queryName("seen_documents").trigger(availableNow=True).start()
    seen.awaitTermination()
    assert [r.path.rsplit("/", 1)[-1] for r in spark.table("seen_documents").collect()] == ["a.json"]


def test_an_interrupted_overwrite_is_finished(spark, scratch_dir, monkeypatch):
    path, schema = os.path.join(scratch_dir, "days"), schemas._schema(("id", schemas.L), ("day", schemas.S))
    tables.overwrite_partitions(spark.createDataFrame([(1, "mon"), (2, "tue")], schema), path, schema, ["day"])

    def stop(*_):
        raise RuntimeError("the write was cut short")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "overwrite_partitions", stop)
        try:
            tables.replace_partitions(spark.createDataFrame([(3, "tue")], schema), path, schema, ["day"])
        except RuntimeError:
            pass
    assert tables.finish_replacements(spark, path, schema, ["day"]) == 1
    assert tables.finish_replacements(spark, path, schema, ["day"]) == 0
    assert sorted(tuple(r) for r in read_table_or_empty(spark, path, schema).collect()) == [(1, "mon"), (3, "tue")]
