"""Seed CSV files bound by column name; the files and their cells are made up for the test."""

import os

from trendmart.operators.normalize import normalize_seed_statistics
from trendmart.plans import jobs
from trendmart.sources.seed_csv import parse_seed_files
from trendmart.sources.seed_csv_folder import scan_seed_csv

FIRST = ('video_id,trending_date,title,channel_title,category_id,publish_time,tags,views,likes,dislikes,'
         'comment_count,thumbnail_link,comments_disabled,ratings_disabled,video_error_or_removed,description\n'
         'a1,17.14.11,"Say ""hi""",Chan,10,2017-11-13T17:13:01.000Z,"""x""|""y""",12.0,5,1,2,u,False,False,False,'
         '"two\nlines"\n'
         'a2,17.15.11,Plain,Chan,,2017-11-13T17:13:01.000Z,[none],NA,1e3,0,0,u,False,False,False,\n')
SECOND = ('title,video_id,views,extra,trending_date\n'
          'Reordered,b1,7,ignored,18.01.02\n')


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_cells_bind_by_name(spark, scratch_dir):
    root = os.path.join(scratch_dir, "youtube", "raw_statistics")
    write(root, "region=US/historical/USvideos.csv", FIRST)
    write(root, "region=GB/historical/GB%20videos.csv", SECOND)
    write(root, "region=GB/historical/notes.txt", "not a csv")
    cells = scan_seed_csv(spark, root, root=scratch_dir)
    rows = {(r["source_file"], r["row_no"]): r for r in cells.collect()}
    assert sorted(rows) == [("youtube/raw_statistics/region=GB/historical/GB%20videos.csv", 1),
                            ("youtube/raw_statistics/region=US/historical/USvideos.csv", 1),
                            ("youtube/raw_statistics/region=US/historical/USvideos.csv", 2)]
    first = rows[("youtube/raw_statistics/region=US/historical/USvideos.csv", 1)]
    assert first["title"] == 'Say "hi"' and first["description"] == "two\nlines" and first["tags"] == '"x"|"y"'
    second = rows[("youtube/raw_statistics/region=US/historical/USvideos.csv", 2)]
    assert second["category_id"] == "" and second["views"] == "NA" and second["description"] == ""
    other = rows[("youtube/raw_statistics/region=GB/historical/GB%20videos.csv", 1)]
    assert (other["video_id"], other["title"], other["views"], other["channel_title"]) == ("b1", "Reordered", "7", None)
    raw = {r["video_id"]: r for r in normalize_seed_statistics(cells).collect()}
    assert raw["a1"]["views"] == 12 and raw["a2"]["views"] is None and raw["a2"]["likes"] == 1000
    assert raw["a2"]["category_id"] is None and raw["b1"]["region"] == "GB"
    assert raw["b1"]["_source_file"] == "youtube/raw_statistics/region=GB/historical/GB videos.csv"


def parsed(spark, *contents):
    files = spark.createDataFrame([(f"f{i}", bytearray(c)) for i, c in enumerate(contents)], "path string, content binary")
    return parse_seed_files(files).orderBy("source_file", "row_no").collect()


def test_headers_bytes_and_line_ends(spark):
    wide = ",".join(f"x{i}" for i in range(90)).encode()
    rows = parsed(
        spark,
        b"\xef\xbb\xbf,video_id,title,title,views\r\n0,a,caf\xe9,second,7\r\n\r\n1,b\r\n",  # blank first header, a stray byte, a short line
        wide + b",views,video_id\n" + b"," * 90 + b"5,v\n",
        b'video_id,title\na,"one\rtwo\r\nthree ""four"""\nb,five\rsix',
    )
    assert [(r.source_file, r.row_no, r.video_id, r.title, r.views) for r in rows] == [
        ("f0", 1, "a", "caf\ufffd", "7"), ("f0", 2, "b", None, None), ("f1", 1, "v", None, "5"),
        ("f2", 1, "a", 'one\rtwo\r\nthree "four"', None), ("f2", 2, "b", "five\rsix", None),
    ]


def test_bad_files_are_reported_and_give_no_rows(spark):
    rows = parsed(spark, b"", b"video_id,title\na,b\nc,\"open\n", b"video_id\na\nb,c\n", b'video_id\n"x', b"video_id\n")
    assert [(r.source_file, r.problem is not None, r.row_no) for r in rows] == [(f"f{i}", True, None) for i in range(4)]


def test_load_appends_good_files_and_reports_bad_ones(spark, scratch_dir):
    folder = "youtube/raw_statistics/region=US/"
    files = spark.createDataFrame(
        [(folder + "a%20b.csv", bytearray(b"video_id,views\nx,12.0\n")), (folder + "bad.csv", bytearray(b"")),
         (folder + "a.csv.bak", bytearray(b"video_id\ny\n"))], "path string, content binary")
    layout = jobs.Layout(scratch_dir)
    assert jobs.load_seed_csv_files(spark, files, layout) == {"statistics_written": True, "failed_files": 1}
    assert [(r.video_id, r.views, r.region) for r in spark.read.parquet(layout.raw_statistics).collect()] == [("x", 12, "US")]
    assert [r.path for r in spark.read.parquet(layout.bad_files).collect()] == [folder + "bad.csv"]
