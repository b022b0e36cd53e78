"""CSV readers on hand-written files."""

import pytest

from reelpulse.plans.movies import load_damaged_catalogue
from reelpulse.sources.csv_files import read_movies_csv, read_ratings_csv

# Made-up catalogue file with malformed lines on purpose.
CATALOGUE = '''movieId,title,genres
1,Plain (1995),Comedy|Drama
2,"Comma, The (1996)",Drama|Drama
x,Bad id,Drama
4,Short
5,Extra,Action,more
6,Empty,""
7,"Say ""Hi"" (2000)",Drama||
,No id,Drama
9,Near miss,Dramatic|drama
10,,Drama
11, Padded ,Drama
12,No genres,
'''


def test_lenient_catalogue_read(spark, tmp_path):
    path = tmp_path / "movies.csv"
    path.write_text(CATALOGUE, encoding="utf-8")
    got = sorted(tuple(r) for r in read_movies_csv(spark, str(path)).collect())
    assert got == [(1, "Plain (1995)", "Comedy|Drama"), (2, "Comma, The (1996)", "Drama|Drama"),
                   (5, "Extra", "Action"), (6, "Empty", ""), (7, 'Say "Hi" (2000)', "Drama||"),
                   (9, "Near miss", "Dramatic|drama"), (10, "", "Drama"), (11, " Padded ", "Drama")]


@pytest.mark.parametrize("bad", ["1,1,bad,1", "1,2,,3", "1,,4.0,3"])
def test_strict_ratings_read_fails_on_bad_line(spark, tmp_path, bad):
    path = tmp_path / "ratings.csv"
    path.write_text("userId,movieId,rating,timestamp\n1,1,4.0,100\n" + bad + "\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_ratings_csv(spark, str(path)).count()


def test_strict_ratings_read_ignores_unused_columns(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    # Made-up rating lines with junk in the rater and time columns.
    path.write_text("userId,movieId,rating,timestamp\nzz,1,4.5,zz\n,2,3.0,\n NaN,3,0.5,1.5e9\n", encoding="utf-8")
    assert sorted(tuple(r) for r in read_ratings_csv(spark, str(path)).collect()) == [(1, 4.5), (2, 3.0), (3, 0.5)]


# Made-up catalogue file in which three records break off inside quotes, one of them at the end.
DAMAGED = '''movieId,title,genres
1,"Two
lines, and ""quotes""",Drama
2,"Cut off,Drama
3,After it,Drama
4,"Cut off
with more text,Drama
5,"Cut again,Drama
6,"Comma, The",Comedy
x,Bad id,Drama
7
8,Extra,Action,more
-9,,""
10,"Never closed
'''


@pytest.mark.parametrize("split_bytes", [16, 1 << 20])
def test_only_broken_off_records_are_lost(spark, tmp_path, split_bytes):
    (tmp_path / "movies.csv").write_text(DAMAGED, encoding="utf-8")
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        loaded = load_damaged_catalogue(spark, str(tmp_path / "movies.csv"), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert sorted(tuple(row) for row in loaded.collect()) == [
        (-9, "", ""), (1, 'Two\nlines, and "quotes"', "Drama"), (3, "After it", "Drama"), (6, "Comma, The", "Comedy"), (8, "Extra", "Action")]
    dropped = spark.read.parquet(str(tmp_path / "out")).where("output = 'quarantine'")
    assert sorted((row.reason, row.record.split("\n")[0]) for row in dropped.collect()) == [
        ("cut_off", '10,"Never closed'), ("cut_off", '2,"Cut off,Drama'), ("cut_off", '4,"Cut off'), ("cut_off", '5,"Cut again,Drama'),
        ("no_genres", "7"), ("no_id", "x,Bad id,Drama")]
