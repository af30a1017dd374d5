"""CSV round trips keep blanks and padding; tagged reads keep file names."""

from pyspark.sql import functions as F

from tablewright.sources.csv_files import read_csv, read_tagged_csv, write_csv


def test_round_trip_keeps_padding(spark, tmp_path):
    df = spark.createDataFrame([(1, " padded ", "x"), (2, "plain", None)],
                               "id int, a string, b string")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, schema="id int, a string, b string")
    assert sorted(map(tuple, back.collect())) == [(1, " padded ", "x"), (2, "plain", None)]


def test_tagged_read_and_positional_schema(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "Sales_201501.csv").write_text("h1,h2\n1,a\n2,b\n")
    (folder / "Sales_201502.csv").write_text("whatever,names\n3,c\n")
    (folder / "notes.txt").write_text("skip me\n")
    rows = read_tagged_csv(spark, str(folder), "Sales_*.csv", "n int, t string")
    got = sorted((r.source_file, r.n, r.t) for r in rows.collect())
    assert got == [("Sales_201501.csv", 1, "a"), ("Sales_201501.csv", 2, "b"),
                   ("Sales_201502.csv", 3, "c")]
    assert rows.where(F.col("split_start") != 0).count() == 0


def test_quotes_are_doubled_and_backslashes_kept(spark, tmp_path):
    rows = [('3/4" bolt, black', "a\\b"), ('"', "\\")]
    write_csv(spark.createDataFrame(rows, "a string, b string").coalesce(1), str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t")).collect())) == sorted(rows)
    text = "".join(p.read_text() for p in (tmp_path / "t").glob("*.csv"))
    assert '"3/4"" bolt, black"' in text
