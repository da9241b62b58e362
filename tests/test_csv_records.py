"""Large CSV files read in many splits equal what one reader gets."""

from __future__ import annotations

import csv
import io
import random

import pytest

from cohortml.sources.csv import read_csv_text

# Made-up field values: quotes, separators, line breaks of every kind, and a text longer than several splits.
VALUES = ["", "a", " b ", 'say "hi"', '"', "x,y", "one\ntwo", "one\r\ntwo", "\n", "\r\n\r\n", 'q"\n"q', "é–≥", "\\", "tab\t", "l\n" * 90]


def _write(path, rows, line_end):
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow(["id", "first text", "second\ntext"])
    writer.writerows(rows)
    path.write_bytes(out.getvalue().encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["17", "120", "1m"])
def test_splits_do_not_change_the_rows(spark, tmp_path, line_end, split_bytes):
    rng = random.Random(split_bytes)
    rows = [(str(i), rng.choice(VALUES), rng.choice(VALUES)) for i in range(120)]
    _write(tmp_path / "a.csv", rows[:70], line_end)
    _write(tmp_path / "b.csv", rows[70:], line_end)
    _write(tmp_path / "c.csv", [], line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        df = read_csv_text(spark, str(tmp_path), multi_line=True)
        assert df.columns == ["id", "first text", "second\ntext"]
        assert sorted(map(tuple, df.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_last_line_without_an_end_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'a,b\r\n1,x\r\n\r\n2,"y\r\n"')
    assert sorted(map(tuple, read_csv_text(spark, str(tmp_path), multi_line=True).collect())) == [("1", "x"), ("2", "y\r\n")]
