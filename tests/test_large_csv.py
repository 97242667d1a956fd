"""One CSV file read in blocks of any size, with line breaks and quotes in its fields."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from graphload.sources.large_csv import fields_of, read_large_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("note", T.StringType())])


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(13)
    bits = ["a", "b", '"', '""', ",", "\n", "\r", "\r\n", " ", "\\", "é", "€", "\n\n", "'", "\t"]
    text = lambda: pick.choice([None, "", "".join(pick.choices(bits, k=pick.randint(1, 30)))])
    rows = [(i if i % 9 else None, text(), text()) for i in range(1, 200)]
    return rows + [(1000, "x\n" * 300 + '"', None), (1001, None, None), (None, None, None)]


def written(rows, path) -> list[tuple]:
    """Writes made-up rows by hand; returns them with the line on which each begins."""
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or set(v) & set(',"\r\n') else v
    out, expected = "id,text,note\n", []
    for i, *texts in rows:
        expected.append((i, *texts, out.count("\n") + 1))
        out += ",".join(["" if i is None else str(i), *map(field, texts)]) + "\n"
    path.write_bytes(out.encode())
    return expected


@pytest.mark.parametrize("block, first, last", [("128m", 0, 202), ("700", 0, 202), ("90", 185, 202), ("11", 0, 25)])
def test_block_size_changes_nothing(spark, rows, tmp_path, block, first, last):
    expected = written(rows[first:last], tmp_path / "export.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = read_large_csv(spark, str(tmp_path / "export.csv"), SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got), key=lambda r: r[-1]) == expected


def test_broken_files_name_the_line(spark, tmp_path):
    for text, message in (('id,text,note\n1,a,b\n2,"a"x,b\n', "line 3"), ("id,text,note\n1,a\n", "line 2"), ("id,text,note\n1,a,b,c\n", "line 2"),
                          ('id,text,note\n1,"a,b\n2,c,d\n', "line 2"), ("id,note,text\n1,a,b\n", "header")):
        (tmp_path / "bad.csv").write_text(text)
        with pytest.raises(Exception, match=message):
            read_large_csv(spark, str(tmp_path / "bad.csv"), SCHEMA).collect()
    (tmp_path / "empty.csv").write_text("id,text,note\n")
    assert read_large_csv(spark, str(tmp_path / "empty.csv"), SCHEMA).count() == 0


def test_fields():
    assert fields_of('1,"",,"a""b,\n"', 4, 1) == ["1", "", None, 'a"b,\n']
