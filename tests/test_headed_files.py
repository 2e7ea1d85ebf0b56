"""Text files with headers: types, quotes, missing values, and files that differ in their columns."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from seriesmill.sources import headed


def _lines(spark, files):
    return spark.createDataFrame([(name, i, line) for name, text in files.items() for i, line in enumerate(text, 1)],
                                 "src_file string, line_no long, line string").repartition(3)


def test_columns_are_found_by_name(spark):
    files = {"a": ["id;n;flag\r", "x;1;true\r", " y ;NA;False", "z;1.5;maybe", "w", "", ";;;;"],
             "b": ["flag; n ;extra;id", "FALSE;+7;?;x", "-;99999999999999999999;?;NULL"], "c": ["id"]}
    got = headed.read_delimited(_lines(spark, files), {"id": "string", "n": "bigint", "flag": "boolean", "gone": "double"}, ";")
    assert {tuple(r) for r in got.collect()} == {
        ("a", 2, "x", 1, True, None, 0), ("a", 3, " y ", None, False, None, 0), ("a", 4, "z", None, None, None, 2),
        ("a", 5, "w", None, None, None, 0), ("a", 6, None, None, None, None, 0), ("a", 7, None, None, None, None, 0),
        ("b", 2, "x", 7, False, None, 0), ("b", 3, None, None, None, None, 1)}


def test_order_of_columns_does_not_matter(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/tsv_lines.parquet")
    files = {}
    for r in lines.orderBy("src_file", "line_no").collect():
        files.setdefault(r.src_file, []).append(r.line)
    rng, moved = random.Random(1), {}
    for name, text in files.items():
        width = len(text[0].split("\t"))
        order = rng.sample(range(width), width)
        # Lines with another number of fields than the header have no such order.
        whole = [line for line in (t.rstrip("\r").split("\t") for t in text) if len(line) == width]
        files[name] = ["\t".join(line) for line in whole]
        moved[name] = ["\t".join(line[i] for i in order) for line in whole]
    first, second = ({tuple(r) for r in headed.read_delimited(_lines(spark, f)).collect()} for f in (files, moved))
    assert first == second and len(first) > 100


def test_quoted_fields(spark):
    line = 'plain,"a, b","say ""hi""",,"",x"y,"open'
    got = spark.createDataFrame([(line,)], "line string").select(headed.line_fields(F.col("line"), ",", '"').alias("f")).first().f
    assert got == ["plain", "a, b", 'say "hi"', "", "", 'x"y', '"open']


def test_types_are_inferred_over_all_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('id,n,mixed,empty,"last, one"\n1,2,3,,true\n2,NA,4,,false\n')
    with gzip.open(tmp_path / "in" / "b.csv.gz", "wt") as f:
        f.write("n,id,mixed\n2.5,3,x\n")
    got = headed.read_delimited_files(spark, str(tmp_path / "in"))
    assert dict(got.dtypes) == {"src_file": "string", "line_no": "bigint", "id": "bigint", "n": "double", "mixed": "string",
                                "empty": "string", "last, one": "boolean", "misfits": "int"}
    assert {(r.id, r.n, r.mixed, r["last, one"]) for r in got.collect()} == {(1, 2.0, "3", True), (2, None, "4", False), (3, 2.5, "x", None)}


def test_unknown_types_and_names_in_use(spark):
    lines = _lines(spark, {"a": ["x"]})
    for columns in ({"x": "date"}, {"line_no": "bigint"}):
        with pytest.raises(ValueError):
            headed.read_delimited(lines, columns)
