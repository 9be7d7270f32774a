import pytest
import datetime as dt

from pyspark.sql import functions as F

from tallyspark.sources.documents import read_documents
from tallyspark.sources.lines import numbered_lines
from tallyspark.tables import schema


def test_line_numbers_survive_many_splits(spark, tmp_path):
    path = tmp_path / "big.txt"
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = {r.line_number: r.line for r in numbered_lines(spark, str(path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: s for i, s in enumerate(lines)}


def test_documents_quarantine_unreadable_lines(spark, tmp_path):
    src = tmp_path / "docs"
    src.mkdir()
    # made-up documents for the test
    (src / "a.json").write_text("\n".join([
        '{"property_id": 1, "owner_id": 2, "name": "Ok \\u00e9 ", "extra": true}',
        '{"property_id": 2, "max_guests": "many"}',
        '{"property_id": 3, "name": "trunc',
        '',
        'plain words',
        '{"property_id": 4, "amenities": ["Wifi", null], "created_at": "2024-05-01T10:00:00.123456Z"}',
        '{"property_id": 1, "owner_id": 2, "name": "Ok \\u00e9 ", "extra": true}',
    ]) + "\n")
    out = read_documents(spark, str(src), schema("listings"), str(tmp_path / "ok"), str(tmp_path / "bad"))
    got = sorted((r.property_id, r.name, r.amenities, r.created_at) for r in out.collect())
    assert got == [(1, "Ok é ", None, None), (1, "Ok é ", None, None),
                   (4, None, ["Wifi", None], dt.datetime(2024, 5, 1, 10, 0, 0, 123456))]
    bad = sorted((r.line_number, r.line) for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    assert [n for n, _ in bad] == [2, 3, 4, 5]


def test_append_documents_with_different_fields(spark, tmp_path):
    from pyspark.sql import functions as F
    from tallyspark.sources.documents import append_documents
    # made-up documents: the second batch lacks a top-level and a nested field
    a = spark.createDataFrame([(1, "x", (1.0, "p"))], "id long, tag string, loc struct<lat:double,kind:string>")
    b = spark.createDataFrame([(2, (2.0,))], "id long, loc struct<lat:double>")
    docs = append_documents(spark, str(tmp_path / "coll"), [a, b])
    rows = {r.id: (r.tag, r.loc.lat, r.loc.kind) for r in docs.select("id", "tag", "loc").collect()}
    assert rows == {1: ("x", 1.0, "p"), 2: (None, 2.0, None)}
    assert docs.filter(F.col("tag").isNull()).count() == 1


def test_documents_reject_text_after_the_object(spark, tmp_path):
    # made-up lines for the test
    (tmp_path / "docs.json").write_text("\n".join([
        '{"property_id": 1} trailing words', '{"property_id": 2}{"property_id": 3}',
        '{"property_id": 4, "name": "} {"}  ', '{"property_id": 5, "name": "\\\\"} x', '{"address": {"country": "AR"}, "property_id": 6}']))
    out = read_documents(spark, str(tmp_path / "docs.json"), schema("listings"), str(tmp_path / "ok"), str(tmp_path / "bad"))
    assert sorted(r.property_id for r in out.collect()) == [4, 6]
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 3
