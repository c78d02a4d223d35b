"""CSV readers, catalog helpers and the declared-schema table readers."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from dinewise.sources import catalog
from dinewise.sources.files import (
    scan_csv_inferred, scan_csv_multiline, scan_csv_quoted, scan_csv_strings, write_csv,
)
from dinewise.sources.tables import SCHEMAS, Tables

# Made-up review rows with quotes, commas, line breaks and a bad number.
CSV_TEXT = (
    'review_id,user_id,business_id,stars,date,text,useful,funny,cool\n'
    'r1,u1,b1,5.0,2019-01-01 10:00:00,"Great, really ""great""\nsecond line",1,0,0\n'
    'r2,u2,b2,x,2019-01-02,plain,2,1,0\n'
    'r3,u3,,4.0,,"",0,0,0\n'
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_multiline_scan_binds_by_header_and_keeps_text(spark, scratch):
    _write(f"{scratch}/r.csv", CSV_TEXT)
    df = scan_csv_multiline(spark, f"{scratch}/r.csv", SCHEMAS["reviews"])
    rows = {r.review_id: r for r in df.collect()}
    assert rows["r1"].text == 'Great, really "great"\nsecond line'
    assert rows["r1"].stars == 5.0
    assert rows["r2"].stars is None  # a bad number reads as null
    assert rows["r3"].business_id is None


def test_string_and_inferred_scans(spark, scratch):
    _write(f"{scratch}/r.csv", CSV_TEXT)
    strings = scan_csv_strings(spark, f"{scratch}/r.csv")
    assert all(isinstance(f.dataType, T.StringType) for f in strings.schema.fields)
    assert strings.count() == 3
    _write(f"{scratch}/c.csv", 'business_id,weekday,checkins\nb1,Mon,3\nb2,"Tue",4\n')
    inferred = scan_csv_inferred(spark, f"{scratch}/c.csv")
    assert dict((f.name, f.dataType) for f in inferred.schema.fields)["checkins"] == T.IntegerType()
    assert scan_csv_quoted(spark, f"{scratch}/c.csv").count() == 2


def test_written_csv_reads_back_with_the_multiline_scan(spark, root, scratch):
    reviews = Tables(spark, f"{root}/odd").reviews
    write_csv(reviews, f"{scratch}/out")
    back = scan_csv_multiline(spark, f"{scratch}/out", SCHEMAS["reviews"])
    assert back.count() == reviews.count()
    assert back.where("text LIKE '%\n%'").count() == reviews.where("text LIKE '%\n%'").count()


def test_catalog_helpers_are_repeatable(spark, scratch):
    catalog.create_database(spark, "helpers_db")
    catalog.create_database(spark, "helpers_db")
    df = spark.range(3)
    catalog.register_views({"three": df})
    assert spark.sql("SELECT count(*) AS n FROM three").first().n == 3
    catalog.save_table(df, "helpers_db.t", f"{scratch}/t")
    catalog.save_table(spark.range(5), "helpers_db.t", f"{scratch}/t")
    assert spark.table("helpers_db.t").count() == 5


def test_land_raw_csv_lands_every_row_as_text(spark, scratch):
    import os

    src = f"{scratch}/raw"
    os.makedirs(src)
    _write(f"{src}/Review.csv", CSV_TEXT)
    _write(f"{src}/Business_hours.csv", "business_id,monday\nb1,9:0-17:0\nb2,None\n")
    _write(f"{src}/notes.txt", "not a table")
    from dinewise.sources.files import land_raw_csv

    tables = ["reviews", "opening_hours"]
    out = {r.table_name: r.row_count for r in land_raw_csv(spark, src, f"{scratch}/land", tables).collect()}
    assert out == {"review": 3, "hours": 2}
    landed = spark.read.parquet(f"{scratch}/land/review")
    assert all(isinstance(f.dataType, T.StringType) for f in landed.schema.fields)
    assert landed.where("review_id = 'r1'").first().text == 'Great, really "great"\nsecond line'
    again = {r.table_name: r.row_count for r in land_raw_csv(spark, src, f"{scratch}/land", tables).collect()}
    assert again == out
    with pytest.raises(FileNotFoundError, match="user_accounts"):
        land_raw_csv(spark, src, f"{scratch}/land")


def test_multiline_scan_binds_reordered_headers(spark, scratch):
    _write(f"{scratch}/t.csv", 'user_id,likes,text,business-id,date\nu1,3.0,"a\nb",b1,2019-01-01\n')
    row = scan_csv_multiline(spark, f"{scratch}/t.csv", SCHEMAS["tips"]).first()
    assert tuple(row) == ("a\nb", "2019-01-01", 3, "b1", "u1")
    with pytest.raises(ValueError, match="stars"):
        scan_csv_multiline(spark, f"{scratch}/t.csv", SCHEMAS["reviews"])


def test_row_key_is_unique_and_stable(spark, root):
    from dinewise.plans.sizing import spread
    from dinewise.sources.tables import with_row_key

    reviews = Tables(spark, f"{root}/odd").reviews
    keyed = with_row_key(reviews)
    assert keyed.select("_row_key").distinct().count() == reviews.count()  # exact copies included
    spread_keys = spread(keyed, 8).select("review_id", "_row_key")
    first = sorted(map(tuple, spread_keys.collect()))
    again = sorted(map(tuple, spread_keys.collect()))
    assert first == again


def test_scorer_keys_rows_by_file_position(spark, root):
    from dinewise import jobs

    plan = jobs.sentiment_labels(spark, f"{root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "row_index" in plan and "monotonically_increasing_id" not in plan
