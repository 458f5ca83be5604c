import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabforge.plans import census
from tabforge.sources.files import (append_table, create_table_like, read_csv, read_jdbc, read_json_lines,
                                    read_parquet_folder, read_table, read_text, read_xml, save_table, write_csv,
                                    write_jdbc, write_lines, write_parquet)

SCHEMA = "car_model string, year_of_manufacture int, price double, fuel string"


def _rows(spark):
    # Made-up listings for the test, with a null, a comma and a quote.
    return spark.createDataFrame([("Alto, 4WD", 2001, 1.5, "Petrol"), ('Say "hi"', None, 2.25, None),
                                  ("Beta", 1999, None, "Diesel ")], SCHEMA)


def test_file_round_trips(spark):
    df = _rows(spark)
    work = tempfile.mkdtemp(prefix="io-")
    write_csv(df, f"{work}/csv", mode="overwrite")
    back = read_csv(spark, f"{work}/csv", schema=SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    write_lines(df, f"{work}/json")
    assert sorted(read_json_lines(spark, f"{work}/json", SCHEMA).collect(), key=str) == sorted(df.collect(), key=str)
    write_parquet(df, f"{work}/pq/a")
    write_parquet(df.limit(1), f"{work}/pq/b")
    assert read_parquet_folder(spark, f"{work}/pq/a").count() == 3
    assert read_text(spark, f"{work}/json").count() == 3


def test_xml_reader(spark):
    work = tempfile.mkdtemp(prefix="xml-")
    with open(os.path.join(work, "cars.xml"), "w") as f:
        f.write('<?xml version="1.0"?>\n<cars>\n<car><car_model>A &amp; B</car_model><price>2.5</price></car>\n'
                "<car><car_model>C</car_model><year_of_manufacture>2001</year_of_manufacture></car>\n</cars>\n")
    got = {r.car_model: r for r in read_xml(spark, work, "car", SCHEMA).collect()}
    assert got["A & B"].price == 2.5 and got["C"].year_of_manufacture == 2001


def test_catalog_tables_replace_and_append(spark):
    df = _rows(spark)
    work = tempfile.mkdtemp(prefix="tables-")
    create_table_like(df, "io_probe_table", f"{work}/t")
    append_table(df, "io_probe_table")
    assert append_table(df, "io_probe_table").count() == 6
    assert save_table(df.limit(1), "io_probe_table", f"{work}/t2").count() == 1


def test_jdbc_round_trip_in_process(spark):
    # Derby's embedded in-memory database lives inside this JVM: no server, no port.
    url = "jdbc:derby:memory:tabforge_io;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = _rows(spark).where(F.col("fuel").isNotNull())
    write_jdbc(df, url, "LISTINGS", mode="overwrite", properties=props)
    write_jdbc(df, url, "LISTINGS", mode="append", properties=props)
    back = read_jdbc(spark, url, table="LISTINGS", properties=props)
    assert back.count() == 2 * df.count()
    # Spark creates the table with quoted lower-case column names.
    q = read_jdbc(spark, url, query='SELECT * FROM LISTINGS WHERE "price" > 1', properties=props)
    assert q.count() == 2
    assert {r.car_model for r in back.collect()} == {"Alto, 4WD", "Beta"}


def test_read_table_prunes_columns(spark, sf0001):
    df = read_table(spark, sf0001, "credit_applications", ["SK_ID_CURR", "TARGET"])
    assert df.columns == ["SK_ID_CURR", "TARGET"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<SK_ID_CURR:bigint,TARGET:int>" in plan


def test_a_failed_write_leaves_the_old_table(spark):
    df, work = _rows(spark), tempfile.mkdtemp(prefix="tables-")
    save_table(df, "kept_table", f"{work}/1")
    broken = df.withColumn("price", F.raise_error(F.lit("made-up failure")).cast("double"))
    with pytest.raises(Exception, match="made-up failure"):
        save_table(broken, "kept_table", f"{work}/2")
    assert spark.table("kept_table").count() == 3
    assert save_table(df.limit(2), "kept_table", f"{work}/3").count() == 2
    assert spark.table("kept_table").count() == 2


def test_headerless_census_files(spark):
    work = tempfile.mkdtemp(prefix="census-")
    with open(f"{work}/a.csv", "w") as f:
        f.write(' 39, Private, 77516.9,"A, ""b""",?,,  , x,,Male, 1,NaN, 40.5, US, <=50K\n')
    with open(f"{work}/b.csv", "w") as f:
        f.write("," * 14 + "\n")
    with open(f"{work}/c.txt", "w") as f:
        f.write("not read\n")
    got = sorted(map(tuple, census.scan_csv(spark, work).collect()), key=str)
    assert got == [(39, "Private", 77516, 'A, "b"', None, None, None, "x", None, "Male", 1, None, 40, "US", "<=50K"), (None,) * 15]
