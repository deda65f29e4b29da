"""Landing files, delimited text and the approximate reports.

Landing and line checks are compared with a plain-Python reading of the same
bytes; the export is checked by reading its lines back; the estimates are
checked against exact counts and ranks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodmart.plans.dimension_jobs import business_dimension_export_job, business_dimension_job
from periodmart.plans.load_jobs import landing_file_load_job, landing_line_check_job, ods_export_delimited_job
from periodmart.plans.quality_jobs import daily_distinct_business_approx_job, order_price_quantiles_approx_job
from periodmart.plans.warehouse import Warehouse, load_landing
from periodmart.session import new_work_dir, read_table
from periodmart.sources.delimited import parse_fields
from periodmart.sources.landing import read_landing_folder, ready_content, ready_data_files, split_lines
from periodmart.sources.schemas import BIZ_ORDER, BUSINESS_DIMENSION, PARTNER_ODS

INT_FIELDS, TS_FIELDS = {0, 3, 6, 12}, {9, 10, 11}


def _listing(spark, rows):
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def _file(path, data: bytes):
    return (path, datetime(2019, 3, 2), len(data), bytearray(data))


def test_readiness_and_lines(spark):
    # Made-up landing folder: an empty check file, a missing check file and a lone check file.
    rows = [_file("/l/a/f_20190301.dat", b"1\x01B1\n2\x01B2\n"), _file("/l/a/f_20190301.chk", b""),
            _file("/l/a/f_20190302.dat", b"3\x01B3"), _file("/l/a/f_20190303.chk", b"ok"),
            _file("/l/a/F_20190304.DAT", b"4"), _file("/l/a/F_20190304.chk", b"")]
    listing = _listing(spark, rows)
    ready = ready_data_files(listing).collect()
    assert [(r["folder"], r["etl_time"], r["data_path"], r["check_length"]) for r in ready] == [
        ("/l/a", "20190301", "/l/a/f_20190301.dat", 0)]
    files = _listing(spark, [_file("/x_20190301.dat", b"a\n\nb\n"), _file("/y_20190301.dat", b"c")])
    lines = sorted((r["path"], r["line_no"], r["line"]) for r in split_lines(files).collect())
    assert lines == [("/x_20190301.dat", 1, "a"), ("/x_20190301.dat", 2, ""), ("/x_20190301.dat", 3, "b"),
                     ("/y_20190301.dat", 1, "c")]


def test_parse_exact_values(spark):
    df = spark.createDataFrame([("12\x01\\N\x01\x01 x \x012019-02-30 10:00:00",), ("12a",),
                                (" 7\x01a\x01b\x01c\x012019-03-01 10:00:00\x01extra",)], "line string")
    schema = "id bigint, a string, b string, c string, t timestamp_ntz"
    out = parse_fields(df, "line", StructType.fromDDL(schema)).collect()
    assert tuple(out[0]) == (12, None, "", " x ", None)
    assert tuple(out[1]) == (None, None, None, None, None)
    assert out[2]["id"] is None and str(out[2]["t"]) == "2019-03-01 10:00:00"


def _py_ready_lines(data_dir):
    table = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    paths = {r["path"]: r for r in table}
    for r in table:
        if r["path"].endswith(".dat") and r["path"][:-4] + ".chk" in paths:
            pieces = r["content"].decode("utf-8").split("\n")
            if pieces and pieces[-1] == "":
                pieces = pieces[:-1]
            for i, line in enumerate(pieces, 1):
                yield r["path"], i, line


def _py_bad(line):
    f = line.split("\x01")
    if len(f) != 14:
        return "field_count"
    for i in INT_FIELDS:
        if f[i] != "\\N" and not re.fullmatch(r"-?[0-9]+", f[i]):
            return "bad_value"
    for i in TS_FIELDS:
        if f[i] != "\\N":
            try:
                datetime.strptime(f[i], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return "bad_value"
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f[i]):
                return "bad_value"
    return None


def test_line_check_matches_plain_reading(spark, sf_medium):
    expected = Counter((p, n, len(line.split("\x01")), _py_bad(line))
                       for p, n, line in _py_ready_lines(sf_medium) if _py_bad(line))
    got = Counter(tuple(r) for r in landing_line_check_job(spark, sf_medium).collect())
    assert got == expected and len(got) > 0


def test_landing_load_partitions(spark, sf_small):
    listing = read_table(spark, sf_small, "landing_files")
    ready_days = {p.rsplit("_", 1)[1][:8] for p, _, _ in _py_ready_lines(sf_small)}
    missing = min(f"201903{d:02d}" for d in range(1, 32) if f"201903{d:02d}" not in ready_days)
    ready_day = min(ready_days)
    ods = Warehouse(spark, new_work_dir(spark, "test_landing")).period_table("ods", PARTNER_ODS)
    stale = spark.createDataFrame([(99, missing), (98, ready_day)], "id bigint, etl_time string")
    ods.overwrite_periods(stale.select("id", *[F.lit(None).alias(c) for c in PARTNER_ODS.fieldNames()[1:-1]],
                                       "etl_time"))
    loaded = load_landing(ods, listing)
    assert set(loaded) == ready_days
    assert ods.scan_period(missing).count() == 1  # no ready file: the old partition stays
    assert ods.scan_period(ready_day).where("id = 98").count() == 0  # a ready period is replaced
    first = Counter(tuple(r) for r in ods.read().collect())
    load_landing(ods, listing)
    assert Counter(tuple(r) for r in ods.read().collect()) == first
    assert landing_file_load_job(spark, sf_small).count() == ods.read().count() - 1


def test_export_round_trip(spark, sf_medium):
    lines = ods_export_delimited_job(spark, sf_medium)
    back = parse_fields(lines, "line", BIZ_ORDER, fraction=True)
    src = read_table(spark, sf_medium, "biz_order").where(F.col("etl_time") == "20190315")
    cleaned = src.select(*[
        (F.when(F.translate(F.col(f.name), "\n\r\x01", "") == "\\N", None)
         .otherwise(F.translate(F.col(f.name), "\n\r\x01", "")) if f.dataType.simpleString() == "string"
         else F.col(f.name)).alias(f.name) for f in BIZ_ORDER.fields])

    def bag(df):
        return Counter(tuple(r) for r in df.collect())
    assert bag(back) == bag(cleaned)
    assert lines.count() == src.count()


def test_approx_distinct_within_bound(spark, sf_medium):
    exact = {r[0]: r[1] for r in read_table(spark, sf_medium, "biz_order")
             .where("buid <> ''").groupBy("etl_time").agg(F.count_distinct("buid")).collect()}
    got = {r[0]: r[1] for r in daily_distinct_business_approx_job(spark, sf_medium).collect()}
    assert set(got) == set(read_table(spark, sf_medium, "biz_order").select("etl_time").distinct()
                           .toPandas()["etl_time"])
    for period, value in got.items():
        assert abs(value - exact.get(period, 0)) <= 0.05 * exact.get(period, 0)


def test_approx_quantiles_within_rank_bound(spark, sf_medium):
    prices = {}
    for r in read_table(spark, sf_medium, "biz_order").where("order_price is not null").collect():
        prices.setdefault(r["etl_time"], []).append(r["order_price"])
    got = {r["etl_time"]: (r["p50"], r["p90"]) for r in order_price_quantiles_approx_job(spark, sf_medium).collect()}
    assert set(got) == set(prices)
    for period, values in prices.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[period]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_landing_folder_counts_empty_check_files(spark, tmp_path):
    # A made-up landing folder: one data file with an empty check file, one without.
    (tmp_path / "s1").mkdir()
    (tmp_path / "s1" / "f_20190301.dat").write_bytes(b"1\x01B1\n")
    (tmp_path / "s1" / "f_20190301.chk").write_bytes(b"")
    (tmp_path / "s1" / "f_20190302.dat").write_bytes(b"2\x01B2\n")
    listing = read_landing_folder(spark, str(tmp_path))
    assert listing.count() == 3
    ready = ready_data_files(listing).collect()
    assert [(r["etl_time"], r["check_length"]) for r in ready] == [("20190301", 0)]
    lines = split_lines(ready_content(listing)).collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "1\x01B1")]


def test_dimension_export_round_trip(spark, sf_small):
    lines = business_dimension_export_job(spark, sf_small)
    back = parse_fields(lines, "line", BUSINESS_DIMENSION, fraction=True)
    dim = business_dimension_job(spark, sf_small)
    cleaned = dim.select(*[
        (F.when(F.translate(F.col(f.name), "\n\r\x01", "") == "\\N", None)
         .otherwise(F.translate(F.col(f.name), "\n\r\x01", "")) if f.dataType.simpleString() == "string"
         else F.col(f.name)).alias(f.name) for f in BUSINESS_DIMENSION.fields])
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in cleaned.collect())
    assert all(line.count("\x01") == len(BUSINESS_DIMENSION.fields) - 1 for line in
               (r["line"] for r in lines.collect()))


def test_only_periods_in_the_data_are_replaced(spark, tmp_path):
    schema = "v int, etl_time string"
    rows = spark.createDataFrame([(1, "20190301"), (2, "20190302")], schema)
    table = Warehouse(spark, str(tmp_path)).period_table("t", rows.schema)
    table.overwrite_periods(rows)
    # As a table created without the option.
    spark.sql(f"ALTER TABLE {table.qualified} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'static')")
    table.overwrite_periods(spark.createDataFrame([(3, "20190302")], schema))
    table.overwrite_periods(spark.createDataFrame([(4, "20190303")], schema), ["20190302"])
    assert sorted(map(tuple, table.read().collect())) == [(1, "20190301"), (4, "20190303")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
