"""Delivered-file parsing against a plain-Python statement of the same rules."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.sources import feeds
from ledgerline.sources.schemas import BRONZE, FEED_FILES
from ledgerline.sources.tables import read_feed_files
from tests.feed_rules import parse_feed


def _feed_rows(source_dir):
    t = pq.read_table(f"{source_dir}/feed_files.parquet").to_pylist()
    return [(r["file_name"], r["received_at"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_plain_python(spark, data_root, folder):
    source_dir = f"{data_root}/{folder}"
    accepted, rejected = parse_feed(_feed_rows(source_dir))
    parsed = feeds.parse_feed_lines(read_feed_files(spark, source_dir))
    got_rejected = {(r.file_name, r.line_no) for r in feeds.rejected_lines(parsed).collect()}
    assert got_rejected == rejected
    for table in BRONZE:
        got = Counter(tuple(r) for r in feeds.typed_rows(parsed, table).collect())
        assert got == Counter(accepted[table]), table


def test_odd_lines_made_up_for_the_test(spark):
    # Lines below are invented to exercise each rule.
    rows = [
        ("source_crm/sales_details_20250101.csv", "2025-01-01 00:00:00", 1, "header"),
        ("source_crm/sales_details_20250101.csv", "2025-01-01 00:00:00", 2, "SO1,P1,7,20250101,20250102,20250103,10,1,10\r"),
        ("source_crm/sales_details_20250101.csv", "2025-01-01 00:00:00", 3, ""),
        ("source_crm/sales_details_20250101.csv", "2025-01-01 00:00:00", 4, "SO2,P1,7,20250101,20250102,20250103,10, 1,10"),
        ("source_crm/sales_details_20250101.csv", "2025-01-01 00:00:00", 5, "SO3,P1,7,20250101,20250102,20250103,99999999999,1,10"),
        ("source_crm/sales_details_20250101.csv", "2025-01-01 00:00:00", 6, "SO4,\"P,1\",7,20250101,20250102,20250103,10,1,10"),
        ("source_crm/sales_details_20250101.csv", "2025-01-01 00:00:00", 7, "SO5,P1,,,,,,,\r\r"),
        ("source_crm/sales_details_20250101.csv", "2025-01-02 00:00:00", 2, "SO9,P1,7,20250101,20250102,20250103,10,1,10"),
        ("source_crm/cust_info_20250101.csv", "2025-01-01 00:00:00", 2, "1,CU1,A,B,M,F,01/02/2024"),
        ("source_crm/cust_info_20250101.csv", "2025-01-01 00:00:00", 3, "1,CU1,A,B,M,F,2024-02-30"),
        ("source_crm/cust_info_20250101.csv", "2025-01-01 00:00:00", 4, "-1,CU1,,B,M,F,2024-02-29"),
    ]
    df = spark.createDataFrame(rows, "file_name string, received_at string, line_no bigint, line string") \
        .selectExpr("file_name", "cast(received_at as timestamp_ntz) as received_at", "line_no", "line")
    parsed = feeds.parse_feed_lines(df)
    reasons = {r.line_no: r.reason for r in feeds.rejected_lines(parsed).where("file_name like '%sales%'").collect()}
    assert set(reasons) == {3, 4, 5, 6, 7}
    assert reasons[3] == "empty line"
    assert "not an integer" in reasons[4]
    assert "overflows int" in reasons[5]
    assert "fields" in reasons[6]
    assert "not an integer" in reasons[7] or "fields" not in reasons[7]
    sales = feeds.typed_rows(parsed, "crm_sls_details").collect()
    assert [r.sls_ord_num for r in sales] == ["SO1"]
    cust = feeds.rejected_lines(parsed).where("file_name like '%cust%'").collect()
    assert {r.line_no for r in cust} == {2, 3}
    ok = feeds.typed_rows(parsed, "crm_cust_info").collect()
    assert len(ok) == 1 and ok[0].cst_id == -1 and ok[0].cst_firstname is None


def _field_values():
    from hypothesis import strategies as st
    return st.one_of(
        st.just(""), st.just(" 12"), st.just("+5"), st.just("-0"), st.just("007"),
        st.just("2147483647"), st.just("2147483648"), st.just("-2147483648"), st.just("-2147483649"),
        st.just("9223372036854775807"), st.just("9223372036854775808"), st.just("2024-02-29"),
        st.just("2023-02-29"), st.just("2024-13-01"), st.just("01/02/2024"), st.just("2024-1-05"),
        st.just('"a"'), st.just("x" * 31), st.just("y" * 51), st.just("é" * 30),
        st.integers(-10**12, 10**12).map(str), st.text(alphabet="ab -1", max_size=6))


def test_random_lines_match_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tests.feed_rules import parse_line

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["cust_info", "sales_details", "PX_CAT_G1V2"]),
                              st.lists(_field_values(), min_size=3, max_size=10), st.booleans()),
                    min_size=1, max_size=30))
    def check(lines):
        # Lines are generated for the test; each file gets a header line.
        rows = []
        for i, (feed, fields, cr) in enumerate(lines):
            name = f"f/{feed}_{20250101 + i}.csv" if feed != "PX_CAT_G1V2" else f"f{i}/{feed}.csv"
            rows.append((name, 1, "header"))
            rows.append((name, 2, ",".join(fields) + ("\r" if cr else "")))
        df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").selectExpr(
            "file_name", "timestamp_ntz'2025-01-01 00:00:00' as received_at", "line_no", "line")
        parsed = feeds.parse_feed_lines(df)
        got = {r.file_name: r.reason is None for r in parsed.where("is_data").collect()}
        tables = {"cust_info": "crm_cust_info", "sales_details": "crm_sls_details", "PX_CAT_G1V2": "erp_prd_cat"}
        for (name, _, _), (feed, fields, cr) in zip(rows[1::2], lines):
            values, reason = parse_line(tables[feed], ",".join(fields) + ("\r" if cr else ""))
            assert got[name] == (reason is None), (name, fields, reason)
    check()


def test_keeping_accepted_lines_splits_each_line_once_for_all_rules(spark):
    lines = spark.createDataFrame([("sales_details.csv", dt.datetime(2025, 1, 1), 1, "header")], FEED_FILES)
    parsed = feeds.parse_feed_lines(lines, earliest_copy_only=False)
    plan = feeds.typed_rows(parsed, "crm_sls_details")._jdf.queryExecution().optimizedPlan().toString()
    # Once where the lines are filtered, once for the fields that are kept; the file name once for each and its table.
    assert plan.count("split(") <= 2
    assert plan.count("regexp_extract(") <= 3


def test_the_feed_is_the_last_part_of_the_path(spark):
    names = ["a/b.csv/cust_info_20250101.csv", "cust_info.csv", "x/.csv", "x/cust_info.csv/", "x/_20250101.csv", "cust_info_2025.csv", "x/cust_info.CSV"]
    rows = spark.createDataFrame([(n,) for n in names], "file_name string").select(feeds.feed_name(), feeds.bronze_table_of(feeds.feed_name()))
    found = [tuple(r) for r in rows.collect()]
    assert found == [("cust_info", "crm_cust_info"), ("cust_info", "crm_cust_info"), ("", None), ("", None), ("_20250101", None),
                     ("cust_info_2025", None), ("", None)]


def test_the_quick_pattern_passes_good_lines_only(spark):
    """Made-up lines: plain ones pass by the pattern alone; a line with a problem never does."""
    plain = ["SO1,P1,7,20250101,20250102,20250103,10,1,10", "SO1,P1,,,,,,,", "SO1,P1,-7,1,1,1,-10,1,10"]
    other = ["", "SO1,P1,7", "SO1,P1,7,1,1,1,1,1,1,1", "SO1,P1,7x,1,1,1,1,1,1", "SO1,P1, 7,1,1,1,1,1,1", "SO1,P1,7,1,1,1,1,1,99999999999",
             "x" * 51 + ",P1,7,1,1,1,1,1,1", "SO1,P1,7,1,1,1,1,1,1\n", "SO1,P1,7,1,1,1,1.5,1,1", "SO1,P1,7,2147483647,1,1,1,1,1"]
    lines = spark.createDataFrame([(x,) for x in plain + other], "line string")
    table = F.lit("crm_sls_details")
    got = {r.line: (r.good, r.problem) for r in lines.select(
        "line", feeds.plainly_good(table, F.col("line")).alias("good"), feeds.line_problem(table, F.col("line")).alias("problem")).collect()}
    assert all(got[x] == (True, None) for x in plain)
    assert not any(got[x][0] for x in other)
    assert [x for x in other if got[x][1] is None] == other[-1:]
