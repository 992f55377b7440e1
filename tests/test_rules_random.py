"""Column rules against plain-Python statements of them, on random and odd inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.amounts import derive_price, repair_sales
from ledgerline.functions.dates import parse_int_date, whole_years_between
from ledgerline.functions.text import code, decode_gender, key, standardize_country

INT = st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))
DATES = st.one_of(st.none(), st.integers(-10**9, 10**9),
                  st.builds(lambda y, m, d: y * 10000 + m * 100 + d,
                            st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)))


def py_date(v):
    if v is None or not 10000000 <= v <= 99999999:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def py_repair(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    bad = s is None or s <= 0 or (expected is not None and s != expected)
    return expected if bad else s


def py_price(s, q, p):
    if p is None or p <= 0:
        if s is None or q in (None, 0):
            return None
        quotient = abs(s) // abs(q)
        return quotient if (s >= 0) == (q >= 0) else -quotient
    return p


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(DATES, INT, INT, INT), min_size=1, max_size=40))
def test_dates_and_amounts(spark, rows):
    df = spark.createDataFrame(rows, "d int, s int, q int, p int")
    out = df.select(parse_int_date("d").alias("d"), repair_sales("s", "q", "p").alias("s"),
                    derive_price("s", "q", "p").alias("p")).collect()
    for (d, s, q, p), r in zip(rows, out):
        assert r.d == py_date(d)
        assert r.s == py_repair(s, q, p)
        assert r.p == py_price(s, q, p)


TEXT = st.one_of(st.none(), st.text(alphabet=" \tmMfFaleAEuUsSdDn/ ", max_size=8))


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_codes_and_keys(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(code("v").alias("c"), key("v").alias("k"), decode_gender("v").alias("g"),
                    standardize_country("v").alias("n")).collect()
    for v, r in zip(values, out):
        c = None if v is None else v.strip(" ").upper()
        assert r.c == c
        assert r.k == (None if v is None else v.rstrip(" ").upper())
        assert r.g == ("Female" if c in ("F", "FEMALE") else "Male" if c in ("M", "MALE") else "N/A")
        assert r.n == ("Germany" if c == "DE" else "United States" if c in ("US", "USA")
                       else "N/A" if v is None or c == "" else v)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2100, 1, 1)),
                          st.dates(dt.date(1900, 1, 1), dt.date(2100, 1, 1))), min_size=1, max_size=30))
def test_whole_years(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, o date")
    out = df.select(whole_years_between("b", "o").alias("a")).collect()
    for (b, o), r in zip(pairs, out):
        years = o.year - b.year - (1 if (o.month, o.day) < (b.month, b.day) else 0)
        assert r.a == years
