"""Parsing delivered CSV files, stored one row per line, into typed bronze rows.

The source loads files by position with only a header row and a delimiter:
quotes are ordinary characters, an empty field is NULL and a malformed line is
rejected. Here every rule is a ``Column`` expression over the split line, so
parsing is one narrow projection per line: no Python, no shuffle except the
small aggregate that finds the earliest copy of each re-sent file.

A data line is rejected when it is empty, has the wrong number of fields, an
integer field is not an optional '-' followed by digits (or overflows its
type), a date field is not a valid ``yyyy-MM-dd`` date, or a text field is
longer than its declared length. The reason names the first broken rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import BRONZE, FEED_TABLES, declared_length

FEED_PATTERN = r"^([^/]+?)(_[0-9]{8})?\.csv$"


def feed_name(file_name: Column | str = "file_name") -> Column:
    """File name without folders, date suffix and ``.csv``.

    The pattern sees the last part of the path only, so long folder names cost nothing.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(F.substring_index(c, "/", -1), FEED_PATTERN, 1)


def bronze_table_of(feed: Column) -> Column:
    """The feed's bronze table, NULL for other feeds; a map evaluates ``feed`` once, not once for each table."""
    return F.create_map(*[F.lit(x) for pair in FEED_TABLES.items() for x in pair])[feed]


def first_copies(feed_lines: DataFrame) -> DataFrame:
    """Lines of the earliest received copy of each file name (re-sent copies dropped)."""
    firsts = feed_lines.groupBy("file_name").agg(F.min("received_at").alias("_first_received"))
    return feed_lines.join(
        firsts, (feed_lines["file_name"] == firsts["file_name"])
        & (feed_lines["received_at"] == firsts["_first_received"]), "left_semi")


def _field(fields: Column, i) -> Column:
    """Field ``i`` (0-based) of the split line; an empty field is NULL."""
    return F.nullif(F.get(fields, i), F.lit(""))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return dtype.simpleString()
    if isinstance(dtype, T.DateType):
        return "date"
    return "string"


def _layout_specs() -> Column:
    """Map of bronze table -> array of (name, kind, limit) per field, in field order."""
    entries = []
    for table, schema in BRONZE.items():
        fields = [F.struct(F.lit(f.name).alias("name"), F.lit(_kind(f.dataType)).alias("kind"),
                           F.lit(declared_length(f.name)).alias("limit")) for f in schema.fields]
        entries += [F.lit(table), F.array(*fields)]
    return F.create_map(*entries)


def _field_problem(spec: Column, v: Column) -> Column:
    kind, name = spec["kind"], spec["name"]
    integer = kind.isin("int", "bigint")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(integer & ~v.rlike(r"^-?[0-9]+\z"), F.concat(name, F.lit(" is not an integer")))
            .when((kind == "int") & v.try_cast("int").isNull(), F.concat(name, F.lit(" overflows int")))
            .when((kind == "bigint") & v.try_cast("bigint").isNull(), F.concat(name, F.lit(" overflows bigint")))
            .when((kind == "date") & (~v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                                      | F.try_to_date(v, "yyyy-MM-dd").isNull()),
                  F.concat(name, F.lit(" is not a yyyy-MM-dd date")))
            .when((kind == "string") & (F.length(v) > spec["limit"]),
                  F.concat(name, F.lit(" is longer than "), spec["limit"].cast("string"), F.lit(" characters"))))


def _plain_field(name: str, dtype: T.DataType) -> str:
    """A pattern of field texts that certainly parse: empty, few digits, days that every month has, or short enough."""
    return {"int": r"(?:-?[0-9]{1,9})?+", "bigint": r"(?:-?[0-9]{1,18})?+",
            "date": r"(?:[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]))?+",
            "string": f"[^,]{{0,{declared_length(name)}}}+"}[_kind(dtype)]


def plainly_good(table: Column, text: Column) -> Column:
    """Whether one pattern already tells that the data line ``text`` of ``table`` parses; most good lines match, no bad one does."""
    good = F.lit(False)
    for name, schema in BRONZE.items():
        pattern = "^" + ",".join(_plain_field(f.name, f.dataType) for f in schema.fields) + r"\z"
        good = F.when(table == name, text.rlike(pattern)).otherwise(good)
    return good


def line_problem(table: Column, text: Column) -> Column:
    """First broken rule of the data line ``text`` of ``table``, NULL when it parses.

    One generic rule per field reads the table's layout from a small literal
    map, which keeps the expression the same size whatever the number of feeds.
    The line is split inside the expression and handed on as a lambda's argument:
    Spark repeats the whole expression in filters on the reason, and would
    else split the line again for every rule of every field. Lines that one
    pattern shows to be good skip the rules.
    """
    def problem(line: Column) -> Column:
        specs, fields = line["specs"], line["fields"]
        n = F.size(specs)
        field_problems = F.filter(
            F.transform(F.arrays_zip(specs.alias("spec"), fields.alias("value")),
                        lambda x: _field_problem(x["spec"], F.nullif(x["value"], F.lit("")))), lambda x: x.isNotNull())
        return (F.when(line["text"] == "", F.lit("empty line"))
                .when(F.size(fields) != n, F.concat(F.lit("expected "), n.cast("string"), F.lit(" fields, found "), F.size(fields).cast("string")))
                .otherwise(F.get(field_problems, F.lit(0))))

    def unless_good(line: Column) -> Column:
        split = F.struct(_layout_specs()[line["table"]].alias("specs"), line["text"].alias("text"), F.split(line["text"], ",", -1).alias("fields"))
        return F.when(~plainly_good(line["table"], line["text"]), F.get(F.transform(F.array(split), problem), F.lit(0)))

    return F.get(F.transform(F.array(F.struct(table.alias("table"), text.alias("text"))), unless_good), F.lit(0))


def parse_feed_lines(feed_lines: DataFrame, earliest_copy_only: bool = True, table: str | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line of the known feeds with its feed, bronze table, fields and reject reason.

    The file name tells the bronze table unless ``table`` names it for all lines.
    ``keep`` names further columns to carry along.

    Columns: file_name, received_at, line_no, line, feed, bronze_table,
    is_data (line 1 is the header), _fields (the split text), reason (NULL
    for an accepted data line and for headers).
    """
    lines = first_copies(feed_lines) if earliest_copy_only else feed_lines
    feed = feed_name("file_name")
    tagged = lines.select(*keep, "file_name", "received_at", "line_no", "line", feed.alias("feed"),
                          (F.lit(table) if table else bronze_table_of(feed)).alias("bronze_table"))
    tagged = tagged.where(F.col("bronze_table").isNotNull())
    text = F.when(F.endswith("line", F.lit("\r")), F.left("line", F.length("line") - 1)).otherwise(F.col("line"))
    is_data = F.col("line_no") > 1
    return tagged.select("*", F.split(text, ",", -1).alias("_fields"), is_data.alias("is_data"),
                         F.when(is_data, line_problem(F.col("bronze_table"), text)).alias("reason"))


def typed_fields(table: str) -> list[Column]:
    """The fields of ``_fields`` converted to the columns of ``table``."""
    cols = []
    for i, f in enumerate(BRONZE[table].fields):
        v = _field(F.col("_fields"), i)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(v, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(v.cast(f.dataType).alias(f.name))
    return cols


def typed_rows(parsed: DataFrame, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted data lines of ``table`` as typed bronze rows (plus ``extra`` columns)."""
    ok = parsed.where((F.col("bronze_table") == table) & F.col("is_data") & F.col("reason").isNull())
    return ok.select(*extra, *typed_fields(table))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with file, arrival, line number, raw line and reason."""
    return parsed.where(F.col("is_data") & F.col("reason").isNotNull()).select(
        "file_name", "received_at", "line_no", "line", "reason")


def load_counts(parsed: DataFrame) -> DataFrame:
    """Files, loaded and rejected data lines per bronze table (one aggregate over the parse)."""
    counts = parsed.groupBy("bronze_table").agg(
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).cast("bigint").alias("rows_loaded"),
        F.count_if(F.col("is_data") & F.col("reason").isNotNull()).cast("bigint").alias("rows_rejected"))
    return counts
