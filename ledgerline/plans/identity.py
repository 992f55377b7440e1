"""Customer identity: probable duplicates, transitive identity clusters, merged records and misspelt second accounts.

A record is a CRM customer row with a non-NULL id joined to its ERP
demographics row (ids equal ignoring case and trailing spaces) with a known
birth date. Names are compared after upper-casing and removing every
whitespace character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITESPACE_PATTERN, key, squeeze_name
from ledgerline.operators.graph import connected_components, star_edges
from ledgerline.plans.silver import SILVER_CTES_SQL, clean_customers
from ledgerline.session import stored


def identity_records(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    c = silver_customers.where(F.col("cst_id").isNotNull()).select(
        "cst_id", "cst_key", key("cst_key").alias("_ck"),
        squeeze_name("cst_firstname").alias("first_name_norm"),
        squeeze_name("cst_lastname").alias("last_name_norm"))
    d = silver_demographics.where(F.col("bdate").isNotNull()).select(
        key("cid").alias("_dk"), F.col("bdate").alias("birth_date"))
    joined = c.join(d, c["_ck"] == d["_dk"])
    usable = (F.col("first_name_norm").isNotNull() & (F.col("first_name_norm") != "")
              & F.col("last_name_norm").isNotNull() & (F.col("last_name_norm") != ""))
    return joined.where(usable).select("cst_id", "first_name_norm", "last_name_norm", "birth_date")


NAME_GROUP = ["first_name_norm", "last_name_norm", "birth_date"]


def duplicate_customer_candidates(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Groups of two or more customer ids sharing normalised names and birth date."""
    ids = identity_records(silver_customers, silver_demographics).select(*NAME_GROUP, "cst_id").distinct()
    grouped = ids.groupBy(*NAME_GROUP).agg(
        F.array_sort(F.collect_list("cst_id")).alias("customer_ids"),
        F.count(F.lit(1)).cast("bigint").alias("id_count"))
    return grouped.where(F.col("id_count") >= 2)


def customer_identity_clusters(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Ids linked (transitively) by name and birth date or by the same customer key."""
    records = identity_records(silver_customers, silver_demographics)
    by_name = star_edges(records, NAME_GROUP, "cst_id")
    keyed = silver_customers.where(F.col("cst_id").isNotNull() & F.col("cst_key").isNotNull()).select(
        key("cst_key").alias("_k"), "cst_id")
    by_key = star_edges(keyed, ["_k"], "cst_id")
    nodes = silver_customers.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("id"))
    components = connected_components(nodes, by_name.unionByName(by_key), node="id")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    out = components.join(sizes, "component").where(F.col("cluster_size") >= 2)
    return out.select(F.col("id").alias("cst_id"), F.col("component").alias("cluster_id"), "cluster_size")


def customer_persons(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """``(cst_id, person_id)`` of every customer id: ids of one identity cluster are one person, named by its smallest id."""
    clusters = customer_identity_clusters(silver_customers, silver_demographics).select("cst_id", "cluster_id")
    ids = silver_customers.where("cst_id IS NOT NULL").select("cst_id").distinct()
    return ids.join(clusters, "cst_id", "left").select("cst_id", F.coalesce("cluster_id", "cst_id").alias("person_id"))


def golden_customers(customers: DataFrame, persons: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """One record per person: each attribute from the newest of the person's CRM records that has it, and the sales of all accounts.

    ``customers`` are raw records. The newest is the one created last; ties go
    to the greatest raw values, so reruns agree. A name is missing if it is
    blank, a code if it is ``N/A``. All attributes come from one aggregate.
    """
    raw = customers.where("cst_id IS NOT NULL").withColumn("_raw", F.struct(
        "cst_create_date", "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gendr"))
    records = clean_customers(raw, keep=("_raw",)).join(persons, "cst_id")

    def best(column: str, known: Column) -> Column:
        return F.max_by(column, F.when(known, F.col("_raw")))

    def name(column: str) -> Column:
        return best(column, squeeze_name(column) != "")

    def code(column: str) -> Column:
        return F.coalesce(best(column, F.col(column) != "N/A"), F.lit("N/A"))

    people = records.groupBy("person_id").agg(
        F.array_sort(F.collect_set("cst_id")).alias("customer_ids"), name("cst_firstname").alias("first_name"),
        name("cst_lastname").alias("last_name"), code("cst_marital_status").alias("marital_status"), code("cst_gendr").alias("gender"),
        F.min("cst_create_date").alias("customer_since"))
    orders = silver_sales.groupBy(F.col("sls_cust_id").alias("cst_id"), "sls_ord_num").agg(F.sum("sls_sales").alias("sales"))
    bought = orders.join(persons, "cst_id").groupBy("person_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"), F.sum("sales").cast("bigint").alias("total_sales"))
    none = F.lit(0).cast("bigint")
    return people.join(bought, "person_id", "left").withColumns(
        {"orders": F.coalesce("orders", none), "total_sales": F.coalesce("total_sales", none)})


# Customers alike in spite of misspelt names.

MAX_EDITS = 2


def _name_fragments() -> Column:
    """The thirds of a name, each with its place and the name's length."""
    third = F.floor(F.length("name") / 3).cast("int")
    pieces = [F.substring("name", 1 + place * third, third if place < 2 else F.length("name")) for place in range(3)]
    return F.array(*[F.concat_ws(":", F.length("name"), F.lit(place), piece) for place, piece in enumerate(pieces)])


def _sought_fragments() -> Column:
    """Where thirds of a name at most two letters shorter would lie in this one.

    Two edits leave one third of the shorter name whole. It has moved by no
    more letters than were inserted before it, and edits left for the rest must
    make up the difference in length, which leaves twelve places.
    """
    sought = []
    for longer in range(MAX_EDITS + 1):
        length = F.length("name") - longer
        third = F.floor(length / 3).cast("int")
        for place in range(3):
            left, right = place, MAX_EDITS - place
            for shift in range(max(-left, longer - right), min(left, longer + right) + 1):
                start, size = 1 + place * third + shift, third if place < 2 else length - 2 * third
                inside = (third > 0) & (start >= 1) & (start + size - 1 <= F.length("name"))
                sought.append(F.when(inside, F.concat_ws(":", length, F.lit(place), F.substring("name", start, size))))
    return F.array_distinct(F.array_compact(F.array(*sought)))


def similar_customers(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """``(cst_id, match_id, edits)``: each customer's likeliest second account, for ids that have one.

    Accounts are alike if their full names, without case and white space, are at
    most two edits apart and two of year, month and day of birth agree. Only
    names that share two date parts and a third of the name are compared,
    and each combination of name and birth date only once, however many
    accounts hold it.
    """
    records = identity_records(silver_customers, silver_demographics).select(
        "cst_id", F.concat_ws(" ", "first_name_norm", "last_name_norm").alias("name"), "birth_date").distinct()
    members = stored(records)
    people = stored(_smallest_two(members).withColumn("person", F.monotonically_increasing_id()))
    parts = F.array(*[F.date_format("birth_date", form) for form in ("yyyy-MM-'x'", "yyyy-'x'-dd", "'x'-MM-dd")])

    def keyed(fragments: Column, person: str) -> DataFrame:
        held = people.select("person", F.explode(fragments).alias("fragment"), parts.alias("parts")).select(
            "person", "fragment", F.explode("parts").alias("part"))
        return held.select(F.xxhash64("fragment", "part").alias("block"), F.col("person").alias(person))

    # Each person has dozens of these rows, which Spark's size estimate misses, so neither side may be broadcast.
    found = keyed(_name_fragments(), "short").hint("merge").join(keyed(_sought_fragments(), "long"), "block").where("short <> long")
    pairs = found.select(F.least("short", "long").alias("person"), F.greatest("short", "long").alias("other")).distinct()
    others = people.select(F.col("person").alias("other"), F.col("name").alias("other_name"), F.col("birth_date").alias("other_birth"),
                           F.col("ids").alias("other_ids"))
    compared = pairs.join(people, "person").join(others, "other").where(_same_date_parts("birth_date", "other_birth") >= 2)
    compared = compared.withColumn("edits", F.levenshtein("name", "other_name", MAX_EDITS)).where("edits >= 0")
    sides = F.inline(F.array(F.struct("name", "birth_date", F.col("other_ids").alias("ids")),
                             F.struct(F.col("other_name").alias("name"), F.col("other_birth").alias("birth_date"), "ids")))
    near = compared.select("edits", sides).select("name", "birth_date", "edits", F.explode("ids").alias("id"))
    own = people.select("name", "birth_date", F.lit(0).alias("edits"), F.explode("ids").alias("id"))
    alike = near.unionByName(own).groupBy("name", "birth_date").agg(F.array_sort(F.collect_set(F.struct("edits", "id"))).alias("alike"))
    found = members.join(alike, ["name", "birth_date"]).select("cst_id", F.expr("get(filter(alike, a -> a.id <> cst_id), 0)").alias("best"))
    best = found.groupBy("cst_id").agg(F.min("best").alias("best")).where("best IS NOT NULL")
    return best.select("cst_id", F.col("best.id").alias("match_id"), F.col("best.edits").alias("edits"))


def _same_date_parts(one: str, other: str) -> Column:
    """How many of year, month and day two dates share."""
    return sum((part(one) == part(other)).cast("int") for part in (F.year, F.month, F.day))


def _smallest_two(members: DataFrame) -> DataFrame:
    """The two smallest ids of each name and birth date: whichever customer asks, one of them is another id."""
    first = members.groupBy("name", "birth_date").agg(F.min("cst_id").alias("first"))
    second = members.join(first, ["name", "birth_date"]).groupBy("name", "birth_date", "first").agg(
        F.min(F.when(F.col("cst_id") > F.col("first"), F.col("cst_id"))).alias("second"))
    return second.select("name", "birth_date", F.array_compact(F.array("first", "second")).alias("ids"))


# SQL statement (DuckDB dialect) of the same result over the bronze tables.
DUPLICATE_CUSTOMER_CANDIDATES_SQL = f"""WITH {SILVER_CTES_SQL},
records AS (
  SELECT DISTINCT c.cst_id,
         upper(regexp_replace(c.cst_firstname, '{WHITESPACE_PATTERN}', '', 'g')) AS first_name_norm,
         upper(regexp_replace(c.cst_lastname, '{WHITESPACE_PATTERN}', '', 'g')) AS last_name_norm,
         d.bdate AS birth_date
  FROM silver_customers c JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  WHERE c.cst_id IS NOT NULL AND d.bdate IS NOT NULL)
SELECT first_name_norm, last_name_norm, birth_date, list_sort(list(cst_id)) AS customer_ids,
       CAST(count(*) AS BIGINT) AS id_count
FROM records WHERE first_name_norm <> '' AND last_name_norm <> ''
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""
