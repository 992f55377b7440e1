"""Identity clusters, approximate aggregates and the stratified sample."""

from collections import Counter, defaultdict

from ledgerline import catalog
from ledgerline.plans import identity, reports
from tests.oracle import assert_same_rows, duckdb_rows


def test_duplicate_candidates_match_sql_statements(spark, odd_dir):
    assert_same_rows(catalog.duplicate_customer_candidates(spark, odd_dir),
                     identity.DUPLICATE_CUSTOMER_CANDIDATES_SQL, odd_dir)


def test_layer_reconciliation_matches_sql_statement(spark, odd_dir):
    assert_same_rows(catalog.layer_reconciliation(spark, odd_dir), reports.LAYER_RECONCILIATION_SQL, odd_dir)


def test_identity_clusters_match_union_find(spark, odd_dir):
    from ledgerline.plans.silver import SILVER_CTES_SQL
    from ledgerline.functions.text import WHITESPACE_PATTERN
    _, links = duckdb_rows(f"""WITH {SILVER_CTES_SQL}
      SELECT c.cst_id, upper(rtrim(c.cst_key, ' ')),
             upper(regexp_replace(c.cst_firstname, '{WHITESPACE_PATTERN}', '', 'g')),
             upper(regexp_replace(c.cst_lastname, '{WHITESPACE_PATTERN}', '', 'g')), d.bdate
      FROM silver_customers c LEFT JOIN silver_demographics d
        ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')) AND d.bdate IS NOT NULL
      WHERE c.cst_id IS NOT NULL""", odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for cid, ckey, fn, ln, bd in links:
        find(cid)
        if ckey is not None:
            groups[("key", ckey)].add(cid)
        if bd is not None and fn and ln:
            groups[("name", fn, ln, bd)].add(cid)
    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            union(members[0], m)
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    expected = {(n, min(ms), len(ms)) for ms in comps.values() if len(ms) > 1 for n in ms}
    got = {tuple(r) for r in catalog.customer_identity_clusters(spark, odd_dir).collect()}
    assert got == expected


def test_approximations_within_their_bounds(spark, sf_medium):
    from ledgerline.plans.gold import GOLD_CTES_SQL
    exact = dict(duckdb_rows(f"""WITH {GOLD_CTES_SQL}
      SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(DISTINCT sls_cust_id) FROM silver_sales
      WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1""", sf_medium)[1])
    approx = {r.order_month: r.approx_customers
              for r in catalog.approx_distinct_customers_by_month(spark, sf_medium).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    _, lines = duckdb_rows(f"""WITH {GOLD_CTES_SQL}
      SELECT upper(rtrim(sls_prd_key, ' ')), count(*) FROM silver_sales GROUP BY 1""", sf_medium)
    n = sum(c for _, c in lines)
    counts = dict(lines)
    top = {r.product_number: r.est_lines for r in catalog.approx_top_products(spark, sf_medium).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[p] >= 0.005 * n and abs(top[p] - counts[p]) <= 0.001 * n for p in top)

    _, values = duckdb_rows(f"""WITH {GOLD_CTES_SQL}
      SELECT category, sales FROM sales_flat WHERE sales IS NOT NULL""", sf_medium)
    per = defaultdict(list)
    for cat, v in values:
        per[cat].append(v)
    for r in catalog.approx_sales_quantiles_by_category(spark, sf_medium).collect():
        vals = per[r.category]
        assert r.lines == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_or_below = sum(v <= got for v in vals) / len(vals)
            below = sum(v < got for v in vals) / len(vals)
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_sample_sizes_membership_and_seed(spark, odd_dir):
    from ledgerline.plans.gold import GOLD_CTES_SQL
    _, flat = duckdb_rows(f"""WITH {GOLD_CTES_SQL}
      SELECT category, order_number, product_number, customer_id, order_date, sales FROM sales_flat""", odd_dir)
    sizes = Counter(r[0] for r in flat)
    pool = Counter(flat)
    first = [tuple(r) for r in catalog.sample_sales_by_category(spark, odd_dir, per_stratum=300).collect()]
    got = Counter(r[0] for r in first)
    assert got == {c: min(n, 300) for c, n in sizes.items()}
    assert not Counter(first) - pool
    again = [tuple(r) for r in catalog.sample_sales_by_category(spark, odd_dir, per_stratum=300).collect()]
    assert Counter(first) == Counter(again)
