"""The warehouse over one folder of bronze tables, built lazily layer by layer."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline import DEFAULT_AS_OF, DEFAULT_RUN_AT
from ledgerline.plans import gold
from ledgerline.plans.silver import LazySilver
from ledgerline.session import stored
from ledgerline.sources.tables import read_bronze_tables


class Warehouse:
    """Bronze tables of ``source_dir`` and everything derived from them.

    Nothing runs until a DataFrame is used; the dimensions are computed once
    per instance and shared by the fact and the reports.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                 run_at=DEFAULT_RUN_AT, bronze: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.run_at = run_at
        self.bronze = bronze if bronze is not None else read_bronze_tables(spark, source_dir)
        self.silver = LazySilver(self.bronze, as_of, run_at)

    # Dimension-sized results are stored once per warehouse: every report joins
    # them to the sales lines, and the size of their files decides whether
    # Spark broadcasts them.

    @cached_property
    def customer_rows(self) -> DataFrame:
        """Customer dimension rows before numbering."""
        s = self.silver
        rows = gold.customer_rows(s["crm_cust_info"], s["erp_cust_info"], s["erp_cust_loc"])
        return stored(rows)

    @cached_property
    def product_rows(self) -> DataFrame:
        """Current product rows with categories."""
        rows = gold.product_rows(self.silver["crm_prd_info"], self.silver["erp_prd_cat"])
        return stored(rows)

    @cached_property
    def dim_customer(self) -> DataFrame:
        s = self.silver
        return stored(
            gold.build_dim_customer(s["crm_cust_info"], s["erp_cust_info"], s["erp_cust_loc"]))

    @cached_property
    def dim_product(self) -> DataFrame:
        return stored(gold.build_dim_product(self.silver["crm_prd_info"], self.silver["erp_prd_cat"]))

    @cached_property
    def fact_sales(self) -> DataFrame:
        customers = self.dim_customer.select("customer_id", "customer_key")
        products = self.dim_product.select("product_number", "product_key")
        return gold.build_fact_sales(self.silver["crm_sls_details"], customers, products)

    @cached_property
    def sales_flat(self) -> DataFrame:
        return gold.build_sales_flat(self.silver["crm_sls_details"], self.customer_rows, self.product_rows)

    def publish_views(self, prefix: str = "") -> list[str]:
        """Register the star and the flat rows as temporary views for SQL, without storing them."""
        views = {"dim_customer": self.dim_customer, "dim_product": self.dim_product,
                 "fact_sales": self.fact_sales, "sales_flat": self.sales_flat}
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + name for name in views]
