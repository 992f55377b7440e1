"""ledgerline: a PySpark sales warehouse.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleaned into
silver tables, published as a star schema (customer and product dimensions
plus a sales fact) and checked by data-quality jobs. Every step is a Spark
DataFrame plan; see README.md for the module map.
"""

DEFAULT_AS_OF = "2026-01-01"
DEFAULT_RUN_AT = "2026-01-01 00:00:00"
