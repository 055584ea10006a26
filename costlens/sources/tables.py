"""Typed readers for the input tables.

Each input is a Parquet table named ``<name>.parquet`` under a data folder.
Readers scan with the declared schema, so a downstream plan never depends on
how a file happened to be written and planning needs no schema inference;
Catalyst still prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costlens import config
from costlens.functions.columns import trim_zeros

# Declared schema of every input table, in column order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "stock_snapshot": [
        ("soh_date", "date"),
        ("salesorg_id", "string"),
        ("site", "string"),
        ("article", "string"),
        ("article_uom", "string"),
        ("stock_at_map", "decimal(18,2)"),
        ("stock_on_hand", "decimal(18,3)"),
        ("loaded_at", "timestamp"),
    ],
    "price_history": [
        ("Article", "string"),
        ("Site", "string"),
        ("DateSellPriceStart", "string"),
        ("CurrentSellPrice", "decimal(18,2)"),
    ],
    "profit_lines": [
        ("SalesOrg", "string"),
        ("Site", "string"),
        ("Article", "string"),
        ("Sales_Unit", "string"),
        ("Calendar_Day", "date"),
        ("Sales_ExclTax", "decimal(18,2)"),
        ("Sales_Qty_SUoM", "decimal(18,3)"),
    ],
    "ledger_lines": [
        ("doc_line_id", "bigint"),
        ("salesorg_id", "string"),
        ("D_Site", "string"),
        ("D_Article_no", "string"),
        ("H_Posting_Date", "date"),
        ("D_SHKZG_Debit_Credit_Ind", "string"),
        ("D_Amount_in_LC", "decimal(18,2)"),
        ("D_GL", "string"),
        ("H_Document_Type", "string"),
        ("H_USNAM_User_name", "string"),
    ],
    "review_decisions": [
        ("soh_date", "string"),
        ("article", "string"),
        ("site", "string"),
        ("salesorg_id", "string"),
        ("posting_dt", "string"),
        ("resolution_description", "string"),
        ("adjustment_description", "string"),
        ("comment", "string"),
    ],
    "grid_exports": [
        ("export_id", "bigint"),
        ("columns", "string"),
        ("rows", "string"),
    ],
    "article_dim": [
        ("Article", "string"),
        ("ArticleDescription", "string"),
        ("SalesUoM", "string"),
    ],
    "article_hierarchy": [
        ("Article", "string"),
        ("SalesOrg", "string"),
        ("DepartmentDescription", "string"),
        ("CategoryDescription", "string"),
        ("Sub_CategoryDescription", "string"),
    ],
    "article_attributes": [
        ("article", "string"),
        ("ALCStatus", "string"),
        ("is_indent", "boolean"),
    ],
    "site_dim": [
        ("SalesOrganisation", "string"),
        ("Site", "string"),
        ("State", "string"),
        ("DistributionChannel", "string"),
    ],
}


def ddl(name: str) -> str:
    """DDL string of a declared table schema."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema.

    The schema is given, not inferred, so planning reads no file footers
    however many files a table has.
    """
    return spark.read.schema(ddl(name)).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder.

    Price and sales article keys always lose their leading zeros; stock and
    ledger keys are used as stored, so a zero-padded stock key finds no
    price, description or posting.  ``trim_keys=True`` strips the zeros from
    stock and ledger article keys as well, before anything else reads them
    (restated loads of a padded and an unpadded key then merge as one key).
    `orgs` and `excluded` are the scope of the jobs that read these tables: the
    sales organisations analysed and the articles left out.
    """

    spark: SparkSession
    root: str
    trim_keys: bool = False
    orgs: Sequence[str] = config.ORGS_IN_SCOPE
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def trimmed(self, df: DataFrame, column: str) -> DataFrame:
        if not self.trim_keys:
            return df
        return df.withColumn(column, trim_zeros(column))

    def stock(self) -> DataFrame:
        return self.trimmed(self.read("stock_snapshot"), "article")

    def prices(self) -> DataFrame:
        return self.read("price_history")

    def sales(self) -> DataFrame:
        return self.read("profit_lines")

    def ledger(self) -> DataFrame:
        return self.trimmed(self.read("ledger_lines"), "D_Article_no")

    def decisions(self) -> DataFrame:
        return self.read("review_decisions")

    def grids(self) -> DataFrame:
        return self.read("grid_exports")

    def articles(self) -> DataFrame:
        return self.read("article_dim")

    def hierarchy(self) -> DataFrame:
        return self.read("article_hierarchy")

    def attributes(self) -> DataFrame:
        return self.read("article_attributes")

    def sites(self) -> DataFrame:
        return self.read("site_dim")
