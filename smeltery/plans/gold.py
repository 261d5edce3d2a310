"""The gold layer: a star schema with one sales fact table and two dimensions.

Unmatched rows are retained and duplicate join keys cause fan-out. Gold reflects the source data
as is, and the quality checks report any resulting problems.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from smeltery import schemas
from smeltery.functions.numbers import total
from smeltery.functions.rules import prefer_source_sql
from smeltery.functions.text import match_key_sql
from smeltery.operators.joins import flag_repeated_keys, star_join
from smeltery.operators.relational import project_rename
from smeltery.plans.model import JoinSpec, GoldModel
from smeltery.storage.scratch import materialize

# Gold business column names mapped to their silver source columns or expressions.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": prefer_source_sql("cst_gndr", "gen"),
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}

DIM_CUSTOMERS = GoldModel(
    name="dim_customers",
    source=schemas.CUSTOMERS,
    links=(
        JoinSpec(schemas.DEMOGRAPHICS, on="cst_key", key="cid"),
        JoinSpec(schemas.LOCATIONS, on="cst_key", key="cid"),
    ),
    columns=CUSTOMER_COLUMNS,
    key="customer_key",
    key_order=("cst_id", "cntry", "gen", "bdate"),
)
DIM_PRODUCTS = GoldModel(
    name="dim_products",
    source=schemas.PRODUCTS,
    links=(JoinSpec(schemas.CATEGORIES, on="cat_id", key="id"),),
    columns=PRODUCT_COLUMNS,
    valid_until="prd_end_dt",
    key="product_key",
    key_order=("prd_start_dt", match_key_sql("prd_key"), *PRODUCT_COLUMNS.values()),
)
FACT_SALES = GoldModel(
    name="fact_sales",
    source=schemas.SALES,
    links=(
        JoinSpec(DIM_PRODUCTS.name, on="sls_prd_key", key="product_number"),
        JoinSpec(
            DIM_CUSTOMERS.name, on="sls_cust_id", key="customer_id", is_text=False
        ),
    ),
    columns=FACT_COLUMNS,
    spread_by="sls_ord_num",
)

DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)
MODELS = (*DIMENSIONS, FACT_SALES)


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with ERP birthdate and country. The CRM takes precedence for gender."""
    return DIM_CUSTOMERS.build(customers, demographics, locations)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the current version of each product, joined to its category."""
    return DIM_PRODUCTS.build(products, categories)


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add both dimension keys to order lines. Historical sales use the current product version."""
    return FACT_SALES.build(sales, products, customers)


@dataclass
class Star:
    """Both dimensions, the fact table, and `sales`, the fact denormalized with both dimensions."""

    customers: DataFrame
    products: DataFrame
    fact: DataFrame
    sales: DataFrame

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        wide: bool = False,
        drawn_from: DataFrame | None = None,
        columns: Mapping[str, str] = FACT_COLUMNS,
    ) -> Self:
        """Build the star schema from silver order lines. Key lookups also fetch the attributes.

        `wide` returns the same rows, optimized for writing all of `sales` rather than grouping it.
        `drawn_from` is a materialized superset of `lines`, used to count key frequencies.
        `columns` overrides the fact columns, for pre-aggregated lines with a different schema.
        """
        joined = FACT_SALES.joined(
            lines, products, customers, keep_keys=True, wide=wide, drawn_from=drawn_from
        )
        sales = project_rename(
            joined, columns, keep=[*CUSTOMER_COLUMNS, *PRODUCT_COLUMNS]
        )
        return cls(customers, products, sales.select(*columns), sales)

    @classmethod
    def from_fact(
        cls, fact: DataFrame, customers: DataFrame, products: DataFrame
    ) -> Self:
        """Build the star schema from a fact with surrogate keys, such as a view or an export."""
        sales = star_join(
            fact, {DIM_CUSTOMERS.key: customers, DIM_PRODUCTS.key: products}
        )
        return cls(customers, products, fact, sales)

    def customer_totals(self) -> DataFrame:
        """Return the row count (`lines`) and sales `amount` per customer_key, including null."""
        return self.fact.groupBy("customer_key").agg(
            count("*").alias("lines"), total("sales_amount").alias("amount")
        )


class LazyStarSchema(Star):
    """A star schema that joins silver order lines on first use and pre-aggregates for totals."""

    def __init__(self, lines: DataFrame, customers: DataFrame, products: DataFrame):
        self.lines = lines
        self.customers = customers
        self.products = products

    @cached_property
    def sales(self) -> DataFrame:
        """The fact table denormalized with all attributes of both dimensions."""
        return Star.from_lines(self.lines, self.customers, self.products).sales

    @cached_property
    def fact(self) -> DataFrame:
        """The order lines with the surrogate keys of both dimensions."""
        return self.sales.select(*FACT_COLUMNS)

    def customer_totals(self) -> DataFrame:
        """Compute customer totals, pre-aggregating to about one row per customer before the join.

        The product key matters only if it has multiple current rows, which fan out the line.
        Other lines are aggregated without it, since they count once whether or not they match.
        """
        product_lookup, _ = FACT_SALES.lookups(self.products, self.customers)
        fanout_key = when(col("may_multiply"), col("sls_prd_key")).alias("sls_prd_key")
        partial_totals = (
            flag_repeated_keys(self.lines, product_lookup, "may_multiply")
            .groupBy("sls_cust_id", fanout_key)
            .agg(count("*").alias("lines"), total("sls_sales").alias("amount"))
        )
        columns = {name: name for name in ("customer_key", "lines", "amount")}
        aggregated_star = Star.from_lines(
            materialize(partial_totals, "line-sums"),
            self.customers,
            self.products,
            columns=columns,
        )
        return aggregated_star.fact.groupBy("customer_key").agg(
            total("lines").alias("lines"), total("amount").alias("amount")
        )
