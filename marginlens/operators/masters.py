"""Transformations that use the product catalog and customer master data."""

from pyspark.sql import DataFrame

from marginlens.functions.sql import max_by_weight
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import Lookup, lookup
from marginlens.sources.scratch import checkpointed


def with_master_data(
    orders: DataFrame, catalog: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich orders with product and customer master data and flag mismatches."""
    product_dim = catalog.selectExpr(
        "product_id",
        "true AS product_known",
        "product_name AS catalog_name",
        "category AS catalog_category",
        "double(unit_price) AS catalog_price",
        "double(unit_cost) AS catalog_cost",
    )
    customer_dim = customers.selectExpr(
        "customer_id", "true AS customer_known", "home_region"
    )
    # Join customers first so that the long catalog names are not shuffled again.
    with_customers = lookup(orders, customer_dim, "customer_id")
    enriched = Lookup.measure(orders, product_dim, "product_id", "order_id").join(
        with_customers, product_dim
    )
    return with_columns(
        enriched,
        product_known="product_known IS TRUE",
        customer_known="customer_known IS TRUE",
        category_differs="(category != catalog_category) IS TRUE",
        price_differs="(double(unit_price) != catalog_price) IS TRUE",
        region_differs="(customer_region != home_region) IS TRUE",
    )


def stress_top_products(
    catalog: DataFrame, multiplier: float = 3, max_rate: float = 0.5
) -> DataFrame:
    """Flag each category's most popular product and set its return rate to a capped multiple of the category mean."""
    products = catalog.selectExpr(
        "product_id",
        "category",
        "nanvl(popularity, NULL) AS popularity",
        "nanvl(base_return_rate, NULL) AS rate",
    )
    categories = aggregate(
        products,
        ["category"],
        top_product=max_by_weight(
            "if(popularity IS NULL, NULL, product_id)", "popularity"
        ),
        stressed=f"{multiplier}D * avg(rate)",
    )
    joined = lookup(
        products, checkpointed(categories), "category", spread_by="product_id"
    )
    return joined.selectExpr(
        "product_id",
        "category",
        "product_id <=> top_product AS is_top",
        f"if(product_id = top_product, if(stressed > {max_rate}D, {max_rate}D, stressed), rate) AS stress_return_rate",
    )
