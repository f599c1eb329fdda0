"""Imputation of missing prices and regions for orders retained after cleaning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from marginlens.functions.sql import max_by_weight
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import Lookup, lookup
from marginlens.operators.running import exact_median
from marginlens.settings import CleaningSettings
from marginlens.sources.scratch import checkpointed


def valid_price(settings: CleaningSettings) -> str:
    """Return a SQL expression for ``unit_price`` that is null outside the valid range."""
    return f"if(unit_price BETWEEN {settings.min_valid_price}D AND {settings.max_valid_price}D, unit_price, NULL)"


@dataclass(frozen=True)
class PriceFill:
    """Imputer that replaces null prices with exact medians."""

    overall: float | None
    by_category: DataFrame | None = None

    @classmethod
    def overall_median(cls, orders: DataFrame, weight: str = "1L") -> "PriceFill":
        """Fit a global median on the non-null prices. Each row represents ``weight`` orders."""
        return cls(
            exact_median(
                orders.selectExpr("unit_price", f"{weight} AS n"), "unit_price"
            )
            .first()
            .median
        )

    @classmethod
    def category_medians(cls, orders: DataFrame, weight: str = "1L") -> "PriceFill":
        """Fit a median per category. The fallback is the global median after category-level imputation."""
        counts = checkpointed(
            aggregate(orders, ["category", "unit_price"], n=f"sum({weight})")
        )
        medians = exact_median(counts, "unit_price", by="category")
        medians = checkpointed(medians.withColumnRenamed("median", "_category_price"))
        imputed = lookup(counts, medians, "category", spread_by="unit_price")
        imputed = with_columns(
            imputed, unit_price="coalesce(unit_price, _category_price)"
        )
        return cls(exact_median(imputed, "unit_price").first().median, medians)

    def apply(self, orders: DataFrame) -> DataFrame:
        """Impute null prices and set ``_price_source`` to 'given', 'category' or 'global'."""
        if self.by_category is None:
            orders = with_columns(orders, _category_price="double(NULL)")
        else:
            orders = lookup(orders, self.by_category, "category", spread_by="line_no")
        source_expr = """CASE WHEN unit_price IS NOT NULL THEN 'given'
            WHEN _category_price IS NOT NULL THEN 'category' ELSE 'global' END"""
        price = coalesce("unit_price", "_category_price", lit(self.overall))
        return orders.withColumns(
            {"_price_source": expr(source_expr), "unit_price": price}
        ).drop("_category_price")


@dataclass(frozen=True)
class RegionFill:
    """Imputer that replaces null regions with the customer's most frequent region, or else the global mode.

    ``customers`` has one row per customer with null-region orders: the count of those orders (``unplaced``),
    the customer's most frequent region (``usual_region``) and its order count (``supporting_orders``).
    """

    customers: DataFrame
    overall: str | None

    @classmethod
    def learn(cls, orders: DataFrame) -> "RegionFill":
        """Compute each customer's most frequent region, then the global mode after customer-level imputation."""
        counts = checkpointed(
            aggregate(orders, ["customer_id", "customer_region"], n="count(*)")
        )
        customers = aggregate(
            counts,
            ["customer_id"],
            unplaced="sum(if(customer_region IS NULL, n, 0))",
            usual_region=max_by_weight("customer_region", "n"),
            supporting_orders="max(if(customer_region IS NULL, 0, n))",
        )
        customers = checkpointed(customers.filter("unplaced > 0"))
        combined_counts = counts.select("customer_region", "n").union(
            customers.select("usual_region", "unplaced")
        )
        region_counts = aggregate(combined_counts, ["customer_region"], n="sum(n)")
        return cls(
            customers,
            aggregate(region_counts, region=max_by_weight("customer_region", "n"))
            .first()
            .region,
        )

    def resolve(self, orders: DataFrame) -> DataFrame:
        """Impute and return only the null-region orders, with ``region_source`` and ``supporting_orders``."""
        missing = orders.filter("customer_region IS NULL")
        imputed = self._fill(
            lookup(missing, self.customers, "customer_id", spread_by="line_no")
        )
        resolved = with_columns(
            imputed, region_source="if(usual_region IS NULL, 'global', 'customer')"
        )
        return resolved.drop("usual_region", "unplaced")

    def apply(self, orders: DataFrame) -> DataFrame:
        """Return all orders with null regions imputed. If the join needs a shuffle, orders with a region bypass it."""
        missing = orders.filter("customer_region IS NULL")
        modes = self.customers.select("customer_id", "usual_region")
        plan = Lookup.measure(missing, modes, "customer_id", spread_by="line_no")
        imputed = self._fill(
            plan.join(orders if plan.broadcasts else missing, modes)
        ).drop("usual_region")
        return (
            imputed
            if plan.broadcasts
            else orders.filter("customer_region IS NOT NULL").unionByName(imputed)
        )

    def _fill(self, joined: DataFrame) -> DataFrame:
        return joined.withColumn(
            "customer_region",
            coalesce("customer_region", "usual_region", lit(self.overall)),
        )
