"""Pareto analysis of returns cost by product."""

from pyspark.sql import DataFrame

from marginlens.functions.money import to_dollars
from marginlens.functions.sql import over, percent, ratio
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.ledger import Ledger
from marginlens.operators.lookup import lookup
from marginlens.operators.metrics import watchlist
from marginlens.operators.running import top, with_running_aggregates
from marginlens.operators.scopes import SCOPE_COLUMNS, in_both_scopes
from marginlens.settings import AnalysisSettings
from marginlens.sources.scratch import checkpointed

PARETO_SHARE = 0.8

_RETURNS_COST = "sum(refund_cents + writeoff_cents)"


def rank_by_returns_cost(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Rank all products by returns cost, with their cumulative share and a watchlist flag."""
    products = checkpointed(_product_costs(ledger))
    ranked = with_running_aggregates(
        products,
        ["minus_cost", "product_id"],
        ledger.by,
        cost_rank="1L",
        cost_so_far="cost",
    )
    return _with_shares(ranked, products, ledger, settings)


def top_products_by_returns_cost(
    ledger: Ledger, n: int, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Return the top ``n`` rows of ``rank_by_returns_cost`` without sorting all products."""
    top_products = top(
        _product_costs(ledger), ["minus_cost", "product_id"], n, "cost_rank", ledger.by
    )
    top_products = with_columns(
        top_products, cost_so_far=f"sum(cost) {over(ledger.by, 'cost_rank')}"
    )
    return _with_shares(
        top_products,
        with_columns(ledger.having(), cost="refund_cents + writeoff_cents"),
        ledger,
        settings,
    )


def compute_pareto_cutoff(orders: DataFrame) -> DataFrame:
    """Find the minimum number of products covering 80 percent of returns cost, company-wide and per category."""
    product_costs = aggregate(
        Ledger.of(orders).entries, ["category", "product_id"], cost=_RETURNS_COST
    )
    scoped_costs = aggregate(
        in_both_scopes(product_costs), ["scope_key", "product_id"], cost="sum(cost)"
    )
    scoped_costs = checkpointed(with_columns(scoped_costs, minus_cost="-cost"))
    positive_costs = scoped_costs.filter("cost > 0")
    ranked = with_running_aggregates(
        positive_costs,
        ["minus_cost", "product_id"],
        ["scope_key"],
        taken="1L",
        reached="cost",
    )
    totals = checkpointed(
        aggregate(scoped_costs, ["scope_key"], products="count(*)", total="sum(cost)")
    )
    cutoff_rows = lookup(ranked, totals, "scope_key", spread_by="product_id").filter(
        f"{ratio('reached', 'total')} >= {PARETO_SHARE}D AND {ratio('reached - cost', 'total')} < {PARETO_SHARE}D"
    )
    return cutoff_rows.selectExpr(
        *SCOPE_COLUMNS,
        "products",
        f"{to_dollars('total')} AS returns_cost",
        "taken AS products_to_80",
        f"{percent('reached', 'total')} AS cut_share_pct",
    )


def _product_costs(ledger: Ledger) -> DataFrame:
    products = aggregate(
        ledger.having("product_id"),
        [*ledger.by, "product_id"],
        orders="sum(orders)",
        cost=_RETURNS_COST,
    )
    return with_columns(products, minus_cost="-cost")


def _with_shares(
    ranked: DataFrame, costs: DataFrame, ledger: Ledger, settings: AnalysisSettings
) -> DataFrame:
    group_cols = ledger.by
    ranked = join_summary(
        ranked, aggregate(costs, group_cols, total="sum(cost)"), group_cols
    )
    watchlist_products = watchlist(ledger.without_reasons(), settings)
    ranked = join_summary(
        ranked,
        aggregate(watchlist_products, group_cols, watched="collect_set(product_id)"),
        group_cols,
    )
    return ranked.filter("total > 0").selectExpr(
        *group_cols,
        "product_id",
        "bigint(cost_rank) AS cost_rank",
        "orders",
        f"{to_dollars('cost')} AS returns_cost",
        f"{percent('cost', 'total')} AS share_pct",
        f"{percent('cost_so_far', 'total')} AS cumulative_share_pct",
        "array_contains(watched, product_id) IS TRUE AS on_watchlist",
    )
