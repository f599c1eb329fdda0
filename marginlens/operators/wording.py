"""Text templates for each kind of finding: headline, summary, evidence and recommended action.

Placeholders refer to columns of the finding's table, as ``{column}`` or ``{column:style}``.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from marginlens.functions import display
from marginlens.functions.sql import literal, string_literals
from marginlens.operators.findings import (
    with_favourite_category,
    with_recommended_action,
)
from marginlens.operators.frames import with_columns
from marginlens.operators.insights import (
    collect_candidates,
    case_by_kind,
    rank_candidates,
    standard_rules,
    with_ownership,
)
from marginlens.operators.ledger import Ledger
from marginlens.settings import Settings

# These match the headline formats that leadership already knows from the action list.
_TITLE_TEMPLATES = {
    "returns_category": "{category} returns at {return_rate_pct:pct} — {rate_multiple:number}x the company average",
    "returns_sku": "{product_name} ({product_id}) — {return_rate_pct:pct} returns on {orders:count} orders",
    "seasonal_drop": "{month_label} net revenue fell {mom_pct:pct} month-over-month",
    "region_decline": "{customer_region} revenue share collapsed {drop_pp:number}pp from H1 to H2",
    "discount_compression": "Holiday discounting compressed margin by {compression_pp:number}pp",
    "churn_at_risk": "{customers:count} customers worth {impact_usd:usd} have gone quiet ({lapse_days}+ days)",
}

_SUMMARY_TEMPLATES = {
    "returns_category": "Bring {category} returns down from {return_rate_pct:pct}",
    "returns_sku": "Returns cost {cost_per_order:cents} on every order of {product_id}",
    "seasonal_drop": "{month_label} brought {impact_usd:usd} less than the month before",
    "region_decline": "{customer_region} is falling behind the other regions",
    "discount_compression": "Holiday sales earn {peak_margin_pct:pct}, the rest of the year {rest_margin_pct:pct}",
    "churn_at_risk": "{customer_share_pct:pct} of the customers have stopped ordering",
}

_RETURN_RATE_TEMPLATE = "{return_rate_pct:pct} of its orders come back, against {company_return_rate_pct:pct} company-wide."
_RETURNS_COST_TEMPLATE = "Returns cost {impact_usd:usd}: {refunded:usd} in refunds and {writeoff:usd} in written-off goods."

# Evidence sentences, keyed by the metric that each one describes.
_EVIDENCE_TEMPLATES = {
    "returns_category": {
        "return_rate_pct": _RETURN_RATE_TEMPLATE,
        "share_of_returns_pct": "It accounts for {share_of_returns_pct:pct} of all returned orders.",
        "impact_usd": _RETURNS_COST_TEMPLATE,
    },
    "returns_sku": {
        "return_rate_pct": _RETURN_RATE_TEMPLATE,
        "returned_orders": "It came back {returned_orders:count} times. The reason given most often: {top_reason}.",
        "impact_usd": _RETURNS_COST_TEMPLATE,
    },
    "seasonal_drop": {
        "net_revenue": "Net revenue went from {prev_net_revenue:usd} to {net_revenue:usd}.",
        "orders": "Orders went from {prev_orders:count} to {orders:count}.",
        "impact_usd": "The shortfall of {impact_usd:usd} ranks number {drop_rank} among the period's sharp declines.",
    },
    "region_decline": {
        "share_h2_pct": "Its share of net revenue was {share_h1_pct:pct} in H1 and {share_h2_pct:pct} in H2.",
        "orders_h2": "Its orders went from {orders_h1:count} to {orders_h2:count},"
        " the company's from {company_orders_h1:count} to {company_orders_h2:count}.",
        "region_return_rate_pct": "In H2 it returned {region_return_rate_pct:pct} of its orders,"
        " the other regions {rest_return_rate_pct:pct}.",
    },
    "discount_compression": {
        "peak_avg_discount_pct": "Discounts average {peak_avg_discount_pct:pct} in November and December"
        " and {rest_avg_discount_pct:pct} otherwise.",
        "peak_margin_pct": "The margin is {peak_margin_pct:pct} in those months and {rest_margin_pct:pct} otherwise.",
        "impact_usd": "On {peak_net_revenue:usd} of holiday net revenue, that gap is {impact_usd:usd} of profit.",
    },
    "churn_at_risk": {
        "customer_share_pct": "{customer_share_pct:pct} of all customers have been silent"
        " for more than {lapse_days} days.",
        "revenue_share_pct": "They brought {revenue_share_pct:pct} of the period's net revenue.",
        "avg_silence_days": "On average they last ordered {avg_silence_days:count} days ago."
        " They spent most on: {favourite_category}.",
    },
}

# Derived metrics for each kind of finding, used to quantify the recommended actions below.
_AVOIDABLE_COST_SQL = (
    "impact_usd * greatest(1 - try_divide(company_return_rate_pct, return_rate_pct), 0)"
)
_SAVINGS_EXPRS = {
    "returns_category": {
        "avoidable": _AVOIDABLE_COST_SQL,
        "per_point": "try_divide(impact_usd, return_rate_pct)",
    },
    "returns_sku": {
        "avoidable": _AVOIDABLE_COST_SQL,
        "cost_per_order": "impact_usd / orders",
    },
    "seasonal_drop": {
        "by_volume": "prev_net_revenue * (1 - orders / prev_orders)",
        "by_value": "prev_net_revenue * orders / prev_orders - net_revenue",
    },
    "region_decline": {
        "orders_in_step": "orders_h1 * company_orders_h2 / company_orders_h1"
    },
    "discount_compression": {"per_point": "peak_net_revenue / 100"},
    "churn_at_risk": {"per_customer": "try_divide(impact_usd, customers)"},
}

_ACTION_TEMPLATES = {
    "returns_category": "{remedy}. Each point off the return rate keeps {per_point:usd};"
    " reaching the company's rate keeps {avoidable:usd}.",
    "returns_sku": "Either earn {cost_per_order:cents} more on each order of {product_id},"
    " or bring its returns to the company's rate, which keeps {avoidable:usd}.",
    "seasonal_drop": "The number of orders explains {by_volume:usd} of the shortfall, and what an order brought"
    " explains {by_value:usd}. Work on the larger part first.",
    "region_decline": "In step with the company, {customer_region} would have had {orders_in_step:count} orders in H2;"
    " it had {orders_h2:count}. Give it the {impact_usd:usd} as a target to regain.",
    "discount_compression": "A point of holiday margin is worth {per_point:usd}."
    " Repeat an offer only if it brought more than that for each point it cost.",
    "churn_at_risk": "A lapsed customer brought {per_customer:usd} on average. Keep the cost of each win-back"
    " well below that, and start from the top of the win-back list.",
}


def with_headlines(insights: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add a ``title`` rendered from each finding's ``details``, and a formatted ``impact_text``."""
    details = f"map_concat(details, map('lapse_days', '{settings.segmentation.at_risk_recency_days}'))"
    return with_columns(
        with_columns(insights, details=details),
        title=_fill(case_by_kind(_TITLE_TEMPLATES)),
        impact_text=display.money_text("impact_usd"),
    )


def explained_insights(
    ledger: Ledger, settings: Settings = Settings(), remedies: DataFrame | None = None
) -> DataFrame:
    """Return the ranked findings with all text columns rendered.

    ``remedies`` maps ``return_reason`` to ``action_text``. Without a remedy, the action cites the top return reason.
    """
    return _render_insights(ledger, settings, remedies).drop("details")


def explode_evidence(
    ledger: Ledger, settings: Settings = Settings(), remedies: DataFrame | None = None
) -> DataFrame:
    """Explode ``explained_insights`` into one row per ``evidence`` sentence, with its ``figure`` and ``amount``.

    ``detail`` is the top return reason or the favourite category, if the finding has one.
    """
    rendered = _render_insights(ledger, settings, remedies)
    exploded = rendered.selectExpr(
        "* EXCEPT (evidence)", "posexplode(evidence) AS (sentence, evidence)"
    )
    return with_columns(
        with_columns(exploded, figure=f"{_build_evidence_expr(dict.keys)}[sentence]"),
        amount="double(details[figure])",
        detail="coalesce(details['top_reason'], details['favourite_category'])",
        remedy="details['action_text']",
    ).drop("details", "sentence")


def _render_insights(
    ledger: Ledger, settings: Settings, remedies: DataFrame | None
) -> DataFrame:
    rules = standard_rules(ledger, settings)

    def enrich_findings(kind: str) -> DataFrame:
        findings = with_columns(rules[kind](), **_SAVINGS_EXPRS[kind])
        if kind == "returns_category":
            with_action = (
                with_columns(findings, action_text="string(NULL)")
                if remedies is None
                else with_recommended_action(findings, remedies)
            )
            return with_columns(
                with_action,
                remedy="coalesce(action_text, 'Find out what lies behind \"' || top_reason || '\"')",
            )
        return (
            with_favourite_category(findings, ledger, settings.segmentation)
            if kind == "churn_at_risk"
            else findings
        )

    candidates = collect_candidates(
        ledger, {kind: partial(enrich_findings, kind) for kind in rules}
    )
    rendered = with_columns(
        with_headlines(
            rank_candidates(candidates, ledger.by, settings.analysis), settings
        ),
        summary=_fill(case_by_kind(_SUMMARY_TEMPLATES)),
        evidence=f"transform({_build_evidence_expr(dict.values)}, template -> {_fill('template')})",
        action=_fill(case_by_kind(_ACTION_TEMPLATES)),
    )
    return with_ownership(rendered)


def _build_evidence_expr(selector: Callable[[dict[str, str]], Iterable[str]]) -> str:
    """Build SQL that returns the array of metric names or evidence templates for a row's ``kind``."""
    map_entries = ", ".join(
        f"'{kind}', array({string_literals(selector(templates))})"
        for kind, templates in _EVIDENCE_TEMPLATES.items()
    )
    return f"map({map_entries})[kind]"


def _fill(template: str) -> str:
    """Build SQL that renders a template. A null value renders as a dash, leaving the rest of the text intact."""
    value = "details[split_part(piece, ':', 1)]"
    style = "split_part(piece, ':', 2)"
    formatted = display.dash_if_null(
        f"if({style} = '', {value}, {display.format_value(f'double({value})', style)})"
    )
    tokens = f"split({template}, {literal('[{}]')})"
    return f"array_join(transform({tokens}, (piece, i) -> if(i % 2 = 0, piece, {formatted})), '')"
