"""Combine the findings of all rules into a short, ranked list of actionable insights."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from marginlens.functions.sql import string_literals, over
from marginlens.operators import findings
from marginlens.operators.frames import with_columns, union_by_name
from marginlens.operators.ledger import Ledger
from marginlens.operators.running import top
from marginlens.session import run_concurrently
from marginlens.settings import AnalysisSettings, Settings
from marginlens.sources.scratch import checkpointed


class Kind(NamedTuple):
    """Owner, time horizon and impact definition for a kind of finding."""

    owner: str
    horizon: str
    impact_definition: str


# The kinds of finding, in the order that breaks ties between equal impacts.
KINDS = {
    "returns_category": Kind(
        "Merchandising + Vendor QC",
        "This week",
        "Refunds plus the cost of written-off goods in the category",
    ),
    "returns_sku": Kind(
        "Category merch lead",
        "This week",
        "Refunds plus the cost of written-off goods for the product",
    ),
    "seasonal_drop": Kind(
        "Planning / Merch",
        "Next cycle",
        "Net revenue of the month before, less the month's own",
    ),
    "region_decline": Kind(
        "Regional ops / Growth",
        "This month",
        "Second-half net revenue that the region would have added by keeping its first-half share",
    ),
    "discount_compression": Kind(
        "Pricing / Promo",
        "Before next peak",
        "November and December net revenue times the margin gap to the rest of the year",
    ),
    "churn_at_risk": Kind(
        "CRM / Lifecycle",
        "This week",
        "Net revenue in the period from customers now At Risk",
    ),
}

PRODUCT_KIND = "returns_sku"


def standard_rules(
    ledger: Ledger, settings: Settings = Settings()
) -> dict[str, Callable[[], DataFrame]]:
    """Map each kind of finding to a callable that evaluates its rule."""
    return {
        "returns_category": partial(
            findings.category_returns, ledger, settings.analysis
        ),
        "returns_sku": partial(findings.product_returns, ledger, settings.analysis),
        "seasonal_drop": partial(findings.monthly_drops, ledger, settings.analysis),
        "region_decline": partial(findings.region_decline, ledger),
        "discount_compression": partial(findings.discount_compression, ledger),
        "churn_at_risk": partial(findings.churn, ledger, settings.segmentation),
    }


def collect_candidates(
    ledger: Ledger, rules: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run the rules concurrently and union the triggered findings. The ``details`` map holds each rule's columns."""

    def evaluate_rule(kind: str) -> DataFrame:
        results = rules[kind]()
        map_args = ", ".join(f"'{name}', string({name})" for name in results.columns)
        candidates = results.filter("fires").selectExpr(
            *ledger.by,
            "insight_key",
            f"'{kind}' AS kind",
            f"if(insight_key = '{kind}', NULL, substring(insight_key, length('{kind}::') + 1)) AS subject",
            "impact_usd",
            f"{'driver_rank' if kind == PRODUCT_KIND else 0} AS precedence",
            f"map({map_args}) AS details",
        )
        return checkpointed(candidates)

    return union_by_name(
        run_concurrently(
            ledger.entries.sparkSession,
            *(partial(evaluate_rule, kind) for kind in rules),
        )
    )


def rank_candidates(
    candidates: DataFrame,
    by: Sequence[str] = (),
    settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Deduplicate candidates by ``insight_key`` and return the top N by impact.

    Product findings are the most actionable but rarely the largest. If ``reserve_product_slot`` is set
    and none is in the top N, the highest-ranked one takes the last slot and is marked as ``promoted``.
    """
    top_n = settings.top_n_insights
    impact_order = [
        "-round(impact_usd, 6)",
        f"array_position(array({string_literals(KINDS)}), kind)",
        "insight_key",
    ]
    deduplicated = top(
        candidates, ["-impact_usd", "precedence"], 1, "repeat", [*by, "insight_key"]
    )
    # No kind can contribute more than N rows, so prefilter to bound the size of the next window.
    top_per_kind = top(
        deduplicated, impact_order, top_n, "place_in_kind", [*by, "kind"]
    )
    ranked = with_columns(
        top_per_kind, place=f"row_number() {over(by, ', '.join(impact_order))}"
    )
    best_product_rank = f"min(if(kind = '{PRODUCT_KIND}', place, NULL)) {over(by)}"
    last_slot_rank = (
        f"greatest({best_product_rank}, {top_n})"
        if settings.reserve_product_slot
        else str(top_n)
    )
    selected = with_columns(ranked, last_place=last_slot_rank).filter(
        f"place < {top_n} OR place = last_place"
    )
    return selected.selectExpr(
        *by,
        f"least(place, {top_n}) AS insight_rank",
        *(
            name
            for name in candidates.columns
            if name not in (*by, "subject", "precedence")
        ),
        f"place > {top_n} AS promoted",
    )


def with_ownership(insights: DataFrame) -> DataFrame:
    """Add the owner, horizon and impact definition of each row's kind."""
    fields = {
        field: case_by_kind(
            {name: getattr(kind, field) for name, kind in KINDS.items()}
        )
        for field in Kind._fields
    }
    return with_columns(insights, **fields)


def case_by_kind(text_by_kind: Mapping[str, str]) -> str:
    """Return a SQL expression that looks up the text for a row's ``kind``."""
    return f"map({string_literals(chain.from_iterable(text_by_kind.items()))})[kind]"


def get_top_insights(ledger: Ledger, settings: Settings = Settings()) -> DataFrame:
    """Apply all rules to each ledger slice and rank the triggered findings. Return reasons are ignored."""
    candidates = collect_candidates(
        ledger, standard_rules(ledger.without_reasons(), settings)
    )
    return rank_candidates(candidates, ledger.by, settings.analysis)
