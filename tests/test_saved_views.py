"""Tests that computing saved views in one batch matches computing each view separately."""

import pytest

from marginlens.operators import dashboard, findings, metrics, pareto
from marginlens.operators.ledger import Ledger
from marginlens.operators.views import View, slice_by_saved_views
from marginlens.operators.wording import explained_insights
from marginlens.sources.tables import read_table
from tests.comparing import as_dicts, assert_same_rows


@pytest.fixture(scope="module")
def ledgers(spark, awkward):
    """Return the combined ledger for three saved views and the non-empty per-view ledgers keyed by filter ID."""
    full_ledger = Ledger.of(read_table(spark, awkward, "booked_orders"))
    filters_df = read_table(spark, awkward, "saved_filters").filter(
        "filter_id IN (2, 5, 7)"
    )
    view_ledgers = {
        row.filter_id: View(row.start_date, row.end_date, row.regions, row.categories)
        .cut(full_ledger)
        .summarised()
        for row in filters_df.collect()
    }
    non_empty_ledgers = {
        filter_id: ledger
        for filter_id, ledger in view_ledgers.items()
        if not ledger.entries.isEmpty()
    }
    assert len(non_empty_ledgers) == 2
    return slice_by_saved_views(full_ledger, filters_df).summarised(), non_empty_ledgers


@pytest.mark.parametrize(
    "operator",
    [
        metrics.kpis,
        metrics.monthly_scorecard,
        metrics.category_scorecard,
        metrics.region_scorecard,
        metrics.watchlist,
        dashboard.cards,
        dashboard.revenue_by_month,
        dashboard.margin_against_returns,
        dashboard.share_shift,
        findings.all_product_returns,
        pareto.rank_by_returns_cost,
        explained_insights,
    ],
)
def test_batched_views_match_per_view_results(ledgers, operator):
    combined_ledger, view_ledgers = ledgers
    expected = [
        {"filter_id": filter_id, **row}
        for filter_id, ledger in view_ledgers.items()
        for row in as_dicts(operator(ledger))
    ]
    assert expected
    assert_same_rows(operator(combined_ledger), expected)
