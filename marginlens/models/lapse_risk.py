"""Lapse (churn) risk: the probability that a customer places no order for a given number of days."""

from pyspark.sql import DataFrame

from marginlens.models.logistic import Logistic
from marginlens.operators.frames import aggregate, join_summary, with_columns

_LOOK_BACK_DAYS = (90, 180, 360)

_FEATURES = {
    "years_silent": "recency_days / 365",
    "log_recency": "log1p(recency_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_orders": "log1p(orders)",
    **{f"log_orders_{days}": f"log1p(orders_{days})" for days in _LOOK_BACK_DAYS},
}


def predict_lapses(
    orders: DataFrame, horizon_days: int = 90, held_out_days: int = 0
) -> DataFrame:
    """Predict each customer's ``lapse_probability`` as of a cutoff ``held_out_days`` before the latest order.

    Training uses features from one horizon before the cutoff and outcomes up to the cutoff, so no later data
    leaks into the model. ``lapsed`` is the observed outcome, or null if it is not yet known.
    """
    examples = _build_customer_snapshot(
        orders, held_out_days + horizon_days, horizon_days
    )
    model = Logistic.fit(examples, list(_FEATURES), "lapsed")
    return _build_customer_snapshot(orders, held_out_days, horizon_days).selectExpr(
        "customer_id",
        "recency_days",
        "lapsed",
        f"{model.probability()} AS lapse_probability",
    )


def _build_customer_snapshot(
    orders: DataFrame, offset_days: int, horizon_days: int
) -> DataFrame:
    """Build features and labels for customers who had ordered as of ``offset_days`` before the latest order."""
    with_cutoff = join_summary(
        orders, aggregate(orders, cutoff=f"max(order_date) - {offset_days}")
    )
    inactive_label = "true" if offset_days >= horizon_days else "NULL"
    customers = aggregate(
        with_columns(with_cutoff, age="datediff(cutoff, order_date)"),
        ["customer_id"],
        recency_days="min(age) FILTER (WHERE age >= 0)",
        tenure_days="max(age)",
        orders="count_if(age >= 0)",
        **{
            f"orders_{days}": f"count_if(age >= 0 AND age < {days})"
            for days in _LOOK_BACK_DAYS
        },
        lapsed=f"if(any(age < 0 AND age >= -{horizon_days}), false, {inactive_label})",
    )
    return with_columns(customers.filter("orders > 0"), **_FEATURES)
