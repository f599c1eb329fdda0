"""Product return rates adjusted for customer effects."""

from pyspark.sql import DataFrame

from marginlens.errors import MarginLensError
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import Lookup
from marginlens.sources.scratch import checkpointed

_MAX_STEPS = 200


def adjust_return_rates(
    orders: DataFrame, penalty: float = 20, tolerance: float = 5e-5
) -> DataFrame:
    """Compute each product's raw and adjusted return rate.

    A return is modelled as the overall rate plus a product effect plus a customer effect, fitted by
    ridge regression with L2 strength ``penalty``. Customer effects have a closed form given the
    product effects, which leaves one equation per product. That system is solved by preconditioned
    conjugate gradients; each iteration is one pass over the distinct (product, customer) pairs.

    The system is strictly diagonally dominant, with a margin of ``slack`` in each row. The largest
    ``abs(residual) / slack`` therefore bounds the error of every rate and is the stopping criterion.
    """
    pairs = checkpointed(
        aggregate(
            orders,
            ["product_id", "customer_id"],
            n="count(*)",
            returns="count_if(returned)",
        )
    )
    base_rate = pairs.selectExpr("sum(returns) / sum(n)").first()[0] or 0.0
    weight = f"(sum(n) + {penalty}D)"
    customers = checkpointed(
        aggregate(
            pairs,
            ["customer_id"],
            weight=weight,
            excess=f"sum(returns - n * {base_rate}D)",
        )
    )
    customer_lookup = Lookup.measure(
        pairs, customers, "customer_id", spread_by="product_id"
    )
    equations = aggregate(
        customer_lookup.join(pairs, customers, "inner"),
        ["product_id"],
        orders="sum(n)",
        return_rate="sum(returns) / sum(n)",
        diagonal=f"{weight} - sum(n / weight * n)",
        slack=f"{penalty}D * (1 + sum(n / weight))",
        residual=f"sum(returns - n * ({base_rate}D + excess / weight))",
    )
    state = checkpointed(
        with_columns(equations, effect="0D", direction="residual / diagonal")
    )
    product_lookup = Lookup.measure(
        pairs,
        state.select("product_id", "direction"),
        "product_id",
        spread_by="customer_id",
    )

    sq_norm, error_bound = _convergence_metrics(state)
    for _ in range(_MAX_STEPS):
        if error_bound <= tolerance:
            return state.selectExpr(
                "product_id",
                "orders",
                "return_rate",
                f"{base_rate}D + effect AS adjusted_return_rate",
            )
        pair_directions = product_lookup.join(
            pairs, state.select("product_id", "direction"), "inner"
        )
        customer_terms = aggregate(
            pair_directions, ["customer_id"], absorbed=f"sum(n * direction) / {weight}"
        )
        cross_terms = aggregate(
            customer_lookup.join(pairs, customer_terms, "inner"),
            ["product_id"],
            echo="sum(n * absorbed)",
        )
        state = with_columns(
            state.join(cross_terms, "product_id"),
            response=f"(orders + {penalty}D) * direction - echo",
        )
        state = checkpointed(state.drop("echo"))
        step_size = sq_norm / state.selectExpr("sum(direction * response)").first()[0]
        state = with_columns(
            state,
            effect=f"effect + {step_size}D * direction",
            residual=f"residual - {step_size}D * response",
        )
        prev_sq_norm, (sq_norm, error_bound) = sq_norm, _convergence_metrics(state)
        state = with_columns(
            state,
            direction=f"residual / diagonal + {sq_norm / prev_sq_norm}D * direction",
        )
    raise MarginLensError(
        f"the return rates are still up to {error_bound} off after {_MAX_STEPS} steps"
    )


def _convergence_metrics(state: DataFrame) -> tuple[float, float]:
    """Return the preconditioned squared norm of the residuals and the error bound."""
    sq_norm, error_bound = state.selectExpr(
        "sum(residual * residual / diagonal)", "max(abs(residual) / slack)"
    ).first()
    return sq_norm or 0.0, error_bound or 0.0
