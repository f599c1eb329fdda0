"""Return risk: the probability that an order is returned."""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginlens.functions.calendar import is_peak_season
from marginlens.models.logistic import Logistic
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.lookup import Lookup
from marginlens.session import run_concurrently
from marginlens.sources import files
from marginlens.sources.tables import store

# Columns that are target-encoded with their historical return rate.
_HISTORY_KEYS = ("category", "product_id", "customer_id")

# Smoothing strength: each rate is shrunk toward the overall rate by a pseudo-count of this many orders.
_PRIOR_ORDERS = 20

_FOLDS = 5

_ORDER_FEATURES = {
    "discount": "double(discount_pct) / 100",
    "log_price": "log1p(greatest(double(unit_price), 0))",
    "log_quantity": "log1p(greatest(quantity, 0))",
    "peak_season": f"double({is_peak_season('order_date')})",
}


@dataclass(frozen=True)
class ReturnRiskModel:
    """Logistic regression on order attributes and target encodings of category, product and customer.

    Training uses out-of-fold encodings, so that an order's own outcome cannot leak into its
    features.
    """

    histories: dict[str, DataFrame]
    logistic: Logistic

    @classmethod
    def train(cls, orders: DataFrame, path: str) -> "ReturnRiskModel":
        """Train on ``orders`` and save the model under ``path``, overwriting any existing one."""
        spark = orders.sparkSession
        with_folds = with_columns(
            orders, fold=f"int(pmod(xxhash64(order_id), {_FOLDS}))"
        )
        base_rate = orders.selectExpr(
            "(count_if(returned) + 1) / (count(*) + 2)"
        ).first()[0]
        tables = run_concurrently(
            spark,
            *(
                partial(
                    store,
                    _build_target_encoding(with_folds, key, base_rate),
                    f"{path}/{key}",
                )
                for key in _HISTORY_KEYS
            ),
        )
        encodings = dict(zip(_HISTORY_KEYS, tables))
        features = [*(f"{key}_odds" for key in _HISTORY_KEYS), *_ORDER_FEATURES]
        logistic = Logistic.fit(
            _with_features(with_folds, encodings), features, "returned"
        )
        files.write_json(spark, f"{path}/weights.json", asdict(logistic))
        return cls(encodings, logistic)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReturnRiskModel":
        """Load a model saved by ``train``."""
        encodings = {key: spark.read.parquet(f"{path}/{key}") for key in _HISTORY_KEYS}
        return cls(
            encodings,
            Logistic(**json.loads(files.read_text(spark, f"{path}/weights.json"))),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``return_probability``. An unseen product, customer or category is encoded with the overall rate."""
        features_df = _with_features(
            with_columns(orders, fold=str(_FOLDS)), self.histories
        )
        return with_columns(
            features_df, return_probability=self.logistic.probability()
        ).select(*orders.columns, "return_probability")


def split_by_age(orders: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split orders into those at least ``days`` older than the latest order and the rest."""
    with_cutoff = join_summary(
        orders, aggregate(orders, cutoff=f"max(order_date) - {days}")
    )
    return with_cutoff.filter("order_date <= cutoff").drop(
        "cutoff"
    ), with_cutoff.filter("order_date > cutoff").drop("cutoff")


def _build_target_encoding(orders: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Compute each key's smoothed log odds of return relative to ``base_rate``.

    The result has one out-of-fold column per fold, plus a final column computed on all folds.
    """

    def log_odds_ratio(fold: int) -> str:
        returned = f"count_if(fold != {fold} AND returned) / {base_rate}D"
        not_returned = f"count_if(fold != {fold} AND NOT returned) / {1 - base_rate}D"
        return (
            f"ln(({returned} + {_PRIOR_ORDERS}) / ({not_returned} + {_PRIOR_ORDERS}))"
        )

    return aggregate(
        orders,
        [key],
        **{f"{key}_odds_{fold}": log_odds_ratio(fold) for fold in range(_FOLDS + 1)},
    )


def _with_features(orders: DataFrame, encodings: dict[str, DataFrame]) -> DataFrame:
    measure_tasks = (
        partial(Lookup.measure, orders, encoding, key, "order_id")
        for key, encoding in encodings.items()
    )
    features_df = with_columns(orders, **_ORDER_FEATURES)
    for lookup in run_concurrently(orders.sparkSession, *measure_tasks):
        encoding = encodings[lookup.key]
        fold_columns = [f"{lookup.key}_odds_{fold}" for fold in range(_FOLDS + 1)]
        odds_column = {
            f"{lookup.key}_odds": f"coalesce(array({', '.join(fold_columns)})[fold], 0D)"
        }
        features_df = with_columns(
            lookup.join(features_df, encoding), **odds_column
        ).drop(*fold_columns)
    return features_df
