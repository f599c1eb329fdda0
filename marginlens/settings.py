"""Configurable business rules. Values are validated on construction."""

import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from pathlib import Path
from typing import Any

from marginlens.errors import SettingsError

PRICE_STRATEGIES = ("median", "category_median", "drop")
REGION_STRATEGIES = ("mode", "drop")


def _validate_setting(is_valid: bool, name: str, value: Any, rule: str) -> None:
    if not is_valid:
        raise SettingsError(f"{name} must be {rule}, not {value!r}")


def _check_types(settings: Any) -> None:
    for field in fields(settings):
        value = getattr(settings, field.name)
        allowed_types = (int, float) if field.type is float else (field.type,)
        _validate_setting(
            type(value) in allowed_types,
            field.name,
            value,
            f"of type {field.type.__name__}",
        )


@dataclass(frozen=True)
class CleaningSettings:
    """Rules for handling duplicates, negative quantities, and missing prices and regions."""

    drop_duplicate_keys: bool = True
    fix_negative_quantities: bool = True
    missing_price_strategy: str = "median"
    missing_region_strategy: str = "mode"
    min_valid_price: float = 0.01
    max_valid_price: float = 100_000

    def __post_init__(self) -> None:
        _check_types(self)
        price_strategy = self.missing_price_strategy
        region_strategy = self.missing_region_strategy
        low = self.min_valid_price
        high = self.max_valid_price
        _validate_setting(
            price_strategy in PRICE_STRATEGIES,
            "missing_price_strategy",
            price_strategy,
            f"in {PRICE_STRATEGIES}",
        )
        _validate_setting(
            region_strategy in REGION_STRATEGIES,
            "missing_region_strategy",
            region_strategy,
            f"in {REGION_STRATEGIES}",
        )
        _validate_setting(
            0 < low < high < float("inf"),
            "the price range",
            (low, high),
            "positive and increasing",
        )


@dataclass(frozen=True)
class SegmentSettings:
    """Order count and recency thresholds for customer segmentation."""

    champion_min_orders: int = 5
    champion_recency_days: int = 30
    loyal_min_orders: int = 3
    at_risk_recency_days: int = 90
    new_customer_window_days: int = 30

    def __post_init__(self) -> None:
        _check_types(self)
        for name, value in asdict(self).items():
            _validate_setting(value >= 0, name, value, "0 or more")


@dataclass(frozen=True)
class AnalysisSettings:
    """Thresholds for flagging a metric as a finding, and limits on how many are reported. Rates are fractions."""

    high_return_threshold: float = 0.15
    min_category_volume: int = 50
    min_sku_volume: int = 20
    top_n_return_drivers: int = 5
    top_n_insights: int = 5
    mom_decline_threshold: float = -0.10
    reserve_product_slot: bool = True

    def __post_init__(self) -> None:
        _check_types(self)
        return_threshold = self.high_return_threshold
        decline_threshold = self.mom_decline_threshold
        _validate_setting(
            0 < return_threshold < 1,
            "high_return_threshold",
            return_threshold,
            "between 0 and 1",
        )
        _validate_setting(
            decline_threshold < 0,
            "mom_decline_threshold",
            decline_threshold,
            "negative",
        )
        for name in (
            "min_category_volume",
            "min_sku_volume",
            "top_n_return_drivers",
            "top_n_insights",
        ):
            _validate_setting(
                getattr(self, name) >= 1, name, getattr(self, name), "1 or more"
            )


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a pipeline run."""

    cleaning: CleaningSettings = CleaningSettings()
    segmentation: SegmentSettings = SegmentSettings()
    analysis: AnalysisSettings = AnalysisSettings()

    @classmethod
    def from_mapping(cls, sections: Mapping[str, Mapping[str, Any]]) -> "Settings":
        """Build settings from ``{section: {name: value}}``, using defaults for omitted values."""
        section_types = {field.name: field.type for field in fields(cls)}
        parsed_sections = {}
        for section, values in sections.items():
            _validate_setting(
                section in section_types,
                "a settings section",
                section,
                f"in {tuple(section_types)}",
            )
            _validate_setting(
                isinstance(values, Mapping), section, values, "a table of settings"
            )
            valid_names = tuple(field.name for field in fields(section_types[section]))
            for name in values:
                _validate_setting(
                    name in valid_names,
                    f"a {section} setting",
                    name,
                    f"in {valid_names}",
                )
            parsed_sections[section] = section_types[section](**values)
        return cls(**parsed_sections)

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Read settings from a local TOML file with one table per section."""
        try:
            sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read settings from {path}: {error}") from error
        return cls.from_mapping(sections)
