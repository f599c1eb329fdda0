import pytest

from marginlens.errors import SettingsError
from marginlens.settings import (
    AnalysisSettings,
    CleaningSettings,
    SegmentSettings,
    Settings,
)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (CleaningSettings, {"missing_price_strategy": "mean"}),
        (CleaningSettings, {"missing_region_strategy": "guess"}),
        (CleaningSettings, {"min_valid_price": 0}),
        (CleaningSettings, {"min_valid_price": 5, "max_valid_price": 5}),
        (CleaningSettings, {"max_valid_price": float("nan")}),
        (CleaningSettings, {"drop_duplicate_keys": "no"}),
        (SegmentSettings, {"loyal_min_orders": -1}),
        (SegmentSettings, {"at_risk_recency_days": None}),
        (AnalysisSettings, {"high_return_threshold": 15}),
        (AnalysisSettings, {"mom_decline_threshold": 0}),
        (AnalysisSettings, {"top_n_insights": 0}),
        (AnalysisSettings, {"min_sku_volume": 0}),
    ],
)
def test_invalid_values_are_rejected(kind, values):
    with pytest.raises(SettingsError):
        kind(**values)


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        '[cleaning]\nmissing_price_strategy = "drop"\n[analysis]\ntop_n_insights = 3\n'
    )
    expected = Settings(
        CleaningSettings(missing_price_strategy="drop"),
        analysis=AnalysisSettings(top_n_insights=3),
    )
    assert Settings.from_toml(str(path)) == expected


@pytest.mark.parametrize(
    "text", ["[claening]\n", "[analysis]\ntop_n = 3\n", "analysis = 3\n", "not toml"]
)
def test_invalid_config_files_are_rejected(tmp_path, text):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    with pytest.raises(SettingsError):
        Settings.from_toml(str(path))
