from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from closebook import Settings, Slicers, Thresholds
from closebook.functions.calendar import ALL_MONTHS, Months
from closebook.settings import SETTINGS_ENV_VAR, utc_now


def test_default_settings_use_current_time_and_no_slicers(monkeypatch):
    monkeypatch.delenv(SETTINGS_ENV_VAR)
    start_time, settings = utc_now(), Settings.load()
    assert start_time <= settings.run_time <= utc_now()
    assert (settings.thresholds, settings.saved_slicers, settings.role) == (
        Thresholds(),
        Slicers(),
        None,
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "own.toml"
    path.write_text("close_day = 5\n[thresholds]\nopex_red = 0.07\n")
    settings = Settings.load(str(path))
    assert (settings.close_day, settings.base_currency) == (5, "USD")
    assert settings.thresholds == Thresholds(opex_red=Decimal("0.07"))


def test_misspelled_setting_raises(tmp_path):
    path = tmp_path / "own.toml"
    path.write_text("[thresholds]\nstale_hour = 3\n")
    with pytest.raises(TypeError, match="stale_hour"):
        Settings.load(str(path))


@pytest.mark.parametrize(
    "setting",
    [
        {"run_time": datetime(2026, 1, 1, tzinfo=UTC)},
        {"run_time": date(2026, 1, 1)},
        {"close_day": 31},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        Settings(**setting)


def test_report_month_in_january_is_previous_december():
    assert Settings(run_time=datetime(2027, 1, 15)).report_month == date(2026, 12, 1)


@pytest.mark.parametrize(
    ("slicers", "period"),
    [
        (Slicers(), ALL_MONTHS),
        (Slicers(fiscal_year=2026), Months(date(2025, 7, 1), date(2026, 6, 1))),
        (Slicers(fiscal_quarter=1), Months(date(2026, 7, 1), date(2026, 9, 1))),
        (
            Slicers(first_month=date(2025, 2, 3), last_month=date(2025, 4, 5)),
            Months(date(2025, 2, 1), date(2025, 4, 1)),
        ),
    ],
)
def test_selected_period(slicers, period):
    assert slicers.period(Settings.load()) == period


@pytest.mark.parametrize(
    "selection",
    [
        {"divisions": "North"},
        {"first_month": date(2026, 1, 1)},
        {"first_month": date(2026, 2, 1), "last_month": date(2026, 1, 1)},
        {
            "first_month": date(2026, 1, 1),
            "last_month": date(2026, 2, 1),
            "fiscal_year": 2026,
        },
    ],
)
def test_invalid_slicers_are_rejected(selection):
    with pytest.raises((TypeError, ValueError)):
        Slicers(**selection)


def test_nested_slicers_only_narrow_outer_selection():
    outer = Slicers(divisions=["North"], excluded_categories=["Rent"], fiscal_year=2026)
    combined = Slicers(divisions=["North", "South"], channels=["direct"]).within(outer)
    assert (list(combined.divisions), list(combined.channels)) == (
        ["North"],
        ["direct"],
    )
    assert (list(combined.excluded_categories), combined.fiscal_year) == (
        ["Rent"],
        2026,
    )
