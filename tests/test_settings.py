"""Tests for settings validation at construction time."""

from datetime import UTC, datetime

import pytest

from seatkeeper import Service, Settings


@pytest.mark.parametrize(
    "bad",
    [
        {"as_of": datetime(2024, 1, 30)},
        {"inactivity_days": 0},
        {"hours_back": 0},
        {"days_back": -1},
        {"report_hour": 24},
        {"run_id": "../elsewhere"},
        {"run_id": ""},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Settings(**bad)


@pytest.mark.parametrize(
    "bad", [{"query_methods": ()}, {"machine_suffix": ""}, {"prompt_tolerance_ms": 0}]
)
def test_rejects_invalid_service_config(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Service(**bad)


def test_as_of_is_normalized_to_utc():
    settings = Settings(
        as_of=datetime.fromisoformat("2024-01-31T02:30+05:30"), dry_run=True
    )
    assert settings.run_name == "dry-2024-01-30"
    assert settings.cutoff == datetime(2023, 12, 16, 21, tzinfo=UTC)
