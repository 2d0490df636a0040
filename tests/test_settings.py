import re
from dataclasses import fields
from datetime import date
from pathlib import Path

import pytest

from lapsewatch.dates import DayWindow
from lapsewatch.plans.settings import Settings, SettingsError

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_periodic_run_reads_last_30_days_and_first_load_reads_fixed_window():
    periodic_run = Settings.from_toml((EXAMPLES_DIR / "periodic_run.toml").read_text())
    first_load = Settings.from_toml((EXAMPLES_DIR / "first_load.toml").read_text())
    assert periodic_run.log_window == DayWindow(date(2017, 5, 28), date(2017, 6, 27))
    assert first_load.log_window == DayWindow(date(2017, 2, 27), date(2017, 5, 28))


def test_example_config_documents_every_setting():
    words = set(re.findall(r"\w+", (EXAMPLES_DIR / "periodic_run.toml").read_text()))
    assert {setting.name for setting in fields(Settings)} <= words


def test_all_malformed_settings_are_reported_together():
    values = {
        "as_of": "2017-02-30",
        "window_days": -1,
        "strict": "yes",
        "window": "weekly",
        "profile_separator": ",",
        "history_paths": [""],
        "scores_pth": "/scores",
    }
    with pytest.raises(SettingsError) as exc_info:
        Settings.from_mapping(values)
    assert [problem.partition(":")[0] for problem in exc_info.value.problems] == list(
        values
    )


def test_invalid_toml_is_rejected():
    with pytest.raises(SettingsError, match="not valid TOML"):
        Settings.from_toml("as_of =")


def test_overrides_take_precedence_over_file_values():
    assert Settings.from_toml("as_of = 2017-01-01", as_of="20170528").as_of == date(
        2017, 5, 28
    )


def test_settings_round_trip_through_toml():
    values = {
        "history_paths": 'a "b" ü',
        "as_of": 20170528,
        "separator": "\x01",
        "user_type": 1,
    }
    settings = Settings.from_mapping(values)
    assert Settings.from_toml(settings.to_toml()) == settings
