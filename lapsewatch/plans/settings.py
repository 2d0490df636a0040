"""Settings for the build, update and score jobs, read from a flat TOML file."""

import json
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from typing import Any

from lapsewatch.dates import DayWindow, to_date
from lapsewatch.functions.items import ITEM_CHARACTERS
from lapsewatch.operators.accounts import SHIPPER_TYPE
from lapsewatch.sources.lines import STANDARD_LAYOUT, RawLayout

# Default number of days between scheduled runs; overridden by `window_days`.
PERIOD_DAYS = 30


class SettingsError(ValueError):
    """Raised for invalid job settings, reporting all problems at once."""

    def __init__(self, problems: list[str]) -> None:
        super().__init__("; ".join(problems))
        self.problems = problems


def _make_validator(
    description: str, predicate: Callable[[Any], bool]
) -> Callable[[Any], Any]:
    def validate(value: Any) -> Any:
        if not predicate(value):
            raise ValueError(f"expected {description}, got {value!r}")
        return value

    return validate


def _make_choice_validator(*choices: str) -> Callable[[Any], str]:
    return _make_validator(f"one of {', '.join(choices)}", choices.__contains__)


_text = _make_validator(
    "non-empty text", lambda value: isinstance(value, str) and value != ""
)
_parse_bool = _make_validator("true or false", lambda value: isinstance(value, bool))
_count = _make_validator(
    "a whole number from 0 up", lambda value: type(value) is int and value >= 0
)


def _parse_code(value: Any) -> str:
    return str(value) if type(value) is int else _text(value)


def _parse_paths(value: Any) -> tuple[str, ...]:
    return tuple(map(_text, value if isinstance(value, list | tuple) else [value]))


def _parse_profile_separator(value: Any) -> str:
    if set(_text(value)) & (ITEM_CHARACTERS | {"-"}):
        raise ValueError(
            f"{value!r} also occurs inside the fields of profile and score lines"
        )
    return value


def _setting_field(parser: Callable[[Any], Any], default: Any = None) -> Any:
    return field(default=default, metadata={"parse": parser})


@dataclass(frozen=True)
class Settings:
    """All settings, with their defaults. ``examples/periodic_run.toml`` explains each one."""

    users_path: str | None = _setting_field(_text)
    log_path: str | None = _setting_field(_text)
    history_paths: tuple[str, ...] = _setting_field(_parse_paths, ())

    new_profiles_path: str | None = _setting_field(_text)
    updated_history_path: str | None = _setting_field(_text)
    scores_path: str | None = _setting_field(_text)
    quarantine_path: str | None = _setting_field(_text)

    as_of: date | None = _setting_field(to_date)
    first_load: bool = _setting_field(_parse_bool, False)
    window: str | None = _setting_field(
        _make_choice_validator("rolling", "fixed", "full")
    )
    window_days: int = _setting_field(_count, PERIOD_DAYS)
    window_start: date | None = _setting_field(to_date)
    window_end: date | None = _setting_field(to_date)

    user_type: str = _setting_field(_parse_code, SHIPPER_TYPE)
    separator: str = _setting_field(_text, STANDARD_LAYOUT.separator)
    profile_separator: str = _setting_field(
        _parse_profile_separator, STANDARD_LAYOUT.separator
    )
    user_id_field: int = _setting_field(_count, STANDARD_LAYOUT.user_id_field)
    user_type_field: int = _setting_field(_count, STANDARD_LAYOUT.user_type_field)
    shipper_id_field: int = _setting_field(_count, STANDARD_LAYOUT.shipper_id_field)
    post_day_field: int = _setting_field(_count, STANDARD_LAYOUT.post_day_field)

    scored_profiles: str = _setting_field(
        _make_choice_validator("updated_history", "new_profiles"), "updated_history"
    )
    compat: bool = _setting_field(_parse_bool, False)
    strict: bool = _setting_field(_parse_bool, False)
    save: bool = _setting_field(_parse_bool, True)

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Settings":
        """Validate and parse raw values. Unknown keys are rejected rather than ignored."""
        parsers = {setting.name: setting.metadata["parse"] for setting in fields(cls)}
        parsed, problems = {}, []
        for name, value in values.items():
            if name not in parsers:
                problems.append(f"{name}: unknown setting")
                continue
            try:
                parsed[name] = parsers[name](value)
            except ValueError as error:
                problems.append(f"{name}: {error}")
        if problems:
            raise SettingsError(problems)
        return cls(**parsed)

    @classmethod
    def from_toml(cls, text: str, **overrides: Any) -> "Settings":
        try:
            return cls.from_mapping({**tomllib.loads(text), **overrides})
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(
                [f"the settings are not valid TOML: {error}"]
            ) from error

    def to_toml(self) -> str:
        return "".join(
            f"{name} = {json.dumps(value, default=str, ensure_ascii=False)}\n"
            for name, value in vars(self).items()
            if value is not None
        )

    @property
    def layout(self) -> RawLayout:
        return RawLayout(
            **{attr.name: getattr(self, attr.name) for attr in fields(RawLayout)}
        )

    @property
    def window_kind(self) -> str:
        return self.window or ("fixed" if self.first_load else "rolling")

    @property
    def log_window(self) -> DayWindow | None:
        """The delivery date range to build profiles from, or ``None`` for the full log."""
        if self.window_kind == "fixed":
            return DayWindow(self.window_start, self.window_end)
        if self.window_kind == "rolling":
            return DayWindow.ending(self.as_of, self.window_days)
        return None

    @property
    def input_paths(self) -> dict[str, str]:
        history = {
            f"history_paths[{index}]": path
            for index, path in enumerate(self.history_paths)
        }
        return self._given("users_path", "log_path") | history

    @property
    def output_paths(self) -> dict[str, str]:
        names = (
            "new_profiles_path",
            "updated_history_path",
            "scores_path",
            "quarantine_path",
        )
        return self._given(*names)

    def missing(self, *names: str) -> list[str]:
        """Return an error message for each named setting that is unset."""
        return [
            f"{name}: missing"
            for name in dict.fromkeys(names)
            if not getattr(self, name)
        ]

    def _given(self, *names: str) -> dict[str, str]:
        return {name: getattr(self, name) for name in names if getattr(self, name)}
