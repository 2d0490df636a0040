from datetime import date, datetime

import pytest

from lapsewatch.dates import DayWindow, month_ends_before, to_date, weekly_dates
from tests.support import day


@pytest.mark.parametrize(
    "value", ["2017-05-02", "20170502", 20170502, date(2017, 5, 2)]
)
def test_to_date_parses_dates_with_or_without_dashes(value):
    assert to_date(value) == date(2017, 5, 2)


@pytest.mark.parametrize(
    "value", ["2017-5-2", "20170230", "2017-W18-2", "", datetime(2017, 5, 2)]
)
def test_to_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        to_date(value)


def test_window_excludes_start_and_includes_end():
    days = DayWindow(date(2017, 5, 2), date(2017, 5, 15)).days()
    assert (len(days), days[0], days[-1]) == (13, date(2017, 5, 3), date(2017, 5, 15))


@pytest.mark.parametrize("start", [5, 6])
def test_window_is_empty_when_start_is_on_or_after_end(start):
    assert DayWindow(day(start), day(5)).days() == []


def test_consecutive_periods_do_not_overlap():
    period = DayWindow.ending(day(30), 30)
    assert not period.overlaps(DayWindow.ending(day(60), 30))
    assert period.overlaps(DayWindow.ending(day(59), 30))


def test_schedule_dates_are_in_ascending_order():
    assert weekly_dates(day(14), 3) == [day(0), day(7), day(14)]
    month_ends = [date(2015, 12, 31), date(2016, 1, 31), date(2016, 2, 29)]
    assert month_ends_before(date(2016, 3, 31), 3) == month_ends
