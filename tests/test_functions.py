"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewatch.functions import buckets, days, items, risk
from tests.odd_tables import INVALID_DATES, INVALID_PROFILE_ITEMS
from tests.support import day, frame


@pytest.fixture
def apply(spark):
    """Evaluate an expression on column ``x`` for each input value, preserving order."""

    def evaluate(expr_fn, data_type, values):
        input_df = frame(spark, f"n int, x {data_type}", list(enumerate(values)))
        return [
            row[1] for row in sorted(input_df.select("n", expr_fn(col("x"))).collect())
        ]

    return evaluate


def test_bucket_boundaries_at_11_16_and_31_days(apply):
    expected = {
        -9: -1,
        -1: -1,
        0: 0,
        10: 10,
        11: 11,
        15: 11,
        16: 12,
        30: 12,
        31: 13,
        None: None,
    }
    assert apply(buckets.bucket_ord, "int", expected) == list(expected.values())


def test_bucket_labels(apply):
    labels = ["0", "10", "[11,15]", "[16,30]", "[31,)", None]
    assert apply(buckets.bucket_label, "int", [0, 10, 11, 12, 13, -1]) == labels


@pytest.mark.parametrize("compat", [False, True])
def test_bucket_shares_round_half_up_for_up_to_200_gaps(apply, compat):
    def expected_share(count, total):
        if compat:
            nearest_float = Decimal(float(np.float32(count) / np.float32(total)))
            return int(nearest_float.quantize(Decimal("0.001"), ROUND_HALF_UP) * 1000)
        return int(Fraction(1000 * count, total) + Fraction(1, 2))

    pairs = [(count, total) for total in range(1, 201) for count in range(total + 1)]
    histograms = [[count, total - count, *[0] * 12] for count, total in pairs]
    share_col = buckets.bucket_shares("x", "x[0] + x[1]", compat)[0]
    assert apply(lambda _: share_col, "array<bigint>", histograms) == [
        expected_share(*p) for p in pairs
    ]
    assert expected_share(7, 80) == (87 if compat else 88)


def test_gaps_count_inactive_days_between_active_days(apply):
    active_days = [[], [day(5)], [day(n) for n in (30, 31, 59, 424)]]
    assert apply(days.gaps_of, "array<date>", active_days) == [[], [], [0, 27, 364]]


def test_parse_day_accepts_only_valid_yyyymmdd_dates(apply):
    valid = {
        "20160229": date(2016, 2, 29),
        "19700101": date(1970, 1, 1),
        "99991231": date.max,
    }
    invalid = [
        *INVALID_DATES,
        "20170229",
        "00000101",
        "20171301",
        "+0170501",
        "2017051T",
        "201705011",
    ]
    assert apply(days.parse_day, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_item_validation_accepts_any_order_and_rejects_malformed_or_duplicate_items(
    apply,
):
    valid = [
        "",
        "([31,),999999999,1.000)\t(1,1,0.000)\t(10,2,0.500)\t([11,15],1,0.100)",
    ]
    results = apply(
        lambda _: items.items_are_valid("x"), "string", valid + INVALID_PROFILE_ITEMS
    )
    assert results == [True] * len(valid) + [False] * len(INVALID_PROFILE_ITEMS)


def test_rejects_oversized_item_list_without_stack_overflow(apply):
    oversized_items = "\t".join(["(0,1,0.001)"] * 50_000)
    assert apply(lambda _: items.items_are_valid("x"), "string", [oversized_items]) == [
        False
    ]


@pytest.mark.parametrize(("compat", "code_at_700"), [(False, 2), (True, None)])
def test_risk_code_boundaries(apply, compat, code_at_700):
    expected = {
        -3: None,
        699: None,
        700: code_at_700,
        701: 2,
        799: 2,
        800: 1,
        900: 1,
        901: 0,
    }
    codes = apply(lambda loss: risk.risk_code(loss, compat), "int", expected)
    assert codes == list(expected.values())
