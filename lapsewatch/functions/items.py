"""Text serialization of histograms as tab-separated items such as ``([11,15],2,0.250)``.

An item is ``(bucket label,count,share)``. Only non-empty buckets are written.
"""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    octet_length,
    replace,
    sort_array,
    when,
    zip_with,
)

from lapsewatch.functions.buckets import (
    BUCKET_LABELS,
    N_BUCKETS,
    build_histogram,
    sum_over_buckets,
)

ITEM_SEPARATOR = "\t"
ITEM_CHARACTERS = frozenset("()[],.0123456789" + ITEM_SEPARATOR)

_LABEL_PATTERN = "|".join(re.escape(label) for label in BUCKET_LABELS)
_ITEM_PATTERN = rf"\((?:{_LABEL_PATTERN}),[1-9][0-9]{{0,8}},(?:0\.[0-9]{{3}}|1\.000)\)"
_ITEMS_PATTERN = (
    rf"\A(?:{_ITEM_PATTERN}(?:{ITEM_SEPARATOR}{_ITEM_PATTERN}){{0,{N_BUCKETS - 1}}})?\z"
)
# The prefix of each bucket's item. A prefix cannot occur anywhere else in valid text.
_ITEM_PREFIXES = [f"({label}," for label in BUCKET_LABELS]


def items_are_valid(items: str) -> Column:
    """Return true for empty text, or for well-formed items with no duplicate buckets."""
    n_items = octet_length(items) - octet_length(replace(items, lit("(")))
    n_buckets = sum_over_buckets(
        lambda bucket: f"int(contains({items}, '{_ITEM_PREFIXES[bucket]}'))"
    )
    return col(items).rlike(_ITEMS_PATTERN) & (n_items == n_buckets)


def has_overlong_count(line: str) -> Column:
    """Return true if an output line has a count of ten or more digits, which all readers reject."""
    return col(line).rlike(r",[0-9]{10,},[01]\.[0-9]{3}\)")


def parse_item_counts(items: str) -> Column:
    """Parse valid items into a histogram of counts."""
    return _parse_items(items, "bigint(substring_index({rest}, ',', 1))")


def parse_item_shares(items: str) -> Column:
    """Parse valid items into a histogram of shares in thousandths, without recomputing them."""
    return _parse_items(
        items, "int(replace(substr(substring_index({rest}, ')', 1), -5), '.'))"
    )


def encode_items(counts: str, shares: str) -> Column:
    """Serialize a histogram as items sorted lexicographically by label."""

    def format_suffix(count: Column, share: Column) -> Column:
        return when(
            count > 0, concat(count, lit(","), share * Decimal("0.001"), lit(")"))
        )

    prefixes = build_histogram(lambda bucket: f"'{_ITEM_PREFIXES[bucket]}'")
    items = zip_with(
        prefixes, zip_with(counts, shares, format_suffix), lambda a, b: concat(a, b)
    )
    return array_join(sort_array(items), ITEM_SEPARATOR)


def _parse_items(items: str, sql_template: str) -> Column:
    """Parse each bucket with ``sql_template``, where ``{rest}`` is the text after its prefix."""

    def build_bucket_sql(bucket: int) -> str:
        rest = f"substring_index({items}, '{_ITEM_PREFIXES[bucket]}', -1)"
        return f"if(contains({items}, '{_ITEM_PREFIXES[bucket]}'), {sql_template.format(rest=rest)}, 0)"

    return build_histogram(build_bucket_sql)
