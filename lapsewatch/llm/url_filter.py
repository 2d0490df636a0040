"""URL allowlist and blocklist filtering using Bloom filter cascades instead of joins.

A rule's key is its host concatenated with its path. Each URL generates a few candidate keys, each a
host suffix plus a path prefix. The candidate keys of the whole corpus form the universe of the
first cascade, which tests exactly which keys are rules. A second cascade identifies blocking rules.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    lit,
    nvl,
    regexp_extract,
    size,
    sort_array,
    split,
    transform,
    translate,
)

from lapsewatch.functions.arrays import with_pushdown_barrier
from lapsewatch.llm.bloom import MAX_FILTER_BYTES, BloomCascade, build_cascade
from lapsewatch.llm.tasks import chunked_udf

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_column: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match takes precedence,
    with ties broken by the longer host, and a rule listed with both verdicts blocks. Rules without
    a host are ignored, and a null path matches every path. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    The host follows the first ``://``, with A-Z lowercased. Host and path are empty if the URL is
    null or has no ``://``. Every row gets a verdict without being shuffled. The cascades are exact
    only for the URLs they were built from, so ``pages`` must return the same rows on every read.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    rules = rules.where("host != ''").select(
        _lower_ascii(col("host")).alias("host"),
        nvl("path", lit("")).alias("path"),
        "verdict",
    )
    candidate_keys = _candidate_rule_keys(*_rule_shapes(rules))
    url = nvl(url_column, lit(""))
    parsed = pages.withColumns(
        {
            "host": _lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )

    rule_keys = rules.withColumn("key", concat("host", "path"))
    universe = parsed.select(explode(candidate_keys).alias("key"))
    resolve = partial(
        _resolve_verdicts,
        is_rule=build_cascade(rule_keys, universe, max_filter_bytes),
        is_blocking=build_cascade(
            rule_keys.where(col("verdict") == BLOCK), rule_keys, max_filter_bytes
        ),
    )
    verdict_udf = chunked_udf(lambda: resolve, "struct<key: string, verdict: string>")
    candidates = parsed.withColumn("rule", with_pushdown_barrier(candidate_keys))
    return candidates.withColumn("rule", verdict_udf("rule")).withColumns(
        {"rule": col("rule.key"), "verdict": nvl("rule.verdict", lit(default))}
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _rule_shapes(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Return the distinct host label counts and path lengths, both bounded by the longest rule."""
    is_valid = col("verdict").isin(ALLOW, BLOCK) & left("path", lit(1)).isin("", "/")
    label_counts, path_lengths, n_invalid = rules.agg(
        sort_array(collect_set(size(split("host", r"\."))), asc=False),
        sort_array(collect_set(F.length("path"))),
        count_if(~is_valid.eqNullSafe(True)),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have an unknown verdict or a path without a leading /"
        )
    return label_counts, path_lengths


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Combine ``host`` suffixes and ``path`` prefixes of the given sizes, longest host first."""
    labels, lengths = (
        lit(values).cast("array<int>") for values in (label_counts, path_lengths)
    )

    def build_keys(n_labels: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -n_labels)
        valid_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
        return transform(
            valid_lengths, lambda length: concat(suffix, left("path", length))
        )

    return array_distinct(flatten(transform(labels, build_keys)))


def _resolve_verdicts(
    fitting: pa.ListArray, is_rule: BloomCascade, is_blocking: BloomCascade
) -> pa.Array:
    candidate_keys = fitting.flatten()
    url_indices = np.repeat(np.arange(len(fitting)), fitting.value_lengths().to_numpy())
    match_idx = np.flatnonzero(is_rule.contains(candidate_keys))
    rules = candidate_keys.take(match_idx)

    best_matches = [None] * len(fitting)
    for url_idx, rule, is_blocked in zip(
        url_indices[match_idx], rules.to_pylist(), is_blocking.contains(rules)
    ):
        if best_matches[url_idx] is None or len(rule) > len(best_matches[url_idx][0]):
            best_matches[url_idx] = (rule, BLOCK if is_blocked else ALLOW)
    return pa.array(
        best_matches, pa.struct({"key": pa.string(), "verdict": pa.string()})
    )
