"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over these rows give
totals, quantiles and the tokens retained at any context limit without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    shiftright,
)

from lapsewatch.llm.bpe import ByteLevelBpe
from lapsewatch.sources.scratch import checkpoint

# Suffix sums are computed within bands of 2**BAND_BITS lengths, then across the few band totals.
BAND_BITS = 10


def length_histogram(
    docs: DataFrame, tokenizer: ByteLevelBpe, text_column: str = "text"
) -> DataFrame:
    """Count documents (``n_docs``) by length (``n_tokens``). Null and empty texts have length 0.

    Histograms from multiple corpora can be stored and unioned as input to :func:`length_profile`.
    """
    lengths = docs.select(tokenizer.count(text_column).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def length_profile(
    histogram: DataFrame,
    context_limits: Sequence[int] = (),
    quantiles: Sequence[float] = (),
) -> DataFrame:
    """Return one row for each length ``n_tokens`` in the histogram or in ``context_limits``.

    - ``n_docs`` and ``docs_cut``: the number of documents at and above this length, respectively.
    - ``tokens_kept`` and ``tokens_cut``: the totals if all documents are truncated to this length.
      Up to the next row's length, each extra token of context retains ``docs_cut`` more tokens.
    - ``total_docs`` and ``total_tokens``: corpus totals, identical in every row.
    - ``is_context_limit``: whether this length is in ``context_limits``.
    - ``quantiles``: the requested fractions whose nearest-rank quantile is this length.

    An empty histogram produces no rows.
    """
    if any(limit < 0 for limit in context_limits) or any(
        not 0 <= q <= 1 for q in quantiles
    ):
        raise ValueError(
            "limits must not be negative, and quantiles must lie from 0 to 1"
        )
    limits = lit(list(context_limits)).cast("array<bigint>")
    limit_rows = histogram.sparkSession.range(1).select(explode(limits), lit(0))
    lengths = histogram.select("n_tokens", "n_docs").union(limit_rows)
    sums = _with_suffix_sums(
        lengths.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    )

    truncated_docs = col("docs_from") - col("n_docs")
    truncated_tokens = col("tokens_from") - col("n_tokens") * col("docs_from")

    def is_quantile(fraction: Column) -> Column:
        n_above_rank = col("total_docs") - greatest(
            ceil(fraction * col("total_docs")), lit(1)
        )
        return (truncated_docs <= n_above_rank) & (n_above_rank < col("docs_from"))

    fractions = lit([Decimal(str(q)) for q in quantiles]).cast("array<decimal(13, 12)>")
    return sums.where("total_docs > 0").select(
        "n_tokens",
        "n_docs",
        truncated_docs.alias("docs_cut"),
        (col("total_tokens") - truncated_tokens).alias("tokens_kept"),
        truncated_tokens.alias("tokens_cut"),
        "total_docs",
        "total_tokens",
        array_contains(limits, col("n_tokens")).alias("is_context_limit"),
        F.filter(fractions, is_quantile).cast("array<double>").alias("quantiles"),
    )


def _with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add document and token counts at or above each length (``*_from``), plus corpus totals."""
    banded = checkpoint(histogram.withColumn("band", shiftright("n_tokens", BAND_BITS)))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(col("n_docs") * col("n_tokens"))
    band_window = Window.orderBy(desc("band"))
    total_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy("band").agg(
        (F.sum(doc_sum).over(band_window) - doc_sum).alias("docs_beyond"),
        (F.sum(token_sum).over(band_window) - token_sum).alias("tokens_beyond"),
        F.sum(doc_sum).over(total_window).alias("total_docs"),
        F.sum(token_sum).over(total_window).alias("total_tokens"),
    )
    length_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    return banded.join(band_totals, "band").withColumns(
        {
            "docs_from": doc_sum.over(length_window) + col("docs_beyond"),
            "tokens_from": token_sum.over(length_window) + col("tokens_beyond"),
        }
    )
