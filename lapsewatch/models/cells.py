"""Distributed aggregation for iteratively fitting models on integer sufficient statistics."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.session import register_pickle_by_value
from lapsewatch.sources.scratch import checkpoint

# Takes one array per statistic and returns one row of values per term.
Terms = Callable[..., np.ndarray]


class FrequencyTable:
    """Subject counts per cell, where a cell is a distinct combination of statistics.

    Subjects with identical statistics contribute equally to the likelihood, so fitting iterates
    over cells. The cell count is bounded by the observation period, regardless of subject count.
    """

    def __init__(self, subjects: DataFrame, statistics: Sequence[str]) -> None:
        self._cells = checkpoint(subjects.groupBy(*statistics).count())
        self.n_subjects: int = self._cells.agg(F.sum("count")).first()[0] or 0

    def mean(self, terms_fn: Terms) -> np.ndarray:
        """Average each term over all subjects, summing on executors and collecting only totals."""

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *statistics, weights = (column.to_numpy() for column in batch.columns)
                sums = (terms_fn(*statistics) * weights).sum(axis=1)
                yield pa.record_batch({"term": np.arange(len(sums)), "value": sums})

        register_pickle_by_value()
        partial_sums = self._cells.mapInArrow(sum_batches, "term bigint, value double")
        totals = sorted(partial_sums.groupBy("term").sum("value").collect())
        return np.array([total for _, total in totals]) / self.n_subjects
