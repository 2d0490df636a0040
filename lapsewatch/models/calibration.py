"""Calibrate the rule-based loss score against observed lapse rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapsewatch.operators.evaluation import outcome_counts
from lapsewatch.sources.scratch import checkpoint


def calibrate(cases: DataFrame) -> DataFrame:
    """Estimate ``p_lapse`` per distinct ``loss_milli`` with isotonic (non-decreasing) regression.

    Fitting per-score lapse rates weighted by case count is equivalent to fitting individual cases.
    """
    counts = checkpoint(outcome_counts(cases, "loss_milli"))
    if counts.isEmpty():
        return counts.withColumn("p_lapse", lit(0.0))
    lapse_rates = counts.withColumns(
        {
            "loss": col("loss_milli").cast("double"),
            "rate": col("n_lapsed") / col("n_cases"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="loss",
        labelCol="rate",
        weightCol="n_cases",
        predictionCol="p_lapse",
    )
    return regression.fit(lapse_rates).transform(lapse_rates).drop("loss", "rate")
