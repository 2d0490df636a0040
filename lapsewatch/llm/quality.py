"""Text quality classification using a sparse rule ensemble over document-level statistics.

Statistics and rules are both column expressions, so scoring needs no Python UDF and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    nvl,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from lapsewatch.functions.arrays import array_sum, bind, with_pushdown_barrier
from lapsewatch.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

MAX_EXAMPLES = 20_000
# Count duplicates within blocks of this many words or lines, so length alone does not inflate them.
REPEAT_BLOCK = 100
# ASCII punctuation that is rare in prose.
SYMBOLS = r"[#$%&*+<=>@\\^_|~{}\[\]]"


def text_statistics(text: Column | str) -> Column:
    """Compute text features as a struct of doubles, without relying on word lists.

    All features are 0 for null and empty texts.
    """
    text = nvl(text, lit(""))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def compute_duplicate_ratio(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(REPEAT_BLOCK))
        distinct_counts = transform(
            starts,
            lambda start: size(array_distinct(F.slice(values, start, REPEAT_BLOCK))),
        )
        return safe_divide(size(values) - array_sum(distinct_counts), size(values))

    def compute_statistics(split_text: Column) -> Column:
        words = split_text.words
        lines = split_text.lines
        n_words = size(split_text.words)
        adjacent_repeats = F.filter(
            words, lambda word, position: word == get(words, position - 1)
        )
        features = {
            "n_words": n_words,
            "chars_per_word": safe_divide(length(text), n_words),
            "words_per_line": safe_divide(n_words, size(lines)),
            "repeated_words": compute_duplicate_ratio(words),
            "repeated_lines": compute_duplicate_ratio(lines),
            "stuttered_words": safe_divide(size(adjacent_repeats), n_words),
            "symbols_per_word": safe_divide(regexp_count(text, lit(SYMBOLS)), n_words),
            "shouts_per_word": safe_divide(
                regexp_count(text, lit(r"[\p{Lu}!?]{2,}")), n_words
            ),
            "numbers_per_word": safe_divide(regexp_count(text, lit("[0-9]+")), n_words),
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    words = array_remove(split(text, r"\s+"), "").alias("words")
    lines = array_remove(split(text, "\n"), "").alias("lines")
    return bind(struct(words, lines), compute_statistics)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Fit the quality model on the documents labelled 1 (good) or 0 (bad) in ``labels``.

    Training uses the ``max_examples`` labelled documents with the lowest id hashes. Null ids, other
    label values and labels without a document are ignored. Duplicate rows count once, and a
    document with conflicting labels is treated as bad. With no labels, the model scores every text
    0.5.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    sampled_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled_labels), "id").select(
        "id",
        "label",
        with_pushdown_barrier(text_statistics("text")).alias("statistics"),
    )
    # The trees sample rows by position, so a fixed order makes the fit deterministic.
    return fit_rule_ensemble(
        examples.distinct().orderBy("id", "statistics").limit(max_examples)
    )


def with_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted`` (1 or 0) to each row.

    Scores at or above ``threshold`` predict 1. Null texts are scored as empty strings.
    """
    features = docs.withColumn(
        "score", with_pushdown_barrier(text_statistics(text_column))
    )
    scored = features.withColumn("score", model.probability("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
