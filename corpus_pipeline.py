"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the directory of the corpus tables. All stages but
the last preserve their input columns. Null text is treated as empty, and empty input produces empty
output. The near-duplicate stage also drops rows with a null ID and keeps only one row per ID.

    spark-submit corpus_pipeline.py TABLES TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, max_by, nvl, struct, when

from lapsewatch.llm.bpe import with_tokens
from lapsewatch.llm.decontamination import with_contamination
from lapsewatch.llm.quality import with_quality
from lapsewatch.llm.queries import fit_corpus_quality_model, load_corpus_tokenizer
from lapsewatch.llm.simhash import near_duplicate_groups
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.tables import read_table
from lapsewatch.session import create_session
from lapsewatch.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted to be high quality by a classifier trained on the corpus labels."""
    scored = with_quality(_pack_columns(docs), fit_corpus_quality_model(spark, sf_dir))
    return _unpack_columns(scored.where("predicted = 1"), docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    groups = near_duplicate_groups(docs, max_distance=3, shingle_words=3)
    canonical_ids = groups.where("doc_id = component_id").select("doc_id")
    canonical_docs = _pack_columns(docs).join(canonical_ids, "doc_id", "left_semi")
    selected_row = max_by(struct("text", "others"), nvl("text", lit(""))).alias("row")
    return _unpack_columns(
        canonical_docs.groupBy("doc_id").agg(selected_row).select("row.*"), docs.columns
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and drop documents this empties."""
    deduped = remove_repeated_passages(_pack_columns(docs), window=50)
    if "n_chars" in docs.columns:
        n_chars = when(deduped.n_removed > 0, length("text")).otherwise(
            deduped.others.n_chars
        )
        deduped = deduped.withColumn(
            "others", deduped.others.withField("n_chars", n_chars)
        )
    return _unpack_columns(
        deduped.where("n_removed = 0 OR n_removed < n_words"), docs.columns
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = with_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged.where("NOT contaminated"), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``."""
    return with_tokens(docs, load_corpus_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into ``others`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    restored = (
        name if name == "text" else docs.others[name].alias(name) for name in columns
    )
    return docs.select(*restored)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(create_session(), arguments.tables).write.parquet(arguments.target)
