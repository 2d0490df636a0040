"""Full-table queries for the corpus operators. Each takes a session and the table directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    nvl,
    regexp_replace,
    sha2,
    size,
    trim,
)

from lapsewatch.llm.bpe import ByteLevelBpe
from lapsewatch.llm.decontamination import with_contamination
from lapsewatch.llm.embedding_dedup import near_duplicate_vectors
from lapsewatch.llm.language_id import fit_language_filters, with_language
from lapsewatch.llm.quality import fit_quality_model, with_quality
from lapsewatch.llm.rule_ensemble import RuleEnsemble
from lapsewatch.llm.simhash import near_duplicate_groups
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.tables import is_held_out, read_table
from lapsewatch.llm.token_counts import length_histogram, length_profile
from lapsewatch.llm.url_filter import apply_url_rules
from lapsewatch.llm.warc_reader import read_archives, with_originals
from lapsewatch.llm.warc_writer import write_archives
from lapsewatch.sources.scratch import checkpoint, temporary_workspace

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_LIMITS = [2**power for power in range(7, 18)]
QUANTILES = [0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1]
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    with temporary_workspace(spark, "archives") as workspace:
        write_archives(
            read_table(spark, sf_dir, "pages"), workspace / "warc", datetime.now(UTC)
        )
        records = read_archives(spark, workspace / "warc").withColumns(
            {
                "page_id": col("fields")["page-id"].cast("bigint"),
                "payload_bytes": length("payload").cast("bigint"),
            }
        )
        records = checkpoint(records.drop("archive", "url", "fields", "payload"))
    return with_originals(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "n_segments",
        "problem",
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.95 and keep the first of each cluster."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(docs, max_distance=3, shingle_words=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its URL. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_table(spark, sf_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a hash of the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace(nvl("text", lit("")), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs, window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit language filters on the two-thirds training split and predict on all documents."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out())
    filters = fit_language_filters(docs.where("NOT held_out"))
    return with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_length_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile document token counts, with totals, quantiles and truncation per context limit."""
    histogram = length_histogram(
        read_table(spark, sf_dir, "documents"), load_corpus_tokenizer()
    )
    return length_profile(histogram, CONTEXT_LIMITS, QUANTILES)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, either verbatim or re-parameterised."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_contamination(docs, read_table(spark, sf_dir, "benchmark")).drop("text")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded text."""
    tokens = load_corpus_tokenizer().round_trip("text").alias("tokens")
    token_ids = array_join(col("tokens.ids").cast("array<string>"), ",")
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", tokens)
        .select(
            "doc_id",
            size("tokens.ids").cast("bigint").alias("n_tokens"),
            sha2(token_ids, 256).alias("ids_sha256"),
            sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the quality model on two thirds of the labels and score all documents."""
    model = fit_corpus_quality_model(spark, sf_dir)
    scored = with_quality(read_table(spark, sf_dir, "documents"), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def load_corpus_tokenizer() -> ByteLevelBpe:
    return ByteLevelBpe.from_rank_file(VOCABULARY)


def fit_corpus_quality_model(spark: SparkSession, sf_dir: str) -> RuleEnsemble:
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, sf_dir, "documents"), train_labels)
