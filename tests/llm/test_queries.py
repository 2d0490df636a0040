from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewatch.llm import queries, queries_sql
from tests.support import assert_close, arrow_to_records, rows, run_sql

SQL_BY_QUERY = {
    queries.embedding_near_duplicates: queries_sql.EMBEDDING_NEAR_DUPLICATES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}
QUERIES_WITHOUT_SQL = [
    queries.warc_round_trip,
    queries.simhash_near_duplicates,
    queries.predicted_languages,
    queries.token_length_profile,
    queries.benchmark_contamination,
    queries.token_round_trip,
    queries.quality_scores,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus, query):
    result_df = query(spark, corpus)
    expected = run_sql(corpus, SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    assert_close(rows(result_df), arrow_to_records(expected))


def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus):
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda query: rows(query(spark, empty_corpus)),
            [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL],
        )
    assert list(results) == [[]] * 10
