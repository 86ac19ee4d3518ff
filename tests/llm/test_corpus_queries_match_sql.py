import duckdb
import pytest

from tillcast.llm import queries, sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.phrase_collocations, sql.PHRASE_COLLOCATIONS),
    ],
    ids=["contamination", "passages", "collocations"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(statement)
        actual_df = query(spark, str(data_dir))
        assert actual_df.columns == expected.columns
        assert sorted(actual_df.collect()) == sorted(expected.fetchall())
