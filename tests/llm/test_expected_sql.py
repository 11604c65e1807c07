"""Compare queries that have exact results against their DuckDB reference SQL."""

import duckdb
import pytest

from clicksieve.llm import near_duplicates, repeats, top_k
from tests.build import require_data_folder
from tests.compare import assert_rows

STATEMENTS = {
    repeats.repeat_removal_report: repeats.REPEAT_REMOVAL_SQL,
    near_duplicates.near_duplicate_components: near_duplicates.NEAR_DUPLICATE_COMPONENTS_SQL,
    top_k.nearest_embeddings: top_k.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, query):
    folder = require_data_folder("sf0.001")
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    result = query(spark, folder)
    expected = connection.sql(STATEMENTS[query])
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
