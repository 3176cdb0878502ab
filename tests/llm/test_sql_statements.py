"""Corpus queries with a DuckDB SQL statement return what the statement states."""

import pytest

from conftest import assert_same_rows, data_dir
from userlake.llm import plans

duckdb = pytest.importorskip("duckdb")

QUERIES = {"filled_documents": plans.filled_documents, "source_divergence": plans.divergence_of_sources}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_its_sql(spark, name, scale):
    folder = data_dir() / scale
    if not folder.exists():
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    got, want = QUERIES[name](spark, str(folder)).collect(), con.execute(plans.load_sql(name)).fetchall()
    assert got and set(map(tuple, got)) == set(want)
    assert_same_rows(got, want)
