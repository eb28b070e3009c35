"""Test that corpus jobs run from the CLI and match their DuckDB reference queries."""

import duckdb

from ledgerloom.llm import jobs
from ledgerloom.llm.__main__ import main
from ledgerloom.plans.statements import statement_for
from ledgerloom.sources.tables import table_path
from tests.support import values


def test_cli_output_matches_reference_query(spark, corpus_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["deduplicated_lines", "--data", corpus_dir, "--result", output_path])
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(corpus_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(statement_for(jobs.deduplicated_lines)).fetchall()
    assert values(spark.read.parquet(output_path)) == sorted(expected)
