"""Every query on documents gives one row for each row of an odd table and of an empty one."""

import pytest
from pyspark.sql import functions as F

from rowferry.llm import queries
from rowferry.session import run_concurrently
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import count_rows_by_value

QUERIES = [
    queries.raked_mixture,
    queries.syncmer_fingerprints,
    queries.bpe_tokens,
    queries.quality_outliers,
    queries.repeated_passages,
    queries.language_mixtures,
    queries.context_mixing_scores,
    queries.jaccard_components,
]
CONFLICTING_COLUMNS = (
    "topic rate ids kept removed held_out score n_tokens digest count block".split()
)

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(1, 60), None, "web")] * 2,
    (20, generate_text(2, 60), "xx", None),
    (-(2**63), generate_text(3, 80_000), "xx", "web"),
    (None, generate_text(1, 60), "xx", "web"),
    (None, None, None, None),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_each_row_has_one_result(spark, tmp_path, rows):
    docs = create_documents_df(spark, rows, CONFLICTING_COLUMNS).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))

    def ids_of(query):
        return count_rows_by_value(
            (row.doc_id,) for row in query(spark, str(tmp_path)).collect()
        )

    for query, ids in zip(QUERIES, run_concurrently(spark, ids_of, QUERIES)):
        assert ids == count_rows_by_value(row[:1] for row in rows), query.__name__
