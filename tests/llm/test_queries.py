"""Test that each built-in query returns one row per input row, even when its non-ID input columns are all null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hindscore.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMNS

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
}

QUERIES = [
    queries.document_quality,
    queries.personal_data,
    queries.benchmark_overlap,
    queries.duplicate_classes,
    queries.page_texts,
    queries.rule_verdicts,
    queries.repeated_passages,
    queries.mixture_plan,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_handles_all_null_columns_and_conflicting_column_names(spark, tmp_path, query):
    for table_name, (id_col, *other_cols) in COLUMNS.items():
        extra_cols = dict.fromkeys(
            [*CONFLICTING_COLUMNS, "target", "weight", "count", "payload", "good"],
            ["extra"] * 3,
        )
        table = pa.table(
            {id_col: [1, 2, 3], **dict.fromkeys(other_cols, pa.nulls(3)), **extra_cols}
        )
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    assert sorted(row[0] for row in query(spark, str(tmp_path)).collect()) == [1, 2, 3]
