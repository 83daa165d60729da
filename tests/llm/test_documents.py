"""Test that semi and anti joins by key are exact and shuffle little beyond the matching rows."""

import pytest

from mobility_mart.llm import documents as selection
from mobility_mart.llm.documents import semi_join_keys, row_key, anti_join_keys
from mobility_mart.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.costs import measured_work
from tests.llm.corpus import documents


@pytest.mark.parametrize("most_cells, most_shuffled", [(1_000, 400), (1, 5_200)])
def test_key_joins_are_exact_below_and_above_filter_capacity(
    spark, no_broadcast, monkeypatch, most_cells, most_shuffled
):
    monkeypatch.setattr(selection, "_MOST_CELLS", most_cells)
    rows = [(None, None), *[(i // 2, f"text {i}") for i in range(5_000)]]
    docs_df = materialize(documents(spark, rows), "test")
    subset_df = documents(spark, rows[:100])
    keys_df = materialize(subset_df.select(row_key(subset_df)), "test")
    with measured_work(spark) as metrics:
        unmatched = collect_rows(
            anti_join_keys(docs_df, row_key(docs_df), keys_df), "doc_id", "text"
        )
    assert_same_rows(unmatched, rows[100:])
    assert metrics.shuffled <= most_shuffled
    assert_same_rows(
        collect_rows(
            semi_join_keys(docs_df, row_key(docs_df), keys_df), "doc_id", "text"
        ),
        rows[:100],
    )
