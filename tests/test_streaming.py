"""Tests for streaming query restart and recovery. All posts and sales are synthetic."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from foldwise.plans.houses import table as house_table
from foldwise.plans.houses.streams import stream_monthly_error, track_monthly_error
from foldwise.plans.tweets.streams import (
    count_stream_terms,
    classify_post_stream,
    score_post_stream,
    stream_scoring,
    stream_tuned_labels,
)
from foldwise.plans.tweets.table import NEW_TWEETS, TWEETS
from foldwise.streaming.upserts import ROCKSDB_PROVIDER, UpsertTable
from tests import made_up_tables


def inject_failure_after_next_write(monkeypatch):
    """Fail the stream after a micro-batch is written but before it is committed to the checkpoint."""
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(self, updates_df, batch_id):
        original_upsert(self, updates_df, batch_id)
        monkeypatch.undo()
        raise RuntimeError("stopped")

    monkeypatch.setattr(UpsertTable, "upsert", upsert_then_fail)
    return pytest.raises(StreamingQueryException, match="stopped")


def test_read_returns_latest_committed_row_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key string, n int", ["key"])
    assert table.read().count() == 0
    for batch_id, rows in {
        2: [("a", 1), ("b", 1)],
        10: [("a", 2)],
        11: [("b", 9)],
    }.items():
        table.upsert(spark.createDataFrame(rows, table.schema), batch_id)
    (tmp_path / "changes" / "11" / "_SUCCESS").unlink()
    assert sorted(table.read().collect()) == [("a", 2), ("b", 1)]


def test_snapshot_supersedes_older_batches_even_when_replayed(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, n int", ["key"], batches_per_snapshot=2
    )
    for batch_id, key in [(0, "a"), (1, "b"), (2, "b"), (2, "b"), (3, "c")]:
        table.upsert(spark.createDataFrame([(key, batch_id)], table.schema), batch_id)
    assert sorted(table.read().collect()) == [("a", 0), ("b", 2), ("c", 3)]
    assert {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()} == {
        ("snapshots", "2"),
        ("changes", "3"),
    }


def test_vocabulary_counts_posts_exactly_once_despite_duplicates_and_failure(
    spark, tmp_path, monkeypatch
):
    def write_posts(name, *posts):
        made_up_tables.write(
            tmp_path / "in",
            TWEETS,
            [dict(zip(("id", "text", "target"), post)) for post in posts],
            name,
        )

    def run_term_count_stream():
        return sorted(
            count_stream_terms(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
        )

    write_posts(
        "first",
        (1, "Fires, fire!", 1),
        (1, "Fires, fire!", 1),
        (2, "a storm", 0),
        (3, "fire", None),
    )
    assert run_term_count_stream() == [("fire", 1, 2), ("storm", 1, 1)]
    write_posts("second", (1, "Fires, fire!", 1), (4, "Fires, fire!", 0), (5, "", 1))
    with inject_failure_after_next_write(monkeypatch):
        run_term_count_stream()
    assert run_term_count_stream() == [("fire", 2, 4), ("storm", 1, 1)]
    assert (
        ROCKSDB_PROVIDER in (tmp_path / "out/vocabulary/progress/offsets/0").read_text()
    )


@pytest.mark.parametrize(
    "query, table, make_rows",
    [
        (stream_monthly_error, house_table.HOUSES, made_up_tables.houses),
        (stream_scoring, TWEETS, made_up_tables.tweets),
    ],
)
def test_restarted_stream_reuses_saved_model(spark, tmp_path, query, table, make_rows):
    made_up_tables.write(tmp_path, NEW_TWEETS, [{"id": 1, "text": "storm"}])
    model_files = []
    for run_index in range(2):
        rows = make_rows(np.random.default_rng(run_index), 60)
        made_up_tables.write(table.path(tmp_path), table, rows, f"part{run_index}")
        query(spark, str(tmp_path), f"{tmp_path}/out")
        model_files.append(sorted((tmp_path / "out/model").rglob("*.parquet")))
    assert model_files[0] and model_files[0] == model_files[1]
