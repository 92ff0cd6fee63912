"""Tests for streaming and incremental jobs with out-of-order data, restarts and replays."""

import random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.plans import incremental
from halfstar.queries import live, live_sql
from halfstar.storage import files, versions
from halfstar.storage.versions import require_latest_version
from halfstar.streaming import runner
from tests import datasets
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


class IncrementalSource:
    """Writes the edge-case tables, delivering one as three files of randomly ordered rows."""

    def __init__(self, base_dir, name):
        tables = datasets.make_edge_case_tables()
        self.name, self.rows = name, tables.pop(name)
        random.Random(0).shuffle(self.rows)
        self.data_dir = str(base_dir / "in")
        self.out_dir = str(base_dir / "out")
        self.inbox = base_dir / "in" / f"{name}.parquet"
        self.inbox.mkdir(parents=True)
        for table_name, rows in tables.items():
            pq.write_table(
                datasets.to_arrow_table(table_name, rows),
                base_dir / "in" / f"{table_name}.parquet",
            )

    def deliver(self, part):
        table = datasets.to_arrow_table(self.name, self.rows[part::3])
        pq.write_table(table, self.inbox / f"part-{part}.parquet")


def fail_after(func):
    def wrapper(*args):
        func(*args)
        raise InterruptedError

    return wrapper


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (live.stream_weekly_rating, live_sql.STREAM_WEEKLY_RATING),
        (live.stream_item_profile, live_sql.STREAM_ITEM_PROFILE),
        (live.stream_score_feed, live_sql.STREAM_SCORE_FEED),
        (live.stream_error_monitor, live_sql.STREAM_ERROR_MONITOR),
    ],
    ids=["weeks", "movies", "scores", "errors"],
)
def test_replayed_batch_is_counted_exactly_once(
    spark, odd, tmp_path, monkeypatch, query, sql
):
    source = IncrementalSource(tmp_path, "rating_feed")
    source.deliver(0)
    query(spark, source.data_dir, source.out_dir)
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", fail_after(files.create_text))
        query(spark, source.data_dir, source.out_dir)
    source.deliver(2)
    assert_same_rows(query(spark, source.data_dir, source.out_dir), run_sql(odd, sql))


def test_line_ingest_resumes_with_new_files(spark, odd, tmp_path):
    source = IncrementalSource(tmp_path, "rating_lines")
    for part in range(3):
        source.deliver(part)
        totals_df = live.stream_ingest_rating_lines(
            spark, source.data_dir, source.out_dir
        )
    assert_same_rows(totals_df, run_sql(odd, live_sql.STREAM_INGEST_RATING_LINES))


def test_incremental_merge_matches_sql_and_is_idempotent(spark, odd, tmp_path):
    source = IncrementalSource(tmp_path, "rating_feed")
    for part in range(3):
        source.deliver(part)
        incremental_df = live.merge_rating_feed(spark, source.data_dir, source.out_dir)
    rerun_df = live.merge_rating_feed(spark, source.data_dir, source.out_dir)
    stored_df = incremental.current_ratings_table(spark, source.out_dir).read()
    for df in (incremental_df, rerun_df, stored_df):
        assert_same_rows(df, run_sql(odd, live_sql.MERGE_RATING_FEED))


def test_file_operations_per_batch_stay_constant(spark, tmp_path, monkeypatch):
    files_spy, call_counts = Mock(wraps=files), []
    monkeypatch.setattr(versions, "files", files_spy)
    sink = runner.make_idempotent_sink(
        str(tmp_path), lambda df, _, writer: writer.write("rows", df)
    )
    for batch_id in range(5):
        files_spy.reset_mock()
        sink(spark.range(1), batch_id)
        assert (
            runner.read_committed_batches(
                spark, str(tmp_path), "rows", "id long"
            ).count()
            == batch_id + 1
        )
        call_counts.append(
            (len(files_spy.mock_calls), files_spy.names_descending.call_count)
        )
    assert set(call_counts[1:]) == {(call_counts[1][0], 0)}


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    def write_batch(df, _, writer):
        writer.write("rows", df)

    for batch_id in range(2):
        batch_df = spark.range(batch_id, batch_id + 1)
        with pytest.raises(InterruptedError):
            runner.make_idempotent_sink(str(tmp_path), fail_after(write_batch))(
                batch_df, batch_id
            )
        assert (
            runner.read_committed_batches(
                spark, str(tmp_path), "rows", "id long"
            ).count()
            == batch_id
        )
        runner.make_idempotent_sink(str(tmp_path), write_batch)(batch_df, batch_id)
    assert collect_sorted_rows(
        runner.read_committed_batches(spark, str(tmp_path), "rows", "id long")
    ) == [(0,), (1,)]


def test_incremental_refresh_matches_full_fit_and_is_idempotent(spark, odd, tmp_path):
    source = IncrementalSource(tmp_path, "rating_feed")
    for part in range(3):
        source.deliver(part)
        live.refresh_biases(spark, source.data_dir, source.out_dir)
    version = require_latest_version(spark, source.out_dir)
    rerun_df = live.refresh_biases(spark, source.data_dir, source.out_dir)
    assert require_latest_version(spark, source.out_dir) == version
    assert_same_rows(rerun_df, run_sql(odd, live_sql.REFRESH_BIASES))
