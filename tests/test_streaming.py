"""Test that streaming jobs match a single batch job after multiple micro-batches, a failure and a replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from creditloom.models.queries import read_training_tables
from creditloom.months import DEFAULT_MONTHS
from creditloom.sources import keyed
from creditloom.sources.catalog import read_table, stream_table
from creditloom.sources.stores import PartitionedTable, Table
from creditloom.streaming import customers, deliveries, ledger, postings, scores
from tests.support import assert_matches_sql, data_files

NUM_PARTS = 3


class StreamFeeder:
    """Write the edge-case tables to a streaming source directory, one part file at a time."""

    def __init__(self, spark, data_dir: str, inbox: Path) -> None:
        self.spark = spark
        self.tables = data_dir
        self.inbox = inbox

    def stream(self, table: str, part: int):
        """Write the given part of the table to its source directory and return the streaming DataFrame."""
        arrow_table = pq.read_table(f"{self.tables}/{table}.parquet")
        source_dir = self.inbox / f"{table}.parquet"
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table[part::NUM_PARTS], source_dir / f"part-{part}.parquet"
        )
        return stream_table(
            self.spark,
            str(self.inbox),
            table,
            read_table(self.spark, self.tables, table).schema,
        )


@pytest.fixture
def feed(spark, odd_dir, tmp_path) -> StreamFeeder:
    return StreamFeeder(spark, odd_dir, tmp_path / "inbox")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def run_in_parts(monkeypatch, out):
    """Return a runner that restarts a job for each part. The second run fails after writing, forcing a batch replay.

    Later batches must not rewrite any file that the first batch wrote to a partition directory.
    """

    def run(create_job, writer_class=PartitionedTable, write_method: str = "append"):
        original_write = getattr(writer_class, write_method)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("stopped after writing")

        create_job(0).catch_up()
        first_batch_files = {
            path for path in data_files(out) if "=" in path.parent.name
        }
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after writing"
        ):
            patch.setattr(writer_class, write_method, write_then_fail)
            create_job(1).catch_up()
        result = create_job(2).catch_up()
        assert first_batch_files <= data_files(out)
        return result

    return run


def test_deduplicates_postings(feed, out, odd_dir, run_in_parts):
    def create_job(part: int):
        return postings.deduplicate_posting_stream(
            feed.stream("loan_ledger", part), out
        )

    assert_matches_sql(
        run_in_parts(create_job, write_method="replace_folder"),
        "stream_ledger_dedup",
        odd_dir,
    )


def test_labels(feed, out, odd_dir, run_in_parts):
    result = run_in_parts(
        lambda part: ledger.labels(
            feed.stream("loan_ledger", part), out, DEFAULT_MONTHS
        )
    )
    assert_matches_sql(result, "stream_label_store", odd_dir)


def test_trailing_windows(feed, out, odd_dir, run_in_parts):
    result = run_in_parts(
        lambda part: postings.trailing_windows(
            feed.stream("loan_ledger", part), out, DEFAULT_MONTHS
        )
    )
    assert_matches_sql(result, "stream_trailing_windows", odd_dir)


def test_default_watchlist(spark, feed, out, odd_dir, run_in_parts):
    result = run_in_parts(
        lambda part: ledger.default_watchlist(feed.stream("loan_ledger", part), out)
    )
    assert_matches_sql(result, "stream_default_watchlist", odd_dir)
    assert list(Path(out, "_progress", "state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_latest_affordability(feed, out, odd_dir, run_in_parts):
    result = run_in_parts(
        lambda part: customers.latest_affordability(
            feed.stream("customer_financials", part), out
        )
    )
    assert_matches_sql(result, "stream_latest_affordability", odd_dir)


def test_monthly_visits(feed, out, odd_dir, run_in_parts):
    result = run_in_parts(
        lambda part: customers.monthly_visits(
            feed.stream("clickstream", part), out, DEFAULT_MONTHS
        )
    )
    assert_matches_sql(result, "stream_click_monthly", odd_dir)


def test_file_ingest(feed, out, odd_dir, run_in_parts):
    def create_job(part: int):
        return deliveries.ingest_files(feed.stream("csv_drops", part), out)

    assert_matches_sql(
        run_in_parts(create_job, write_method="replace_folder"),
        "stream_csv_ingest",
        odd_dir,
    )


def test_outcome_metrics(feed, out, odd_dir, run_in_parts):
    def create_job(part: int):
        return scores.outcome_metrics(
            feed.stream("past_scores", part), feed.stream("loan_outcomes", part), out
        )

    assert_matches_sql(
        run_in_parts(create_job, Table, "replace"),
        "stream_score_outcome_metrics",
        odd_dir,
    )


def test_matched_scores_and_labels_are_evicted_from_pending_state(
    spark, feed, out, odd_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 1)
    monkeypatch.setattr(keyed, "_MOST_WRITES", 2)
    for part in range(NUM_PARTS):
        streams = feed.stream("past_scores", part), feed.stream(
            "loan_outcomes", NUM_PARTS - 1 - part
        )
        result = scores.outcome_metrics(*streams, out).catch_up()
    assert_matches_sql(result, "stream_score_outcome_metrics", odd_dir)
    earlier_pending_df = spark.read.parquet(f"{out}/waiting").filter(
        f"_batch < {NUM_PARTS - 1}"
    )
    assert earlier_pending_df.count() > 0 and earlier_pending_df.dropna().isEmpty()
