"""Check that streams match batch results across arrival orders, batch sizes, restarts and crashes."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortlens.cards.expected_sql import YEARLY_TOTALS
from cohortlens.cards.queries import streamed_year_totals
from cohortlens.cards.stream import maintain_yearly_totals
from cohortlens.churn.expected_sql import STREAMED_CURVE
from cohortlens.churn.stream import maintain_curve
from cohortlens.courses.expected_sql import STREAMED_MATCHES
from cohortlens.courses.stream import publish_matches
from cohortlens.flights.expected_sql import STREAMED_ROUTING
from cohortlens.flights.stream import route_lines
from cohortlens.health.expected_sql import STREAMED_PROFILE
from cohortlens.health.stream import maintain_profile
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.storage import get_checkpoint_dir
from cohortlens.retail.expected_sql import HOURLY_ORDERS
from cohortlens.retail.queries import streamed_hourly_orders
from cohortlens.retail.stream import maintain_hourly_orders
from cohortlens.sources.csv_files import write_csv
from cohortlens.sources.tables import load
from cohortlens.streaming.feeds import STATE_STORE_SETTING, FileStreamSource
from cohortlens.streaming.tables import BatchTable
from tests.helpers import assert_matches_sql, assert_same_rows, settings

STREAMS = {
    "flight_lines": (route_lines, STREAMED_ROUTING),
    "courses": (publish_matches, STREAMED_MATCHES),
    "card_yearmonth": (maintain_yearly_totals, YEARLY_TOTALS),
    "health_indicators": (maintain_profile, STREAMED_PROFILE),
    "retail_lines": (maintain_hourly_orders, HOURLY_ORDERS),
    "churn_accounts": (maintain_curve, STREAMED_CURVE),
}


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("table", STREAMS)
def test_stream_recovers_from_crash_without_loss_or_duplicates(
    spark, awkward, tmp_path, table
):
    run_stream, expected_sql = STREAMS[table]
    if run_stream is publish_matches:
        run_stream = partial(
            run_stream, instructors=load(spark, awkward, "instructors")
        )
        shutil.copytree(
            f"{awkward}/instructors.parquet", tmp_path / "instructors.parquet"
        )
    input_dir = tmp_path / f"{table}.parquet"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    first_file, *remaining_files = sorted(Path(awkward, f"{table}.parquet").iterdir())

    for new_files in ([first_file], remaining_files):
        for file in new_files:
            shutil.copy(file, input_dir)
        result_df = run_stream(
            spark,
            FileStreamSource(str(input_dir), files_per_batch=1),
            output=str(output_dir),
        )
        assert_matches_sql(result_df, expected_sql, str(tmp_path))
        delete_last_commit(output_dir)


def test_stream_reads_csv_files(spark, awkward, tmp_path):
    write_csv(load(spark, awkward, "health_indicators"), f"{tmp_path}/inbox")
    profile_df = maintain_profile(
        spark, FileStreamSource(f"{tmp_path}/inbox", "csv"), f"{tmp_path}/output"
    )
    assert_matches_sql(profile_df, STREAMED_PROFILE, awkward)


def test_unclosed_quote_corrupts_one_line_or_fails_multiline_stream(spark, tmp_path):
    # Synthetic bills with reordered columns and one malformed line.
    bills_path = tmp_path / "bills.csv"
    bills_path.write_text(
        'Consumption,YearMonth,CustomerID\n1,"201301,7\n' + "2,201301,7\n" * 9999
    )
    totals_df = maintain_yearly_totals(
        spark, FileStreamSource(str(bills_path), "csv"), f"{tmp_path}/by-line"
    )
    assert_same_rows(totals_df, [(7, 2013, 9999, 19998.0), (None, 2013, 1, 1.0)])
    multiline_source = FileStreamSource(str(bills_path), "csv", multiline=True)
    with pytest.raises(StreamingQueryException, match="never closed"):
        maintain_yearly_totals(spark, multiline_source, f"{tmp_path}/across")
    bills_path.write_text(
        '\ufeffNote,Consumption,YearMonth,CustomerID\n"two\nlines",2,201301,7\n'
    )
    totals_df = maintain_yearly_totals(spark, multiline_source, f"{tmp_path}/ok")
    assert_same_rows(totals_df, [(7, 2013, 1, 2.0)])


@pytest.mark.parametrize("query", [streamed_hourly_orders, streamed_year_totals])
def test_unbounded_state_uses_rocksdb_state_store(spark, tiny, query):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_offset_files = set(checkpoint_dir.glob("*/checkpoint/offsets/0"))
    query(spark, tiny)
    [offset_file] = (
        set(checkpoint_dir.glob("*/checkpoint/offsets/0")) - existing_offset_files
    )
    assert "RocksDBStateStoreProvider" in offset_file.read_text()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_stream_session_copies_callers_config(spark, tiny):
    with settings(spark, {"spark.sql.shuffle.partitions": 77}):
        stream_df = FileStreamSource(f"{tiny}/courses.parquet").read(spark, "id bigint")
    assert stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "77"


@pytest.mark.parametrize(("stream", "rows"), [(maintain_curve, 0), (route_lines, 4)])
def test_stream_handles_empty_input_dir(spark, tmp_path, stream, rows):
    (tmp_path / "inbox").mkdir()
    assert (
        stream(
            spark, FileStreamSource(f"{tmp_path}/inbox"), f"{tmp_path}/output"
        ).count()
        == rows
    )


def test_small_state_uses_few_partitions_without_changing_session_config(
    spark, tiny, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": 500}):
        maintain_curve(
            spark, FileStreamSource(f"{tiny}/churn_accounts.parquet"), str(tmp_path)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4


def test_upserts_are_idempotent_and_compacted(spark, tmp_path):
    schema = "k int, v int"
    table = BatchTable(spark, str(tmp_path), schema, ["k"], compact_every=3)
    expected = {}
    for batch_id in range(5):
        changes = {None: batch_id, batch_id // 2: batch_id}
        expected |= changes
        for _ in range(2):
            table.upsert(create_literal_df(spark, changes.items(), schema), batch_id)
        assert_same_rows(table.read(), expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_appends_are_idempotent_and_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", compact_every=2)
    for batch_id in range(7):
        for _ in range(2):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert_same_rows(table.read(), zip(range(batch_id + 1)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_read_skips_uncommitted_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2), 0)
    table.replace(spark.range(5), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.read().count() == 2
