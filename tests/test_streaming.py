"""Tests that streaming output is independent of micro-batch boundaries, arrival order and failures."""

from datetime import timedelta

import pytest
from shelfrank.operators.catalog import build_product_catalog
from shelfrank.streaming import activity
from shelfrank.streaming.messages import read_messages
from tests.streams import write_input_batches
from tests.tables import START_TIME, arrow_table


def create_view_events(*minutes: float):
    rows = [
        (int(minute * 1000), START_TIME + timedelta(minutes=minute), 1, 1, "view")
        for minute in minutes
    ]
    return arrow_table("interactions", rows)


def test_late_event_merges_two_sessions(spark, tmp_path):
    def compute_session_sizes():
        sessions = activity.track_sessions(
            read_messages(spark, f"{tmp_path}/inbox"), f"{tmp_path}/out"
        )
        return [
            row.num_interactions for row in sessions.orderBy("session_start").collect()
        ]

    write_input_batches(tmp_path / "inbox", create_view_events(0, 60, 90.001))
    assert compute_session_sizes() == [1, 1, 1]
    write_input_batches(tmp_path / "inbox", create_view_events(30))
    assert compute_session_sizes() == [3, 1]


@pytest.mark.parametrize(
    "job", [activity.count_interactions, activity.tumbling_activity]
)
def test_late_events_are_never_dropped(spark, tmp_path, job):
    write_input_batches(
        tmp_path / "inbox",
        create_view_events(0, 6000),
        create_view_events(6001),
        create_view_events(1, 5990, 6000),
    )
    counts = job(read_messages(spark, f"{tmp_path}/inbox", 1), f"{tmp_path}/out")
    assert sum(row.num_interactions for row in counts.collect()) == 5


def test_micro_batch_writes_only_changed_sessions(spark, tmp_path):
    write_input_batches(
        tmp_path / "inbox",
        create_view_events(*range(0, 2000, 100)),
        create_view_events(510),
    )
    assert (
        activity.track_sessions(
            read_messages(spark, f"{tmp_path}/inbox", 1), f"{tmp_path}/out"
        ).count()
        == 20
    )
    assert (
        spark.read.parquet(
            *map(str, tmp_path.glob("out/table/*/*/version=1/*"))
        ).count()
        == 1
    )
