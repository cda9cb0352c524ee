"""Scan cost and join semantics of incremental wide table updates."""

from jobloom.sources.batch_log import FULL_SCAN_KEY_THRESHOLD, BatchLog
from jobloom.sources.raw_tables import FEED_TABLES, SCHEMAS
from jobloom.streaming import runtime, wide
from tests.support import assert_same_rows


def test_keys_spanning_all_buckets_are_read_once(spark, tmp_path, measure, large_scale):
    batch_log = BatchLog(spark, str(tmp_path), "id long", ["id"])
    n_keys = FULL_SCAN_KEY_THRESHOLD + 1
    batch_log.write(spark.range(-2, 2))
    lookup_keys = batch_log.write(spark.range(n_keys))
    with_key_count = measure(
        lambda: batch_log.matching(lookup_keys, n_keys).filter("batch = 0")
    )
    without_key_count = measure(
        lambda: batch_log.matching(lookup_keys).filter("batch = 0")
    )
    assert (
        sorted(with_key_count.result)
        == sorted(without_key_count.result)
        == [(0, 0), (1, 0)]
    )
    assert with_key_count.read_rows < without_key_count.read_rows - n_keys / 2


def test_null_keys_never_match_and_duplicate_keys_fan_out_across_batches(
    spark, tmp_path, large_scale
):
    feeds = [
        runtime.Inbox(spark, str(tmp_path / name), SCHEMAS[name])
        for name in FEED_TABLES
    ]
    for batch in [
        (["a", "b", None], ["a", "c", None], ["a", "c", None]),
        ("ac", "", ""),
        ("", "b", "abbd"),
    ]:
        for feed, links in zip(feeds, batch):
            feed.deliver(
                spark.createDataFrame(
                    [{"job_link": link} for link in links], feed.schema
                )
            )
        wide_df = wide.join_feeds(*feeds, str(tmp_path))
    assert_same_rows(wide_df.select("job_link"), zip("aaaabbc"))
