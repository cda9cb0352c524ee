"""Tests for what the data quality checks flag and persist. All invalid rows are synthetic."""

from datetime import date, timedelta

from jobloom.quality import jobs as quality
from tests.support import assert_same_rows, collect_rows, write_tables


def test_invalid_rows_are_quarantined_with_raw_values(spark, tmp_path):
    valid_row = {
        "job_link": "a",
        "last_processed_time": "2024-01-21 23:30:00-05:00",
        "first_seen": "2024-01-20",
    }
    valid_row |= {"got_summary": "t", "got_ner": "f", "is_being_worked": "f"}
    data_dir = write_tables(
        tmp_path,
        postings=[
            valid_row,
            valid_row | {"first_seen": "2024-02-30", "got_ner": "yes"},
        ],
    )
    quality.validate_postings(spark, data_dir, str(tmp_path / "checked"))
    valid, quarantined = (
        spark.read.parquet(f"{tmp_path}/checked/status={name}")
        for name in ("good", "quarantined")
    )
    assert collect_rows(valid.select("first_seen_date", "got_ner", "raw")) == [
        (date(2024, 1, 20), False, None)
    ]
    error_details = quarantined.select("problems", "raw.first_seen", "raw.got_ner")
    assert collect_rows(error_details) == [("date,flag", "2024-02-30", "yes")]


def test_scrape_outages_flags_empty_weekday_but_not_low_volume_weekend(spark, tmp_path):
    outage_date = date(2024, 1, 10)
    postings = [
        {
            "job_link": f"{day}/{i}",
            "search_country": "North",
            "first_seen": day.isoformat(),
        }
        for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(21))
        for i in range(0 if day == outage_date else 40 if day.weekday() < 5 else 6)
    ]
    result = quality.scrape_outages(spark, write_tables(tmp_path, postings=postings))
    assert collect_rows(result) == [("North", outage_date, 0, 40)]


def test_pay_is_corrected_only_when_swapping_units_makes_it_plausible(spark, tmp_path):
    summaries = {
        "wage": "$20 per year",
        "salary": "$60,000 per hour",
        "fine": "$20 per hour",
        "odd": "$900 per hour",
    }
    result = quality.pay_unit_errors(
        spark, write_tables(tmp_path, posting_summaries=summaries.items())
    )
    assert_same_rows(
        result.select("job_link", "corrected_pay"),
        [("wage", 41_600.0), ("salary", 60_000.0)],
    )
