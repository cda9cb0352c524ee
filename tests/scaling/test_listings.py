"""Test that ingesting many small archives does not inflate the task count."""

from jobloom import folder_jobs
from tests.support import write_files, zip_bytes


def test_served_stream_tasks_per_stage_do_not_scale_with_folder_count(
    spark, tmp_path, measure
):
    feeds = {
        "job_postings.csv": "job_title",
        "job_skills.csv": "job_skills",
        "job_summary.csv": "job_summary",
    }
    archives = {
        f"{link}/delivery.zip": zip_bytes(
            *(
                (name, f"job_link,{column}\n{link},x\n")
                for name, column in feeds.items()
            )
        )
        for link in range(200)
    }
    input_dir = write_files(tmp_path / "zips", archives)
    job_run = measure(
        lambda: folder_jobs.stream_served_table(
            spark, input_dir, "many_folders", str(tmp_path / "stream")
        )
    )
    assert sorted(int(row[0]) for row in job_run.result) == [*range(200)]
    assert job_run.widest_stage < len(archives) / 2
