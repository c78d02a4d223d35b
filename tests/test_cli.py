"""The command-line runner writes a job's result."""

from __future__ import annotations

from dinewise.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "rating_per_year" in names and "build_warehouse" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_to_parquet_and_csv(spark, root, scratch):
    main(["top_per_city", f"{root}/sf0.001", f"{scratch}/top"])
    main(["elite_split", f"{root}/sf0.001", f"{scratch}/elite", "--format", "csv"])
    assert spark.read.parquet(f"{scratch}/top").count() > 0
    assert spark.read.option("header", "true").csv(f"{scratch}/elite").columns == [
        "elite_member", "non_elite_member"]
