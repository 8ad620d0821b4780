"""The command-line runner and the archive reader's filters."""

import os

from hirelens import __main__ as cli
from hirelens.sources import archive
from hirelens.sources.tables import Tables


def test_cli_finds_jobs_and_writes(spark, data_dir, tmp_path):
    assert cli.find_job("role_demand_daily") is not None
    assert cli.find_job("load_summary") is not None
    assert cli.find_job("Models") is None and cli.find_job("_store") is None
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "out")
    assert cli.main(["overview_metrics", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_archive_read_filters(spark, data_dir):
    lines = Tables(spark, os.path.join(data_dir, "sf0.01")).archive_lines
    everything = archive.archive_read(lines)
    first = lines.select("search_country", "search_role").first()
    segment = (first["search_country"], first["search_role"])
    picked = archive.archive_read(lines, segments=[segment]).collect()
    assert picked and all((r["search_country"], r["search_role"]) == segment for r in picked)
    window = archive.archive_read(lines, date_from="2026-07-01", date_to="2026-07-31").collect()
    assert all(str(r["extract_date"]).startswith("2026-07") for r in window)
    assert len(window) < everything.count()
