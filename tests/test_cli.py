"""The command line runs the daily refresh end to end in its own Spark process."""

import os
import subprocess
import sys
from pathlib import Path

from dailyflash.plans import jobs

REPO = Path(__file__).resolve().parents[1]


def test_refresh_command_writes_the_report(spark, sf001_dir, tmp_path):
    as_of = "2026-11-25 17:30:00"
    done = subprocess.run(
        [sys.executable, "-m", "dailyflash", "--master", "local[2]", "--conf", "spark.sql.shuffle.partitions=4",
         "refresh", "--source-dir", sf001_dir, "--as-of", as_of, "--table", "flash_report_item"],
        cwd=tmp_path, env={**os.environ, "PYTHONPATH": str(REPO)}, capture_output=True, text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    expected = jobs.flash_report_item(spark, sf001_dir, as_of).count()
    assert f"flash_report_item: {expected} rows" in done.stdout
