"""The command line lists analyses and runs one."""

from __future__ import annotations

import subprocess
import sys


def test_list_names_every_analysis():
    out = subprocess.run([sys.executable, "-m", "shoplens", "list"], capture_output=True, text=True, check=True).stdout
    names = set(out.split())
    assert {"funnel_metrics", "nightly_refresh", "streaming_sessions", "ab_test_report"} <= names


def test_query_writes_parquet(data_dir, tmp_path):
    target = tmp_path / "overall"
    subprocess.run(
        [sys.executable, "-m", "shoplens", "query", "funnel_overall", f"{data_dir}/sf0.001", "--out", str(target)],
        capture_output=True, text=True, check=True, timeout=600,
    )
    assert any(p.suffix == ".parquet" for p in target.iterdir())
