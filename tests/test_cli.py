import os
import subprocess
import sys
from pathlib import Path

import pytest

from tertulia.__main__ import resolve
from tertulia.plans.social import user_activity


def test_resolve_names_a_job():
    assert resolve("tertulia.plans.social:user_activity") is user_activity
    with pytest.raises(SystemExit):
        resolve("tertulia.plans.social")


def test_cli_writes_a_result(sf001, tmp_path):
    repo = Path(__file__).resolve().parents[1]
    out = tmp_path / "edges"
    env = {**os.environ, "PYTHONPATH": str(repo)}
    cmd = [sys.executable, "-m", "tertulia", "tertulia.plans.network:retweet_edges", sf001, "--out", str(out),
           "--master", "local[2]"]
    subprocess.run(cmd, check=True, env=env, timeout=600, capture_output=True)
    assert any(p.suffix == ".parquet" for p in out.iterdir())
