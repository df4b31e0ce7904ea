"""The jobs run as standalone programs given input and output locations."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_binary_logistic_job_from_the_command_line(small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    cmd = [
        sys.executable,
        "-m",
        "cohortlens.plans.jobs",
        "binary-logistic",
        "--enrolments",
        f"{small_dir}/enrolments.parquet",
        "--output",
        out,
    ]
    done = subprocess.run(cmd, cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.isdir(f"{out}/model/stages")
    rows = []
    for name in sorted(os.listdir(f"{out}/metrics")):
        if name.endswith(".json"):
            with open(f"{out}/metrics/{name}") as fh:
                rows += [json.loads(line) for line in fh if line.strip()]
    assert len(rows) == 1 and rows[0]["weighted_recall"] == rows[0]["accuracy"]
