"""Tests for checkpoint cleanup on process exit."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import creditloom

PROGRAM = """
import os
import sys

from creditloom.operators.lineage import checkpoint, shared_folder
from creditloom.session import build_session

# An empty folder of settings, as those of the machine may name a checkpoint folder.
os.environ["SPARK_CONF_DIR"] = sys.argv[1]
for settings in ({}, {"spark.checkpoint.dir": sys.argv[1]}):
    with build_session("local[1]", settings) as spark:
        checkpoint(spark.range(3))
        print(shared_folder(spark))
"""


def test_exit_removes_temporary_checkpoint_dir_and_preserves_configured_dir(tmp_path):
    command = [sys.executable, "-c", PROGRAM, str(tmp_path)]
    project_root = Path(creditloom.__file__).parents[1]
    stdout = subprocess.run(
        command,
        cwd=project_root,
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    ).stdout
    temp_dir, configured_dir = (
        Path(urlparse(uri).path) for uri in stdout.splitlines()[-2:]
    )
    assert (
        temp_dir.parent.name.startswith("creditloom-") and not temp_dir.parent.exists()
    )
    assert configured_dir.parent == tmp_path and any(configured_dir.rglob("part-*"))
