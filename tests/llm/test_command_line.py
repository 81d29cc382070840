import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import glyphmill
from tests.support import read_arrow


def test_operator_runs_without_package_installed_on_executors(small_dir, tmp_path):
    root = str(Path(glyphmill.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {root!r}); from glyphmill.llm.__main__ import main; main()"
    command = [sys.executable, "-c", script, "store_token_ids", small_dir, "out"]
    subprocess.run(command, cwd=tmp_path, check=True, capture_output=True, timeout=300)
    assert len(pq.read_table(tmp_path / "out" / "result")) == len(
        read_arrow(small_dir, "documents")
    )
    assert list((tmp_path / "out" / "tokens").glob("*.bin"))
