"""A session that names no checkpoint folder still runs the jobs that need one."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from ledgerline.operators.sketches import frequent_items
from ledgerline.session import get_session, store_table
spark = get_session("local[2]", conf={"spark.sql.warehouse.dir": "WAREHOUSE"})
words = spark.createDataFrame([("a",)] * 9 + [("b",)], "word STRING")
assert [tuple(r) for r in frequent_items(words, "word", 0.5, 10).collect()] == [("a", 9)]
assert store_table(words, "words").count() == 10
"""


def test_checkpoints_without_a_setting(tmp_path):
    script = SCRIPT.replace("WAREHOUSE", str(tmp_path))
    # An empty configuration folder keeps the machine's own defaults out.
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=120,
                          env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
    assert done.returncode == 0, done.stderr[-2000:]
    assert (tmp_path / "_ledgerline_checkpoints").is_dir()
