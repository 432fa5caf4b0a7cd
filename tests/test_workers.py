"""Python workers need no installed copy of the package."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession
from touchline.functions.names import fold_name
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
df = spark.createDataFrame([(" ŞAHİN ",), ("Şahin",), (None,)], "n string")
print(sorted(str(r[0]) for r in df.select(fold_name("n")).collect()))
spark.stop()
"""


def test_name_fold_runs_where_workers_cannot_import_the_package():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT],
        cwd=tempfile.mkdtemp(prefix="touchline-elsewhere-"),
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert result.stdout.strip().splitlines()[-1] == "['None', 'şahin', 'şahi̇n']"
