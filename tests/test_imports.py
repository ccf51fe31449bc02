"""Every module imports without a running Spark session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import importlib, pkgutil, trialframe
for m in pkgutil.walk_packages(trialframe.__path__, "trialframe."):
    importlib.import_module(m.name)
from pyspark import SparkContext
assert SparkContext._active_spark_context is None
print("imported")
"""


def test_modules_import_without_spark():
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "imported" in out.stdout
