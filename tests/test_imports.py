"""Every library module imports in a fresh interpreter without a running Spark session."""

import pkgutil
import subprocess
import sys

import fleetlens


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(fleetlens.__path__, "fleetlens.") if not m.name.endswith("__main__")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    code += "from pyspark.sql import SparkSession\nassert SparkSession.getActiveSession() is None\n"
    subprocess.run([sys.executable, "-c", code], check=True, cwd=fleetlens.__path__[0] + "/..")
    assert len(names) > 20
