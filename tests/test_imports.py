"""Every library module imports in a fresh interpreter, without a Spark session."""

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def test_modules_import_without_a_session():
    code = ("import importlib, pkgutil, citelens\n"
            "for m in pkgutil.walk_packages(citelens.__path__, 'citelens.'):\n"
            "    importlib.import_module(m.name)\n")
    result = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True,
                            timeout=300)
    assert result.returncode == 0, result.stderr
