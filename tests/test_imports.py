"""The library imports on its own, without anything outside its package."""

import os
import shutil
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_package_imports_alone(tmp_path):
    shutil.copytree(os.path.join(ROOT, "collectorlink"), tmp_path / "collectorlink")
    code = (
        "import pkgutil, importlib, collectorlink\n"
        "names = [m.name for m in pkgutil.walk_packages(collectorlink.__path__, 'collectorlink.')]\n"
        "names = [n for n in names if n != 'collectorlink.__main__']\n"
        "[importlib.import_module(n) for n in names]\n"
        "print(len(names))\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr
    assert int(out.stdout.strip()) > 20
