"""Vectorized jobs run when executors cannot import the package themselves."""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_scoring_from_another_folder(tmp_path, small_dir):
    code = textwrap.dedent(f"""
        import sys, tempfile
        sys.path.insert(0, {ROOT!r})
        from tabaudit.session import local_session
        from tabaudit.plans import models
        spark = local_session("2", 2, checkpoint_dir=tempfile.mkdtemp(dir={str(tmp_path)!r}))
        print(models.score_rows(spark, {small_dir!r}).count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert int(out.stdout.strip().splitlines()[-1]) > 0
