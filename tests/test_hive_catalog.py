import json
import os
import subprocess
import sys

import pytest

from tests.helpers import duck

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_catalog_jobs_on_a_hive_session(sf001, tmp_path):
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(filter(None, [ROOT, os.environ.get(
        "PYTHONPATH")])))
    run = subprocess.run(
        [sys.executable, "-m", "tests.hive_catalog_run", str(tmp_path), sf001],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    out = json.loads(run.stdout.strip().splitlines()[-1])
    assert out["catalog"] == "hive"
    con = duck(sf001)
    from kestrel.plans import deals, students

    expected = con.sql(deals.DEAL_SUMMARY_TABLE_SQL).fetchall()[0]
    assert out["report"][:2] == list(expected[:2])
    assert out["report"][2:] == pytest.approx(list(expected[2:]), rel=1e-9)
    assert out["loaded"] == con.sql(
        f"SELECT count(*) FROM ({students.STUDENTS_OLDER_THAN_50_SQL})").fetchall()[0][0]
