"""The command line: a daily load over a real landing folder, and a job over a folder of tables."""

import datetime as dt

from skyfold.__main__ import _jobs, main


def test_job_by_name(spark, small_dir, capsys):
    assert "current_forecast" in _jobs() and "first_load_date" not in _jobs()
    assert main(["job", "key_violations", "--data", small_dir]) == 0
    assert "country" in capsys.readouterr().out
    assert main(["job", "no_such_job", "--data", small_dir]) == 2


def test_load_reports_a_parked_batch(spark, tmp_path, capsys):
    import json
    import os

    # A made-up forecast document with one uncastable temperature.
    doc = {"location": {"country": "X", "region": "Y", "localtime": "2026-01-01 9:00"},
           "forecast": {"forecastday": [{"hour": [{"time": "2026-01-02 00:00", "temp_c": "n/a"}]}]}}
    folder = tmp_path / "landing" / "2026" / "01" / "01"
    os.makedirs(folder)
    (folder / "forecast_details_2026-01-02_1_1.json").write_text(json.dumps(doc))
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    args = ["load", "--landing", str(tmp_path / "landing"), "--root", str(tmp_path / "tables"),
            "--clock", (now + dt.timedelta(days=1)).isoformat()]
    assert main(args) == 1
    captured = capsys.readouterr()
    assert "HISTORY rows: 0" in captured.out
    assert "temp_c" in captured.err and "n/a" in captured.err
