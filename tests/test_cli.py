"""The command line lists jobs and runs one."""

from pulsemart.__main__ import main
from pulsemart.plans.catalog import jobs_by_name
from pulsemart.sources import MartStore
from tests.oracle import data_dir


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "detect_all" in listed and "mart_cycle" in listed and "feed_health" in listed
    assert len(listed) == len(jobs_by_name())


def test_runs_a_job(spark, capsys):
    from tests.oracle import data_dir

    assert main(["alert_counts_by_type", "--source", data_dir("sf0.001"), "--show", "5"]) == 0
    assert "alerts_count" in capsys.readouterr().out


def test_two_cycles_on_one_store_append_each_alert_once(spark, tmp_path, capsys):
    call = ["cycle", "--source", data_dir("sf0.001"), "--store", str(tmp_path), "--as-of", "2025-03-20", "--detected-at"]
    assert main([*call, "2025-03-20T00:05:00"]) == 0
    alerts = MartStore(spark, str(tmp_path)).read("anomaly_alerts").collect()
    assert main([*call, "2025-03-20T00:10:00"]) == 0
    assert alerts
    assert sorted(MartStore(spark, str(tmp_path)).read("anomaly_alerts").collect()) == sorted(alerts)
