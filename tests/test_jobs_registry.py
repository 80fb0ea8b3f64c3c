"""The job registry names every library job after its function."""

from __future__ import annotations

from tarmac.jobs import JOBS


def test_registry_names_match_functions():
    assert len(JOBS) >= 50
    assert all(name == job.__name__ and callable(job) for name, job in JOBS.items())


def test_cli_runs_a_job(spark, sf_tiny, capsys):
    from tarmac.__main__ import main

    main(["top_cancel_origins", sf_tiny, "--show", "3"])
    assert "rank" in capsys.readouterr().out
