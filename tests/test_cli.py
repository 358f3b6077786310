"""The command line lists jobs and refuses unknown ones."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventlens.__main__ import main
from eventlens.jobs import JOBS


def test_list_prints_every_job():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["list"]) == 0
    assert buf.getvalue().split() == sorted(JOBS)


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])


def test_options_a_job_does_not_take_are_refused(sample_dir):
    with pytest.raises(SystemExit):
        main(["league_table", sample_dir, "--as-of", "2024-01-01"])
