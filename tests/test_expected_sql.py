"""Every job with expected-answer SQL must give the same multiset of rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gemline import jobs
from gemline.plans.expected_sql import BY_QUERY
from tests.compare import diff_counts, duck

BATCH_JOBS = sorted(name for name in BY_QUERY if hasattr(jobs, name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_expected_sql(spark, sf_medium, name):
    _check(spark, sf_medium, name)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, landing, name):
    result = getattr(jobs, name)(spark, landing)
    expected = duck(landing).execute(BY_QUERY[name])
    expected_cols = [d[0] for d in expected.description]
    assert result.columns == expected_cols
    problems = diff_counts(result.collect(), expected.fetchall())
    assert not problems, problems


def test_arrival_lag_against_brute_force(spark, sf_medium):
    rows = duck(sf_medium).execute(
        "SELECT file_path, any_value(arrived_at AT TIME ZONE 'UTC'), any_value(body) FROM order_events GROUP BY 1"
    ).fetchall()
    per_day: dict = {}
    for _, arrived, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        day = arrived.date()
        files, late = per_day.get(day, (0, 0))
        text = doc.get("submittedAt")
        delay = None
        if isinstance(text, str) and len(text) >= 19:
            try:
                submitted = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
                if submitted.tzinfo is not None:
                    submitted = submitted.astimezone(dt.timezone.utc).replace(tzinfo=None)
                delay = (arrived - submitted).total_seconds() / 60
            except ValueError:
                delay = None
        per_day[day] = (files + 1, late + (1 if delay is not None and delay > 24 * 60 else 0))
    got = {r["day"]: (r["files"], r["late_files"]) for r in jobs.stream_arrival_lag(spark, sf_medium).collect()}
    assert got == per_day
