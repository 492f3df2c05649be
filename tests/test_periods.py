"""Test the sweep-line period reports against brute-force daily and pairwise counts."""

from collections import Counter
from datetime import date, timedelta
from random import Random
from typing import NamedTuple

import pytest

from pagemirror.reports.periods import (
    summarise_active_by_month,
    summarise_overlapping_grants,
)
from pagemirror.runtime.frames import create_local_df
from tests.comparing import assert_same_rows

SCHEMA = (
    "project_key string, department string, leader_member_id string, start_date date,"
    " end_date date, award_amount int"
)


class Project(NamedTuple):
    key: str
    department: str | None
    leader: str | None
    start: date | None
    end: date | None
    amount: int | None

    @property
    def days(self) -> set[date]:
        n_days = (self.end - self.start).days + 1 if self.start and self.end else 0
        return {self.start + timedelta(offset) for offset in range(n_days)}


@pytest.fixture(scope="module")
def projects() -> list[Project]:
    """Generate overlapping projects, most with the same leader and some reversed or open-ended."""
    rng = Random(0)
    rows = [Project("last", "Far", "9", date(9999, 11, 30), date(9999, 12, 31), 32)]
    for i in range(200):
        start = date(rng.choice([2020, 2020, 2024]), 1, 28) + timedelta(
            rng.randrange(6)
        )
        end = start + timedelta(rng.choice([-1, 0, 1, 3, 30, 400]))
        department = rng.choice(["Soil", None])
        leader = rng.choice(["1", "1", "1", "01", None])
        amount = rng.choice([None, 0, -7, 1000, 2**31 - 1])
        rows.append(
            Project(str(i), department, leader, start, end if i % 9 else None, amount)
        )
    return rows


def test_overlapping_grants(spark, projects):
    active_days = {
        project: project.days for project in projects if project.leader and project.days
    }
    expected = []
    for a, days in active_days.items():
        overlapping = [
            b
            for b in active_days
            if b != a and b.leader == a.leader and days & active_days[b]
        ]
        expected.append(
            (a.key, a.leader, len(overlapping), sum(b.amount or 0 for b in overlapping))
        )
    assert_same_rows(
        summarise_overlapping_grants(
            create_local_df(spark, projects, SCHEMA)
        ).collect(),
        expected,
    )


def test_active_by_month(spark, projects):
    n_active = Counter()
    n_started = Counter()
    prorated_amounts = Counter()
    for project in projects:
        days_by_month = Counter(
            (project.department, day.replace(day=1)) for day in project.days
        )
        for key, n_days in days_by_month.items():
            n_active[key] += 1
            n_started[key] += key[1] <= project.start
            prorated_amounts[key] += (
                (project.amount or 0) * n_days / days_by_month.total()
            )
    expected = [
        (*key, n_active[key], n_started[key], prorated_amounts[key]) for key in n_active
    ]
    assert_same_rows(
        summarise_active_by_month(create_local_df(spark, projects, SCHEMA)).collect(),
        expected,
    )
