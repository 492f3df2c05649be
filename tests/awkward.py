"""Generate a small randomized export that covers a wide range of edge cases.

All ids, texts and malformed pages are synthetic. Values are sampled from short lists,
so that ties, duplicates and key collisions are common.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import timedelta
from pathlib import Path
from random import Random

from pagemirror.runs import Run
from tests import builders
from tests.brute_force import raw_row

PLACEHOLDERS = ["", "  ", "-", "—–", "-\n", " N/A ", "na", "None", "NULL", None]
PLACEHOLDER_LOOKALIKES = [
    "\t",
    "\xa0",
    "- -",
    "\u2212",
    "N.A.",
    "−",
    "n/a\n",
    True,
    [1, "a"],
    {"b": None},
]
FIELD_VALUES = {
    "funding_scheme_id": [7, 7, 7, "7", 8, "08"],
    "department": ["Soil", "Soil", "soil", "Soil ", "Co\xf6p", "Coo\u0308p"],
    "sub_department": ["Clay", "Sand"],
    "reporting_year": [
        2019,
        "2020",
        " 2021",
        2023,
        "2019/2020",
        2019.5,
        -(2**31),
        "\x012020",
    ],
    "start_date": [
        "2020-01-31",
        "2020-2-9T10:00",
        "2020",
        "2020-03 ",
        "2021-02-30",
        "2020/03/05",
    ],
    "end_date": [
        "2020-01-31",
        "2020-03-01 x",
        "2021-12",
        "2019",
        "2020-03 x",
        "2024-02-29",
    ],
    "award_amount": [
        100,
        "+250",
        "007",
        9000,
        0,
        -5,
        2**31 - 1,
        2**31,
        "1e3",
        12.5,
        "1,000",
    ],
    "summary_nl": ["Één twee ÉÉN", "drie-vier_5vijf", 'zes "zeven"\nacht'],
    "summary_en": ["Twee words", "Мир 世界 peace", "back\\slash"],
    "call": [
        {"round": 2, "deadline": "2020-5"},
        {"round": "II"},
        '{"round": 3}',
        [{"round": 4}],
    ],
    "products": [[{"kind": "Book"}, 5], [None], ["null"], [], {"kind": "Lone"}, [[6]]],
    "Title": ["Wrong case"],
}
BAD_BODIES = [
    "",
    "<html>Bad gateway</html>",
    "null",
    '{"meta": {"pages": 1}, "projects": [{"project_id": "cut',
    '{"meta": {"pages": 1}, "projects": []} trailing',
    '{"meta": {"pages": "1"}, "projects": []}',
    '{"meta": [], "projects": []}',
    '[{"meta": {"pages": 1}, "projects": []}]',
]
SPECS = [
    ("title", "$.title", "string"),
    ("Title", "$.Title", "string"),
    ("year as `date`", "$.reporting_year", "date"),
    ("amount", "$.award_amount", "int"),
    ("call.round", "$.call.round", "int"),
    ("deadline", "$.call.deadline", "date"),
    ("first_product", "$.products[0]", "string"),
    ("first_kind", "$.products[0].kind", "string"),
    ("nested", "$.products[0][0]", "int"),
    ("by_index", "$[0]", "string"),
    ("wildcard", "$.products[*]", "string"),
    ("unsupported", "$.department", "INT"),
]
# One (environment, week, last_n, injected fault) tuple per run.
SCHEDULE = [
    ("prod", 0, None, None),
    ("prod", 1, -1, "repeat"),
    ("prod", 2, 0, "placeholder_id"),
    ("prod", 2, None, None),
    ("prod", 3, None, "corrupt"),
    ("prod", 4, None, "no_id"),
    ("prod", 5, None, None),
    ("prod", 6, None, None),
    ("prod", 7, None, "stopped"),
    ("stage", 4, None, None),
    ("stage", 5, None, "empty"),
    ("dev", 3, 2, None),
    ("dev", 8, 1, "stopped"),
    ("Pre-Prod", 1, 99, None),
]
N_LISTINGS = 3
RECORDS_PER_PAGE = 4


def write_edge_case_export(
    folder: Path, seed: int, lasting: Sequence[dict] = ()
) -> str:
    """Write the export, including the `lasting` records in `raw_projects` and in every run."""
    rng = Random(seed)
    source = _SimulatedSource(rng, lasting)
    raw_projects = [raw_row(record) for record in [*source.records, *lasting]]
    raw_projects[0]["project"] = json.dumps(
        {**source.records[0], "title": "Corrected by hand"}
    )
    raw_projects[1]["funding_scheme_id"] = ""
    raw_projects[2]["project_key"] += "|old"

    runs, pages, responses = [], [], []
    run_ids = rng.sample(range(-5, 2**40), len(SCHEDULE))
    for run_id, (environment, week, last_n, fault) in zip(run_ids, SCHEDULE):
        started_at = builders.START + timedelta(weeks=week)
        run = Run(
            run_id,
            environment,
            started_at,
            started_at + rng.random() * timedelta(9),
            last_n,
        )
        source.evolve()
        bodies = source.pages(fault)
        if fault == "stopped":
            run = replace(run, ended_at=None)
            responses += _build_request_log(rng, run_id, bodies, recovers=True)
            bodies = {
                page_key: body for page_key, body in bodies.items() if page_key[1] == 2
            }
        runs.append(asdict(run))
        pages += _build_landed_pages(rng, run_id, bodies, week)
    responses += _build_request_log(
        rng, run_ids[-1], source.pages(None), recovers=False
    )
    responses += _build_request_log(rng, 404, source.pages(None), recovers=False)

    props = [
        None,
        "{",
        '{"K": 1}',
        *(json.dumps({"k": k}) for k in [1, " 2", "-", "x", 1.5, None]),
    ]
    return builders.write_export(
        folder,
        job_runs=runs,
        listings=[builders.listing(i) for i in range(N_LISTINGS + 1)],
        landed_pages=pages
        + _build_landed_pages(rng, 404, source.pages("repeat"), week=0),
        api_responses=responses + rng.sample(responses, 10),
        raw_projects=raw_projects,
        column_specs=[
            dict(zip(("alias", "json_path", "dtype"), spec)) for spec in SPECS
        ],
        events=[{"event_id": i % 7, "props": rng.choice(props)} for i in range(40)],
        lineitem=[
            {"l_orderkey": rng.randrange(9), "l_linenumber": rng.choice([1, 2, None])}
            for _ in range(30)
        ],
    )


class _SimulatedSource:
    """A source system whose records are updated, deleted, restored and rekeyed between runs."""

    def __init__(self, rng: Random, lasting: Sequence[dict]):
        self.rng = rng
        self.lasting = list(lasting)
        self.withdrawn: list[dict] = []
        self.records = self._unique([self._new_record() for _ in range(45)])

    def evolve(self) -> None:
        rng = self.rng
        records = rng.sample(self.records, len(self.records))
        for i in range(12):
            field = rng.choice(
                ["project_id", "project_members", "title", *FIELD_VALUES][: 3 + i]
            )
            records[i] = {**records[i], field: self._new_record().get(field)}
        records[12] = dict(reversed(records[12].items()))
        restored, self.withdrawn = (
            self.withdrawn[::2],
            self.withdrawn[1::2] + records[-4:],
        )
        self.records = self._unique([*records[:-4], *restored, self._new_record()])

    def pages(self, fault: str | None) -> dict[tuple[int, int], str]:
        """Return bodies keyed by (listing_id, page_nr). Listing 0 is empty and 99 is unknown."""
        rng, first = self.rng, self.records[0]
        injected = {
            "repeat": [first, first, self.records[1], {**first, "title": "Another"}],
            "placeholder_id": [builders.record("NA")],
            "no_id": [
                None,
                "plain text",
                {"Project_ID": "1"},
                '{"project_id": "1"} x',
                [1],
            ],
        }
        records = (
            []
            if fault == "empty"
            else self.records + injected.get(fault, []) + self.lasting
        )
        records = [builders.to_compact_json(r) if r is first else r for r in records]
        orphan_page = builders.page(first, pages=7)
        bodies = {
            (0, 1): builders.page(first, pages=rng.choice([0, -3])),
            (99, 1): orphan_page,
        }
        for listing_id in range(1, N_LISTINGS + 1):
            listing_records = records[listing_id - 1 :: N_LISTINGS]
            offsets = range(0, max(len(listing_records), 1), RECORDS_PER_PAGE)
            for page_nr, offset in enumerate(offsets, start=1):
                bodies[listing_id, page_nr] = builders.page(
                    *listing_records[offset : offset + RECORDS_PER_PAGE],
                    pages=len(offsets) + (page_nr == 3),
                    indent=rng.choice([None, 1]),
                    count=len(listing_records) + (listing_id == 2),
                )
            bodies[listing_id, 50] = rng.choice([orphan_page, *BAD_BODIES[:2]])
        if fault == "corrupt":
            bodies[1, 1], bodies[0, 1] = rng.sample(BAD_BODIES, 2)
        return bodies

    def _new_record(self) -> dict:
        rng = self.rng
        record = {
            "project_id": rng.choice(
                [f"{rng.randrange(60):03}"] * 4 + [111, "a|7", "shared "]
            ),
            "title": rng.choice(
                [f"Title {rng.randrange(60)}"] * 5 + ["Stock title", "n/a"]
            ),
            "project_members": self._members(),
        }
        for field, values in FIELD_VALUES.items():
            if rng.random() < 0.9:
                record[field] = rng.choice(
                    rng.choice([values] * 8 + [PLACEHOLDERS, PLACEHOLDER_LOOKALIKES])
                )
        return record

    def _members(self) -> object:
        rng = self.rng
        ids = [9, 9, 9, 10, 11, -2, 2**63 - 1, rng.randrange(99), None, "5", 2**63, 1.5]
        roles = ["Project leader"] * 4 + [
            "project leader",
            "Project leader ",
            "Advisor",
            None,
            3,
        ]
        members = [
            builders.member(rng.choice(ids), rng.choice(ids), rng.choice(roles))
            for _ in range(rng.randint(1, 4))
        ]
        edge_cases = [
            members[0],
            json.dumps(members),
            [None, *members],
            [*members, 7],
            [],
            None,
            "[{",
            5,
        ]
        return rng.choice(edge_cases) if rng.random() < 0.3 else members

    @staticmethod
    def _unique(records: list[dict]) -> list[dict]:
        return list(
            {raw_row(record)["project_key"]: record for record in records}.values()
        )


def _build_landed_pages(
    rng: Random, run_id: int, bodies: dict, week: int
) -> list[dict]:
    return [
        builders.landed_page(
            run_id, page_nr, body, listing_id, week * 5 + rng.randrange(12)
        )
        for (listing_id, page_nr), body in bodies.items()
    ]


def _build_request_log(
    rng: Random, run_id: int, bodies: dict, recovers: bool
) -> list[dict]:
    """Simulate failed or unlogged attempts, a success and an optional redundant retry per page."""
    log = []
    for (listing_id, page_nr), body in bodies.items():
        failures = [
            (None, None),
            (503, body),
            (400, "Bad"),
            (200, rng.choice(BAD_BODIES)),
            None,
        ]
        attempts = rng.choices(failures, k=rng.randrange(3 if recovers else 5))
        attempts += [
            (rng.choice([200, 399]), body),
            rng.choice([None, (200, builders.page(pages=9))]),
        ]
        for attempt, response in enumerate(attempts, start=1):
            if response:
                status, text = response
                timing = {
                    "minute": rng.randrange(8) * 2.5,
                    "delay": rng.choice([0, 0, 5, 9000]),
                }
                log.append(
                    builders.response(
                        run_id, page_nr, text, attempt, status, listing_id, **timing
                    )
                )
    return log
