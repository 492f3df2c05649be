"""Naive Python reference implementations of the library's Spark logic."""

import json
from collections import Counter
from itertools import permutations

import numpy as np

from tests.builders import to_compact_json, md5

INVALID_JSON = object()


def strict_loads(text: str | None) -> object:
    """Parse strict JSON, returning `INVALID_JSON` on failure."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def integer(value: object, bits: int) -> int | None:
    limit = 2 ** (bits - 1)
    return value if type(value) is int and -limit <= value < limit else None


def as_text(value: object) -> str | None:
    """Serialize to compact JSON, passing strings and None through. Large floats use Java format."""
    if isinstance(value, float) and abs(value) >= 1e7:
        return np.format_float_scientific(value, trim="0", exp_digits=1).replace(
            "e+", "E"
        )
    return value if value is None or isinstance(value, str) else to_compact_json(value)


def shape_error(body: str | None) -> str | None:
    page = strict_loads(body)
    if page is INVALID_JSON:
        return "invalid_json"
    if not isinstance(page, dict) or not isinstance(page.get("projects"), list):
        return "projects"
    if not isinstance(page.get("meta"), dict):
        return "meta"
    return "meta.pages" if integer(page["meta"].get("pages"), 32) is None else None


def members(value: object) -> list[tuple]:
    """Parse a `project_members` value into (role, member_id, organisation_id) tuples."""
    value = strict_loads(value) if isinstance(value, str) else value
    value = [value] if isinstance(value, dict) else value
    if not isinstance(value, list) or not all(
        isinstance(m, dict | None) for m in value
    ):
        return []
    return [
        (
            as_text(m.get("role")),
            *(integer(m.get(n), 64) for n in ("member_id", "organisation_id")),
        )
        for m in value
        if m is not None
    ]


def raw_row(record: dict) -> dict:
    project_members = members(record.get("project_members"))
    leaders = [ids for role, *ids in project_members if role == "Project leader"]
    primary = min(
        leaders, key=lambda ids: [(i is not None, i) for i in ids], default=[None, None]
    )
    key_parts = {
        "project_id": as_text(record.get("project_id")),
        "funding_scheme_id": as_text(record.get("funding_scheme_id")),
        "leader_member_id": as_text(primary[0]),
        "leader_organisation_id": as_text(primary[1]),
    }
    key = "|".join(part or "" for part in key_parts.values())
    payload = to_compact_json(record)
    return {
        **key_parts,
        "project": payload,
        "row_hash": md5(payload),
        "project_key": key,
    }


def components(groups: list[set]) -> set[frozenset]:
    """Return the connected components formed by transitively merging overlapping groups."""
    merged: set[frozenset] = set()
    for group in filter(None, groups):
        overlapping = {component for component in merged if component & group}
        merged = (merged - overlapping) | {frozenset(group).union(*overlapping)}
    return merged


def influence(teams: list[set], damping: float = 0.85) -> dict[int, tuple[int, float]]:
    """Return each node's degree and PageRank, solving the linear system directly."""
    nodes = sorted(set().union(*teams))
    pair_counts = Counter(pair for team in teams for pair in permutations(team, 2))
    weights = np.array([[pair_counts[a, b] for b in nodes] for a in nodes], dtype=float)
    degrees = np.count_nonzero(weights, axis=1)
    weights[degrees == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    n = len(nodes)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(nodes, zip(degrees.tolist(), scores.tolist())))
