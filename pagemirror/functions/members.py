"""Column expressions for a record's typed member list (see `MemberRule.spec`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemirror.config import MemberRule


def is_leader(member: Column, rule: MemberRule) -> Column:
    """Return whether the member has the leader role (case- and whitespace-sensitive)."""
    return member[rule.role_field].eqNullSafe(rule.leader_role)


def filter_leaders(members: Column, rule: MemberRule) -> Column:
    """Return the members with the leader role, including duplicates."""
    return F.filter(members, lambda member: is_leader(member, rule))


def get_primary_leader(members: Column, rule: MemberRule) -> Column:
    """Return the leader with the lowest ids (nulls first), so keys don't depend on list order."""
    return F.array_min(filter_leaders(members, rule))


def distinct_ids(members: Column, id_field: str) -> Column:
    """Return the distinct non-null values of `id_field` among the members."""
    return F.array_distinct(F.array_compact(members[id_field]))
