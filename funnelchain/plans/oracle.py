"""Access to the reference SQL of the jobs (see reference_sql)."""

from __future__ import annotations

from funnelchain.plans.reference_sql import BY_QUERY

TABLES = ("web_events", "item_props_1", "item_props_2", "stored_journeys", "matrix_cells")


def sql_for(name: str) -> str:
    return BY_QUERY[name]


def all_sql() -> dict[str, str]:
    return dict(BY_QUERY)
