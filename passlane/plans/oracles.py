"""SQL statements of the jobs' results, in DuckDB's dialect, over the landed tables.

Each ``<job>.sql`` beside the job modules states what the job returns in plain SQL, written
from the definitions rather than from the Spark plans (PageRank as a sum of
per-round increments, betweenness by counting shortest walks). The tests
compare every job with its SQL on small tables. A file may refer to the
results of a few shared jobs by name (silver, gold, catalogue, graph
vertices and scores); ``oracle_sql`` prepends those as common table
expressions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent

# Jobs whose results other SQL files refer to by name.
SHARED = [
    "silver_pass_counts",
    "match_catalogue_upsert",
    "pass_endpoints",
    "player_vertices",
    "pagerank_scores",
    "betweenness_scores",
    "player_centrality_scores",
]


@cache
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _refs(name: str) -> list[str]:
    text = _body(name)
    return [s for s in SHARED if s != name and re.search(rf"\b{s}\b", text)]


def _closure(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _refs(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    return order


def oracle_sql(name: str) -> str:
    """Standalone SQL for one job."""
    deps = _closure(name)
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n)"


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_queries() -> dict[str, str]:
    """SQL for every job whose result has a SQL statement."""
    return {name: oracle_sql(name) for name in oracle_names()}
