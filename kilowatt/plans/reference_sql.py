"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes one query over the input tables
registered as views under their own names. Files may use ``{panel}`` for the
panel query (``sql/panel_alignment.sql``), ``{clean}`` for the cleaned sessions
(``sql/session_cleaning.sql``) and ``{sessions}`` for the processed sessions
(``sql/session_preprocessing.sql``), and likewise ``{episodes}``, ``{standin}``,
``{signal}``, ``{hourly}``, ``{rules}``, ``{decisions}``, ``{revenue}`` and
``{what_if}`` for the pricing chain at epsilon 0. Used by the tests to check
each job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


SHARED = {
    "{panel}": "panel_alignment",
    "{clean}": "session_cleaning",
    "{sessions}": "session_preprocessing",
    "{episodes}": "assign_episodes",
    "{standin}": "standin_utilization",
    "{signal}": "demand_signal",
    "{hourly}": "standin_hourly_revenue",
    "{rules}": "rule_tariffs",
    "{decisions}": "tariff_decisions",
    "{revenue}": "tariff_revenue",
    "{what_if}": "elasticity_what_if",
    "{rewards}": "decision_rewards",
}


def reference_sql(name: str) -> str:
    """The SQL of query ``name`` with shared sub-queries filled in."""
    return expand((SQL_DIR / f"{name}.sql").read_text())


def expand(text: str) -> str:
    """Fill the shared sub-query placeholders of a SQL text."""
    while any(k in text for k in SHARED):
        for key, source in SHARED.items():
            if key in text:
                text = text.replace(key, _strip_comments((SQL_DIR / f"{source}.sql").read_text()))
    return text


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
