"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes that job's result directly from the input
tables (registered as views under their names).  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
