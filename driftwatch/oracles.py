"""DuckDB statements that state, in plain SQL, what some jobs return.

Each ``<job>.sql`` file lies beside the code of its job (in ``operators`` or
``plans``) and reads the tables as views named after them. Tests run the job and the
statement on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["driftwatch.operators", "driftwatch.plans"]


def sql_statements() -> dict[str, str]:
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
