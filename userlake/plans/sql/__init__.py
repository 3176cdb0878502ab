"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file per
query, over views named after the tables. Tests compare the Spark queries
with these statements."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all_sql() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
