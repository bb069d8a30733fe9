"""Reference SQL, one statement per report, written independently of the Spark code.

Each file states what a report returns over the exported tables (``obs_bronze``,
``obs_silver``, ``lake_objects``, ``load_requests``) in portable SQL, so tests can compare the
Spark plan's result with a second engine's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
