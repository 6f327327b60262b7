"""Reference SQL for some jobs, written independently for DuckDB over the raw tables.

Each ``sql/<job>.sql`` file beside a job module states what that job returns, as SQL over the raw
tables registered as views under their own names. A package's ``sql/_*.sql`` prelude holds the
shared staging steps as common table expressions; a job file either starts with its final
``select`` or adds further CTEs after a leading comma.
"""

from __future__ import annotations

from importlib import resources

PRELUDES = {
    "tessera.plans.requests": "_fact_service_request.sql",
}


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    out: dict[str, str] = {}
    for package, prelude_name in PRELUDES.items():
        folder = resources.files(package) / "sql"
        prelude = (folder / prelude_name).read_text().rstrip()
        for entry in sorted(folder.iterdir(), key=lambda p: p.name):
            if not entry.name.endswith(".sql") or entry.name.startswith("_"):
                continue
            body = entry.read_text().strip()
            out[entry.name[: -len(".sql")]] = f"with {prelude}\n{body}\n"
    return out
