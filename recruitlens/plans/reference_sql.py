"""Reference SQL, written for DuckDB, that states what a job returns.

Each ``<name>.sql`` file beside the jobs computes one job's result from the
raw tables registered as views under their own names. A file whose first
line is ``-- over: <job>, <job>`` reads those jobs' results as if they were
tables; their SQL is placed in front as common table expressions. Tests run
the SQL and the Spark job on the same small tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("recruitlens.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- over:"):
        return []
    return [n.strip() for n in first[len("-- over:"):].split(",") if n.strip()]


def reference_sql(name: str) -> str:
    """The job's SQL with the SQL of every job it reads placed in front."""
    text = _text(name)
    used = _uses(text)
    if not used:
        return text
    ctes = ",\n".join(f"{u} AS (\n{reference_sql(u)}\n)" for u in used)
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- over:"))
    stripped = body.lstrip()
    while stripped.startswith("--"):
        stripped = stripped.split("\n", 1)[1].lstrip() if "\n" in stripped else ""
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:].lstrip()}"
    return f"WITH {ctes}\n{stripped}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("recruitlens.plans").iterdir()
                  if p.name.endswith(".sql"))
