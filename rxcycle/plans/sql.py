"""SQL statements of what jobs compute, kept beside the jobs as ``<job>.sql``.

Each statement reads the input tables as views named like the tables and
returns the job's columns. They are written for DuckDB and state results
directly (whole-file windows, brute-force searches, correlated
subqueries), so they serve as an independent check of the distributed
plans. Files starting with ``_`` hold shared steps: a ``WITH`` chain that a
statement pulls in with a first line ``-- needs: _name[, _other]``.
"""

from __future__ import annotations

from importlib import resources

NEEDS = "-- needs:"


def _files() -> dict[str, str]:
    here = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in here.iterdir() if entry.name.endswith(".sql")}


def _compose(text: str, files: dict[str, str]) -> str:
    first, _, rest = text.partition("\n")
    if not first.startswith(NEEDS):
        return text
    steps = [files[n.strip()].rstrip() for n in first[len(NEEDS):].split(",")]
    chain = steps[0]
    for more in steps[1:]:
        body = more.split("\n")
        body = [line for line in body if not line.startswith("--")]
        joined = "\n".join(body).lstrip()
        chain += ",\n" + joined[len("WITH"):].lstrip()
    rest_lines = [line for line in rest.split("\n") if not line.startswith("--")]
    tail = "\n".join(rest_lines).strip()
    return chain + ("\n" + tail if tail.startswith(",") else "\n" + tail)


def sql_statements() -> dict[str, str]:
    """Job name to complete SQL text, for every job that has a ``.sql`` file."""
    files = _files()
    return {name: _compose(text, files) for name, text in sorted(files.items())
            if not name.startswith("_")}
