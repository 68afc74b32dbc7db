"""Reference SQL of the jobs, for testing them against DuckDB.

Each ``<job>.sql`` file beside the job's code states, in plain SQL over the
stored tables, what the job of that name returns. A ``{other_job}`` placeholder
stands for the whole text of another file, so composed jobs reuse the SQL of
their parts. The files are test material; no job executes them.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")
_PACKAGES = ("vaultframe.operators", "vaultframe.sources")


@cache
def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with every placeholder expanded."""
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            text = path.read_text()
            break
    else:
        raise KeyError(f"no reference SQL for {name}")
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for package in _PACKAGES
                  for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
