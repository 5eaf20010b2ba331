"""DuckDB reference SQL for jobs whose result SQL can state, one ``<job>.sql`` file per job.

Each file runs over the source tables registered as views under their names and uses the
load time 2026-07-05T00:00:00Z. The tests compare every such job with its file. A file whose
second line is ``-- follows: <name>`` continues the query that ``common/<name>.sql`` begins.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    folder = resources.files(__package__)
    text = folder.joinpath(f"{name}.sql").read_text()
    begun = re.match(r"(?P<title>.*\n)-- follows: (?P<start>\w+)\n", text)
    if not begun:
        return text
    return begun["title"] + folder.joinpath("common", f"{begun['start']}.sql").read_text() + text[begun.end():]


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
