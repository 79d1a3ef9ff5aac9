"""DuckDB statements that state what each job returns, used to check the jobs.

Each ``NAME.sql`` file computes the result of the job of the same name over the raw
tables registered as views (``review``, ``business``, ``reviewer``, ``rating_train``,
``rating_valid``). Shared fragments are written ``{fragment}`` and expanded here.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"\{([a-z_0-9]+)\}")


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The expanded DuckDB statement for job ``name``."""
    text = _raw(name)
    while True:
        new = _FRAGMENT.sub(lambda m: "\n".join(line for line in _raw(m.group(1)).splitlines()
                                                 if not line.startswith("--")), text)
        if new == text:
            return text
        text = new


def available() -> list[str]:
    """Names of the jobs that have a statement (fragments excluded)."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            body = entry.read_text()
            if not body.startswith("-- fragment"):
                names.append(entry.name[:-4])
    return sorted(names)
