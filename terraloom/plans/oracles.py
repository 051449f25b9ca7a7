"""Plain SQL statements of what some queries return, for cross-checking.

Each `<query>.sql` file beside this module states the result of the query
of that name in portable SQL over the raw tables (registered as views
under their table names).  Tests run them on an independent engine and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file of this package folder."""
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
