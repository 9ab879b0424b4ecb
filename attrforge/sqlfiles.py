"""Load the SQL statements stored beside a module.

Some jobs keep a plain SQL statement of what they compute, written for a
generic SQL engine over views named like the input tables. A line holding
only ``{name}`` is replaced by the file ``name.sql`` from the same package,
so shared prefixes (a ``WITH`` clause) are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^\{([a-z0-9_]+)\}$", re.MULTILINE)


def load_sql(package: str, name: str) -> str:
    """The SQL statement ``name.sql`` of ``package``, with included prefixes expanded."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load_sql(package, m.group(1)).rstrip(), text)


def available(package: str) -> list[str]:
    """Names of the SQL statements stored in ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
