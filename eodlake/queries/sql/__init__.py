"""What the queries return, stated in plain DuckDB SQL over the same tables. The tests compare the two.

A statement is named after its query. In it, ``$name`` stands for the common table expressions in
``shared/name.sql``, or else for the statement of that name. The connection's time zone has to be UTC.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The complete statement of the query ``name``."""
    return expand_template(f"${name}")


def expand_template(text: str) -> str:
    """Put shared expressions and other statements in place of their names."""
    return re.sub(
        r"\$(\w+)", lambda mention: expand_template(_source(mention.group(1))), text
    )


def _source(name: str) -> str:
    shared = files(__name__) / "shared" / f"{name}.sql"
    return (
        (shared if shared.is_file() else files(__name__) / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
