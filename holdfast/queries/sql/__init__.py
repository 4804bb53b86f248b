"""Independent reference implementations of the queries in DuckDB SQL, over views named after the input tables."""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<name>.sql`, recursively expanding each `{{other}}` placeholder to `other.sql` as a subquery."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)


def has_sql(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()
