"""Reference DuckDB SQL queries that the tests compare job results against.

Each file in a job package's ``sql`` directory is named after its result. A ``$name`` placeholder
expands to the contents of another SQL file or to one of the column lists below. Files prefixed
with an underscore are fragments, not standalone queries. The SQL assumes non-empty input tables.
"""

import re
from importlib.resources import files

from clanlens import schema

_PACKAGES = ("clanlens.plans", "clanlens.streaming")

_COLUMN_LISTS = {
    "export_columns": schema.EXPORT_COLUMNS,
    "categories": schema.CATEGORICAL_COLUMNS,
    "flags": tuple(schema.CLAN_SPEC.flags),
    "measures": schema.MEASURES,
    "traits": schema.TRAITS,
    "targets": schema.TARGETS,
    "predictors": schema.PREDICTORS,
}


def load_sql_definitions() -> dict[str, str]:
    """Return the reference queries by name, expanded to depend only on the input tables.

    Placeholders such as ``$measures`` expand to identifiers, and ``$measures_names`` to a list
    literal of the same column names.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
    query_names = sorted(name for name in templates if not name.startswith("_"))
    for name, columns in _COLUMN_LISTS.items():
        templates[name] = ", ".join(columns)
        templates[f"{name}_names"] = str(list(columns))

    def expand(name: str) -> str:
        return re.sub(
            r"\$(\w+)", lambda placeholder: expand(placeholder[1]), templates[name]
        )

    return {name: expand(name) for name in query_names}
