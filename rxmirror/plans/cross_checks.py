"""Reference implementations of the plans in plain DuckDB SQL, used to validate their results."""

from importlib.resources import files
from string import Template

_SQL_FOLDER = files(__package__) / "sql"


def has_sql(plan_name: str) -> bool:
    return (_SQL_FOLDER / f"{plan_name}.sql").is_file()


def load_sql(plan_name: str) -> str:
    """Load a plan's SQL: a single statement over views named after the dataset's tables.

    Each ``${name}`` placeholder is replaced with the table expressions in ``shared/name.sql``.
    """
    return _expand_shared_sql(
        (_SQL_FOLDER / f"{plan_name}.sql").read_text(encoding="utf-8")
    )


def _expand_shared_sql(sql: str) -> str:
    template = Template(sql)
    fragments = {
        name: _expand_shared_sql(
            (_SQL_FOLDER / "shared" / f"{name}.sql").read_text(encoding="utf-8").strip()
        )
        for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
