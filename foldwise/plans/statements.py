"""Load the DuckDB SQL statements that serve as independent reference implementations of the exact queries."""

from importlib.resources import files
from string import Template


def load_sql(package: str, name: str) -> str:
    """Read `<package>/sql/<name>.sql`, recursively replacing each `${identifier}` with the statement of that name."""
    template = Template(
        files(f"foldwise.plans.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
    )
    return template.safe_substitute(
        {
            identifier: load_sql(package, identifier)
            for identifier in template.get_identifiers()
        }
    )
