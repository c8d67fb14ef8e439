"""Reference DuckDB SQL for the plans, written against views named after the tables.

The statements define each plan's expected output without regard to scale, and the tests compare the
plans against them. Each may use the common table expressions (CTEs) in ``_terms.sql``.
"""

from importlib.resources import files
from string import Template

from flowgauge.schema import FEATURE_HEADERS, FEATURES, HEADERS

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL statement."""
    file_names = (
        entry.name for entry in _SQL_DIR.iterdir() if not entry.name.startswith("_")
    )
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to produce a self-contained statement."""
    ctes = Template((_SQL_DIR / "_terms.sql").read_text()).safe_substitute(
        feature_columns=f"[{', '.join(FEATURES)}]",
        feature_names=list(FEATURES),
        feature_headers=list(FEATURE_HEADERS),
        headers=list(HEADERS),
    )
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load a plan's reference SQL statement, including the shared CTEs."""
    return with_common_ctes((_SQL_DIR / f"{name}.sql").read_text())
