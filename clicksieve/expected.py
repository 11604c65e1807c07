"""Expected job results, defined independently as DuckDB reference queries.

Each job with an exact result has a query in `<function name>.sql` next to its module. The queries
read the stored tables by name and build on the views in `cleansed_rows.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_cleansed_rows(query: str) -> str:
    """Wrap a query so it can reference the shared views of cleansed rows."""
    views = Path(__file__).with_name("cleansed_rows.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{query}\n)"


def expected_sql(job: Callable) -> str:
    """Return the complete reference query for a job."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_cleansed_rows(path.read_text(encoding="utf-8"))
