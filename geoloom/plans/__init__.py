"""End-to-end jobs, one module per domain.

Each job takes a SparkSession and ``source``, the directory of the input tables, and returns its result as a
DataFrame. Jobs that write tables or export files also take ``output``, the root directory of an
:class:`geoloom.sources.store.Store`; by default they write to a new directory in the cluster's shared directory.
"""

from importlib import resources


def expected_result_sql() -> dict[str, str]:
    """Map job names to reference DuckDB queries over the input tables. Tests compare job output against these."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
