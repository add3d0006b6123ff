"""Plain-SQL statements of what the queries compute, used to cross-check the DataFrame plans."""

from __future__ import annotations

from cohortlab.plans.sql.oracle import ORACLES


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL over the tables registered as views under their names."""
    return dict(ORACLES)
