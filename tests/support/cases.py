"""Load warehouse cases through DuckDB for tests that compute expected results in pandas."""

from functools import cache

import pandas as pd

from deskpulse.catalog import build_relation_sql
from tests.support.compare import run_duckdb_query


@cache
def cases_of(data_dir: str, relation: str = "dated_cases") -> pd.DataFrame:
    """Return one row per case, using object dtype to keep large integers exact. Null site codes become ``""``."""
    return fill_null_site(
        run_duckdb_query(build_relation_sql(relation), data_dir).dicts()
    )


def fill_null_site(rows: list[dict]) -> pd.DataFrame:
    """Build a DataFrame with null site codes replaced by ``""``, since pandas ``groupby`` drops null keys."""
    return pd.DataFrame(
        [row | {"site_code": row["site_code"] or ""} for row in rows], dtype=object
    )
