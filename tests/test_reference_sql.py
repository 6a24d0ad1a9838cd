"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from lakeloom.errors import MergeConflictError
from lakeloom.plans import reference_sql
from tests.conftest import assert_same_rows, duck
from tests.jobs import job

NAMES = sorted(reference_sql.ALL)

# Jobs that refresh current from history; they must fail when a current row would be matched
# by several latest history rows (the odd tables contain such keys).
REFRESHING = {
    "customer_current_refresh": "customer",
    "address_current_refresh": "address",
    "customeraddress_current_refresh": "customeraddress",
    "current_refresh_rerun": "address",
}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, sf_small, name):
    assert_same_rows(job(name)(spark, sf_small), duck(sf_small), reference_sql.ALL[name])


def _refresh_conflicts(con, table: str, after_incremental: bool = False) -> bool:
    """Whether a refresh of ``table`` meets a current row matched by several latest rows."""
    spec = reference_sql.TABLES[table]
    history = reference_sql.history_after_incremental(spec) if after_incremental else reference_sql.table(spec, "history")
    keys = list(spec.keys)
    on = " AND ".join(f"c.{k} = l.{k}" for k in keys)
    sql = (
        f"SELECT count(*) FROM (SELECT {', '.join(keys)} FROM ({reference_sql.latest_rows(spec, history)}) x "
        f"GROUP BY {', '.join(keys)} HAVING count(*) > 1) l JOIN {table}_current c ON {on}"
    )
    return con.sql(sql).fetchall()[0][0] > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    con = duck(odd)
    if name in ("lake_incremental_run", "lake_delta_run"):
        fails = any(_refresh_conflicts(con, t, after_incremental=True) for t in reference_sql.TABLES)
    elif name == "lake_entry_dispatch":
        fails = _refresh_conflicts(con, "customer", after_incremental=True)
    else:
        fails = name in REFRESHING and _refresh_conflicts(con, REFRESHING[name])
    if fails:
        with pytest.raises(MergeConflictError):
            job(name)(spark, odd).count()
        return
    assert_same_rows(job(name)(spark, odd), con, reference_sql.ALL[name])
