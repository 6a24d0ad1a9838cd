"""Reference SQL (DuckDB dialect) stating what each job returns, over the snapshot tables
registered as views under their own names (``customer_history``, ``address_source``, ...).

These are independent statements of the results, written with correlated subqueries and
``EXISTS`` rather than the joins and aggregates the Spark jobs use; the tests compare the two.
Jobs whose result is open (a seed of arbitrary rows, estimates, streaming summaries) have none.
"""

from __future__ import annotations

from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TABLES, TableSpec

AS_OF_LITERAL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def _cols(alias: str, cols) -> str:
    return ", ".join(f"{alias}.{c}" for c in cols)


def _eq(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in cols)


def _same(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _nn(alias: str, cols) -> str:
    return " AND ".join(f"{alias}.{c} IS NOT NULL" for c in cols)


def latest_rows(spec: TableSpec, relation: str) -> str:
    """Rows of ``relation`` at their key's highest non-NULL version, ties and repeats kept."""
    k, v = list(spec.keys), spec.version
    return (
        f"SELECT {_cols('h', spec.columns)} FROM ({relation}) h "
        f"WHERE {_nn('h', k + [v])} AND h.{v} = (SELECT max(m.{v}) FROM ({relation}) m WHERE {_eq('m', 'h', k)})"
    )


def unseen_source_rows(spec: TableSpec, source: str, history: str) -> str:
    k, v = list(spec.keys), spec.version
    return (
        f"SELECT {_cols('s', spec.columns)} FROM {source} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {history} h WHERE {_eq('h', 's', k + [v])})"
    )


def merged(spec: TableSpec, target: str, source: str, update: list[str] | None = None,
           matched: bool = True, not_matched: bool = True) -> str:
    """``source`` merged into ``target`` on the key (assuming at most one match per target row)."""
    k = list(spec.keys)
    update = [c for c in spec.columns if c not in k] if update is None else update
    parts = []
    if matched:
        chosen = ", ".join(f"s.{c}" if c in update else f"t.{c}" for c in spec.columns)
        parts.append(f"SELECT {chosen} FROM ({target}) t JOIN ({source}) s ON {_eq('t', 's', k)}")
        parts.append(
            f"SELECT {_cols('t', spec.columns)} FROM ({target}) t "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({source}) s WHERE {_eq('t', 's', k)})"
        )
    else:
        parts.append(f"SELECT {_cols('t', spec.columns)} FROM ({target}) t")
    if not_matched:
        parts.append(
            f"SELECT {_cols('s', spec.columns)} FROM ({source}) s "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({target}) t WHERE {_eq('t', 's', k)})"
        )
    return " UNION ALL ".join(parts)


def table(spec: TableSpec, layer: str) -> str:
    return f"SELECT {', '.join(spec.columns)} FROM {spec.name}_{layer}"


def history_after_incremental(spec: TableSpec) -> str:
    return f"{table(spec, 'history')} UNION ALL {unseen_source_rows(spec, f'{spec.name}_source', f'{spec.name}_history')}"


def refreshed_current(spec: TableSpec) -> str:
    return merged(spec, table(spec, "current"), latest_rows(spec, table(spec, "history")))


def distinct_latest_source(spec: TableSpec) -> str:
    return f"SELECT DISTINCT * FROM ({latest_rows(spec, table(spec, 'source'))}) x"


def as_of_rows(spec: TableSpec) -> str:
    return latest_rows(spec, f"SELECT * FROM {spec.name}_history WHERE {spec.version} <= {AS_OF_LITERAL}")


def source_diff(spec: TableSpec) -> str:
    k, v = list(spec.keys), spec.version
    ks = ", ".join(k)
    src, hist = f"{spec.name}_source", f"{spec.name}_history"
    nn = " AND ".join(f"{c} IS NOT NULL" for c in k)
    return f"""
WITH s AS (SELECT {ks}, max({v}) AS smax FROM {src} WHERE {nn} GROUP BY {ks}),
     h AS (SELECT {ks}, max({v}) AS hmax FROM {hist} WHERE {nn} GROUP BY {ks}),
     sl AS ({latest_rows(spec, table(spec, 'source'))}),
     ed AS (SELECT DISTINCT {_cols('sl', k)} FROM sl WHERE NOT EXISTS
            (SELECT 1 FROM {hist} x WHERE {_same('x', 'sl', spec.columns)}))
SELECT {', '.join(f'coalesce(s.{c}, h.{c}) AS {c}' for c in k)},
       CASE WHEN h.{k[0]} IS NULL THEN 'new'
            WHEN s.{k[0]} IS NULL THEN 'deleted'
            WHEN smax IS NULL OR hmax IS NULL THEN 'unknown'
            WHEN smax > hmax THEN 'newer'
            WHEN smax < hmax THEN 'older'
            WHEN EXISTS (SELECT 1 FROM ed WHERE {_eq('ed', 's', k)}) THEN 'same_version_edit'
            ELSE 'unchanged' END AS change
FROM s FULL OUTER JOIN h ON {_eq('s', 'h', k)}"""


def intervals(spec: TableSpec) -> str:
    k, v = list(spec.keys), spec.version
    return f"""
WITH d AS (SELECT DISTINCT * FROM {spec.name}_history WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k + [v])})
SELECT {_cols('d', spec.columns)},
       (SELECT min(e.{v}) FROM d e WHERE {_eq('e', 'd', k)} AND e.{v} > d.{v}) AS valid_to
FROM d"""


def moves(spec: TableSpec) -> str:
    k, v, p = list(spec.keys), spec.version, spec.partition_by
    ks = ", ".join(k)
    return f"""
WITH r AS (SELECT DISTINCT {ks}, {v}, {p} FROM {spec.name}_history
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k + [v])}),
     vs AS (SELECT DISTINCT {ks}, {v} FROM r),
     nx AS (SELECT a.*, (SELECT min(b.{v}) FROM vs b WHERE {_eq('b', 'a', k)} AND b.{v} > a.{v}) AS nv FROM vs a)
SELECT DISTINCT {_cols('r1', k)}, r1.{v} AS from_version, nx.nv AS to_version,
       r1.{p} AS from_{p}, r2.{p} AS to_{p}
FROM r r1 JOIN nx ON {_eq('r1', 'nx', k)} AND r1.{v} = nx.{v}
JOIN r r2 ON {_eq('r2', 'nx', k)} AND r2.{v} = nx.nv
WHERE r1.{p} IS DISTINCT FROM r2.{p}"""


def key_expr(spec: TableSpec) -> str:
    if len(spec.keys) == 1:
        return spec.keys[0]
    return " || '-' || ".join(f"CAST({c} AS VARCHAR)" for c in spec.keys)


def per_table(body) -> str:
    return " UNION ALL ".join(body(name, spec) for name, spec in TABLES.items())


def conflicts(spec: TableSpec) -> str:
    k = list(spec.keys)
    ks = ", ".join(k)
    return f"""
WITH l AS ({latest_rows(spec, table(spec, 'history'))}),
     m AS (SELECT {ks}, count(*) AS latest_rows FROM l GROUP BY {ks} HAVING count(*) > 1)
SELECT {_cols('m', k)}, m.latest_rows,
       (SELECT count(*) FROM {spec.name}_current c WHERE {_eq('c', 'm', k)}) AS current_rows
FROM m"""


def deleted(spec: TableSpec) -> str:
    k = list(spec.keys)
    ks = ", ".join(k)
    return f"""
SELECT {ks}, count(*) AS current_rows FROM {spec.name}_current c
WHERE {_nn('c', k)} AND NOT EXISTS (SELECT 1 FROM {spec.name}_source s WHERE {_eq('s', 'c', k)})
GROUP BY {ks}"""


def history_stream_append(spec: TableSpec) -> str:
    k, v = list(spec.keys), spec.version
    nn = " AND ".join(f"s.{c} IS NOT NULL" for c in k + [v])
    anynull = " OR ".join(f"s.{c} IS NULL" for c in k + [v])
    return (
        f"{table(spec, 'history')} UNION ALL "
        f"SELECT DISTINCT {_cols('s', spec.columns)} FROM {spec.name}_source s WHERE {nn} AND NOT EXISTS "
        f"(SELECT 1 FROM {spec.name}_history h WHERE {_eq('h', 's', k + [v])}) UNION ALL "
        f"SELECT {_cols('s', spec.columns)} FROM {spec.name}_source s WHERE {anynull}"
    )


def quarantine(spec: TableSpec) -> str:
    k, v = list(spec.keys), spec.version
    null_key = " OR ".join(f"{c} IS NULL" for c in k)
    return (
        f"SELECT {', '.join(spec.columns)}, CASE WHEN {null_key} THEN 'null_key' ELSE 'null_version' END AS reason "
        f"FROM {spec.name}_source WHERE {null_key} OR {v} IS NULL"
    )


def layer_counts_after(name_to_counts: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, 'history' AS layer, (SELECT count(*) FROM ({h}) x) AS row_count "
        f"UNION ALL SELECT '{name}', 'current', (SELECT count(*) FROM ({c}) y)"
        for name, (h, c) in name_to_counts.items()
    )


def _lake_incremental_counts() -> str:
    out = {}
    for name, spec in TABLES.items():
        hist = f"({history_after_incremental(spec)})"
        out[name] = (
            history_after_incremental(spec),
            merged(spec, table(spec, "current"), latest_rows(spec, f"SELECT * FROM {hist} hh")),
        )
    return layer_counts_after(out)


def _lake_full_counts() -> str:
    return layer_counts_after(
        {name: (table(spec, "source"), latest_rows(spec, table(spec, "source"))) for name, spec in TABLES.items()}
    )


def refresh_plan(spec: TableSpec) -> str:
    k = list(spec.keys)
    ks = ", ".join(k)
    p = spec.partition_by
    return f"""
WITH l AS ({latest_rows(spec, table(spec, 'history'))}),
     sa AS (SELECT {ks}, count(*) AS s_rows FROM l GROUP BY {ks}),
     c AS (SELECT * FROM {spec.name}_current WHERE {' AND '.join(f'{x} IS NOT NULL' for x in k)}),
     ca AS (SELECT {ks}, count(*) AS c_rows FROM c GROUP BY {ks}),
     k AS (SELECT {ks} FROM sa UNION SELECT {ks} FROM ca),
     a AS (
       SELECT {_cols('k', k)},
              CASE WHEN ca.{k[0]} IS NULL THEN 'insert'
                   WHEN sa.{k[0]} IS NULL THEN 'keep'
                   WHEN sa.s_rows > 1 THEN 'conflict'
                   WHEN NOT EXISTS (SELECT 1 FROM c JOIN l ON {_eq('c', 'l', k)}
                                    WHERE {_eq('c', 'k', k)} AND NOT ({_same('c', 'l', spec.columns)}))
                        THEN 'unchanged'
                   ELSE 'update' END AS action
       FROM k LEFT JOIN sa ON {_eq('sa', 'k', k)} LEFT JOIN ca ON {_eq('ca', 'k', k)})
SELECT {ks}, action,
       action = 'update' AND EXISTS (SELECT 1 FROM c JOIN l ON {_eq('c', 'l', k)}
                                     WHERE {_eq('c', 'a', k)} AND c.{p} IS DISTINCT FROM l.{p})
       AS moves_partition
FROM a"""


def refresh_moves(spec: TableSpec) -> str:
    k = list(spec.keys)
    ks = ", ".join(k)
    p = spec.partition_by
    return f"""
WITH l AS ({latest_rows(spec, table(spec, 'history'))}),
     one AS (SELECT {ks} FROM l GROUP BY {ks} HAVING count(*) = 1)
SELECT c.{p} AS from_{p}, l.{p} AS to_{p}, count(*) AS row_count
FROM {spec.name}_current c JOIN l ON {_eq('c', 'l', k)}
WHERE EXISTS (SELECT 1 FROM one WHERE {_eq('one', 'c', k)}) AND c.{p} IS DISTINCT FROM l.{p}
GROUP BY 1, 2"""


# ----------------------------------------------------------------------- constants
CUSTOMER_HISTORY_AFTER_FULL_LOAD = table(CUSTOMER, "source")
ADDRESS_HISTORY_AFTER_FULL_LOAD = table(ADDRESS, "source")
CUSTOMERADDRESS_HISTORY_AFTER_FULL_LOAD = table(CUSTOMERADDRESS, "source")
CUSTOMER_HISTORY_AFTER_INCREMENTAL = history_after_incremental(CUSTOMER)
ADDRESS_HISTORY_AFTER_INCREMENTAL = history_after_incremental(ADDRESS)
CUSTOMERADDRESS_HISTORY_AFTER_INCREMENTAL = history_after_incremental(CUSTOMERADDRESS)
CUSTOMER_HISTORY_AFTER_TWO_INCREMENTALS = (
    CUSTOMER_HISTORY_AFTER_INCREMENTAL
    + " UNION ALL SELECT * FROM customer_source WHERE customerid IS NULL OR modifieddate IS NULL"
)
CUSTOMER_UNSEEN_SOURCE_ROWS = unseen_source_rows(CUSTOMER, "customer_source", "customer_history")
ADDRESS_UNSEEN_SOURCE_ROWS = unseen_source_rows(ADDRESS, "address_source", "address_history")
CUSTOMERADDRESS_UNSEEN_SOURCE_ROWS = unseen_source_rows(CUSTOMERADDRESS, "customeraddress_source", "customeraddress_history")
CUSTOMER_MAX_VERSION_PER_KEY = "SELECT customerid, max(modifieddate) AS modifieddate FROM customer_history GROUP BY customerid"
CUSTOMERADDRESS_MAX_VERSION_PER_KEY = (
    "SELECT customerid, addressid, max(modifieddate) AS modifieddate FROM customeraddress_history GROUP BY customerid, addressid"
)
CUSTOMER_LATEST_ROWS = latest_rows(CUSTOMER, table(CUSTOMER, "history"))
ADDRESS_LATEST_ROWS = latest_rows(ADDRESS, table(ADDRESS, "history"))
CUSTOMERADDRESS_LATEST_ROWS = latest_rows(CUSTOMERADDRESS, table(CUSTOMERADDRESS, "history"))
CUSTOMER_AS_OF_2025 = as_of_rows(CUSTOMER)
CUSTOMERADDRESS_AS_OF_2025 = as_of_rows(CUSTOMERADDRESS)
CUSTOMER_REFRESHED_CURRENT = refreshed_current(CUSTOMER)
ADDRESS_REFRESHED_CURRENT = refreshed_current(ADDRESS)
CUSTOMERADDRESS_REFRESHED_CURRENT = refreshed_current(CUSTOMERADDRESS)
CUSTOMER_CURRENT_UPSERTED_FROM_SOURCE = merged(CUSTOMER, table(CUSTOMER, "current"), distinct_latest_source(CUSTOMER))
CUSTOMERADDRESS_CURRENT_UPSERTED_FROM_SOURCE = merged(
    CUSTOMERADDRESS, table(CUSTOMERADDRESS, "current"), distinct_latest_source(CUSTOMERADDRESS)
)
ADDRESS_CURRENT_UPDATED_ONLY = merged(ADDRESS, table(ADDRESS, "current"), distinct_latest_source(ADDRESS), not_matched=False)
ADDRESS_CURRENT_INSERTED_ONLY = merged(ADDRESS, table(ADDRESS, "current"), distinct_latest_source(ADDRESS), matched=False)
ADDRESS_CURRENT_TEXT_UPSERT = merged(
    ADDRESS, table(ADDRESS, "current"), distinct_latest_source(ADDRESS),
    update=["addressline1", "addressline2", "city", "postalcode", "modifieddate"],
)
CUSTOMER_SOURCE_DIFF = source_diff(CUSTOMER)
ADDRESS_SOURCE_DIFF = source_diff(ADDRESS)
CUSTOMERADDRESS_SOURCE_DIFF = source_diff(CUSTOMERADDRESS)
CUSTOMER_HISTORY_INTERVALS = intervals(CUSTOMER)
ADDRESS_HISTORY_INTERVALS = intervals(ADDRESS)
CUSTOMER_TERRITORY_MOVES = moves(CUSTOMER)
ADDRESS_STATE_MOVES = moves(ADDRESS)
ADDRESS_VERSIONS_PER_KEY = """
SELECT addressid, count(*) AS row_count, count(DISTINCT modifieddate) AS versions,
       min(modifieddate) AS first_version, max(modifieddate) AS last_version
FROM address_history WHERE addressid IS NOT NULL GROUP BY addressid"""
HISTORY_CHANGES_PER_DAY = per_table(
    lambda name, spec: (
        f"SELECT '{name}' AS table_name, CAST(timezone('UTC', modifieddate) AS DATE) AS change_date, "
        f"count(*) AS row_count, count(DISTINCT {key_expr(spec)}) AS key_count "
        f"FROM {name}_history WHERE modifieddate IS NOT NULL GROUP BY 2"
    )
)
HISTORY_PARTITION_COUNTS = per_table(
    lambda name, spec: (
        f"SELECT '{name}' AS table_name, {spec.partition_by} AS partition_value, count(*) AS row_count "
        f"FROM {name}_history GROUP BY {spec.partition_by}"
    )
)
HISTORY_UNMATCHABLE_ROWS = per_table(
    lambda name, spec: (
        f"SELECT '{name}' AS table_name, "
        f"count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in spec.keys)}) AS null_key_rows, "
        f"count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in spec.keys)} AND modifieddate IS NULL) "
        f"AS null_version_rows FROM {name}_history"
    )
)
LOAD_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count FROM {name}_{layer}"
    for name in TABLES
    for layer in ("source", "history", "current")
)
CUSTOMER_REFRESH_CONFLICTS = conflicts(CUSTOMER)
CUSTOMERADDRESS_REFRESH_CONFLICTS = conflicts(CUSTOMERADDRESS)
ADDRESS_REFRESH_CONFLICTS = conflicts(ADDRESS)
CUSTOMER_DELETED_IN_SOURCE = deleted(CUSTOMER)
CUSTOMERADDRESS_DELETED_IN_SOURCE = deleted(CUSTOMERADDRESS)
CUSTOMER_REFRESH_PLAN = refresh_plan(CUSTOMER)
CUSTOMERADDRESS_REFRESH_PLAN = refresh_plan(CUSTOMERADDRESS)
ADDRESS_REFRESH_MOVES = refresh_moves(ADDRESS)
CUSTOMER_REFRESH_MOVES = refresh_moves(CUSTOMER)
CUSTOMER_SOURCE_QUARANTINE = quarantine(CUSTOMER)
CUSTOMERADDRESS_SOURCE_QUARANTINE = quarantine(CUSTOMERADDRESS)
ADDRESS_CURRENT_DUPLICATE_KEYS = """
SELECT addressid, count(*) AS row_count, count(DISTINCT modifieddate) AS versions
FROM address_current GROUP BY addressid HAVING count(*) > 1"""
CUSTOMERADDRESS_ORPHANS = """
SELECT l.*, NOT EXISTS (SELECT 1 FROM customer_current c WHERE c.customerid = l.customerid) AS missing_customer,
            NOT EXISTS (SELECT 1 FROM address_current a WHERE a.addressid = l.addressid) AS missing_address
FROM customeraddress_current l
WHERE NOT EXISTS (SELECT 1 FROM customer_current c WHERE c.customerid = l.customerid)
   OR NOT EXISTS (SELECT 1 FROM address_current a WHERE a.addressid = l.addressid)"""
ADDRESS_SAME_VERSION_EDITS = f"""
SELECT s.* FROM address_source s
WHERE s.addressid IS NOT NULL AND s.modifieddate IS NOT NULL
  AND EXISTS (SELECT 1 FROM address_history h WHERE h.addressid = s.addressid AND h.modifieddate = s.modifieddate)
  AND NOT EXISTS (SELECT 1 FROM address_history h WHERE {_same('h', 's', ADDRESS.columns)})"""
CUSTOMER_BACKDATED_SOURCE_ROWS = """
SELECT s.*, m.mv AS history_max_version
FROM customer_source s JOIN (SELECT customerid, max(modifieddate) AS mv FROM customer_history
                             WHERE customerid IS NOT NULL GROUP BY customerid) m ON m.customerid = s.customerid
WHERE s.modifieddate IS NOT NULL AND s.modifieddate < m.mv"""


def current_drift(spec: TableSpec) -> str:
    k = list(spec.keys)
    return f"""
WITH l AS ({latest_rows(spec, table(spec, 'history'))}),
     lc AS (SELECT *, count(*) AS n FROM l GROUP BY ALL),
     cc AS (SELECT *, count(*) AS n FROM {spec.name}_current WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} GROUP BY ALL),
     bad AS (SELECT DISTINCT {', '.join(f'coalesce(lc.{c}, cc.{c}) AS {c}' for c in k)} FROM lc FULL OUTER JOIN cc
             ON {_same('lc', 'cc', spec.columns)} WHERE lc.n IS DISTINCT FROM cc.n)
SELECT {_cols('b', k)},
       CASE WHEN NOT EXISTS (SELECT 1 FROM l WHERE {_eq('l', 'b', k)}) THEN 'only_current'
            WHEN NOT EXISTS (SELECT 1 FROM cc WHERE {_eq('cc', 'b', k)}) THEN 'only_history'
            ELSE 'different' END AS status
FROM bad b"""


ADDRESS_CURRENT_DRIFT = current_drift(ADDRESS)
CUSTOMER_CURRENT_DRIFT = current_drift(CUSTOMER)
CUSTOMERADDRESS_CURRENT_DRIFT = current_drift(CUSTOMERADDRESS)
ADDRESS_HISTORY_DISTINCT_ROWS = "SELECT DISTINCT * FROM address_history"
CUSTOMER_HISTORY_DISTINCT_ROWS = "SELECT DISTINCT * FROM customer_history"
CUSTOMERADDRESS_HISTORY_DISTINCT_ROWS = "SELECT DISTINCT * FROM customeraddress_history"
ADDRESS_AS_OF_2025 = as_of_rows(ADDRESS)
CUSTOMERADDRESS_HISTORY_INTERVALS = intervals(CUSTOMERADDRESS)
CUSTOMER_ADDRESS_DIMENSION = """
SELECT l.customerid, l.addressid, l.addresstypeid, t.name AS address_type, c.accountnumber, c.customertype,
       c.territoryid, st.name AS territory_name, a.addressline1, a.addressline2, a.city, a.stateprovinceid,
       sp.name AS state_name, a.postalcode
FROM customeraddress_current l
JOIN customer_current c ON c.customerid = l.customerid
JOIN address_current a ON a.addressid = l.addressid
LEFT JOIN address_type t ON t.addresstypeid = l.addresstypeid
LEFT JOIN state_province sp ON sp.stateprovinceid = a.stateprovinceid
LEFT JOIN sales_territory st ON st.territoryid = c.territoryid"""
CURRENT_ADDRESSES_BY_STATE = """
SELECT a.stateprovinceid, sp.name AS state_name, count(DISTINCT a.addressid) AS address_count, count(*) AS row_count
FROM address_current a LEFT JOIN state_province sp ON sp.stateprovinceid = a.stateprovinceid
GROUP BY a.stateprovinceid, sp.name"""
CURRENT_CUSTOMERS_BY_TERRITORY = """
SELECT c.territoryid, st.name AS territory_name, count(DISTINCT c.customerid) AS customers,
       count(DISTINCT CASE WHEN upper(trim(c.customertype)) = 'S' THEN c.customerid END) AS stores,
       count(DISTINCT CASE WHEN upper(trim(c.customertype)) = 'I' THEN c.customerid END) AS individuals
FROM customer_current c LEFT JOIN sales_territory st ON st.territoryid = c.territoryid
GROUP BY c.territoryid, st.name"""
SHARED_ADDRESS_GROUPS = """
WITH RECURSIVE e AS (SELECT DISTINCT customerid, addressid FROM customeraddress_current
                     WHERE customerid IS NOT NULL AND addressid IS NOT NULL),
     cc AS (SELECT DISTINCT a.customerid AS c, b.customerid AS d FROM e a JOIN e b ON a.addressid = b.addressid),
     r(c, d) AS (SELECT c, d FROM cc UNION SELECT r.c, cc.d FROM r JOIN cc ON r.d = cc.c)
SELECT c AS customerid, min(d) AS group_id, count(DISTINCT d) AS group_size FROM r GROUP BY c"""
CUSTOMER_HISTORY_AFTER_STREAM = history_stream_append(CUSTOMER)
CUSTOMERADDRESS_HISTORY_AFTER_STREAM = history_stream_append(CUSTOMERADDRESS)
ADDRESS_CURRENT_AFTER_STREAM = f"""
WITH hs AS (SELECT DISTINCT * FROM ({latest_rows(ADDRESS, table(ADDRESS, 'history'))}) x)
SELECT * FROM hs UNION ALL
SELECT c.* FROM address_current c WHERE NOT EXISTS (SELECT 1 FROM hs WHERE hs.addressid = c.addressid)"""
# When the history arrives as a single batch no row is behind the watermark, so the hourly
# stream counts every non-NULL version.
ADDRESS_VERSIONS_PER_HOUR = """
SELECT 'address' AS table_name,
       date_trunc('hour', timezone('UTC', modifieddate)) AS window_start,
       date_trunc('hour', timezone('UTC', modifieddate)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS new_versions, 0 AS late_versions
FROM address_history WHERE modifieddate IS NOT NULL GROUP BY 2, 3"""
CUSTOMER_CURRENT_AFTER_LOAD_AND_REFRESH = merged(
    CUSTOMER, table(CUSTOMER, "current"),
    latest_rows(CUSTOMER, f"SELECT * FROM ({history_after_incremental(CUSTOMER)}) hh"),
)
def seed_rows(spec: TableSpec, n: int = 10) -> str:
    """The first ``n`` source rows in column order, NULLs first (the seed load's choice)."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in spec.columns)
    return f"SELECT {', '.join(spec.columns)} FROM {spec.name}_source ORDER BY {order} LIMIT {n}"


ADDRESS_SEED_ROWS = seed_rows(ADDRESS)
CUSTOMERADDRESS_SEED_ROWS = seed_rows(CUSTOMERADDRESS)
LAKE_INCREMENTAL_RUN_COUNTS = _lake_incremental_counts()
LAKE_FULL_RELOAD_COUNTS = _lake_full_counts()
LAKE_BOOTSTRAP_COUNTS = LAKE_FULL_RELOAD_COUNTS
CUSTOMER_SOURCE_ROWS = table(CUSTOMER, "source")
ADDRESS_HISTORY_ROWS = table(ADDRESS, "history")
CUSTOMER_CURRENT_ROWS = table(CUSTOMER, "current")


# Stored segments that no version readable since 1 October 2026 references.
UNREFERENCED_SEGMENTS = """
WITH since AS (
  SELECT tablename, max(publishedat) AS since FROM layer_versions
  WHERE epoch_us(publishedat) <= epoch_us(TIMESTAMP '2026-10-01 00:00:00') GROUP BY tablename
)
SELECT s.segmentid, s.tablename, s.bytes FROM layer_segments s
WHERE s.writtenat < (SELECT since FROM since WHERE since.tablename = s.tablename)
  AND NOT EXISTS (
    SELECT 1 FROM layer_references r JOIN layer_versions v ON v.versionid = r.versionid JOIN since g ON g.tablename = v.tablename
    WHERE r.segmentid = s.segmentid AND v.publishedat >= g.since)
"""

CUSTOMERS_BY_TERRITORY_AND_MONTH = """
WITH months AS (SELECT (DATE '2019-02-01' + to_months(i::INT))::DATE AS month FROM generate_series(0, 93) g(i)),
newest AS (
  SELECT m.month, h.customerid, max(h.modifieddate) AS modifieddate FROM months m
  JOIN customer_history h ON epoch_us(h.modifieddate) <= epoch_us(m.month::TIMESTAMP) WHERE h.customerid IS NOT NULL GROUP BY ALL
)
SELECT n.month, h.territoryid, t.name AS territory_name, count(DISTINCT h.customerid) AS customers
FROM newest n JOIN customer_history h ON h.customerid = n.customerid AND h.modifieddate = n.modifieddate
LEFT JOIN sales_territory t ON t.territoryid = h.territoryid GROUP BY ALL
"""


def _valid_rows(spec: TableSpec) -> str:
    """Distinct matchable history rows with the end of their validity."""
    k, v, h = list(spec.keys), spec.version, f"{spec.name}_history"
    return (
        f"SELECT d.*, (SELECT min(n.{v}) FROM {h} n WHERE {_eq('n', 'd', k)} AND n.{v} > d.{v}) AS ends "
        f"FROM (SELECT DISTINCT * FROM {h}) d WHERE {_nn('d', k + [v])}"
    )


DIMENSION_WITH_VALIDITY = f"""
WITH l AS ({_valid_rows(CUSTOMERADDRESS)}), c AS ({_valid_rows(CUSTOMER)}), a AS ({_valid_rows(ADDRESS)}),
periods AS (
  SELECT l.customerid, l.addressid, l.addresstypeid, c.territoryid, c.accountnumber, c.customertype,
    a.addressline1, a.addressline2, a.city, a.stateprovinceid, a.postalcode,
    greatest(l.modifieddate, c.modifieddate, a.modifieddate) AS valid_from, least(l.ends, c.ends, a.ends) AS valid_to
  FROM l JOIN c ON c.customerid = l.customerid JOIN a ON a.addressid = l.addressid
)
SELECT * FROM periods WHERE valid_to IS NULL OR valid_from < valid_to
"""

ADDRESS_CURRENT_WITH_SETTLED_TIES = f"""
WITH s AS (
  SELECT * FROM address_history WHERE addressid IS NOT NULL AND modifieddate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY addressid ORDER BY modifieddate DESC, rowguid DESC NULLS LAST) = 1
)
SELECT {_cols('s', ADDRESS.columns)} FROM address_current c JOIN s ON s.addressid = c.addressid
UNION ALL
SELECT {_cols('c', ADDRESS.columns)} FROM address_current c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.addressid = c.addressid)
UNION ALL
SELECT {_cols('s', ADDRESS.columns)} FROM s WHERE NOT EXISTS (SELECT 1 FROM address_current c WHERE s.addressid = c.addressid)
"""

ROWS_ERASED_AND_LEFT = """
WITH e AS (
  SELECT customerid FROM (SELECT customerid FROM customer_history UNION SELECT customerid FROM customer_current)
  WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM customer_source WHERE customerid IS NOT NULL)
),
links AS (SELECT customerid, addressid FROM customeraddress_history UNION SELECT customerid, addressid FROM customeraddress_current),
a AS (
  SELECT addressid FROM links WHERE customerid IN (FROM e) AND addressid IS NOT NULL
  EXCEPT SELECT addressid FROM links WHERE customerid NOT IN (FROM e)
)
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{layer}' AS layer, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_left "
    f"FROM (SELECT coalesce({key} IN (FROM {erased}), false) AS gone FROM {t}_{layer})"
    for t, key, erased in (("customer", "customerid", "e"), ("customeraddress", "customerid", "e"), ("address", "addressid", "a"))
    for layer in ("history", "current")
)

CUSTOMER_LAYERS_AFTER_CHANGES = f"""
WITH known AS (SELECT * FROM customer_changes WHERE operation IN ('insert', 'update', 'delete')),
latest AS (SELECT * FROM known WHERE customerid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY changeid DESC) = 1)
SELECT 'history' AS layer, NULL::BIGINT AS changeid, NULL::VARCHAR AS operation, {_cols('h', CUSTOMER.columns)} FROM customer_history h
UNION ALL SELECT 'history', changeid, operation, {_cols('k', CUSTOMER.columns)} FROM known k
UNION ALL SELECT 'current', NULL, NULL, {_cols('c', CUSTOMER.columns)} FROM customer_current c
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.customerid = c.customerid)
UNION ALL SELECT 'current', changeid, operation, {_cols('l', CUSTOMER.columns)} FROM latest l WHERE operation <> 'delete'
"""


def changed_partitions(spec: TableSpec) -> str:
    """What a refresh for the appended keys alone changes in each partition of current."""
    unseen = unseen_source_rows(spec, f"{spec.name}_source", f"{spec.name}_history")
    newest = latest_rows(spec, history_after_incremental(spec))
    newest = f"SELECT n.* FROM ({newest}) n WHERE EXISTS (SELECT 1 FROM ({unseen}) u WHERE {_eq('u', 'n', spec.keys)})"
    before, after, p = table(spec, "current"), merged(spec, table(spec, "current"), newest), spec.partition_by
    return f"""
SELECT '{spec.name}' AS table_name, {p} AS partition_value, sum(added)::BIGINT AS rows_added, sum(removed)::BIGINT AS rows_removed,
    sum(held)::BIGINT AS row_count, sum(added) + sum(removed) > 0 AS rewritten
FROM (
    SELECT {p}, 1 AS added, 0 AS removed, 0 AS held FROM (({after}) EXCEPT ALL ({before}))
    UNION ALL SELECT {p}, 0, 1, 0 FROM (({before}) EXCEPT ALL ({after}))
    UNION ALL SELECT {p}, 0, 0, 1 FROM ({after})
) GROUP BY {p}"""


CURRENT_PARTITIONS_CHANGED = per_table(lambda name, spec: changed_partitions(spec))

ALL: dict[str, str] = {
    "address_history_incremental_bucketed": ADDRESS_HISTORY_AFTER_INCREMENTAL,
    "lake_delta_run": CURRENT_PARTITIONS_CHANGED,
    "customer_history_full": CUSTOMER_HISTORY_AFTER_FULL_LOAD,
    "address_history_full": ADDRESS_HISTORY_AFTER_FULL_LOAD,
    "customeraddress_history_full": CUSTOMERADDRESS_HISTORY_AFTER_FULL_LOAD,
    "customer_history_incremental": CUSTOMER_HISTORY_AFTER_INCREMENTAL,
    "address_history_incremental": ADDRESS_HISTORY_AFTER_INCREMENTAL,
    "customeraddress_history_incremental": CUSTOMERADDRESS_HISTORY_AFTER_INCREMENTAL,
    "history_incremental_rerun": CUSTOMER_HISTORY_AFTER_TWO_INCREMENTALS,
    "customer_new_versions": CUSTOMER_UNSEEN_SOURCE_ROWS,
    "address_new_versions": ADDRESS_UNSEEN_SOURCE_ROWS,
    "customeraddress_new_versions": CUSTOMERADDRESS_UNSEEN_SOURCE_ROWS,
    "customer_max_version": CUSTOMER_MAX_VERSION_PER_KEY,
    "customeraddress_max_version": CUSTOMERADDRESS_MAX_VERSION_PER_KEY,
    "customer_latest": CUSTOMER_LATEST_ROWS,
    "address_latest": ADDRESS_LATEST_ROWS,
    "customeraddress_latest": CUSTOMERADDRESS_LATEST_ROWS,
    "customer_current_rebuild": CUSTOMER_LATEST_ROWS,
    "address_current_rebuild": ADDRESS_LATEST_ROWS,
    "customeraddress_current_rebuild": CUSTOMERADDRESS_LATEST_ROWS,
    "customer_as_of": CUSTOMER_AS_OF_2025,
    "customeraddress_as_of": CUSTOMERADDRESS_AS_OF_2025,
    "customer_current_refresh": CUSTOMER_REFRESHED_CURRENT,
    "address_current_refresh": ADDRESS_REFRESHED_CURRENT,
    "customeraddress_current_refresh": CUSTOMERADDRESS_REFRESHED_CURRENT,
    "current_refresh_rerun": ADDRESS_REFRESHED_CURRENT,
    "customer_upsert_source": CUSTOMER_CURRENT_UPSERTED_FROM_SOURCE,
    "customeraddress_upsert_source": CUSTOMERADDRESS_CURRENT_UPSERTED_FROM_SOURCE,
    "address_update_only": ADDRESS_CURRENT_UPDATED_ONLY,
    "address_insert_only": ADDRESS_CURRENT_INSERTED_ONLY,
    "address_upsert_column_map": ADDRESS_CURRENT_TEXT_UPSERT,
    "customer_source_diff": CUSTOMER_SOURCE_DIFF,
    "address_source_diff": ADDRESS_SOURCE_DIFF,
    "customer_history_intervals": CUSTOMER_HISTORY_INTERVALS,
    "address_history_intervals": ADDRESS_HISTORY_INTERVALS,
    "customer_territory_moves": CUSTOMER_TERRITORY_MOVES,
    "address_state_moves": ADDRESS_STATE_MOVES,
    "history_versions_per_key": ADDRESS_VERSIONS_PER_KEY,
    "history_changes_per_day": HISTORY_CHANGES_PER_DAY,
    "history_partition_counts": HISTORY_PARTITION_COUNTS,
    "history_unmatchable_rows": HISTORY_UNMATCHABLE_ROWS,
    "load_row_counts": LOAD_ROW_COUNTS,
    "customer_refresh_conflicts": CUSTOMER_REFRESH_CONFLICTS,
    "customeraddress_refresh_conflicts": CUSTOMERADDRESS_REFRESH_CONFLICTS,
    "customer_deleted_in_source": CUSTOMER_DELETED_IN_SOURCE,
    "customeraddress_deleted_in_source": CUSTOMERADDRESS_DELETED_IN_SOURCE,
    "customer_refresh_plan": CUSTOMER_REFRESH_PLAN,
    "address_refresh_moves": ADDRESS_REFRESH_MOVES,
    "customer_source_quarantine": CUSTOMER_SOURCE_QUARANTINE,
    "customeraddress_source_quarantine": CUSTOMERADDRESS_SOURCE_QUARANTINE,
    "current_duplicate_keys": ADDRESS_CURRENT_DUPLICATE_KEYS,
    "customeraddress_orphans": CUSTOMERADDRESS_ORPHANS,
    "source_same_version_edits": ADDRESS_SAME_VERSION_EDITS,
    "source_backdated_versions": CUSTOMER_BACKDATED_SOURCE_ROWS,
    "address_current_drift": ADDRESS_CURRENT_DRIFT,
    "address_history_compact": ADDRESS_HISTORY_DISTINCT_ROWS,
    "customer_address_dimension": CUSTOMER_ADDRESS_DIMENSION,
    "current_addresses_by_state": CURRENT_ADDRESSES_BY_STATE,
    "current_customers_by_territory": CURRENT_CUSTOMERS_BY_TERRITORY,
    "shared_address_groups": SHARED_ADDRESS_GROUPS,
    "customer_history_stream_append": CUSTOMER_HISTORY_AFTER_STREAM,
    "customeraddress_history_stream_append": CUSTOMERADDRESS_HISTORY_AFTER_STREAM,
    "address_current_stream_upsert": ADDRESS_CURRENT_AFTER_STREAM,
    "lake_incremental_run": LAKE_INCREMENTAL_RUN_COUNTS,
    "lake_full_reload": LAKE_FULL_RELOAD_COUNTS,
    "customer_source_extract": CUSTOMER_SOURCE_ROWS,
    "address_history_read": ADDRESS_HISTORY_ROWS,
    "customer_current_read": CUSTOMER_CURRENT_ROWS,
    "address_as_of": ADDRESS_AS_OF_2025,
    "customeraddress_history_intervals": CUSTOMERADDRESS_HISTORY_INTERVALS,
    "customer_current_drift": CUSTOMER_CURRENT_DRIFT,
    "customeraddress_current_drift": CUSTOMERADDRESS_CURRENT_DRIFT,
    "customer_history_compact": CUSTOMER_HISTORY_DISTINCT_ROWS,
    "customeraddress_history_compact": CUSTOMERADDRESS_HISTORY_DISTINCT_ROWS,
    "customeraddress_source_diff": CUSTOMERADDRESS_SOURCE_DIFF,
    "address_refresh_conflicts": ADDRESS_REFRESH_CONFLICTS,
    "customer_refresh_moves": CUSTOMER_REFRESH_MOVES,
    "customeraddress_refresh_plan": CUSTOMERADDRESS_REFRESH_PLAN,
    "history_changes_stream_hourly": ADDRESS_VERSIONS_PER_HOUR,
    "lake_entry_dispatch": CUSTOMER_CURRENT_AFTER_LOAD_AND_REFRESH,
    "address_history_seed": ADDRESS_SEED_ROWS,
    "customeraddress_history_seed": CUSTOMERADDRESS_SEED_ROWS,
    "lake_bootstrap": LAKE_BOOTSTRAP_COUNTS,
    "history_vacuum": UNREFERENCED_SEGMENTS,
    "customers_by_territory_monthly": CUSTOMERS_BY_TERRITORY_AND_MONTH,
    "customer_address_dimension_history": DIMENSION_WITH_VALIDITY,
    "current_refresh_dedup_ties": ADDRESS_CURRENT_WITH_SETTLED_TIES,
    "customer_erasure": ROWS_ERASED_AND_LEFT,
    "customer_changes_stream_apply": CUSTOMER_LAYERS_AFTER_CHANGES,
}
