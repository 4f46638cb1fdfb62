"""DuckDB reference SQL for testing customer ID linking. Fitted models have no SQL equivalent."""

from starwharf.functions.duckdb_sql import parse_as
from starwharf.plans.models.buyers import EMAIL_COLUMN, POSTAL_IDENTITY_COLUMNS
from starwharf.schemas import ColumnKind

_POSTAL_IDENTITY_SQL = ", ".join(
    f"lower({parse_as(ColumnKind.LABEL, name)})" for name in POSTAL_IDENTITY_COLUMNS
)

CUSTOMER_ID_LINKING = f"""
WITH RECURSIVE people AS (
    SELECT DISTINCT {parse_as(ColumnKind.INTEGER, "customer_id")} AS id,
        lower({parse_as(ColumnKind.LABEL, EMAIL_COLUMN)}) AS email, [{_POSTAL_IDENTITY_SQL}] AS postal
    FROM orders_raw WHERE id IS NOT NULL
), links AS (
    SELECT a.id, b.id AS other FROM people a JOIN people b USING (email) WHERE email LIKE '%@%'
    UNION
    SELECT a.id, b.id FROM people a JOIN people b USING (postal) WHERE list_count(postal) = 4
), reached(id, other) AS (
    SELECT id, id FROM people
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id AS customer_id, min(other) AS buyer_id, count(*) AS id_count FROM reached GROUP BY 1
"""
