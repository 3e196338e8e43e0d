"""DuckDB reference queries for the streaming jobs' outputs after all input has been processed."""

from churnlake.sql import GOLD_SELECT_LIST, statement

STREAM_SOURCE_INGEST = statement(
    "SELECT * EXCLUDE (line_no, contract), nullif(contract, '') AS contract FROM source_records"
)

STREAM_GOLD_APPEND = statement(
    f"SELECT update_id, changed_at, {GOLD_SELECT_LIST} FROM valid_updates"
)

STREAM_DOCUMENT_UPSERT = statement(
    f"SELECT {GOLD_SELECT_LIST}, update_id, changed_at FROM latest_updates"
)

STREAM_CONTRACT_KPIS = statement("""
    SELECT contract, count(*) AS customer_count, count(*) FILTER (label = 1) AS churned_customers,
        avg(label) AS churn_rate
    FROM latest_updates GROUP BY contract
""")

STREAM_CHURN_ALERTS = statement("""
    WITH active AS (
        SELECT customerid,
            max(monthlycharges) FILTER (isfinite(monthlycharges)) AS previous_monthlycharges
        FROM valid_customers GROUP BY customerid HAVING max(label) = 0)
    SELECT customerid, update_id, received_at, contract, monthlycharges, previous_monthlycharges
    FROM valid_updates JOIN active USING (customerid) WHERE label = 1
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY received_at, update_id) = 1
""")

STREAM_DAILY_CHURN = statement("""
    SELECT changed_at::DATE AS change_day, contract, count(*) AS update_count,
        count(*) FILTER (label = 1) AS churned_updates,
        count(DISTINCT customerid) FILTER (label = 1) AS churned_customers
    FROM valid_updates WHERE received_at <= changed_at + INTERVAL 168 HOUR
    GROUP BY change_day, contract
""")

STREAM_QUALITY_MONITOR = statement("""
    SELECT received_at::DATE AS received_day, count(*) AS row_count,
        count(DISTINCT update_id) AS update_count,
        count(DISTINCT update_id) FILTER (customerid IS NULL) AS rejected_id,
        count(DISTINCT update_id) FILTER (customerid IS NOT NULL AND NOT passes) AS rejected_tenure,
        count(DISTINCT update_id) FILTER (changed_at IS NULL) AS undated,
        count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 168 HOUR)
            AS late_updates,
        floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_lag_seconds
    FROM typed_updates GROUP BY received_day
""")
