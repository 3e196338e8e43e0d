"""DuckDB reference queries defining the expected results of the incremental jobs and history reports."""

from churnlake.sql import (
    GOLD_SELECT_LIST,
    LATEST_FIRST_WINDOW,
    LAYER_SELECT_LIST,
    as_double,
    statement,
    trim_whitespace,
)

_MERGED_CUSTOMERS_SQL = """SELECT * FROM latest_updates
    UNION ALL BY NAME SELECT * FROM valid_customers ANTI JOIN latest_updates USING (customerid)"""

CURATED_UPSERT = statement(
    f"SELECT {LAYER_SELECT_LIST}, update_id, changed_at FROM ({_MERGED_CUSTOMERS_SQL})"
)

GOLD_INCREMENTAL_REFRESH = statement(
    f"SELECT {GOLD_SELECT_LIST} FROM ({_MERGED_CUSTOMERS_SQL})"
)

GOLD_AS_OF = statement(f"""
    WITH known AS (
        SELECT * FROM valid_updates
        WHERE received_at < '2025-07-01' AND (changed_at IS NULL OR changed_at < '2025-07-01')
        QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1)
    SELECT {GOLD_SELECT_LIST}, update_id FROM known
    UNION ALL SELECT {GOLD_SELECT_LIST}, NULL FROM valid_customers ANTI JOIN known USING (customerid)
""")

DOCUMENT_UPSERT = statement("""
    WITH winners AS (
        SELECT customerid, contract, label::DOUBLE AS label,
            if(isfinite(monthlycharges), monthlycharges, NULL) AS monthlycharges
        FROM export_records WHERE customerid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY file_id DESC, line_no DESC) = 1)
    SELECT doc_id AS old_doc_id, if(doc_id IS NULL, 'inserted', 'updated') AS outcome,
        customerid, winners.contract, winners.monthlycharges, winners.label, cltv
    FROM winners LEFT JOIN document_fields USING (customerid)
    UNION ALL
    SELECT doc_id, 'kept', customerid, contract, monthlycharges, label, cltv
    FROM document_fields ANTI JOIN winners USING (customerid)
""")

DOCUMENT_LABEL_REPAIR = statement(f"""
    WITH mistyped AS (
        SELECT doc_id, CASE json_type WHEN 'string' THEN {as_double("(content ->> '$')")}
            WHEN 'boolean' THEN if((content ->> '$') = 'true', 1, 0) END AS meant
        FROM document_members WHERE field_name = 'label')
    SELECT doc_id, customerid, monthlycharges, cltv, if(meant IN (0, 1), meant, label) AS label
    FROM document_fields LEFT JOIN mistyped USING (doc_id)
""")

LATE_ARRIVAL_RESTATEMENT = statement("""
    WITH first_reports AS (
        SELECT date_trunc('month', changed_at)::DATE AS month_start, received_at,
            month_start + INTERVAL 1 MONTH AS closed_at
        FROM valid_updates WHERE label = 1 AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY month_start, customerid ORDER BY received_at) = 1)
    SELECT month_start, count(*) FILTER (received_at < closed_at) AS churned_at_close,
        count(*) AS churned_in_the_end, 1 - churned_at_close / count(*) AS missed_share,
        greatest(max(date_diff('day', closed_at, received_at)) + 1, 0)::INTEGER AS days_to_complete
    FROM first_reports GROUP BY month_start
""")

CUSTOMER_HISTORY = statement("""
    WITH moments AS (
        SELECT customerid, changed_at, contract, monthlycharges, label
        FROM valid_updates WHERE changed_at IS NOT NULL
        QUALIFY update_id = max(update_id) OVER (PARTITION BY customerid, changed_at)),
    marked AS (
        SELECT *, contract IS DISTINCT FROM lag(contract) OVER timeline
            OR monthlycharges IS DISTINCT FROM lag(monthlycharges) OVER timeline
            OR label IS DISTINCT FROM lag(label) OVER timeline AS starts
        FROM moments WINDOW timeline AS (PARTITION BY customerid ORDER BY changed_at)),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customerid ORDER BY changed_at)
            AS version_no
        FROM marked)
    SELECT customerid, version_no, contract, monthlycharges, label, min(changed_at) AS valid_from,
        lead(min(changed_at)) OVER (PARTITION BY customerid ORDER BY version_no) AS valid_to,
        count(*) AS update_count
    FROM numbered GROUP BY customerid, version_no, contract, monthlycharges, label
""")

_PURGE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS store_name, count(*) AS rows_before,
        count(*) - count(expired_id) AS rows_after, count(DISTINCT expired_id) AS customers_erased
    FROM {relation} LEFT JOIN expired ON customerid = expired_id"""
    for name, relation in {
        "workload": "customers_raw",
        "landing": "customers_raw",
        "updates": "customer_updates",
        "curated": f"({_MERGED_CUSTOMERS_SQL})",
        "functional": f"({_MERGED_CUSTOMERS_SQL})",
        "history": f"({CUSTOMER_HISTORY})",
        "csv": "export_texts",
        "documents": "document_fields",
    }.items()
)
LAKE_RETENTION_PURGE = statement(f"""
    WITH expired AS (
        SELECT customerid AS expired_id FROM latest_updates
        WHERE label = 1 AND changed_at < '2025-07-01')
    {_PURGE_COUNTS_SQL}
""")

CONTRACT_TRANSITIONS = statement("""
    WITH steps AS (
        SELECT customerid, lag(contract) OVER timeline AS from_contract, contract AS to_contract,
            lag(label) OVER timeline AS from_label, label
        FROM valid_updates
        WINDOW timeline AS (PARTITION BY customerid ORDER BY changed_at NULLS FIRST, update_id))
    SELECT from_contract, to_contract, count(*) AS step_count,
        count(DISTINCT customerid) AS customer_count,
        count(*) FILTER (from_label = 0 AND label = 1) AS churn_steps,
        count(*) / sum(count(*)) OVER (PARTITION BY from_contract) AS step_share
    FROM steps WHERE from_label IS NOT NULL GROUP BY from_contract, to_contract
""")

EXPORT_CHANGE_FEED = statement(f"""
    WITH earlier AS (SELECT {GOLD_SELECT_LIST} FROM export_records),
    present AS (
        SELECT * REPLACE (nullif({trim_whitespace("customerid")}, '') AS customerid,
            nullif({trim_whitespace("contract")}, '') AS contract)
        FROM (SELECT {GOLD_SELECT_LIST} FROM valid_customers))
    SELECT *, count(*) AS copies FROM (FROM present EXCEPT ALL FROM earlier) GROUP BY ALL
    UNION ALL SELECT *, -count(*) FROM (FROM earlier EXCEPT ALL FROM present) GROUP BY ALL
""")

# Opening and closing state of every known customer for each month that has an update.
_MONTH_END_CTES = """
    months AS (
        SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start
        FROM valid_updates WHERE changed_at IS NOT NULL),
    reports AS (
        SELECT customerid, '-infinity'::TIMESTAMP AS changed_at, 0 AS update_id,
            max(label) AS label, max(monthlycharges) FILTER (isfinite(monthlycharges)) AS charge
        FROM valid_customers GROUP BY customerid
        UNION ALL
        SELECT customerid, changed_at, update_id, label,
            if(isfinite(monthlycharges), monthlycharges, NULL)
        FROM valid_updates),
    states AS (
        SELECT month_start, customerid, min(changed_at) AS first_seen,
            max(changed_at) >= month_start AS has_news,
            last(label ORDER BY changed_at, update_id) AS closing,
            last(label ORDER BY changed_at, update_id) FILTER (changed_at < month_start) AS opening,
            last(charge ORDER BY changed_at, update_id) AS pays,
            last(charge ORDER BY changed_at, update_id) FILTER (changed_at < month_start) AS paid
        FROM months JOIN reports ON changed_at < month_start + INTERVAL 1 MONTH
        GROUP BY month_start, customerid)"""

MONTHLY_CHURN_FLOW = statement(f"""
    WITH {_MONTH_END_CTES}
    SELECT month_start, count(*) FILTER (opening = 0) AS opening_active,
        count(*) FILTER (opening IS NULL AND closing = 0) AS joined,
        count(*) FILTER (opening IS NULL AND closing = 1) AS joined_churned,
        count(*) FILTER (opening = 0 AND closing = 1) AS lost,
        count(*) FILTER (opening = 1 AND closing = 0) AS won_back,
        count(*) FILTER (closing = 0) AS closing_active
    FROM states GROUP BY month_start
""")

MONTHLY_REVENUE_BRIDGE = statement(f"""
    WITH {_MONTH_END_CTES}
    SELECT month_start, sum(earned) AS opening_revenue,
        sum(if(opening IS NULL, earns, 0)) AS joined, sum(if(opening = 1, earns, 0)) AS won_back,
        sum(if(opening = 0 AND closing = 0, greatest(earns - earned, 0), 0)) AS raised,
        sum(if(opening = 0 AND closing = 0, greatest(earned - earns, 0), 0)) AS lowered,
        sum(if(closing = 1, earned, 0)) AS lost, sum(earns) AS closing_revenue
    FROM (SELECT *, if(opening = 0, coalesce(paid, 0), 0) AS earned,
        if(closing = 0, coalesce(pays, 0), 0) AS earns FROM states)
    GROUP BY month_start
""")

COHORT_RETENTION = statement("""
    WITH news AS (
        SELECT *, date_trunc('month', changed_at)::DATE AS month_start,
            min(month_start) OVER (PARTITION BY customerid) AS cohort_month
        FROM valid_updates ANTI JOIN valid_customers USING (customerid)
        WHERE changed_at IS NOT NULL),
    standing AS (
        SELECT cohort_month, months_since, last(label ORDER BY changed_at, update_id) AS label
        FROM (SELECT *, unnest(generate_series(date_diff('month', cohort_month, month_start),
                date_diff('month', cohort_month, (SELECT max(month_start) FROM news))))
            AS months_since FROM news)
        GROUP BY cohort_month, months_since, customerid)
    SELECT cohort_month, months_since::INTEGER AS months_since, count(*) AS cohort_size,
        count(*) FILTER (label = 0) AS active_customers, avg(1 - label) AS active_share
    FROM standing GROUP BY cohort_month, months_since
""")

PRICE_CHANGE_CHURN = statement(f"""
    WITH {_MONTH_END_CTES}
    SELECT CASE WHEN pays < 0.9 * paid THEN 'large_cut' WHEN pays < paid THEN 'small_cut'
            WHEN pays = paid THEN 'unchanged' WHEN pays <= 1.1 * paid THEN 'small_rise'
            ELSE 'large_rise' END AS price_change,
        count(*) AS change_count, count(later) AS followed_up,
        count(*) FILTER (later = 1) AS churned_next, avg(later) AS churn_rate
    FROM (SELECT *, lead(closing) OVER (PARTITION BY customerid ORDER BY month_start) AS later
        FROM states WHERE has_news)
    WHERE opening = 0 AND closing = 0 AND paid > 0 AND pays > 0 GROUP BY price_change
""")
