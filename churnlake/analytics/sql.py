"""DuckDB reference queries that define the expected results of the exact churn reports."""

from itertools import combinations

from churnlake.schemas import (
    ADD_ON_COLUMNS,
    ATTRIBUTE_COLUMNS,
    CHARGE_COLUMNS,
    GOLD_COLUMNS,
)
from churnlake.sql import CHURN_COUNTS, GOLD_SELECT_LIST, unpivot_columns, statement

_FINITE_CHARGE = "if(isfinite(monthlycharges), monthlycharges, NULL)"
_LINE_SERVICES = ("phoneservice", "multiplelines", *ADD_ON_COLUMNS)

GOLD_KPIS = statement("""
    SELECT count(*) AS total_rows, count(*) FILTER (label = 1) AS churned_rows,
        avg(label) AS churn_rate, count(DISTINCT customerid) AS distinct_customers,
        count(DISTINCT customerid) FILTER (label = 1) AS churned_customers
    FROM valid_customers
""")

CHURN_BY_CONTRACT = statement(f"""
    SELECT contract, {CHURN_COUNTS}, avg(label) AS churn_rate, avg(tenure) AS avg_tenure,
        avg({_FINITE_CHARGE}) AS avg_monthlycharges,
        coalesce(sum({_FINITE_CHARGE}) FILTER (label = 0), 0) AS kept_revenue,
        coalesce(sum({_FINITE_CHARGE}) FILTER (label = 1), 0) AS lost_revenue
    FROM valid_customers GROUP BY contract
""")

CHURN_SEGMENT_CUBE = statement(f"""
    SELECT grouping(contract, internetservice, tenure_year)::INTEGER AS total_mask,
        contract, internetservice, tenure_year, {CHURN_COUNTS}, avg(label) AS churn_rate
    FROM (SELECT *, least(tenure // 12, 6) AS tenure_year FROM valid_customers)
    GROUP BY CUBE (contract, internetservice, tenure_year) HAVING count(*) > 0
""")

CHURN_BY_ATTRIBUTE = statement(f"""
    SELECT column_name AS attribute_name, value AS attribute_value, {CHURN_COUNTS},
        avg(label) AS churn_rate,
        avg(label) / (SELECT nullif(avg(label), 0) FROM valid_customers) AS lift
    FROM attribute_values GROUP BY column_name, value
""")

CHURN_BY_CHARGE_DECILE = statement(f"""
    WITH ranked AS (
        SELECT column_name, value, label, count(*) OVER (PARTITION BY column_name) AS n,
            rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS cheaper
        FROM ({unpivot_columns("valid_customers", CHARGE_COLUMNS, "DOUBLE")}) WHERE isfinite(value))
    SELECT column_name, (1 + 10 * cheaper // n)::INTEGER AS decile, min(value) AS min_charge,
        max(value) AS max_charge, {CHURN_COUNTS}, avg(label) AS churn_rate
    FROM ranked GROUP BY column_name, decile
""")

_SUBSCRIBED_SERVICES_SQL = ", ".join(
    f"if({name} = 'Yes', '{name}', NULL)" for name in _LINE_SERVICES
)
FREQUENT_SERVICE_BUNDLES = statement(f"""
    WITH holdings AS (
        SELECT list_sort(list_distinct([{_SUBSCRIBED_SERVICES_SQL}, if(internetservice = 'DSL', 'dsl', NULL),
            if(internetservice = 'Fiber optic', 'fiber', NULL)])) AS held, label
        FROM valid_customers),
    subsets AS (
        SELECT list_filter(held, lambda name, place: (choice >> (place - 1)) & 1 = 1) AS services,
            label
        FROM (SELECT *, unnest(range(1, 1 << len(held))) AS choice FROM holdings))
    SELECT array_to_string(services, '+') AS bundle, len(services)::INTEGER AS bundle_size,
        {CHURN_COUNTS}, count(*) / (SELECT count(*) FROM holdings) AS support,
        avg(label) AS churn_rate
    FROM subsets GROUP BY services HAVING 50 * count(*) >= (SELECT count(*) FROM holdings)
""")

TOP_CHURNED_BY_VALUE = statement("""
    SELECT contract,
        row_number() OVER (PARTITION BY contract ORDER BY totalcharges DESC, customerid)::INTEGER
            AS rank_no,
        customerid, totalcharges, tenure
    FROM (SELECT * FROM valid_customers WHERE label = 1 AND isfinite(totalcharges)
        QUALIFY row_number() OVER (
            PARTITION BY contract, customerid ORDER BY totalcharges DESC, tenure DESC) = 1)
    QUALIFY rank_no <= 100
""")

RETENTION_CURVE = statement("""
    SELECT *, product(1 - churned_rows / at_risk) OVER (PARTITION BY contract ORDER BY tenure)
        AS retention
    FROM (SELECT contract, tenure,
            sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC)::BIGINT AS at_risk,
            count(*) FILTER (label = 1) AS churned_rows,
            count(*) FILTER (label = 0) AS censored_rows
        FROM valid_customers GROUP BY contract, tenure)
""")

CUSTOMER_LIFETIME_VALUE = statement(f"""
    SELECT *, if(label = 1, 0, {_FINITE_CHARGE}
        * list_sum(list_transform(range(1, 61), lambda m: pow(1 - monthly_churn, m)))) AS cltv
    FROM (SELECT customerid, contract, label, monthlycharges,
            sum(label) OVER peers / sum(tenure::BIGINT + 1) OVER peers AS monthly_churn
        FROM valid_customers WINDOW peers AS (PARTITION BY contract))
""")

GOLD_PEER_ENRICHMENT = statement(f"""
    SELECT *, {_FINITE_CHARGE} / nullif(peer_monthlycharges, 0) AS charge_ratio
    FROM (SELECT {GOLD_SELECT_LIST}, count(*) OVER peers AS peer_rows,
            avg({_FINITE_CHARGE}) OVER peers AS peer_monthlycharges
        FROM valid_customers
        WINDOW peers AS (PARTITION BY contract, internetservice, {", ".join(_LINE_SERVICES)}))
""")

GOLD_FEATURE_CORRELATION = statement(
    " UNION ALL ".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
            if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM valid_customers WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
        for a, b in combinations(GOLD_COLUMNS[1:-1], 2)
    )
)

CHURN_DRIVER_RANKING = statement(f"""
    WITH cells AS (
        SELECT column_name, {CHURN_COUNTS},
            count(*) * (SELECT avg(label) FROM valid_customers) AS expected_churned,
            count(*) * (SELECT avg(1 - label) FROM valid_customers) AS expected_retained
        FROM attribute_values GROUP BY column_name, value),
    tested AS (
        SELECT column_name AS attribute_name, count(*) AS value_count,
            coalesce(sum(pow(churned_rows - expected_churned, 2) / nullif(expected_churned, 0)
                + pow(row_count - churned_rows - expected_retained, 2)
                    / nullif(expected_retained, 0)), 0) AS chi_square,
            sqrt(chi_square / sum(row_count)) AS cramers_v
        FROM cells GROUP BY column_name)
    SELECT *,
        row_number() OVER (ORDER BY round(cramers_v, 9) DESC, attribute_name)::INTEGER AS rank_no
    FROM tested
""")

ATTRIBUTE_DRIFT = statement(f"""
    WITH arrived AS (
        SELECT date_trunc('month', received_at)::DATE AS month_start, column_name, value,
            count(*) AS in_month, 0 AS in_baseline
        FROM ({unpivot_columns("valid_updates", ATTRIBUTE_COLUMNS)}) GROUP BY ALL),
    usual AS (
        SELECT month_start, column_name, value, 0, count(*)
        FROM attribute_values JOIN (SELECT DISTINCT month_start, column_name FROM arrived)
            USING (column_name)
        GROUP BY month_start, column_name, value),
    shares AS (
        SELECT month_start, column_name, sum(in_month) AS n,
            greatest(n / sum(n) OVER (PARTITION BY month_start, column_name), 1e-4) AS m,
            greatest(sum(in_baseline) / (SELECT nullif(count(*), 0) FROM valid_customers), 1e-4)
                AS b
        FROM (FROM arrived UNION ALL FROM usual) GROUP BY month_start, column_name, value)
    SELECT month_start, column_name AS attribute_name, sum(n)::BIGINT AS update_count,
        sum((m - b) * ln(m / b)) AS psi
    FROM shares GROUP BY month_start, column_name
""")
