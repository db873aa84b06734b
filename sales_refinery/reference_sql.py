"""Reference SQL for the jobs, written independently for DuckDB over the input tables.

Each constant states, in plain SQL over views named like the input tables, what one job
returns. The tests run both and compare the results as multisets. The SQL favours clarity
over speed; it is a specification, not the implementation.
"""

from __future__ import annotations

# Lenient integer part of a raw text: digits with an optional sign and point fraction.
_INT = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN try_cast(regexp_extract(trim({c}, ' '), '^[+-]?[0-9]+') AS {t}) END"
)
# Comma-decimal money: commas to points, spaces stripped, a decimal number, two places.
_MONEY = (
    "CASE WHEN regexp_full_match(trim(replace({c}, ',', '.'), ' '), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN try_cast(trim(replace({c}, ',', '.'), ' ') AS DECIMAL(10,2)) END"
)


def _int(c: str, t: str = "BIGINT") -> str:
    return _INT.format(c=c, t=t)


def _money(c: str) -> str:
    return _MONEY.format(c=c)


def _norm(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '[ \\x{{00A0}}]+', ' ', 'g'), ' ')"


SILVER_ROWS = f"""
silver AS (
  SELECT
    {_int('order_no')} AS order_id,
    store_name,
    {_int('store_id')} AS store_id,
    CAST(DATE '1899-12-30' + {_int('date_serial', 'INTEGER')} AS DATE) AS sale_date,
    {_money('delivery_fee')} AS delivery_fee,
    {_money('items_value')} AS items_amount,
    {_money('platform_incentive')} AS platform_incentive,
    {_money('store_incentive')} AS store_incentive,
    coalesce(payment, 'Não Informado') AS payment_method,
    coalesce(cancel_reason, 'Sem Cancelamento') AS cancel_reason,
    delivery_type,
    sales_channel,
    source_file, line_no, loaded_at
  FROM export_rows
)"""

SILVER_SALES = f"""
WITH {SILVER_ROWS}
SELECT order_id, store_name, store_id, sale_date, delivery_fee, items_amount, platform_incentive,
       store_incentive, payment_method, cancel_reason, delivery_type, sales_channel
FROM silver
"""

_ALIAS_KEYS = f"""
alias_keys AS (
  SELECT match,
         CASE WHEN match = 'normalized' THEN {_norm('source')} ELSE source END AS key,
         arg_min(target, priority) AS target, min(priority) AS priority
  FROM alias_rules GROUP BY ALL
)"""


def _name_alias(names: str, kinds: tuple[str, ...] = ("exact", "folded", "normalized")) -> str:
    """Rows (store_name, target) for every name of ``names`` that some rule of ``kinds`` matches."""
    conds = {
        "exact": "(k.match = 'exact' AND k.key = n.store_name)",
        "folded": "(k.match = 'folded' AND k.key = trim(lower(n.store_name), ' '))",
        "normalized": f"(k.match = 'normalized' AND k.key = {_norm('n.store_name')})",
    }
    on = " OR ".join(conds[k] for k in kinds)
    return f"""
name_alias AS (
  SELECT n.store_name, arg_min(k.target, k.priority) AS target
  FROM (SELECT DISTINCT store_name FROM {names}) n JOIN alias_keys k ON {on}
  GROUP BY n.store_name
)"""


_REGION_KEYS = """
region_keys AS (
  SELECT store_id, arg_min(region, priority) AS region FROM region_rules GROUP BY store_id
)"""

GOLD_ROWS = f"""
{SILVER_ROWS},
brand AS (SELECT * FROM silver WHERE strpos(store_name, 'Lumar') > 0),
totals AS (
  SELECT store_name, store_id, payment_method, cancel_reason, delivery_type, sales_channel,
         sale_date, order_id, sum(items_amount) AS revenue, sum(store_incentive) AS discount,
         count(*) AS rows
  FROM brand GROUP BY ALL
),
{_ALIAS_KEYS},
{_name_alias('totals')},
{_REGION_KEYS},
labelled AS (
  SELECT t.*, coalesce(na.target, t.store_name) AS store_alias,
         coalesce(rk.region, 'Estado não identificado') AS region
  FROM totals t
  LEFT JOIN name_alias na ON na.store_name = t.store_name
  LEFT JOIN region_keys rk ON rk.store_id = t.store_id
),
alias_category AS (
  SELECT a.store_alias, arg_min(c.category, c.priority) AS category
  FROM (SELECT DISTINCT store_alias FROM labelled) a
  JOIN category_rules c ON strpos(a.store_alias, c.keyword) > 0
  GROUP BY a.store_alias
),
gold AS (
  SELECT l.order_id, l.store_alias, l.store_id, l.region, l.sale_date,
         CAST(l.revenue AS DECIMAL(20,2)) AS revenue,
         CAST(l.discount AS DECIMAL(20,2)) AS discount,
         CAST(l.revenue - l.discount AS DECIMAL(21,2)) AS net_revenue,
         coalesce(ac.category, 'Não Categoria') AS category,
         l.cancel_reason
  FROM labelled l LEFT JOIN alias_category ac ON ac.store_alias = l.store_alias
)"""

GOLD_SALES = f"WITH {GOLD_ROWS}\nSELECT * FROM gold"

ORDER_TOTALS = f"""
WITH {SILVER_ROWS},
brand AS (SELECT * FROM silver WHERE strpos(store_name, 'Lumar') > 0)
SELECT store_name, store_id, payment_method, cancel_reason, delivery_type, sales_channel,
       sale_date, order_id,
       CAST(sum(items_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(store_incentive) AS DECIMAL(20,2)) AS discount,
       count(*) AS rows
FROM brand GROUP BY ALL
"""

NET_REVENUE = f"""
WITH {SILVER_ROWS},
brand AS (SELECT * FROM silver WHERE strpos(store_name, 'Lumar') > 0)
SELECT store_name, store_id, payment_method, cancel_reason, delivery_type, sales_channel,
       sale_date, order_id,
       CAST(sum(items_amount) - sum(store_incentive) AS DECIMAL(21,2)) AS net_revenue
FROM brand GROUP BY ALL
"""

BRAND_ROWS = f"""
WITH {SILVER_ROWS}
SELECT order_id, store_name, store_id, sale_date, delivery_fee, items_amount, platform_incentive,
       store_incentive, payment_method, cancel_reason, delivery_type, sales_channel
FROM silver WHERE strpos(store_name, 'Lumar') > 0
"""

CONFORMED_COLUMNS = """
SELECT order_no AS order_id, store_name, store_id, date_serial AS sale_date, delivery_fee,
       items_value AS items_amount, platform_incentive, store_incentive, payment AS payment_method,
       cancel_reason, delivery_type, sales_channel
FROM export_rows
"""

RAW_HISTORY = "SELECT * FROM export_rows"


def _recode(kinds: tuple[str, ...]) -> str:
    return f"""
WITH {_ALIAS_KEYS},
names AS (SELECT DISTINCT store_name FROM export_rows WHERE store_name IS NOT NULL),
{_name_alias('names', kinds)}
SELECT n.store_name, coalesce(na.target, n.store_name) AS store_alias
FROM names n LEFT JOIN name_alias na USING (store_name)
"""


RECODE_EXACT = _recode(("exact",))
RECODE_FOLDED = _recode(("exact", "folded"))
RECODE_NORMALIZED = _recode(("exact", "folded", "normalized"))

REGION_LABELS = f"""
WITH {SILVER_ROWS}, {_REGION_KEYS}
SELECT s.store_id, coalesce(rk.region, 'Estado não identificado') AS region
FROM (SELECT DISTINCT store_id FROM silver) s LEFT JOIN region_keys rk ON rk.store_id = s.store_id
"""

KEYWORD_CATEGORY = f"""
WITH {GOLD_ROWS}
SELECT DISTINCT store_alias, category FROM gold
"""

LOOKUP_JOIN = f"""
WITH {SILVER_ROWS},
{_ALIAS_KEYS},
{_name_alias('silver')},
{_REGION_KEYS}
SELECT s.order_id, s.store_name, s.store_id, s.sale_date, s.delivery_fee, s.items_amount,
       s.platform_incentive, s.store_incentive, s.payment_method, s.cancel_reason,
       s.delivery_type, s.sales_channel,
       coalesce(na.target, s.store_name) AS store_alias,
       coalesce(rk.region, 'Estado não identificado') AS region
FROM silver s
LEFT JOIN name_alias na ON na.store_name = s.store_name
LEFT JOIN region_keys rk ON rk.store_id = s.store_id
"""


def _distinct_raw(columns: list[str]) -> str:
    parts = " UNION ALL ".join(f"SELECT {c} AS raw FROM export_rows WHERE {c} IS NOT NULL" for c in columns)
    return f"raws AS (SELECT DISTINCT raw FROM ({parts}))"


PARSED_IDS = f"""
WITH {_distinct_raw(['order_no', 'store_id'])}
SELECT raw, {_int('raw')} AS value FROM raws
"""

SERIAL_DATES = f"""
WITH {_distinct_raw(['date_serial'])}
SELECT raw, CAST(DATE '1899-12-30' + {_int('raw', 'INTEGER')} AS DATE) AS sale_date FROM raws
"""

COMMA_DECIMALS = f"""
WITH {_distinct_raw(['delivery_fee', 'items_value', 'platform_incentive', 'store_incentive'])}
SELECT raw, {_money('raw')} AS amount FROM raws
"""

NULL_DEFAULT_COUNTS = f"""
WITH {SILVER_ROWS}
SELECT 'payment_method' AS column_name, payment_method AS label, count(*) AS rows FROM silver GROUP BY ALL
UNION ALL
SELECT 'cancel_reason', cancel_reason, count(*) FROM silver GROUP BY ALL
"""

TRIMMED_LABEL_COUNTS = """
WITH long AS (
  SELECT 'payment' AS column_name, payment AS raw FROM export_rows
  UNION ALL SELECT 'delivery_type', delivery_type FROM export_rows
  UNION ALL SELECT 'sales_channel', sales_channel FROM export_rows
)
SELECT column_name, trim(raw, ' ') AS label, count(*) AS rows, count(DISTINCT raw) AS untrimmed_variants
FROM long GROUP BY ALL
"""

UNMAPPED_NAMES_AND_IDS = f"""
WITH {SILVER_ROWS},
brand AS (SELECT * FROM silver WHERE strpos(store_name, 'Lumar') > 0),
{_ALIAS_KEYS},
{_name_alias('brand')},
{_REGION_KEYS}
SELECT 'name' AS kind, b.store_name AS value, count(*) AS rows,
       CAST(sum(b.items_amount) AS DECIMAL(20,2)) AS revenue
FROM brand b WHERE b.store_name NOT IN (SELECT store_name FROM name_alias)
GROUP BY ALL
UNION ALL
SELECT 'store_id', CAST(b.store_id AS VARCHAR), count(*), CAST(sum(b.items_amount) AS DECIMAL(20,2))
FROM brand b LEFT JOIN region_keys rk ON rk.store_id = b.store_id
WHERE rk.store_id IS NULL
GROUP BY ALL
"""

SHADOWED_RULES = """
SELECT 'alias' AS kind, source AS key, priority, target AS value,
       first(target ORDER BY priority) OVER (PARTITION BY match, source) AS winner
FROM alias_rules
QUALIFY row_number() OVER (PARTITION BY match, source ORDER BY priority) > 1
UNION ALL
SELECT 'region', CAST(store_id AS VARCHAR), priority, region,
       first(region ORDER BY priority) OVER (PARTITION BY store_id)
FROM region_rules
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY priority) > 1
"""

GOLD_KPIS = f"""
WITH {GOLD_ROWS}
SELECT region, category,
       count(DISTINCT (store_id, sale_date, order_id)) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(discount) AS DECIMAL(38,2)) AS discount,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       count(*) FILTER (WHERE net_revenue IS NULL) AS null_net_rows,
       CAST(count(DISTINCT (store_id, sale_date, order_id)) FILTER (WHERE cancel_reason <> 'Sem Cancelamento') AS DOUBLE)
         / count(DISTINCT (store_id, sale_date, order_id)) AS cancelled_share
FROM gold GROUP BY ALL
"""

DAILY_REGION_REVENUE = f"""
WITH {GOLD_ROWS}
SELECT region, sale_date, count(*) AS gold_rows,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(discount) AS DECIMAL(38,2)) AS discount,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_CATEGORY_REVENUE = f"""
WITH {GOLD_ROWS}
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category, region,
       count(DISTINCT (store_id, sale_date, order_id)) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL
"""

STORE_DAILY_REVENUE = f"""
WITH {GOLD_ROWS}
SELECT store_alias, store_id, sale_date,
       count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(discount) AS DECIMAL(38,2)) AS discount
FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL
"""

CANCELLATION_BY_STORE = f"""
WITH {GOLD_ROWS},
o AS (
  SELECT store_alias, CAST(date_trunc('month', sale_date) AS DATE) AS month, store_id, sale_date, order_id,
         bool_or(cancel_reason <> 'Sem Cancelamento') AS cancelled, sum(revenue) AS revenue
  FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT store_alias, month, count(*) AS orders, count(*) FILTER (WHERE cancelled) AS cancelled_orders,
       CAST(count(*) FILTER (WHERE cancelled) AS DOUBLE) / count(*) AS cancelled_share,
       CAST(coalesce(sum(revenue) FILTER (WHERE cancelled), 0) AS DECIMAL(38,2)) AS lost_revenue
FROM o GROUP BY ALL
"""

CANCEL_REASON_BREAKDOWN = f"""
SELECT trim(split_part(cancel_reason, ';', 1), ' ') AS reason, count(*) AS rows,
       count(*) FILTER (WHERE strpos(cancel_reason, ';') > 0) AS with_note,
       CAST(sum({_money('items_value')}) AS DECIMAL(38,2)) AS revenue
FROM export_rows WHERE cancel_reason IS NOT NULL
GROUP BY ALL
"""

PAYMENT_CHANNEL_MIX = f"""
WITH {SILVER_ROWS}
SELECT trim(payment_method, ' ') AS payment_method, trim(sales_channel, ' ') AS sales_channel,
       trim(delivery_type, ' ') AS delivery_type, count(*) AS rows,
       CAST(sum(items_amount) AS DECIMAL(38,2)) AS revenue,
       count(*) / (SELECT count(*) FROM export_rows) AS row_share
FROM silver GROUP BY ALL
"""

INCENTIVE_SPLIT = f"""
WITH {SILVER_ROWS}
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(coalesce(sum(platform_incentive), 0) AS DECIMAL(38,2)) AS platform_incentive,
       CAST(coalesce(sum(store_incentive), 0) AS DECIMAL(38,2)) AS store_incentive,
       CAST(coalesce(sum(delivery_fee), 0) AS DECIMAL(38,2)) AS delivery_fee,
       CAST(coalesce(sum(items_amount), 0) AS DECIMAL(38,2)) AS items_amount,
       count(*) AS rows
FROM silver WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
"""

REFUND_ROWS = f"""
WITH {SILVER_ROWS}
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS rows,
       CAST(sum(items_amount) AS DECIMAL(38,2)) AS refunded
FROM silver WHERE items_amount < 0 GROUP BY ALL
"""

SILVER_GOLD_RECONCILIATION = f"""
WITH {GOLD_ROWS},
s AS (SELECT sale_date, CAST(coalesce(sum(items_amount), 0) AS DECIMAL(38,2)) AS r,
             CAST(coalesce(sum(store_incentive), 0) AS DECIMAL(38,2)) AS d FROM brand GROUP BY ALL),
g AS (SELECT sale_date, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS r,
             CAST(coalesce(sum(discount), 0) AS DECIMAL(38,2)) AS d FROM gold GROUP BY ALL)
SELECT s.sale_date, s.r AS silver_revenue, coalesce(g.r, 0) AS gold_revenue,
       s.d AS silver_discount, coalesce(g.d, 0) AS gold_discount,
       s.r = coalesce(g.r, 0) AND s.d = coalesce(g.d, 0) AS matches
FROM s LEFT JOIN g ON s.sale_date IS NOT DISTINCT FROM g.sale_date
"""

TOP_STORES_BY_REGION = f"""
WITH {GOLD_ROWS},
t AS (
  SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month, store_alias,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL HAVING sum(revenue) IS NOT NULL
)
SELECT region, month, CAST(rank AS INTEGER) AS rank, store_alias, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY region, month ORDER BY revenue DESC,
                               encode(store_alias) ASC) AS rank
  FROM t) WHERE rank <= 5
"""

ROLLING_STORE_REVENUE = f"""
WITH {GOLD_ROWS},
d AS (SELECT store_alias, sale_date, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
      FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT a.store_alias, a.sale_date, a.revenue, CAST(sum(b.revenue) AS DECIMAL(38,2)) AS revenue_7d
FROM d a JOIN d b ON a.store_alias = b.store_alias AND b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date
GROUP BY a.store_alias, a.sale_date, a.revenue
"""

MONTH_OVER_MONTH = f"""
WITH {GOLD_ROWS},
m AS (SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month,
             CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,2)) AS net_revenue
      FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT a.region, a.month, a.net_revenue, b.net_revenue AS previous,
       CASE WHEN b.net_revenue <> 0 THEN CAST((a.net_revenue - b.net_revenue) AS DOUBLE) / CAST(b.net_revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.region = b.region AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

ORDER_VALUE_BUCKETS = f"""
WITH {GOLD_ROWS}
SELECT category,
       CASE WHEN revenue IS NULL THEN 'null' WHEN revenue < 0 THEN 'negative' WHEN revenue < 20 THEN '0-20'
            WHEN revenue < 50 THEN '20-50' WHEN revenue < 100 THEN '50-100' WHEN revenue < 500 THEN '100-500'
            ELSE '500+' END AS band,
       count(*) AS rows, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM gold GROUP BY ALL
"""

STORE_ACTIVITY_SPAN = f"""
WITH {SILVER_ROWS},
d AS (SELECT store_id, sale_date, count(*) AS n, sum(items_amount) AS r FROM silver
      WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
g AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS gap FROM d)
SELECT store_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS active_days,
       CAST(sum(n) AS BIGINT) AS rows, CAST(sum(r) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS gap_days
FROM g GROUP BY store_id
"""

DEDUPLICATED_LOADS = """
SELECT source_file, line_no, any_value(order_no) AS order_no, any_value(store_name) AS store_name,
       any_value(store_id) AS store_id, any_value(date_serial) AS date_serial,
       any_value(delivery_fee) AS delivery_fee, any_value(items_value) AS items_value,
       any_value(platform_incentive) AS platform_incentive, any_value(store_incentive) AS store_incentive,
       any_value(payment) AS payment, any_value(cancel_reason) AS cancel_reason,
       any_value(delivery_type) AS delivery_type, any_value(sales_channel) AS sales_channel,
       min(loaded_at) AS loaded_at
FROM export_rows GROUP BY source_file, line_no
"""

# Silver rows over the history without repeated loads of a line.
_DEDUP_SILVER = SILVER_ROWS.replace("FROM export_rows", f"FROM ({DEDUPLICATED_LOADS})")

REPEATED_LINES = """
WITH per_line AS (
  SELECT source_file, order_no, store_name, store_id, date_serial, delivery_fee, items_value,
         platform_incentive, store_incentive, payment, cancel_reason, delivery_type, sales_channel,
         line_no, count(*) AS n
  FROM export_rows GROUP BY ALL
)
SELECT source_file, order_no, min(line_no) AS first_line, count(*) AS copies, max(n) AS loads
FROM per_line
GROUP BY source_file, order_no, store_name, store_id, date_serial, delivery_fee, items_value,
         platform_incentive, store_incentive, payment, cancel_reason, delivery_type, sales_channel
HAVING count(*) > 1
"""

LATE_ROWS = f"""
WITH {_DEDUP_SILVER},
l AS (SELECT *, CAST(strptime(regexp_extract(source_file, 'orders_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) - sale_date AS lag
      FROM silver WHERE sale_date IS NOT NULL)
SELECT CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 2 THEN '0-2' WHEN lag <= 7 THEN '3-7'
            WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS rows, CAST(max(lag) AS INTEGER) AS max_lag
FROM l GROUP BY ALL
"""

SPLIT_ORDERS = f"""
WITH {_DEDUP_SILVER}
SELECT order_id, store_id, count(DISTINCT source_file) AS files, count(*) AS rows,
       count(DISTINCT (sale_date, cancel_reason, payment_method)) AS variants,
       min(loaded_at) AS first_load, max(loaded_at) AS last_load
FROM silver WHERE order_id IS NOT NULL GROUP BY order_id, store_id
HAVING count(DISTINCT source_file) > 1 OR count(DISTINCT (sale_date, cancel_reason, payment_method)) > 1
"""

_FAILS = {
    "order_id": ("order_no", _int("order_no")),
    "store_id": ("store_id", _int("store_id")),
    "sale_date": ("date_serial", _int("date_serial", "INTEGER")),
    "delivery_fee": ("delivery_fee", _money("delivery_fee")),
    "items_amount": ("items_value", _money("items_value")),
    "platform_incentive": ("platform_incentive", _money("platform_incentive")),
    "store_incentive": ("store_incentive", _money("store_incentive")),
}

SILVER_REJECTS = f"""
WITH f AS (
  SELECT source_file, line_no,
         list_filter([{', '.join(f"CASE WHEN {raw} IS NOT NULL AND ({expr}) IS NULL THEN '{name}' END" for name, (raw, expr) in _FAILS.items())}], lambda x: x IS NOT NULL) AS failed,
         coalesce({', '.join(f"CASE WHEN {raw} IS NOT NULL AND ({expr}) IS NULL THEN {raw} END" for name, (raw, expr) in _FAILS.items())}) AS raw_value
  FROM export_rows
)
SELECT source_file, line_no, array_to_string(failed, ',') AS failed_columns, raw_value
FROM f WHERE len(failed) > 0
"""

_STRICT_INT = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN try_cast(trim({c}, ' ') AS {t}) END"
_STRICT_FAILS = {
    "order_id": ("order_no", _STRICT_INT.format(c="order_no", t="BIGINT")),
    "store_id": ("store_id", _STRICT_INT.format(c="store_id", t="BIGINT")),
    "sale_date": ("date_serial", _STRICT_INT.format(c="date_serial", t="INTEGER")),
    **{k: v for k, v in _FAILS.items() if k not in ("order_id", "store_id", "sale_date")},
}

STRICT_PARSE_ERRORS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {raw} IS NOT NULL AND ({expr}) IS NULL) AS failures, "
    f"decode(min(CASE WHEN {raw} IS NOT NULL AND ({expr}) IS NULL THEN encode({raw}) END)) AS example "
    f"FROM export_rows"
    for name, (raw, expr) in _STRICT_FAILS.items()
)

_PARSED_RAW = {raw: expr for raw, expr in _FAILS.values()}
COLUMN_QUALITY_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties, "
    f"count(*) FILTER (WHERE {c} <> '' AND {c} <> trim({c}, ' ')) AS padded, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_PARSED_RAW[c]}) IS NULL)" if c in _PARSED_RAW else "CAST(0 AS BIGINT)")
    + " AS parse_failures FROM export_rows"
    for c in ["order_no", "store_name", "store_id", "date_serial", "delivery_fee", "items_value",
              "platform_incentive", "store_incentive", "payment", "cancel_reason", "delivery_type", "sales_channel"]
)

STORE_NAME_VARIANTS = f"""
WITH {SILVER_ROWS},
{_ALIAS_KEYS},
{_name_alias('silver')},
p AS (SELECT store_id, store_name, count(*) AS rows FROM silver
      WHERE store_id IS NOT NULL AND store_name IS NOT NULL GROUP BY ALL)
SELECT p.store_id, p.store_name, p.rows, na.store_name IS NOT NULL AS mapped,
       count(*) OVER (PARTITION BY p.store_id) AS variants
FROM p LEFT JOIN name_alias na ON na.store_name = p.store_name
"""

FILE_MANIFEST = """
WITH a AS (
  SELECT source_file, count(*) AS arrivals, arg_max(declared_rows, (arrived_at, arrival_id)) AS declared_rows
  FROM landing_files GROUP BY source_file
),
landed AS (SELECT source_file, count(*) FILTER (WHERE line_no > 1 AND octet_length(raw_line) > 0) AS n
           FROM landing_lines GROUP BY source_file),
loaded AS (SELECT source_file, count(DISTINCT line_no) AS n FROM export_rows GROUP BY source_file),
f AS (SELECT a.*, CASE WHEN landed.source_file IS NOT NULL THEN landed.n ELSE loaded.n END AS found_rows
      FROM a LEFT JOIN landed USING (source_file) LEFT JOIN loaded USING (source_file))
SELECT source_file, arrivals, declared_rows, found_rows,
       CASE WHEN found_rows IS NULL THEN 'missing' WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows <> found_rows THEN 'mismatch' ELSE 'ok' END AS status
FROM f
"""

_THOUSANDS = r"""
CASE
  WHEN strpos(t, ',') > 0 THEN
    CASE WHEN regexp_full_match(replace(replace(t, '.', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(replace(replace(t, '.', ''), ',', '.') AS DECIMAL(10,2)) END
  WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS DECIMAL(10,2))
  WHEN regexp_full_match(t, '[+-]?[0-9]{1,3}(\.[0-9]{3})+') THEN try_cast(replace(t, '.', '') AS DECIMAL(10,2))
END"""

THOUSANDS_MONEY = f"""
WITH {_distinct_raw(['delivery_fee', 'items_value', 'platform_incentive', 'store_incentive'])},
p AS (SELECT raw, trim(regexp_replace(trim(raw, ' '), '^R\\$ *', ''), ' ') AS t FROM raws)
SELECT raw, {_THOUSANDS} AS amount FROM p
"""

LATEST_FILE_PER_ORDER = f"""
WITH {_DEDUP_SILVER},
w AS (SELECT order_id, store_id, max({{'l': loaded_at, 's': source_file}}).s AS f
      FROM silver WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT s.order_id, s.store_name, s.store_id, s.sale_date, s.delivery_fee, s.items_amount,
       s.platform_incentive, s.store_incentive, s.payment_method, s.cancel_reason,
       s.delivery_type, s.sales_channel, s.source_file
FROM silver s JOIN w ON s.order_id = w.order_id AND s.store_id IS NOT DISTINCT FROM w.store_id
                    AND s.source_file = w.f
"""

STORE_DAY_WATERMARK = f"""
WITH {SILVER_ROWS},
kept AS (SELECT * FROM silver WHERE sale_date IS NOT NULL AND store_id IS NOT NULL),
batches AS (
  SELECT loaded_at, max(max(sale_date)) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM kept GROUP BY loaded_at
)
SELECT k.store_id, k.sale_date, count(*) AS rows, CAST(sum(k.items_amount) AS DECIMAL(20,2)) AS revenue
FROM kept k JOIN batches b USING (loaded_at)
WHERE b.seen IS NULL OR k.sale_date >= b.seen - 3
GROUP BY ALL
"""

WEEKDAY_REVENUE_PROFILE = f"""
WITH {GOLD_ROWS},
o AS (SELECT store_alias, CAST(isodow(sale_date) AS INTEGER) AS weekday, store_id, sale_date, order_id,
             sum(revenue) AS revenue
      FROM gold WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT store_alias, weekday, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_order_revenue
FROM o GROUP BY ALL
"""

ORDER_RESTATEMENTS = f"""
WITH {_DEDUP_SILVER},
f AS (SELECT order_id, store_id, source_file, min(loaded_at) AS loaded_at, sum(items_amount) AS total
      FROM silver WHERE order_id IS NOT NULL GROUP BY ALL),
o AS (SELECT order_id, store_id, count(*) AS files,
             min({{'l': loaded_at, 's': source_file, 't': total}}) AS first,
             max({{'l': loaded_at, 's': source_file, 't': total}}) AS last
      FROM f GROUP BY order_id, store_id)
SELECT order_id, store_id, files, first.s AS first_file, CAST(first.t AS DECIMAL(20,2)) AS first_total,
       last.s AS last_file, CAST(last.t AS DECIMAL(20,2)) AS last_total,
       CAST(last.t - first.t AS DECIMAL(21,2)) AS change
FROM o WHERE files > 1
"""

REMOVABLE_FOLDERS = """
SELECT folder, created_at, bytes
FROM layer_folders f
WHERE created_at < TIMESTAMPTZ '2025-01-24 00:00:00+00'
  AND NOT EXISTS (
    SELECT 1 FROM layer_references r
    WHERE r.dropped_at IS NULL AND (
      starts_with(rtrim(r.path, '/') || '/', f.folder || '/')
      OR starts_with(f.folder || '/', rtrim(r.path, '/') || '/')))
"""

REVENUE_AS_KNOWN = f"""
WITH {SILVER_ROWS},
b AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM silver
      WHERE strpos(store_name, 'Lumar') > 0 AND sale_date IS NOT NULL),
m AS (SELECT sale_month, unnest(generate_series(
        date_trunc('month', min(loaded_at) AT TIME ZONE 'UTC'),
        date_trunc('month', (SELECT max(loaded_at) AT TIME ZONE 'UTC' FROM export_rows)), INTERVAL 1 MONTH)) AS known_month
      FROM b GROUP BY sale_month),
k AS (SELECT m.sale_month, m.known_month, count(*) AS rows, CAST(sum(items_amount) AS DECIMAL(38,2)) AS revenue
      FROM m JOIN b ON b.sale_month = m.sale_month AND b.loaded_at AT TIME ZONE 'UTC' < m.known_month + INTERVAL 1 MONTH
      GROUP BY ALL),
e AS (SELECT sale_month, arg_max(coalesce(revenue, 0), known_month) AS final FROM k GROUP BY sale_month)
SELECT sale_month, CAST(known_month AS DATE) AS known_month, rows, revenue,
       CASE WHEN final <> 0 THEN CAST(revenue AS DOUBLE) / CAST(final AS DOUBLE) END AS share
FROM k JOIN e USING (sale_month)
"""

ALIAS_PROPOSALS = f"""
WITH {SILVER_ROWS},
brand AS (SELECT * FROM silver WHERE strpos(store_name, 'Lumar') > 0),
{_ALIAS_KEYS},
{_name_alias('brand')},
u AS (SELECT store_name, count(*) AS rows FROM brand WHERE store_name NOT IN (SELECT store_name FROM name_alias) GROUP BY ALL),
v AS (SELECT u.store_name, a.target, count(*) AS n
      FROM u JOIN brand b ON b.store_id IN (SELECT store_id FROM brand x WHERE x.store_name = u.store_name AND x.store_id IS NOT NULL)
      JOIN name_alias a ON a.store_name = b.store_name
      GROUP BY ALL)
SELECT u.store_name, u.rows, w.target, coalesce(w.n, 0) AS support, w.n / w.total AS share
FROM u LEFT JOIN (SELECT *, sum(n) OVER (PARTITION BY store_name) AS total FROM v
                  QUALIFY row_number() OVER (PARTITION BY store_name ORDER BY n DESC, target) = 1) w USING (store_name)
"""

STAR_FACTS = f"""
WITH {GOLD_ROWS}
SELECT l.store_name, l.store_id, l.payment_method, l.cancel_reason, l.delivery_type, l.sales_channel,
       l.sale_date, l.order_id, l.store_alias, l.region, coalesce(ac.category, 'Não Categoria') AS category,
       CAST(l.revenue AS DECIMAL(20,2)) AS revenue, CAST(l.discount AS DECIMAL(20,2)) AS discount,
       CAST(l.revenue - l.discount AS DECIMAL(21,2)) AS net_revenue
FROM labelled l LEFT JOIN alias_category ac ON ac.store_alias = l.store_alias
"""

REVENUE_OVERCOUNT = f"""
WITH {SILVER_ROWS},
raw AS (SELECT source_file, line_no, min(loaded_at) AS loaded_at, count(*) - 1 AS again,
               any_value(row(order_no, store_name, store_id, date_serial, delivery_fee, items_value, platform_incentive,
                             store_incentive, payment, cancel_reason, delivery_type, sales_channel)) AS content
        FROM export_rows GROUP BY ALL),
line AS (SELECT r.*, s.order_id, s.store_id, s.items_amount, CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month
         FROM raw r JOIN (SELECT DISTINCT source_file, line_no, order_id, store_id, items_amount, sale_date, store_name
                          FROM silver WHERE strpos(store_name, 'Lumar') > 0) s USING (source_file, line_no)),
first AS (SELECT *, row_number() OVER (PARTITION BY source_file, content ORDER BY line_no) AS nth FROM line),
left_over AS (SELECT * FROM first WHERE nth = 1),
cause AS (
  SELECT sale_month, 'double_load' AS cause, again AS n, items_amount FROM line WHERE again > 0
  UNION ALL SELECT sale_month, 'repeated_line', 1, items_amount FROM first WHERE nth > 1
  UNION ALL
  SELECT sale_month,
         CASE WHEN EXISTS (SELECT 1 FROM left_over o
                           WHERE o.order_id = l.order_id AND o.store_id IS NOT DISTINCT FROM l.store_id
                             AND o.source_file <> l.source_file
                             AND (o.loaded_at > l.loaded_at OR (o.loaded_at = l.loaded_at AND o.source_file > l.source_file)))
              THEN 'restated' ELSE 'counted' END,
         1, items_amount
  FROM left_over l)
SELECT sale_month, cause, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n * items_amount) AS DECIMAL(38,2)) AS revenue
FROM cause GROUP BY ALL
"""
