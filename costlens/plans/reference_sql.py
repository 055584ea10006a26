"""Reference SQL (DuckDB dialect) for the jobs, over the input tables as views.

Each constant states, in plain SQL, what one job returns with its default
parameters; the tests run it in DuckDB over the same Parquet tables and
compare.  The statements share CTE chains, built once below.  Column ``map``
is quoted because it is a DuckDB function name.
"""

from __future__ import annotations

ORGS = "('1005', '1030', '1060', '2010', '2030')"
AS_OF = "DATE '2026-08-28'"
TODAY = "DATE '2026-08-29'"
PEER_START = "DATE '2025-08-29'"
SCHEDULED_START = "DATE '2026-06-29'"
HIERARCHY_START = "DATE '2026-07-22'"
REVIEW_DAY = "DATE '2026-08-27'"

LATEST = """latest AS (
  SELECT soh_date, salesorg_id, site, article, article_uom, stock_at_map, stock_on_hand, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY soh_date, salesorg_id, site, article, article_uom
      ORDER BY loaded_at DESC, stock_at_map DESC NULLS LAST, stock_on_hand DESC NULLS LAST) AS rn
    FROM stock_snapshot)
  WHERE rn = 1)"""

INTERVALS = f"""starts AS (
  SELECT ltrim(Article, '0') AS article, Site AS site,
         TRY_CAST(DateSellPriceStart AS DATE) AS valid_from,
         max(CurrentSellPrice)::DOUBLE AS price
  FROM price_history
  WHERE DateSellPriceStart IS NOT NULL AND DateSellPriceStart <> ''
    AND TRY_CAST(DateSellPriceStart AS DATE) IS NOT NULL
  GROUP BY 1, 2, 3),
intervals AS (
  SELECT article, site, valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY article, site ORDER BY valid_from) - 1,
                  {TODAY} + 364) AS valid_to,
         price
  FROM starts)"""


def sales_cte(start: str) -> str:
    return f"""sales AS (
  SELECT SalesOrg AS org, coalesce(Site, '') AS site, coalesce(ltrim(Article, '0'), '') AS article,
         CASE WHEN Sales_Unit IN ('CA1', 'CA2', 'CA3') THEN 'CAR' ELSE coalesce(Sales_Unit, '') END AS unit,
         Calendar_Day AS day,
         coalesce(sum(Sales_ExclTax), 0) AS sales, coalesce(sum(Sales_Qty_SUoM), 0) AS units
  FROM profit_lines
  WHERE Calendar_Day BETWEEN {start} AND {AS_OF} AND SalesOrg IN {ORGS}
  GROUP BY 1, 2, 3, 4, 5)"""


POSTINGS = """postings AS (
  SELECT salesorg_id AS org, D_Site AS site, D_Article_no AS article, H_Posting_Date AS day,
         sum(CASE WHEN D_SHKZG_Debit_Credit_Ind = 'S' THEN D_Amount_in_LC
                  WHEN D_SHKZG_Debit_Credit_Ind = 'H' THEN -D_Amount_in_LC ELSE 0 END) AS net_posting
  FROM ledger_lines
  WHERE D_GL IN ('0000413160', '0000423240') AND H_Document_Type = 'PR'
    AND H_USNAM_User_name IS NOT NULL AND NOT contains(lower(H_USNAM_User_name), 'batch')
  GROUP BY 1, 2, 3, 4)"""


def baseline_ctes(start: str) -> str:
    return f"""{LATEST},
{INTERVALS},
{sales_cte(start)},
panel AS (
  SELECT l.soh_date AS day, l.salesorg_id AS org, l.site, l.article,
         coalesce(a.ArticleDescription, '') AS description, coalesce(l.article_uom, '') AS uom,
         coalesce(l.stock_at_map, 0) AS value_d, coalesce(l.stock_on_hand, 0) AS qty_d
  FROM latest l JOIN article_dim a ON l.article = a.Article
  WHERE l.soh_date BETWEEN {start} AND {AS_OF} AND l.salesorg_id IN {ORGS} AND l.article <> 'ZPRD'),
joined AS (
  SELECT p.*, coalesce(s.sales, 0) AS sales_d, coalesce(s.units, 0) AS units_d, i.price AS asp
  FROM panel p
  LEFT JOIN sales s ON p.org = s.org AND p.site = s.site AND p.article = s.article
                   AND p.uom = s.unit AND p.day = s.day
  LEFT JOIN intervals i ON p.site = i.site AND p.article = i.article
                       AND p.day BETWEEN i.valid_from AND i.valid_to),
grouped AS (
  SELECT *, sum(value_d) OVER kp AS org_value_d, sum(qty_d) OVER kp AS org_qty_d,
         sum(sales_d) OVER kp AS org_sales_d, sum(units_d) OVER kp AS org_units_d,
         avg(asp) OVER kp AS org_asp
  FROM joined WINDOW kp AS (PARTITION BY org, uom, article, day)),
baseline AS (
  SELECT day, org, site, article, description, uom,
         value_d::DOUBLE AS value, qty_d::DOUBLE AS qty,
         value_d::DOUBLE / NULLIF(qty_d, 0)::DOUBLE AS "map",
         sales_d::DOUBLE AS sales, units_d::DOUBLE AS units, asp,
         org_value_d::DOUBLE AS org_value, org_qty_d::DOUBLE AS org_qty,
         org_sales_d::DOUBLE AS org_sales, org_units_d::DOUBLE AS org_units,
         org_value_d::DOUBLE / NULLIF(org_qty_d, 0)::DOUBLE AS org_map, org_asp,
         (org_value_d - value_d)::DOUBLE AS peer_value, (org_qty_d - qty_d)::DOUBLE AS peer_qty,
         (org_value_d - value_d)::DOUBLE / NULLIF(org_qty_d - qty_d, 0)::DOUBLE AS peer_map,
         (org_sales_d - sales_d)::DOUBLE / NULLIF(org_units_d - units_d, 0)::DOUBLE AS peer_price
  FROM grouped)"""


def detection_ctes(start: str) -> str:
    return f"""{baseline_ctes(start)},
d1 AS (SELECT *, {snap('"map" - peer_map')} AS map_spread, {snap('asp - "map"')} AS asp_spread FROM baseline),
d2 AS (
  SELECT *, avg(map_spread) OVER fr AS spread_ma,
         stddev_samp(map_spread) OVER fr AS spread_std,
         avg(asp_spread) OVER fr AS asp_spread_ma,
         stddev_samp(asp_spread) OVER fr AS asp_spread_std,
         lag("map") OVER w AS lag_map, lag(map_spread) OVER w AS lag_map_spread
  FROM d1
  WINDOW w AS (PARTITION BY org, site, article, uom ORDER BY day),
         fr AS (PARTITION BY org, site, article, uom ORDER BY day
                RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)),
d3 AS (
  SELECT *,
         CASE WHEN spread_std = 0 THEN 0.0 ELSE (map_spread - spread_ma) / spread_std END AS map_spread_z,
         CASE WHEN asp_spread_std = 0 THEN 0.0
              ELSE (asp_spread - asp_spread_ma) / asp_spread_std END AS asp_spread_z,
         (map_spread - spread_ma) * qty AS map_dollar_impact,
         "map" - lag_map AS map_diff
  FROM d2),
detected AS (
  SELECT *,
         CASE WHEN map_diff IS NULL THEN 'is_null'
              WHEN abs(map_diff) * qty > CASE org WHEN '1005' THEN 8000 WHEN '1030' THEN 8000
                   WHEN '1060' THEN 200 WHEN '2010' THEN 800 WHEN '2030' THEN 800 END THEN 'yes'
              ELSE 'no' END AS flag_material,
         CASE WHEN map_spread_z IS NULL THEN 'is_null' WHEN abs(map_spread_z) > 2 THEN 'yes'
              ELSE 'no' END AS flag_peer_spread,
         CASE WHEN asp_spread_z IS NULL THEN 'is_null' WHEN abs(asp_spread_z) > 2 THEN 'yes'
              ELSE 'no' END AS flag_margin_spread,
         CASE WHEN map_spread IS NULL OR lag_map_spread IS NULL THEN 'is_null'
              WHEN abs(map_spread) < abs(lag_map_spread) THEN 'yes' ELSE 'no' END
           AS flag_spread_shrinking
  FROM d3)"""


def snap(x: str) -> str:
    """Round to 9 decimals with the same IEEE formula the jobs use."""
    return f"(round_even(({x}) * 1e9, 0) / 1e9)"


def jitter(col: str, measure: str) -> str:
    tag = f"series_key || ':' || strftime(day, '%Y-%m-%d') || ':{measure}:0'"
    return f"{col} * CASE WHEN substr(md5({tag}), 1, 1) < '8' THEN 1.005::DOUBLE ELSE 0.995::DOUBLE END"


HIERARCHY_CTES = f"""{LATEST},
{INTERVALS},
{POSTINGS},
hier AS (
  SELECT Article, SalesOrg, m.department, m.category, m.sub_category
  FROM (SELECT Article, SalesOrg, max(struct_pack(
                 department := coalesce(DepartmentDescription, ''),
                 category := coalesce(CategoryDescription, ''),
                 sub_category := coalesce(Sub_CategoryDescription, ''))) AS m
        FROM article_hierarchy GROUP BY 1, 2)),
states AS (
  SELECT SalesOrganisation, Site, coalesce(max(State), '') AS state FROM site_dim GROUP BY 1, 2),
hpanel AS (
  SELECT l.soh_date AS day, l.salesorg_id AS org, coalesce(st.state, '') AS state, l.site,
         coalesce(h.department, '') AS department, coalesce(h.category, '') AS category,
         coalesce(h.sub_category, '') AS sub_category, l.article,
         coalesce(a.ArticleDescription, '') AS description, coalesce(a.SalesUoM, '') AS uom,
         coalesce(l.article_uom, '') AS snapshot_uom,
         coalesce(l.stock_at_map, 0) AS value_d, coalesce(l.stock_on_hand, 0) AS qty_d, i.price AS asp
  FROM latest l
  JOIN article_dim a ON l.article = a.Article
  LEFT JOIN hier h ON h.Article = l.article AND h.SalesOrg = l.salesorg_id
  LEFT JOIN states st ON st.SalesOrganisation = l.salesorg_id AND st.Site = l.site
  LEFT JOIN intervals i ON l.site = i.site AND l.article = i.article
                       AND l.soh_date BETWEEN i.valid_from AND i.valid_to
  WHERE l.soh_date BETWEEN {HIERARCHY_START} AND {AS_OF} AND l.salesorg_id IN {ORGS}
    AND l.article <> 'ZPRD'),
roll AS (
  SELECT org, state, site, department, category, sub_category, article, description, uom, day,
         sum(value_d) AS value_d, sum(qty_d) AS qty_d, avg(asp) AS asp,
         grouping(state) AS g_state, grouping(site) AS g_site
  FROM hpanel
  GROUP BY GROUPING SETS (
    (org, state, site, department, category, sub_category, article, description, uom, day),
    (org, state, department, category, sub_category, article, description, uom, day),
    (org, department, category, sub_category, article, description, uom, day))),
labelled AS (
  SELECT CASE WHEN g_state = 1 THEN 'SalesOrg' WHEN g_site = 1 THEN 'State' ELSE 'Site' END AS level,
         org, CASE WHEN g_state = 1 THEN 'ALL' ELSE state END AS state,
         CASE WHEN g_site = 1 THEN 'ALL' ELSE site END AS site,
         department, category, sub_category, article, description, uom, day,
         value_d, qty_d, asp
  FROM roll),
rolled AS (
  SELECT level,
         concat_ws('|', org, state, site, department, category, sub_category, article,
                   description, uom) AS series_key,
         day, org, state, site, department, category, sub_category, article, description, uom,
         value_d::DOUBLE AS value, qty_d::DOUBLE AS qty,
         value_d::DOUBLE / NULLIF(qty_d, 0)::DOUBLE AS "map", asp
  FROM labelled),
jit AS (SELECT *, {snap(jitter('"map"', 'map'))} AS jmap, {snap(jitter('asp', 'asp'))} AS jasp
        FROM rolled),
stats AS (
  SELECT *, avg({snap('"map"')}) OVER fr AS map_ma, stddev_samp(jmap) OVER fr AS map_std,
         avg({snap('asp')}) OVER fr AS asp_ma, stddev_samp(jasp) OVER fr AS asp_std,
         lag(value) OVER w AS lag_value, lag(qty) OVER w AS lag_qty, lag("map") OVER w AS lag_map
  FROM jit
  WINDOW w AS (PARTITION BY series_key ORDER BY day),
         fr AS (PARTITION BY series_key ORDER BY day
                RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)),
scored AS (
  SELECT *,
         CASE WHEN coalesce(map_std, 0) = 0 THEN 0.0 ELSE ("map" - map_ma) / map_std END AS map_z_score,
         CASE WHEN coalesce(asp_std, 0) = 0 THEN 0.0 ELSE (asp - asp_ma) / asp_std END AS asp_z_score,
         "map" - lag_map AS map_diff, "map" / NULLIF(lag_map, 0) - 1 AS map_perc_diff
  FROM stats),
channels AS (
  SELECT DISTINCT SalesOrganisation AS org, Site AS site, DistributionChannel AS channel FROM site_dim),
hdetected AS (
  SELECT s.*, ch.channel,
         coalesce(p.net_posting::DOUBLE, 0.0) AS net_posting
  FROM scored s
  LEFT JOIN postings p ON s.level = 'Site' AND p.org = s.org AND p.site = s.site
                      AND p.article = s.article AND p.day = s.day
  LEFT JOIN channels ch ON s.level = 'Site' AND ch.org = s.org AND ch.site = s.site),
qualifying AS (
  SELECT DISTINCT org, site, article, uom FROM (
    SELECT org, site, article, uom, day FROM hdetected
    WHERE level = 'Site' AND abs(map_z_score) > 2
    GROUP BY org, site, article, uom, day
    HAVING abs(sum(qty * map_diff)) > 1)),
significant AS (
  SELECT h.* FROM hdetected h
  WHERE EXISTS (SELECT 1 FROM qualifying q WHERE q.org = h.org AND q.site = h.site
                AND q.article = h.article AND q.uom = h.uom))"""

DECISION_CTES = """validated AS (
  SELECT CASE WHEN regexp_full_match(soh_date, '\\d{4}-\\d{2}-\\d{2}')
              THEN try_strptime(soh_date, '%Y-%m-%d')::DATE
              WHEN regexp_full_match(soh_date, '\\d{1,2}/\\d{1,2}/\\d{4}')
              THEN try_strptime(soh_date, '%m/%d/%Y')::DATE END AS soh_date,
         article, site, salesorg_id,
         (TRY_CAST(posting_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS posting_dt,
         resolution_description, adjustment_description, comment
  FROM review_decisions),
reasoned AS (
  SELECT *,
         CASE WHEN resolution_description IS NULL
                   OR resolution_description NOT IN ('Resolved', 'Unresolved') THEN 'bad_resolution'
              WHEN adjustment_description IS NULL OR adjustment_description NOT IN
                   ('Adjustment Required', 'No Adjustment Required', 'Do not know') THEN 'bad_adjustment'
              WHEN coalesce(comment, '') = '' THEN 'empty_comment'
              WHEN soh_date IS NULL OR posting_dt IS NULL THEN 'bad_date' END AS reason
  FROM validated),
valid AS (
  SELECT soh_date, article, site, salesorg_id, posting_dt, resolution_description,
         adjustment_description, comment
  FROM reasoned WHERE reason IS NULL),
current_decisions AS (
  SELECT soh_date, article, site, salesorg_id, posting_dt, resolution_description,
         adjustment_description, comment, decisions
  FROM (
    SELECT *, count(*) OVER k AS decisions,
           row_number() OVER (PARTITION BY soh_date, article, site, salesorg_id
             ORDER BY posting_dt DESC, resolution_description DESC NULLS LAST,
                      adjustment_description DESC NULLS LAST, comment DESC NULLS LAST) AS rn
    FROM valid WINDOW k AS (PARTITION BY soh_date, article, site, salesorg_id))
  WHERE rn = 1)"""

VIEW_CTES = f"""{HIERARCHY_CTES},
{DECISION_CTES},
review_rows AS (
  SELECT s.*, attr.ALCStatus AS alc_status, attr.is_indent,
         d.resolution_description, d.adjustment_description, d.comment
  FROM significant s
  LEFT JOIN article_attributes attr ON attr.article = s.article
  LEFT JOIN current_decisions d ON d.soh_date = s.day AND d.article = s.article
                               AND d.site = s.site AND d.salesorg_id = s.org)"""

QUEUE_CTES = f"""{VIEW_CTES},
measured AS (
  SELECT *, coalesce(qty, 0) * coalesce(map_diff, 0) AS movement_impact,
         CASE WHEN abs("map") < 0.05 OR abs(lag_map) < 0.05 THEN NULL
              ELSE map_diff / NULLIF(lag_map, 0) END AS r
  FROM review_rows
  WHERE day = {REVIEW_DAY} AND (org || '|' || site || '|' || article) LIKE '%'
    AND abs(map_z_score) >= 2),
queue AS (
  SELECT *,
         CASE WHEN map_z_score > 2 THEN ("map" - (map_ma + 2 * map_std)) * qty
              WHEN map_z_score < -2 THEN ("map" - (map_ma - 2 * map_std)) * qty ELSE 0.0 END
           AS band_excess,
         CASE WHEN r IS NULL OR r = 0 THEN 1.0
              ELSE exp(-5.4610 + 4.6957 * (floor(least(abs(r), 1.0) * 100000.0 + 0.5) / 100000.0)) END
           AS p_error,
         CASE WHEN map_z_score > 3 THEN 3.0 WHEN map_z_score < -3 THEN -3.0 ELSE map_z_score END
           AS z_clean
  FROM measured
  WHERE abs(movement_impact) >= 100
  ORDER BY movement_impact ASC, series_key ASC, channel ASC NULLS FIRST
  LIMIT 10000),
queue_rows AS (SELECT *, p_error * movement_impact AS dollar_impact_ev FROM queue)"""

PEER_DETECTION_CTES = detection_ctes(PEER_START)

SNAPSHOT_LATEST = f"""WITH {LATEST}
SELECT soh_date, salesorg_id, site, article, article_uom, stock_at_map, stock_on_hand,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM latest"""

SNAPSHOT_QUARANTINE = f"""SELECT soh_date, salesorg_id, site, article, article_uom, stock_at_map,
       stock_on_hand, loaded_at AT TIME ZONE 'UTC' AS loaded_at, reason
FROM (
  SELECT s.*,
         CASE WHEN s.salesorg_id IS NULL OR s.article IS NULL OR s.article_uom IS NULL THEN 'null_key'
              WHEN s.salesorg_id NOT IN {ORGS} THEN 'out_of_scope_org'
              WHEN s.article = 'ZPRD' THEN 'excluded_article'
              WHEN NOT EXISTS (SELECT 1 FROM article_dim a WHERE a.Article = s.article)
                THEN 'unknown_article'
              WHEN s.stock_at_map IS NULL OR s.stock_on_hand IS NULL THEN 'null_measure' END AS reason
  FROM stock_snapshot s)
WHERE reason IS NOT NULL"""

LATE_SNAPSHOT_AUDIT = """WITH per_key AS (
  SELECT salesorg_id, soh_date, site, article, article_uom, count(*) AS loads,
         sum(CASE WHEN date_diff('day', soh_date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) > 1
                  THEN 1 ELSE 0 END) AS late,
         max(date_diff('day', soh_date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE))) AS max_delay,
         count(DISTINCT (stock_at_map, stock_on_hand)) AS versions
  FROM stock_snapshot GROUP BY 1, 2, 3, 4, 5)
SELECT salesorg_id, soh_date, sum(loads)::BIGINT AS loads, count(*) AS keys,
       sum(late)::BIGINT AS late, max(max_delay)::INTEGER AS max_delay,
       sum(CASE WHEN versions > 1 THEN 1 ELSE 0 END)::BIGINT AS restated
FROM per_key GROUP BY 1, 2"""

PRICE_INTERVALS = f"""WITH {INTERVALS}
SELECT article, site, valid_from, valid_to, price FROM intervals"""

DAILY_SELL_PRICE = f"""WITH {INTERVALS},
spine AS (SELECT CAST(range AS DATE) AS day
          FROM range({PEER_START}, {AS_OF} + 1, INTERVAL 1 DAY))
SELECT s.day, i.article, i.site, i.price
FROM spine s JOIN intervals i ON s.day BETWEEN i.valid_from AND i.valid_to"""

PRICE_CHANGE_EVENTS = f"""WITH {INTERVALS},
chained AS (
  SELECT article, site, valid_from, price,
         lag(price) OVER (PARTITION BY article, site ORDER BY valid_from) AS prev_price,
         lag(valid_from) OVER (PARTITION BY article, site ORDER BY valid_from) AS prev_from
  FROM intervals)
SELECT article, site, valid_from, prev_price, price, price - prev_price AS change,
       price / NULLIF(prev_price, 0) - 1 AS pct
FROM chained
WHERE prev_from IS NOT NULL AND valid_from BETWEEN {PEER_START} AND {AS_OF}"""

DAILY_SALES_ROLLUP = f"""WITH {sales_cte(PEER_START)}
SELECT org, site, article, unit, day, sales, units FROM sales"""

NET_LEDGER_POSTINGS = f"""WITH {POSTINGS}
SELECT org, site, article, day, net_posting FROM postings"""

KEY_TRIM_MISMATCH_AUDIT = f"""WITH {LATEST},
{INTERVALS},
{sales_cte(PEER_START)},
price_keys AS (SELECT DISTINCT site, article FROM intervals),
sale_keys AS (SELECT DISTINCT org, site, article FROM sales)
SELECT l.salesorg_id, count(*) AS rows,
       sum(CASE WHEN starts_with(l.article, '0') THEN 1 ELSE 0 END)::BIGINT AS padded,
       sum(CASE WHEN NOT EXISTS (SELECT 1 FROM price_keys p WHERE p.site = l.site
                AND p.article = l.article) THEN 1 ELSE 0 END)::BIGINT AS no_price_exact,
       sum(CASE WHEN NOT EXISTS (SELECT 1 FROM price_keys p WHERE p.site = l.site
                AND p.article = ltrim(l.article, '0')) THEN 1 ELSE 0 END)::BIGINT AS no_price_trimmed,
       sum(CASE WHEN NOT EXISTS (SELECT 1 FROM sale_keys s WHERE s.org = l.salesorg_id
                AND s.site = l.site AND s.article = l.article) THEN 1 ELSE 0 END)::BIGINT
         AS no_sales_exact,
       sum(CASE WHEN NOT EXISTS (SELECT 1 FROM sale_keys s WHERE s.org = l.salesorg_id
                AND s.site = l.site AND s.article = ltrim(l.article, '0')) THEN 1 ELSE 0 END)::BIGINT
         AS no_sales_trimmed
FROM latest l GROUP BY 1"""

PEER_BASELINE = f"""WITH {baseline_ctes(PEER_START)}
SELECT day, org, site, article, description, uom, value, qty, "map", sales, units, asp,
       org_value, org_qty, org_sales, org_units, org_map, org_asp,
       peer_value, peer_qty, peer_map, peer_price
FROM baseline"""

DETECTION_SELECT = """SELECT day, org, site, article, uom, qty, "map", peer_map, map_spread, spread_ma,
       spread_std, map_spread_z, asp_spread, asp_spread_z, map_dollar_impact, lag_map, map_diff,
       flag_material, flag_peer_spread, flag_margin_spread, flag_spread_shrinking
FROM detected"""

PEER_SPREAD_DETECTION = f"WITH {PEER_DETECTION_CTES}\n{DETECTION_SELECT}"

SCORE = """scored_rows AS (
  SELECT *,
         (CASE flag_peer_spread WHEN 'yes' THEN 0.11 WHEN 'no' THEN 0.0 ELSE 0.055 END
          + CASE flag_margin_spread WHEN 'yes' THEN 0.11 WHEN 'no' THEN 0.0 ELSE 0.055 END
          + CASE flag_spread_shrinking WHEN 'yes' THEN -0.11 WHEN 'no' THEN 0.11 ELSE 0.055 END)::DOUBLE
           AS posting_score,
         abs(map_diff) * qty AS change_impact
  FROM detected)"""

SCORED_DETECTION = f"""WITH {detection_ctes(SCHEDULED_START)},
{SCORE}
SELECT day, org, site, article, uom, map_spread_z, map_diff, flag_material, posting_score,
       change_impact, posting_score * change_impact AS dollar_ev
FROM scored_rows"""

TOP_EXPECTED_VALUE = f"""WITH {detection_ctes(SCHEDULED_START)},
{SCORE},
ranked AS (
  SELECT *, posting_score * change_impact AS dollar_ev,
         row_number() OVER (PARTITION BY org, day ORDER BY posting_score * change_impact DESC,
                            site, article, uom) AS rank
  FROM scored_rows WHERE posting_score * change_impact IS NOT NULL)
SELECT org, day, rank::INTEGER AS rank, site, article, uom, posting_score, dollar_ev
FROM ranked WHERE rank <= 20"""

FLAG_COUNTS = f"""WITH {PEER_DETECTION_CTES}
SELECT org, day, count(*) AS rows,
       count(*) FILTER (WHERE flag_material = 'yes') AS material_yes,
       count(*) FILTER (WHERE flag_peer_spread = 'yes') AS peer_yes,
       count(*) FILTER (WHERE flag_margin_spread = 'yes') AS margin_yes,
       count(*) FILTER (WHERE flag_spread_shrinking = 'yes') AS shrinking_yes,
       count(*) FILTER (WHERE flag_peer_spread = 'is_null') AS peer_null,
       count(*) FILTER (WHERE flag_material = 'yes' AND flag_peer_spread = 'yes') AS both_yes
FROM detected GROUP BY 1, 2"""

PRICE_COVERAGE = f"""WITH {baseline_ctes(PEER_START)}
SELECT org, day, count(*) AS rows, count(*) FILTER (WHERE asp IS NOT NULL) AS priced,
       count(*) FILTER (WHERE units <> 0) AS sold, count(*) FILTER (WHERE peer_map IS NULL) AS lone,
       count(*) FILTER (WHERE qty = 0) AS zero_stock, count(*) FILTER (WHERE qty < 0) AS negative_stock
FROM baseline GROUP BY 1, 2"""

BELOW_COST_SELLING = f"""WITH {baseline_ctes(PEER_START)}
SELECT org, day, count(*) AS rows, count(DISTINCT article) AS articles,
       sum(("map" - asp) * qty) AS shortfall
FROM baseline
WHERE qty > 0 AND asp IS NOT NULL AND "map" IS NOT NULL AND asp < "map"
GROUP BY 1, 2"""

ORG_COST_INDEX = f"""WITH {baseline_ctes(PEER_START)},
per_day AS (SELECT org, article, uom, day, any_value(org_map) AS org_map, count(*) AS sites
            FROM baseline GROUP BY 1, 2, 3, 4)
SELECT org, article, uom, day, org_map, sites,
       lag(org_map) OVER (PARTITION BY org, article, uom ORDER BY day) AS prev_org_map,
       org_map / NULLIF(lag(org_map) OVER (PARTITION BY org, article, uom ORDER BY day), 0) - 1
         AS change
FROM per_day"""

INCLUSIVE_SPREAD = f"""WITH {baseline_ctes(PEER_START)},
s AS (
  SELECT *, "map" - org_map AS org_spread FROM baseline),
st AS (
  SELECT *, avg(floor((org_spread) * 1000000000.0 + 0.5) / 1000000000.0) OVER fr AS org_spread_ma,
         stddev_samp(floor((org_spread) * 1000000000.0 + 0.5) / 1000000000.0) OVER fr AS org_spread_std
  FROM s WINDOW fr AS (PARTITION BY org, site, article, uom ORDER BY day
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW))
SELECT day, org, site, article, uom, org_spread, org_spread_ma, org_spread_std,
       CASE WHEN org_spread_std = 0 THEN 0.0
            ELSE (org_spread - org_spread_ma) / org_spread_std END AS org_spread_z
FROM st"""

REALISED_PRICE_BASELINE = f"""WITH {baseline_ctes(PEER_START)}
SELECT day, org, article, uom, any_value(org_sales) AS org_sales, any_value(org_units) AS org_units,
       any_value(org_sales) / NULLIF(any_value(org_units), 0) AS realised_price,
       any_value(org_asp) AS list_price, count(*) AS sites
FROM baseline GROUP BY 1, 2, 3, 4"""

RELATIVE_IMPACT = f"""WITH {PEER_DETECTION_CTES}
SELECT day, org, site, article, uom, value,
       (map_spread / NULLIF(spread_ma, 0) - 1) * value AS relative_impact
FROM detected"""

SPREAD_DIFFERENCES = f"""WITH {PEER_DETECTION_CTES}
SELECT day, org, site, article, uom,
       avg(map_spread) OVER (PARTITION BY org, site, article, uom) AS series_spread_mean,
       map_spread - lag(map_spread) OVER w AS spread_diff1,
       ("map" - 2 * lag("map") OVER w + lag("map", 2) OVER w)
       - (org_map - 2 * lag(org_map) OVER w + lag(org_map, 2) OVER w) AS excess_diff2
FROM detected WINDOW w AS (PARTITION BY org, site, article, uom ORDER BY day)"""

ADAPTIVE_CUTOFF_FLAGS = f"""WITH {PEER_DETECTION_CTES},
c AS (SELECT *, greatest(1.0, 0.05 * avg(value) OVER (PARTITION BY org, site, article, uom)) AS cutoff
      FROM detected)
SELECT day, org, site, article, uom, cutoff,
       coalesce(abs(map_spread_z) >= 2 AND abs(map_dollar_impact) > cutoff, false) AS anomaly
FROM c"""

ANOMALY_RUNS = f"""WITH {PEER_DETECTION_CTES},
a AS (
  SELECT *, date_diff('day', DATE '1970-01-01', day)
            - row_number() OVER (PARTITION BY org, site, article, uom ORDER BY day) AS island
  FROM detected WHERE abs(map_spread_z) > 2)
SELECT org, site, article, uom, min(day) AS first_day, max(day) AS last_day,
       count(*)::INTEGER AS days, sum(map_dollar_impact) AS impact,
       arg_max(map_spread_z, (abs(map_spread_z), -date_diff('day', DATE '1970-01-01', day))) AS peak_z
FROM a GROUP BY org, site, article, uom, island"""

WIDESPREAD = f"""widespread AS (
  SELECT day, org, article, description, uom, sum(qty) AS total_qty,
         count(*) FILTER (WHERE abs(map_spread_z) > 2) AS anomalies,
         sum(map_dollar_impact) FILTER (WHERE abs(map_spread_z) > 2) AS anomaly_impact,
         sum(qty) FILTER (WHERE abs(map_spread_z) > 2) AS anomaly_qty
  FROM detected GROUP BY 1, 2, 3, 4, 5
  HAVING abs(sum(map_dollar_impact) FILTER (WHERE abs(map_spread_z) > 2)) > 10000),
wide AS (SELECT *, anomaly_impact / NULLIF(anomaly_qty, 0) AS impact_per_unit FROM widespread)"""

WIDESPREAD_ANOMALIES = f"""WITH {PEER_DETECTION_CTES},
{WIDESPREAD}
SELECT day, org, article, description, uom, total_qty, anomalies, anomaly_impact, anomaly_qty,
       impact_per_unit
FROM wide"""

TOP_WIDESPREAD = f"""WITH {PEER_DETECTION_CTES},
{WIDESPREAD}
SELECT day, org, article, uom, anomalies, anomaly_impact, impact_per_unit
FROM wide ORDER BY anomalies DESC, day, org, article, uom LIMIT 1000"""

SYSTEMIC_CANDIDATES = f"""WITH {PEER_DETECTION_CTES},
{WIDESPREAD},
top AS (SELECT * FROM wide ORDER BY anomalies DESC, day, org, article, uom LIMIT 1000)
SELECT day, org, article, uom, anomalies, anomaly_impact, impact_per_unit
FROM top WHERE anomalies > 200 AND impact_per_unit > 1
ORDER BY anomaly_impact, day, org, article, uom LIMIT 5"""

HIERARCHY_PANEL = f"""WITH {HIERARCHY_CTES}
SELECT day, org, state, site, department, category, sub_category, article, description, uom,
       snapshot_uom, value_d::DOUBLE AS value, qty_d::DOUBLE AS qty,
       value_d::DOUBLE / NULLIF(qty_d, 0)::DOUBLE AS "map", asp
FROM hpanel"""

HIERARCHY_ROLLUP = f"""WITH {HIERARCHY_CTES}
SELECT level, series_key, day, org, state, site, department, category, sub_category, article,
       description, uom, value, qty, "map", asp
FROM rolled"""

HIERARCHY_DETECTION = f"""WITH {HIERARCHY_CTES}
SELECT level, series_key, day, org, state, site, department, category, sub_category, article,
       description, uom, channel, value, qty, lag_value, lag_qty, "map", lag_map, map_diff,
       map_perc_diff, map_ma, map_std, map_z_score, asp, asp_z_score, net_posting
FROM hdetected"""

HIERARCHY_CHANGE_HISTORY = f"""WITH {HIERARCHY_CTES},
before AS (
  SELECT series_key, day, lag(asp) OVER (PARTITION BY series_key ORDER BY day) AS lag_asp FROM rolled)
SELECT level, series_key, day, org, state, site, department, category, sub_category, article,
       description, uom, channel, value, qty, lag_value, lag_qty, "map", lag_map, map_diff,
       map_perc_diff, map_ma, map_std, map_z_score, asp, asp_z_score, net_posting, lag_asp, asp_ma, asp_std,
       value - lag_value AS value_diff, qty - lag_qty AS qty_diff, asp - lag_asp AS asp_diff,
       asp / NULLIF(lag_asp, 0) - 1 AS asp_perc_diff
FROM hdetected JOIN before USING (series_key, day)"""

CHOSEN_LEVEL_DETECTION = f"""WITH {HIERARCHY_CTES},
departments AS (
  SELECT 'org,department' AS level, concat_ws('|', org, 'ALL', 'ALL', department, 'ALL', 'ALL', 'ALL', 'ALL', 'ALL') AS series_key,
         day, org, department, sum(value_d)::DOUBLE AS value, sum(qty_d)::DOUBLE AS qty,
         sum(value_d)::DOUBLE / NULLIF(sum(qty_d), 0)::DOUBLE AS "map", avg(asp) AS asp
  FROM hpanel GROUP BY org, department, day),
jittered AS (SELECT *, {snap(jitter('"map"', 'map'))} AS jmap, {snap(jitter('asp', 'asp'))} AS jasp FROM departments),
bands AS (
  SELECT *, avg({snap('"map"')}) OVER fr AS map_ma, stddev_samp(jmap) OVER fr AS map_std,
         avg({snap('asp')}) OVER fr AS asp_ma, stddev_samp(jasp) OVER fr AS asp_std, lag("map") OVER w AS lag_map
  FROM jittered
  WINDOW w AS (PARTITION BY series_key ORDER BY day),
         fr AS (PARTITION BY series_key ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW))
SELECT level, series_key, day, org, 'ALL' AS state, 'ALL' AS site, department, 'ALL' AS category, 'ALL' AS sub_category,
       'ALL' AS article, 'ALL' AS description, 'ALL' AS uom, value, qty, "map", lag_map, "map" - lag_map AS map_diff,
       map_ma, map_std, CASE WHEN coalesce(map_std, 0) = 0 THEN 0.0 ELSE ("map" - map_ma) / map_std END AS map_z_score,
       asp, CASE WHEN coalesce(asp_std, 0) = 0 THEN 0.0 ELSE (asp - asp_ma) / asp_std END AS asp_z_score
FROM bands"""

SIGNIFICANT_SERIES = f"""WITH {HIERARCHY_CTES}
SELECT level, series_key, day, org, site, article, uom, channel, qty, map_diff, map_z_score
FROM significant"""

ROLLED_LEVEL_ANOMALIES = f"""WITH {HIERARCHY_CTES}
SELECT level, series_key, day, org, state, article, uom, "map", map_z_score,
       coalesce(qty, 0) * coalesce(map_diff, 0) AS movement_impact
FROM hdetected WHERE level IN ('State', 'SalesOrg') AND abs(map_z_score) > 2"""

LEVEL_ANOMALY_COUNTS = f"""WITH {HIERARCHY_CTES}
SELECT day, level, org, count(DISTINCT series_key) AS series,
       count(DISTINCT series_key) FILTER (WHERE map_z_score > 2) AS high,
       count(DISTINCT series_key) FILTER (WHERE map_z_score < -2) AS low
FROM hdetected GROUP BY 1, 2, 3"""

SITE_ANOMALIES = """site_anomalies AS (
  SELECT DISTINCT ON (series_key, day) *,
         coalesce(qty, 0) * coalesce(map_diff, 0) AS movement_impact
  FROM hdetected WHERE level = 'Site' AND abs(map_z_score) >= 2)"""

DEPARTMENT_IMPACT = f"""WITH {HIERARCHY_CTES},
{SITE_ANOMALIES}
SELECT org, department, day, count(*) AS rows, sum(movement_impact) AS net_impact,
       sum(abs(movement_impact)) AS abs_impact
FROM site_anomalies GROUP BY 1, 2, 3"""

ERROR_WEIGHTED_IMPACT = f"""WITH {HIERARCHY_CTES},
{SITE_ANOMALIES},
w AS (
  SELECT *, CASE WHEN abs("map") < 0.05 OR abs(lag_map) < 0.05 THEN NULL
                 ELSE map_diff / NULLIF(lag_map, 0) END AS r
  FROM site_anomalies),
p AS (
  SELECT *, CASE WHEN r IS NULL OR r = 0 THEN 1.0
                 ELSE exp(-5.4610 + 4.6957 * (floor(least(abs(r), 1.0) * 100000.0 + 0.5) / 100000.0))
            END AS p_error
  FROM w)
SELECT org, day, count(*) AS rows, sum(movement_impact) AS impact,
       sum(p_error * movement_impact) AS weighted, count(*) FILTER (WHERE p_error = 1) AS certain
FROM p GROUP BY 1, 2"""

POSTING_VS_MOVEMENT = f"""WITH {HIERARCHY_CTES},
moved AS (
  SELECT org, site, article, day, sum(coalesce(qty, 0) * coalesce(map_diff, 0)) AS movement_impact
  FROM (SELECT DISTINCT ON (series_key, day) * FROM hdetected WHERE level = 'Site')
  GROUP BY 1, 2, 3, 4),
posted AS (SELECT org, site, article, day, net_posting::DOUBLE AS net_posting
           FROM postings WHERE net_posting <> 0)
SELECT coalesce(m.org, p.org) AS org, coalesce(m.site, p.site) AS site,
       coalesce(m.article, p.article) AS article, coalesce(m.day, p.day) AS day,
       coalesce(p.net_posting, 0.0) AS net_posting, m.movement_impact,
       coalesce(p.net_posting, 0.0) - coalesce(m.movement_impact, 0.0) AS gap
FROM moved m FULL OUTER JOIN posted p
  ON m.org = p.org AND m.site = p.site AND m.article = p.article AND m.day = p.day"""

DECISION_LOG_APPEND = f"""WITH {DECISION_CTES}
SELECT soh_date, article, site, salesorg_id, posting_dt, resolution_description,
       adjustment_description, comment, reason
FROM reasoned"""

VALID_DECISIONS = f"""WITH {DECISION_CTES}
SELECT soh_date, article, site, salesorg_id, posting_dt, resolution_description,
       adjustment_description, comment
FROM valid"""

LATEST_DECISIONS = f"""WITH {DECISION_CTES}
SELECT * FROM current_decisions"""

DECISION_OUTCOMES = f"""WITH {DECISION_CTES}
SELECT salesorg_id, resolution_description, adjustment_description, count(*) AS decided_rows,
       count(DISTINCT article) AS articles, count(DISTINCT site) AS sites,
       max(posting_dt) AS last_posting
FROM current_decisions GROUP BY 1, 2, 3"""

GRID_CTES = """descs AS (
  SELECT export_id,
         from_json(columns, '[{"$0": {"$1": "VARCHAR", "$2": "INTEGER"}}]') AS d,
         from_json(rows, '[[{"value": "VARCHAR"}]]') AS r
  FROM grid_exports),
positions AS (
  SELECT export_id, r,
         list_filter(d, lambda x: x."$0"."$1" = 'soh_date')[1]."$0"."$2" AS p_day,
         list_filter(d, lambda x: x."$0"."$1" = 'article')[1]."$0"."$2" AS p_article,
         list_filter(d, lambda x: x."$0"."$1" = 'site')[1]."$0"."$2" AS p_site,
         list_filter(d, lambda x: x."$0"."$1" = 'salesorg_id')[1]."$0"."$2" AS p_org
  FROM descs),
exploded AS (
  SELECT export_id, p_day, p_article, p_site, p_org,
         unnest(r) AS cells, unnest(range(len(r))) AS row_index
  FROM positions),
decoded AS (
  SELECT export_id, row_index::INTEGER AS row_index,
         TRY_CAST(nullif(nullif(cells[p_day + 1].value, 'null'), '%null%') AS DATE) AS soh_date,
         nullif(nullif(cells[p_article + 1].value, 'null'), '%null%') AS article,
         nullif(nullif(cells[p_site + 1].value, 'null'), '%null%') AS site,
         nullif(nullif(cells[p_org + 1].value, 'null'), '%null%') AS salesorg_id
  FROM exploded)"""

GRID_EXPORT_DECODE = f"""WITH {GRID_CTES}
SELECT export_id, row_index, soh_date, article, site, salesorg_id FROM decoded"""

BULK_DECISION_STAMP = f"""WITH {GRID_CTES}
SELECT export_id, row_index, soh_date, article, site, salesorg_id,
       TIMESTAMP '2026-08-29 00:00:00' AS posting_dt, 'Unresolved' AS resolution_description,
       'Do not know' AS adjustment_description, 'bulk review' AS comment
FROM decoded
WHERE soh_date IS NOT NULL AND article IS NOT NULL AND site IS NOT NULL AND salesorg_id IS NOT NULL"""

REVIEW_VIEW = f"""WITH {VIEW_CTES}
SELECT level, series_key, day, org, state, site, department, category, sub_category, article,
       description, uom, channel, value, qty, "map", lag_map, map_diff, map_ma, map_std,
       map_z_score, asp, asp_z_score, net_posting, alc_status, is_indent,
       resolution_description, adjustment_description, comment
FROM review_rows"""

SUPPRESS_REVIEWED = f"""WITH {VIEW_CTES}
SELECT day, org, site, article, uom, channel, map_z_score, resolution_description
FROM review_rows
WHERE resolution_description IS NULL OR resolution_description NOT IN ('Resolved')"""

REVIEWER_BACKLOG = f"""WITH {VIEW_CTES}
SELECT org, day, count(*) AS open_rows, count(DISTINCT article) AS open_articles,
       sum(abs(coalesce(qty, 0) * coalesce(map_diff, 0))) AS open_abs_impact
FROM review_rows
WHERE level = 'Site' AND abs(map_z_score) >= 2 AND resolution_description IS NULL
GROUP BY 1, 2"""

DECISION_COVERAGE = f"""WITH {VIEW_CTES},
rows_once AS (
  SELECT DISTINCT ON (series_key, day) *
  FROM review_rows WHERE level = 'Site' AND abs(map_z_score) >= 2)
SELECT org, count(*) AS anomalous, count(resolution_description) AS decided,
       count(*) FILTER (WHERE resolution_description = 'Resolved') AS resolved,
       count(resolution_description)::DOUBLE / count(*)::DOUBLE AS coverage
FROM rows_once GROUP BY 1"""

REVIEW_DATES = f"""WITH {VIEW_CTES}
SELECT DISTINCT day FROM review_rows ORDER BY day"""

REVIEW_QUEUE = f"""WITH {QUEUE_CTES}
SELECT series_key, channel, day, org, site, article, "map", map_z_score, movement_impact,
       band_excess, p_error, dollar_impact_ev, z_clean, resolution_description
FROM queue_rows"""

REVIEW_FACET_FILTER = f"""WITH {QUEUE_CTES}
SELECT series_key, channel, day, site, movement_impact
FROM queue_rows WHERE abs(map_z_score) >= 2"""

IMPACT_BY_ARTICLE = f"""WITH {QUEUE_CTES},
g AS (
  SELECT article, org, resolution_description, level, sum(movement_impact) AS impact,
         count(DISTINCT site) AS sites, sum(abs(movement_impact)) AS abs_part
  FROM queue_rows GROUP BY 1, 2, 3, 4),
a AS (SELECT article, sum(abs_part) AS article_abs_impact FROM g GROUP BY 1),
r AS (SELECT article, article_abs_impact,
             dense_rank() OVER (ORDER BY article_abs_impact DESC, article ASC) AS article_rank
      FROM a)
SELECT g.article, g.org, g.resolution_description, g.level, g.impact, g.sites,
       r.article_abs_impact, r.article_rank::INTEGER AS article_rank
FROM g JOIN r ON g.article = r.article"""

ANOMALY_POPULATION = f"""WITH {QUEUE_CTES},
per_res AS (SELECT org, resolution_description, count(DISTINCT article) AS articles
            FROM queue_rows GROUP BY 1, 2),
per_org AS (SELECT org, count(DISTINCT article) AS org_articles FROM queue_rows GROUP BY 1),
ranked AS (SELECT org, org_articles,
                  dense_rank() OVER (ORDER BY org_articles DESC, org ASC) AS org_rank
           FROM per_org)
SELECT p.org, p.resolution_description, p.articles, r.org_articles, r.org_rank::INTEGER AS org_rank
FROM per_res p JOIN ranked r ON p.org = r.org"""

ANOMALY_POINTS = f"""WITH {QUEUE_CTES}
SELECT series_key, day, sum(z_clean) AS z_clean, sum(asp_z_score) AS asp_z_score,
       sum(movement_impact) AS movement_impact, sum(dollar_impact_ev) AS dollar_impact_ev,
       sum("map") AS "map", sum(lag_map) AS lag_map, sum(map_diff) AS map_diff, sum(qty) AS qty,
       sum(lag_qty) AS lag_qty, sum(qty - lag_qty) AS qty_diff, sum(value) AS value,
       sum(lag_value) AS lag_value, sum(value - lag_value) AS value_diff
FROM queue_rows GROUP BY 1, 2"""


def sign_sql(col: str, zero: str, pos: str, neg: str) -> str:
    return (
        f"CASE WHEN {col} = 0 THEN '{zero}' WHEN {col} > 0 THEN '{pos}' "
        f"WHEN {col} < 0 THEN '{neg}' END"
    )


SIGN_LABEL_COUNTS = f"""WITH {QUEUE_CTES}
SELECT {sign_sql('map_diff', '$0', '>$0', '<$0')} AS diff_sign,
       {sign_sql('z_clean', '0', '>0', '<0')} AS z_sign,
       {sign_sql('movement_impact', '0', '>0', '<0')} AS impact_sign,
       count(*) AS rows
FROM queue_rows GROUP BY 1, 2, 3"""


def only_value_sql(col: str) -> str:
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL "
        f"WHEN min({col}) = max({col}) AND count({col}) = count(*) THEN min({col}) ELSE '*' END"
    )


SINGLE_VALUE_ATTRIBUTES = f"""WITH {QUEUE_CTES}
SELECT article, org, {only_value_sql('description')} AS description,
       {only_value_sql('department')} AS department, {only_value_sql('sub_category')} AS sub_category,
       {only_value_sql('uom')} AS uom, {only_value_sql('alc_status')} AS alc_status
FROM queue_rows GROUP BY 1, 2"""

STREAM_DAILY_STOCK_TOTALS = f"""WITH {LATEST}
SELECT salesorg_id, soh_date, sum(stock_at_map) AS value, sum(stock_on_hand) AS qty, count(*) AS keys
FROM latest GROUP BY 1, 2"""

# Reference SQL per job name.
PEER_GROUP_SIZE_PROFILE = f"""WITH {baseline_ctes(PEER_START)},
unit_groups AS (SELECT org, article, day, uom, count(*) AS n FROM panel GROUP BY ALL),
per_day AS (
  SELECT org, article, day, sum(n) AS stock_lines, count(*) AS units,
         count(*) FILTER (WHERE n = 1) AS lone_lines, max(n) AS largest_group
  FROM unit_groups GROUP BY ALL),
site_counts AS (SELECT org, article, day, count(DISTINCT site) AS sites FROM panel GROUP BY ALL)
SELECT p.org, p.article, p.day, s.sites, p.stock_lines, p.units, p.lone_lines, p.largest_group,
       p.lone_lines::DOUBLE / p.stock_lines AS lone_share
FROM per_day p JOIN site_counts s ON s.org = p.org AND s.article = p.article AND s.day = p.day"""

ANOMALOUS_SITE_ROWS = """anomalous AS (
  SELECT series_key, day, org, site, article, abs(coalesce(qty, 0) * coalesce(map_diff, 0)) AS money
  FROM scored WHERE level = 'Site' AND abs(map_z_score) > 2)"""

POSTING_BACKLOG_VALUE = f"""WITH {HIERARCHY_CTES},
{ANOMALOUS_SITE_ROWS},
flagged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM postings p WHERE p.org = a.org AND p.site = a.site
                      AND p.article = a.article AND p.day BETWEEN a.day AND a.day + 14) AS posted
  FROM anomalous a),
weekly AS (
  SELECT org, date_trunc('week', day)::DATE AS week, count(*) AS anomalous_rows,
         count(*) FILTER (WHERE NOT posted) AS backlog_rows,
         coalesce(sum(money) FILTER (WHERE NOT posted), 0) AS backlog_value,
         sum(money) AS anomalous_value
  FROM flagged GROUP BY 1, 2)
SELECT *, CASE WHEN anomalous_value = 0 THEN NULL ELSE backlog_value / anomalous_value END
  AS backlog_share
FROM weekly"""

SERIES_REOPEN_RATE = f"""WITH {HIERARCHY_CTES},
{DECISION_CTES},
{ANOMALOUS_SITE_ROWS},
resolved AS (
  SELECT soh_date AS day, salesorg_id AS org, site, article FROM current_decisions
  WHERE resolution_description = 'Resolved' AND soh_date BETWEEN {HIERARCHY_START} AND {AS_OF} - 7),
flagged AS (
  SELECT r.*, EXISTS (SELECT 1 FROM anomalous a WHERE a.org = r.org AND a.site = r.site
                      AND a.article = r.article AND a.day > r.day AND a.day <= r.day + 7) AS reopened
  FROM resolved r),
departments AS (
  SELECT Article, SalesOrg, max(coalesce(DepartmentDescription, '')) AS department
  FROM article_hierarchy GROUP BY 1, 2)
SELECT f.org, coalesce(d.department, '') AS department, count(*) AS resolved_rows,
       count(*) FILTER (WHERE reopened) AS reopened_rows,
       (count(*) FILTER (WHERE reopened))::DOUBLE / count(*) AS reopen_rate
FROM flagged f LEFT JOIN departments d ON d.Article = f.article AND d.SalesOrg = f.org
GROUP BY 1, 2"""

DETECTOR_AGREEMENT = f"""WITH {HIERARCHY_CTES},
{detection_ctes(PEER_START).replace(LATEST + ",", "").replace(INTERVALS + ",", "")},
peer AS (
  SELECT day, org, site, article, bool_or(coalesce(abs(map_spread_z) > 2, false)) AS peer
  FROM detected WHERE day BETWEEN {HIERARCHY_START} AND {AS_OF} GROUP BY ALL),
hier_flags AS (
  SELECT day, org, site, article, bool_or(coalesce(abs(map_z_score) > 2, false)) AS hierarchy
  FROM scored WHERE level = 'Site' AND day BETWEEN {HIERARCHY_START} AND {AS_OF} GROUP BY ALL),
paired AS (
  SELECT coalesce(p.day, h.day) AS day, coalesce(p.org, h.org) AS org,
         coalesce(p.peer, false) AS peer, coalesce(h.hierarchy, false) AS hierarchy
  FROM peer p FULL OUTER JOIN hier_flags h
    ON p.day = h.day AND p.org = h.org AND p.site = h.site AND p.article = h.article)
SELECT org, day, count(*) AS site_rows,
       count(*) FILTER (WHERE peer AND hierarchy) AS both,
       count(*) FILTER (WHERE peer AND NOT hierarchy) AS peer_only,
       count(*) FILTER (WHERE NOT peer AND hierarchy) AS hierarchy_only,
       count(*) FILTER (WHERE NOT peer AND NOT hierarchy) AS neither
FROM paired GROUP BY 1, 2"""

UNEXPLAINED_REVALUATIONS = f"""WITH {HIERARCHY_CTES},
{ANOMALOUS_SITE_ROWS},
posted AS (
  SELECT * FROM postings WHERE org IN {ORGS} AND day BETWEEN {HIERARCHY_START} + 14 AND {AS_OF}),
flagged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM anomalous a WHERE a.org = p.org AND a.site = p.site
                      AND a.article = p.article AND a.day BETWEEN p.day - 14 AND p.day) AS explained
  FROM posted p)
SELECT org, date_trunc('week', day)::DATE AS week, count(*) AS posting_rows,
       count(*) FILTER (WHERE NOT explained) AS unexplained_rows,
       coalesce(sum(net_posting::DOUBLE) FILTER (WHERE NOT explained), 0) AS unexplained_net,
       coalesce(sum(abs(net_posting::DOUBLE)) FILTER (WHERE NOT explained), 0) AS unexplained_abs
FROM flagged GROUP BY 1, 2"""

RESTATEMENT_VALUE_CHANGE = """WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY soh_date, salesorg_id, site, article, article_uom
           ORDER BY loaded_at ASC, stock_at_map ASC NULLS FIRST, stock_on_hand ASC NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY soh_date, salesorg_id, site, article, article_uom
           ORDER BY loaded_at DESC, stock_at_map DESC NULLS LAST, stock_on_hand DESC NULLS LAST) AS last_rn,
         count(*) OVER (PARTITION BY soh_date, salesorg_id, site, article, article_uom) AS loads
  FROM stock_snapshot),
per_key AS (
  SELECT f.salesorg_id, f.soh_date, f.loads,
         coalesce(l.stock_at_map, 0) - coalesce(f.stock_at_map, 0) AS change,
         (f.stock_at_map IS DISTINCT FROM l.stock_at_map
          OR f.stock_on_hand IS DISTINCT FROM l.stock_on_hand) AS changed
  FROM ranked f JOIN ranked l
    ON f.soh_date = l.soh_date AND f.salesorg_id IS NOT DISTINCT FROM l.salesorg_id
   AND f.site = l.site AND f.article IS NOT DISTINCT FROM l.article
   AND f.article_uom IS NOT DISTINCT FROM l.article_uom
  WHERE f.first_rn = 1 AND l.last_rn = 1)
SELECT salesorg_id, soh_date, count(*) AS keys,
       count(*) FILTER (WHERE loads > 1) AS reloaded_keys,
       count(*) FILTER (WHERE changed) AS changed_keys,
       sum(change)::DOUBLE AS value_change, sum(abs(change))::DOUBLE AS abs_value_change
FROM per_key GROUP BY 1, 2"""

PERSISTENT_BELOW_COST = f"""WITH {baseline_ctes(PEER_START)},
below AS (
  SELECT org, site, article, uom, day, ("map" - asp) * qty AS shortfall,
         date_diff('day', DATE '1970-01-01', day)
           - row_number() OVER (PARTITION BY org, site, article, uom ORDER BY day) AS island
  FROM baseline
  WHERE qty > 0 AND asp IS NOT NULL AND "map" IS NOT NULL AND asp < "map"),
runs AS (
  SELECT org, site, article, uom, min(day) AS first_day, max(day) AS last_day,
         count(*)::INTEGER AS days, max(shortfall) AS peak_shortfall,
         arg_max(shortfall, day) AS last_shortfall
  FROM below GROUP BY org, site, article, uom, island
  HAVING count(*) >= 7),
departments AS (
  SELECT Article, SalesOrg, max(coalesce(DepartmentDescription, '')) AS department
  FROM article_hierarchy GROUP BY 1, 2)
SELECT r.org, coalesce(d.department, '') AS department, r.site, r.article, r.uom,
       r.first_day, r.last_day, r.days, r.peak_shortfall, r.last_shortfall
FROM runs r LEFT JOIN departments d ON d.Article = r.article AND d.SalesOrg = r.org"""

DECISION_CONSISTENCY = f"""WITH {DECISION_CTES},
per_group AS (
  SELECT salesorg_id AS org, article, soh_date AS day, count(*) AS sites,
         count(*) FILTER (WHERE resolution_description = 'Resolved') AS resolved,
         count(*) FILTER (WHERE resolution_description = 'Unresolved') AS unresolved,
         count(*) FILTER (WHERE adjustment_description = 'Adjustment Required') AS adj_required,
         count(*) FILTER (WHERE adjustment_description = 'No Adjustment Required') AS adj_not,
         count(*) FILTER (WHERE adjustment_description = 'Do not know') AS adj_unknown
  FROM current_decisions GROUP BY 1, 2, 3)
SELECT org, article, day, sites, sites - greatest(resolved, unresolved) AS resolution_disagreeing,
       sites - greatest(adj_required, adj_not, adj_unknown) AS adjustment_disagreeing,
       (sites - greatest(resolved, unresolved))::DOUBLE / sites AS disagreement_share
FROM per_group WHERE sites >= 2"""

PRICE_CHANGE_COST_RESPONSE = f"""WITH {HIERARCHY_CTES},
{ANOMALOUS_SITE_ROWS},
chained AS (
  SELECT article, site, valid_from, price,
         lag(price) OVER (PARTITION BY article, site ORDER BY valid_from) AS prev_price,
         lag(valid_from) OVER (PARTITION BY article, site ORDER BY valid_from) AS prev_from
  FROM intervals),
changes AS (
  SELECT c.article, c.site, c.valid_from, st.SalesOrganisation AS org
  FROM chained c JOIN states st ON st.Site = c.site
  WHERE c.prev_from IS NOT NULL AND c.price <> c.prev_price AND st.SalesOrganisation IN {ORGS}
    AND c.valid_from BETWEEN {HIERARCHY_START} AND {AS_OF} - 7),
flagged AS (
  SELECT ch.*, EXISTS (SELECT 1 FROM anomalous a WHERE a.org = ch.org AND a.site = ch.site
                       AND a.article = ch.article
                       AND a.day BETWEEN ch.valid_from AND ch.valid_from + 7) AS followed
  FROM changes ch),
departments AS (
  SELECT Article, SalesOrg, max(coalesce(DepartmentDescription, '')) AS department
  FROM article_hierarchy GROUP BY 1, 2)
SELECT f.org, coalesce(d.department, '') AS department, count(*) AS price_changes,
       count(*) FILTER (WHERE followed) AS followed_changes,
       (count(*) FILTER (WHERE followed))::DOUBLE / count(*) AS response_rate
FROM flagged f LEFT JOIN departments d ON d.Article = f.article AND d.SalesOrg = f.org
GROUP BY 1, 2"""

SERIES_GAP_REPORT = f"""WITH {baseline_ctes(PEER_START)},
steps AS (
  SELECT org, site, article, uom,
         date_diff('day', lag(day) OVER (PARTITION BY org, site, article, uom ORDER BY day), day) AS step
  FROM panel),
per_series AS (
  SELECT org, site, article, uom, count(*) FILTER (WHERE step > 1) AS gaps,
         coalesce(sum(step - 1) FILTER (WHERE step > 1), 0) AS missing,
         coalesce(max(step - 1) FILTER (WHERE step > 1), 0) AS longest
  FROM steps GROUP BY ALL)
SELECT org, count(*) AS series, count(*) FILTER (WHERE gaps > 0) AS gapped_series,
       sum(gaps)::BIGINT AS gaps, sum(missing)::BIGINT AS missing_days, max(longest)::INTEGER AS longest_gap
FROM per_series GROUP BY org"""

REVALUATION_BY_USER_TYPE = """WITH lines AS (
  SELECT salesorg_id AS org, date_trunc('week', H_Posting_Date)::DATE AS week,
         CASE WHEN H_USNAM_User_name IS NULL THEN 'none'
              WHEN contains(lower(H_USNAM_User_name), 'batch') THEN 'batch' ELSE 'named' END AS kind,
         CASE WHEN D_SHKZG_Debit_Credit_Ind = 'S' THEN D_Amount_in_LC
              WHEN D_SHKZG_Debit_Credit_Ind = 'H' THEN -D_Amount_in_LC ELSE 0 END AS amount
  FROM ledger_lines
  WHERE D_GL IN ('0000413160', '0000423240') AND H_Document_Type = 'PR')
SELECT org, week,
       count(*) FILTER (WHERE kind = 'named') AS named_lines,
       coalesce(sum(amount) FILTER (WHERE kind = 'named'), 0)::DOUBLE AS named_net,
       count(*) FILTER (WHERE kind = 'batch') AS batch_lines,
       coalesce(sum(amount) FILTER (WHERE kind = 'batch'), 0)::DOUBLE AS batch_net,
       count(*) FILTER (WHERE kind = 'none') AS none_lines,
       coalesce(sum(amount) FILTER (WHERE kind = 'none'), 0)::DOUBLE AS none_net
FROM lines GROUP BY 1, 2"""

UNIT_SPLIT_AUDIT = f"""WITH {LATEST},
lines AS (
  SELECT l.salesorg_id AS org, l.soh_date AS day, l.site, l.article,
         coalesce(l.article_uom, '') AS uom, coalesce(l.stock_at_map, 0) AS value_d,
         coalesce(a.SalesUoM, '') AS sales_uom
  FROM latest l JOIN article_dim a ON l.article = a.Article
  WHERE l.soh_date BETWEEN {PEER_START} AND {AS_OF} AND l.salesorg_id IN {ORGS}
    AND l.article <> 'ZPRD'),
per_pair AS (
  SELECT org, day, site, article, count(*) AS n,
         count(*) FILTER (WHERE uom <> sales_uom) AS off,
         sum(value_d) FILTER (WHERE uom <> sales_uom) AS off_value
  FROM lines GROUP BY ALL)
SELECT org, day, sum(n)::BIGINT AS lines, sum(off)::BIGINT AS off_master_lines,
       coalesce(sum(off_value), 0)::DOUBLE AS off_master_value,
       count(*) FILTER (WHERE n >= 2) AS split_pairs
FROM per_pair GROUP BY org, day"""

ANOMALY_WEEKDAY_PROFILE = f"""WITH {HIERARCHY_CTES},
{ANOMALOUS_SITE_ROWS},
per_day AS (
  SELECT org, isodow(day)::INTEGER AS weekday, count(*) AS anomalous_rows, sum(money) AS money
  FROM anomalous GROUP BY 1, 2)
SELECT *, anomalous_rows::DOUBLE / sum(anomalous_rows) OVER (PARTITION BY org) AS row_share
FROM per_day"""

DEPARTMENT_COST_DRIFT = f"""WITH {baseline_ctes(PEER_START)},
departments AS (
  SELECT Article, SalesOrg, max(coalesce(DepartmentDescription, '')) AS department
  FROM article_hierarchy GROUP BY 1, 2),
weekly AS (
  SELECT b.org, coalesce(d.department, '') AS department, date_trunc('week', b.day)::DATE AS week,
         count(*) AS rows, median(b."map" / b.org_map) AS median_ratio
  FROM baseline b LEFT JOIN departments d ON d.Article = b.article AND d.SalesOrg = b.org
  WHERE b."map" IS NOT NULL AND b.peer_map IS NOT NULL AND b.org_map <> 0
  GROUP BY 1, 2, 3)
SELECT w.*, w.median_ratio - p.median_ratio AS change
FROM weekly w LEFT JOIN weekly p
  ON p.org = w.org AND p.department = w.department AND p.week = w.week - 7"""

SITE_ANOMALY_CONCENTRATION = f"""WITH {HIERARCHY_CTES},
per_site AS (
  SELECT org, date_trunc('week', day)::DATE AS week, site,
         count(*) FILTER (WHERE abs(map_z_score) >= 2) AS n
  FROM scored WHERE level = 'Site' GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY org, week ORDER BY n DESC) AS rank,
         (count(*) OVER (PARTITION BY org, week) + 19) // 20 AS top_sites
  FROM per_site)
SELECT org, week, count(*) AS sites, max(top_sites) AS top_sites, sum(n)::BIGINT AS anomalous,
       (sum(n) FILTER (WHERE rank <= top_sites))::BIGINT AS top_anomalous,
       top_anomalous::DOUBLE / anomalous AS share
FROM ranked GROUP BY 1, 2 HAVING sum(n) > 0"""

SHARED_COST_CHANGES = f"""WITH {PEER_DETECTION_CTES},
moves AS (
  SELECT *, CASE WHEN "map" / lag_map > 1.1 THEN 'up' WHEN lag_map / "map" > 1.1 THEN 'down' END AS direction,
         count(*) OVER (PARTITION BY day, org, article, uom) AS comparable
  FROM detected WHERE "map" > 0 AND lag_map > 0)
SELECT day, org, article, uom, direction, count(*) AS moved, max(comparable) AS comparable,
       count(*) / max(comparable) AS share, sum(qty * map_diff) AS impact
FROM moves WHERE direction IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

MARGIN_AT_PEER_COST = f"""WITH {baseline_ctes(PEER_START)},
departments AS (
  SELECT Article, SalesOrg, max(coalesce(DepartmentDescription, '')) AS department
  FROM article_hierarchy GROUP BY 1, 2),
weekly AS (
  SELECT b.org, coalesce(d.department, '') AS department, date_trunc('week', b.day)::DATE AS week,
         sum(b.sales) AS sales, sum(b.units) AS units, sum(b.units * b."map") AS cost,
         sum(b.units * b.peer_map) AS peer_cost, sum(abs(b.units * (b."map" - b.peer_map))) AS misstated
  FROM baseline b LEFT JOIN departments d ON d.Article = b.article AND d.SalesOrg = b.org
  WHERE b.units <> 0 AND b."map" IS NOT NULL AND b.peer_map IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT org, department, week, sales, units, cost, peer_cost, (sales - cost) / nullif(sales, 0) AS margin,
       (sales - peer_cost) / nullif(sales, 0) AS peer_margin, misstated
FROM weekly"""

CUTOFF_BACKTEST = f"""WITH {PEER_DETECTION_CTES},
{POSTINGS},
judged AS (
  SELECT org, abs(map_spread_z) AS z, EXISTS (
    SELECT 1 FROM postings p WHERE p.org = d.org AND p.site = d.site AND p.article = d.article
      AND p.net_posting <> 0 AND p.day BETWEEN d.day AND d.day + 14) AS corrected
  FROM detected d WHERE map_spread_z IS NOT NULL AND day <= {AS_OF} - 14),
counts AS (
  SELECT org, cutoff, count(*) AS rows, count(*) FILTER (WHERE corrected) AS corrected,
         count(*) FILTER (WHERE z > cutoff) AS flagged, count(*) FILTER (WHERE z > cutoff AND corrected) AS hits
  FROM judged, (SELECT unnest([1.25, 1.75, 2.0, 2.25])::DOUBLE AS cutoff) GROUP BY 1, 2)
SELECT *, hits / nullif(flagged, 0) AS precision, hits / nullif(corrected, 0) AS recall FROM counts"""

ADJUSTMENT_SETTLEMENT = f"""WITH {PEER_DETECTION_CTES},
{POSTINGS},
{DECISION_CTES},
asked AS (
  SELECT soh_date, salesorg_id, site, article, max(posting_dt) AS decided_at FROM valid GROUP BY ALL
  HAVING max(posting_dt) = max(posting_dt) FILTER (WHERE adjustment_description = 'Adjustment Required')),
found AS (
  SELECT a.*, sum(p.net_posting) AS posted, min(p.day) AS first_posted
  FROM asked a LEFT JOIN postings p ON p.org = a.salesorg_id AND p.site = a.site AND p.article = a.article
    AND p.net_posting <> 0 AND p.day BETWEEN a.soh_date AND a.soh_date + 14
  GROUP BY ALL),
impacts AS (SELECT day, org, site, article, sum(qty * map_diff) AS impact FROM detected GROUP BY ALL)
SELECT f.soh_date, f.salesorg_id, f.site, f.article, f.decided_at, i.impact, f.posted, f.first_posted,
       CASE WHEN f.first_posted IS NOT NULL THEN 'posted' WHEN f.soh_date + 14 > {AS_OF} THEN 'waiting'
            ELSE 'overdue' END AS status
FROM found f LEFT JOIN impacts i
  ON i.day = f.soh_date AND i.org = f.salesorg_id AND i.site = f.site AND i.article = f.article"""

FLAG_REVISIONS = f"""WITH runs AS (
  SELECT unnest(generate_series(DATE '2026-08-01', DATE '2026-08-28', INTERVAL 1 DAY))::DATE AS run_day),
loads AS (
  SELECT r.run_day, v.version, s.*
  FROM runs r JOIN stock_snapshot s ON s.soh_date BETWEEN r.run_day - 7 AND r.run_day
  CROSS JOIN (VALUES ('then'), ('now')) v(version)
  WHERE s.salesorg_id IN {ORGS} AND s.article <> 'ZPRD'
    AND (v.version = 'now' OR s.loaded_at < (r.run_day + 2)::TIMESTAMP)),
picked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_day, version, soh_date, salesorg_id, site, article, article_uom
    ORDER BY loaded_at DESC, stock_at_map DESC NULLS LAST, stock_on_hand DESC NULLS LAST) AS rn
  FROM loads),
lines AS (
  SELECT run_day, version, soh_date AS day, salesorg_id AS org, site, p.article, coalesce(article_uom, '') AS uom,
         coalesce(stock_at_map, 0) AS value_d, coalesce(stock_on_hand, 0) AS qty_d
  FROM picked p JOIN article_dim a ON p.article = a.Article
  WHERE rn = 1),
peers AS (
  SELECT *, sum(value_d) OVER g - value_d AS peer_value, sum(qty_d) OVER g - qty_d AS peer_qty
  FROM lines WINDOW g AS (PARTITION BY run_day, version, org, uom, article, day)),
spreads AS (
  SELECT *, {snap('value_d::DOUBLE / NULLIF(qty_d, 0)::DOUBLE - peer_value::DOUBLE / NULLIF(peer_qty, 0)::DOUBLE')} AS spread
  FROM peers),
bands AS (
  SELECT *, avg(spread) OVER s AS mean, stddev_samp(spread) OVER s AS std
  FROM spreads WINDOW s AS (PARTITION BY run_day, version, org, site, article, uom)),
scored AS (
  SELECT run_day AS day, version, org, site, article, uom, (spread - mean) * qty_d::DOUBLE AS impact,
         CASE WHEN std = 0 THEN 0.0 ELSE (spread - mean) / std END AS z
  FROM bands WHERE day = run_day),
pairs AS (
  SELECT day, org, site, article, uom,
         max(z) FILTER (WHERE version = 'then') AS z_then, max(z) FILTER (WHERE version = 'now') AS z_now,
         max(impact) FILTER (WHERE version = 'then') AS impact_then, max(impact) FILTER (WHERE version = 'now') AS impact_now
  FROM scored GROUP BY 1, 2, 3, 4, 5)
SELECT day, org, site, article, uom,
       CASE WHEN coalesce(abs(z_now) > 2, false) THEN 'appeared' ELSE 'withdrawn' END AS change,
       z_then, z_now, impact_then, impact_now
FROM pairs WHERE coalesce(abs(z_then) > 2, false) <> coalesce(abs(z_now) > 2, false)"""

BY_JOB: dict[str, str] = {
    "snapshot_latest": SNAPSHOT_LATEST,
    "snapshot_quarantine": SNAPSHOT_QUARANTINE,
    "late_snapshot_audit": LATE_SNAPSHOT_AUDIT,
    "price_intervals": PRICE_INTERVALS,
    "daily_sell_price": DAILY_SELL_PRICE,
    "price_change_events": PRICE_CHANGE_EVENTS,
    "daily_sales_rollup": DAILY_SALES_ROLLUP,
    "net_ledger_postings": NET_LEDGER_POSTINGS,
    "key_trim_mismatch_audit": KEY_TRIM_MISMATCH_AUDIT,
    "peer_baseline": PEER_BASELINE,
    "peer_spread_detection": PEER_SPREAD_DETECTION,
    "scored_detection": SCORED_DETECTION,
    "top_expected_value": TOP_EXPECTED_VALUE,
    "flag_counts": FLAG_COUNTS,
    "price_coverage": PRICE_COVERAGE,
    "below_cost_selling": BELOW_COST_SELLING,
    "org_cost_index": ORG_COST_INDEX,
    "inclusive_spread": INCLUSIVE_SPREAD,
    "realised_price_baseline": REALISED_PRICE_BASELINE,
    "relative_impact": RELATIVE_IMPACT,
    "spread_differences": SPREAD_DIFFERENCES,
    "adaptive_cutoff_flags": ADAPTIVE_CUTOFF_FLAGS,
    "anomaly_runs": ANOMALY_RUNS,
    "widespread_anomalies": WIDESPREAD_ANOMALIES,
    "top_widespread": TOP_WIDESPREAD,
    "systemic_candidates": SYSTEMIC_CANDIDATES,
    "hierarchy_panel": HIERARCHY_PANEL,
    "hierarchy_rollup": HIERARCHY_ROLLUP,
    "hierarchy_detection": HIERARCHY_DETECTION,
    "hierarchy_change_history": HIERARCHY_CHANGE_HISTORY,
    "significant_series": SIGNIFICANT_SERIES,
    "rolled_level_anomalies": ROLLED_LEVEL_ANOMALIES,
    "level_anomaly_counts": LEVEL_ANOMALY_COUNTS,
    "department_impact": DEPARTMENT_IMPACT,
    "error_weighted_impact": ERROR_WEIGHTED_IMPACT,
    "posting_vs_movement": POSTING_VS_MOVEMENT,
    "decision_log_append": DECISION_LOG_APPEND,
    "latest_decisions": LATEST_DECISIONS,
    "decision_outcomes": DECISION_OUTCOMES,
    "grid_export_decode": GRID_EXPORT_DECODE,
    "bulk_decision_stamp": BULK_DECISION_STAMP,
    "review_view": REVIEW_VIEW,
    "suppress_reviewed": SUPPRESS_REVIEWED,
    "reviewer_backlog": REVIEWER_BACKLOG,
    "decision_coverage": DECISION_COVERAGE,
    "review_dates": REVIEW_DATES,
    "review_queue": REVIEW_QUEUE,
    "review_facet_filter": REVIEW_FACET_FILTER,
    "impact_by_article": IMPACT_BY_ARTICLE,
    "anomaly_population": ANOMALY_POPULATION,
    "anomaly_points": ANOMALY_POINTS,
    "sign_label_counts": SIGN_LABEL_COUNTS,
    "single_value_attributes": SINGLE_VALUE_ATTRIBUTES,
    "snapshot_stream_merge": SNAPSHOT_LATEST,
    "stream_daily_stock_totals": STREAM_DAILY_STOCK_TOTALS,
    "decision_log_stream_append": VALID_DECISIONS,
    "peer_group_size_profile": PEER_GROUP_SIZE_PROFILE,
    "posting_backlog_value": POSTING_BACKLOG_VALUE,
    "series_reopen_rate": SERIES_REOPEN_RATE,
    "detector_agreement": DETECTOR_AGREEMENT,
    "unexplained_revaluations": UNEXPLAINED_REVALUATIONS,
    "restatement_value_change": RESTATEMENT_VALUE_CHANGE,
    "persistent_below_cost": PERSISTENT_BELOW_COST,
    "decision_consistency": DECISION_CONSISTENCY,
    "price_change_cost_response": PRICE_CHANGE_COST_RESPONSE,
    "series_gap_report": SERIES_GAP_REPORT,
    "revaluation_by_user_type": REVALUATION_BY_USER_TYPE,
    "unit_split_audit": UNIT_SPLIT_AUDIT,
    "anomaly_weekday_profile": ANOMALY_WEEKDAY_PROFILE,
    "department_cost_drift": DEPARTMENT_COST_DRIFT,
    "site_anomaly_concentration": SITE_ANOMALY_CONCENTRATION,
    "shared_cost_changes": SHARED_COST_CHANGES,
    "margin_at_peer_cost": MARGIN_AT_PEER_COST,
    "cutoff_backtest": CUTOFF_BACKTEST,
    "adjustment_settlement": ADJUSTMENT_SETTLEMENT,
    "flag_revisions": FLAG_REVISIONS,
    "chosen_level_detection": CHOSEN_LEVEL_DETECTION,
}
