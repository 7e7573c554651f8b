"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a query over the raw tables registered as views under their
own names. The test suite runs it next to the Spark job and compares results.
Shared fragments are composed into the per-job statements below.
"""

from __future__ import annotations

# Trimmed id, zero-padded when all digits and shorter than the width.
def _pad(col: str, width: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+') AND length(trim({col})) < {width} "
            f"THEN lpad(trim({col}), {width}, '0') ELSE trim({col}) END")


MAT = _pad("material", 18)
CUST = _pad("customer", 10)

# Current daily rows: exact repeats once, highest restatement level per calendar month.
CURRENT_SALES = f"""
raw_rows AS (SELECT DISTINCT * FROM daily_sales),
leveled AS (
  SELECT *, strftime(calday, '%Y%m') AS _cm,
         coalesce(try_cast(nullif(regexp_extract(src_file, '_r([0-9]+)\\.[A-Za-z]+$', 1), '') AS INTEGER), 0) AS _rl
  FROM raw_rows),
cur AS (
  SELECT l.* FROM leveled l
  JOIN (SELECT _cm, max(_rl) AS _rl FROM leveled GROUP BY _cm) m USING (_cm, _rl))
"""

# Latest load of each version.
LATEST_SNAP = """
snap AS (
  SELECT s.* FROM demand_snapshots s
  JOIN (SELECT versmon, max(upd_date) AS upd_date FROM demand_snapshots GROUP BY versmon) m
  USING (versmon, upd_date))
"""

MONTHS_DIFF = ("((CAST(substr({a},1,4) AS INTEGER)*12 + CAST(substr({a},5,2) AS INTEGER)) - "
               "(CAST(substr({b},1,4) AS INTEGER)*12 + CAST(substr({b},5,2) AS INTEGER)))")
STEP = MONTHS_DIFF.format(a="calmonth", b="versmon")

ACTUALS = f"""
act_rows AS (SELECT * FROM snap WHERE vtype = '010' AND ftype = '1' AND {STEP} = -1)
"""


def _class_sql(keys: list[str], key_exprs: dict[str, str]) -> str:
    sel = ", ".join(f"{key_exprs.get(k, k)} AS {k}" for k in keys)
    k = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in keys)
    return f"""
WITH {CURRENT_SALES},
keyed AS (SELECT {sel}, CAST(date_trunc('month', calday) AS DATE) AS month,
                 coalesce(sls_qt_so, 0) + coalesce(sls_qt_foc, 0) AS q FROM cur),
monthly AS (SELECT {k}, month, sum(q) AS q FROM keyed GROUP BY ALL),
nz AS (SELECT *, avg(q) OVER (PARTITION BY {k}) AS _m FROM monthly WHERE q <> 0),
prof AS (
  SELECT {k}, min(month) AS mincm, max(month) AS maxcm,
         CAST(datediff('month', min(month), max(month)) AS BIGINT) AS slen,
         count(*) AS n, sum(q) AS q, avg(q) AS mu,
         CASE WHEN count(*) > 1 THEN sqrt(sum((q - _m) * (q - _m)) / (count(*) - 1)) END AS sigma, min(q) AS min,
         quantile_cont(q, 0.05) AS q05, quantile_cont(q, 0.25) AS q25, quantile_cont(q, 0.5) AS q50,
         quantile_cont(q, 0.75) AS q75, quantile_cont(q, 0.95) AS q95, max(q) AS max
  FROM nz GROUP BY ALL),
var AS (
  SELECT *, slen / n AS adi,
         coalesce(sigma, 0) / (CASE WHEN mu IS NULL OR mu = 0 THEN 1 ELSE mu END) AS cv
  FROM prof),
cls AS (
  SELECT *, cv * cv AS cv2,
         sum(q) OVER (ORDER BY q DESC, {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum,
         sum(q) OVER () AS _tot
  FROM var)
SELECT {k}, mincm, maxcm, slen, n, q, mu, sigma, min, q05, q25, q50, q75, q95, max, adi, cv, cv2,
  CASE WHEN _tot <= 0 THEN 'C' WHEN _cum / _tot <= 0.8 THEN 'A' WHEN _cum / _tot <= 0.95 THEN 'B' ELSE 'C' END AS abc,
  CASE WHEN cv < 0.5 THEN 'X' WHEN cv < 1 THEN 'Y' ELSE 'Z' END AS xyz,
  CASE WHEN adi <= 1.32 AND cv2 <= 0.49 THEN 'Smooth' WHEN adi <= 1.32 THEN 'Erratic'
       WHEN cv2 <= 0.49 THEN 'Intermittent' ELSE 'Lumpy' END AS sbc
FROM cls
"""


DEMAND_CLASSES_SQL = _class_sql(["material", "soldto", "plant", "salesorg"],
                                {"material": MAT, "soldto": CUST})

SOLDTO = _pad("soldto", 10)
Q_SALES = "coalesce(sls_qt_so, 0) + coalesce(sls_qt_foc, 0)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


# Snapshot rows of the latest loads joined to the material master.
ACT_MAT = f"am AS (SELECT a.*, m.prdh1, m.prdh2, m.prdh3, m.prdh4, m.prdh1_tmd, m.bu2_ea, m.base_uom AS m_uom FROM act_rows a JOIN materials m USING (material))"

DEMAND_QUERY_SQL = f"""
SELECT salesorg, plant, material, calmonth, versmon, ftype, vtype, base_uom, CAST({STEP} AS INTEGER) AS step,
       sum(demnd_qty) AS q
FROM demand_snapshots
WHERE vtype IN ('010', '060') AND ftype IN ('1', '2') AND calmonth BETWEEN '202301' AND '202412'
  AND material IN (SELECT material FROM materials WHERE prdh1 IN ('B00', 'B01', 'B02'))
  AND ((vtype = '060' AND {STEP} BETWEEN 1 AND 24) OR (vtype = '010' AND {STEP} BETWEEN -999 AND 999))
GROUP BY ALL
"""

SALES_QUERY_SQL = _with(CURRENT_SALES) + f"""
SELECT {MAT} AS material, {CUST} AS soldto, plant, salesorg, strftime(calday, '%Y%m') AS calmonth,
       sum({Q_SALES}) AS q, sum(sls_qt_so) AS sls, sum(sls_qt_ret) AS ret, sum(sls_qt_foc) AS foc,
       sum(sls_qt_dir) AS dir, sum(sls_qt_ic) AS ics, sum(msqtbuo) AS msl
FROM cur WHERE calday >= DATE '2024-01-01' AND calday < DATE '2025-01-01' GROUP BY ALL
"""

MASTER_QUERY_SQL = """
SELECT * FROM material_sales WHERE salesorg IN ('S100', 'S300')
  AND material IN (SELECT material FROM materials WHERE prdh1 IN ('B00', 'B03'))
"""

STOCK_QUERY_SQL = """
SELECT material, plant, calday, end_q, receipt_q, issued_q, unres_q, blocked_q FROM stock_levels
WHERE material = '000000000005000001' AND plant = 'P110'
"""

EXCLUSION_FILTER_SQL = """
SELECT material, salesorg, plant, cust_hie02, calmonth, versmon, vtype, ftype, demnd_qty FROM demand_snapshots
WHERE (plant IS NULL OR plant NOT IN ('P330')) AND (salesorg IS NULL OR salesorg NOT IN ('S200'))
  AND cust_hie02 IS NOT NULL AND trim(cust_hie02) <> ''
"""

ACTIVITY_FILTER_SQL = """
SELECT material, customer, plant, salesorg, calday, sls_qt_so, sls_qt_foc, src_file FROM daily_sales
WHERE calday >= DATE '2022-12-01' AND (coalesce(sls_qt_so, 0) <> 0 OR coalesce(sls_qt_ret, 0) <> 0
  OR coalesce(sls_qt_foc, 0) <> 0 OR coalesce(sls_qt_dir, 0) <> 0 OR coalesce(sls_qt_pro, 0) <> 0
  OR coalesce(sls_qt_ic, 0) <> 0 OR coalesce(msqtbuo, 0) <> 0)
"""

HIERARCHY_DIMENSION_SQL = f"""
SELECT DISTINCT salesorg, {SOLDTO} AS soldto,
  trim(CASE WHEN strpos(cust_hie01, '_') > 0 THEN substr(cust_hie01, strpos(cust_hie01, '_') + 1) ELSE cust_hie01 END) AS cust1,
  trim(cust_hie02) AS cust2, trim(cust_hie03) AS cust3
FROM customer_master WHERE cust_hie03 IS NOT NULL AND trim(cust_hie03) <> ''
"""

COMPONENT_CHECK_SQL = """
SELECT material, plant, calmonth, versmon, vtype, ftype, demnd_qty, bseln_qty, promo_qty,
       round(demnd_qty - bseln_qty - coalesce(promo_qty, 0), 2) AS gap
FROM demand_snapshots WHERE round(demnd_qty - bseln_qty - coalesce(promo_qty, 0), 2) <> 0
"""

ORPHAN_ROWS_SQL = f"""
SELECT d.material, {CUST.replace('customer', 'd.customer')} AS soldto,
       d.plant, d.salesorg, d.calday, d.sls_qt_so
FROM daily_sales d
WHERE NOT EXISTS (SELECT 1 FROM customer_master c
                  WHERE {SOLDTO.replace('soldto', 'c.soldto')} = {CUST.replace('customer', 'd.customer')}
                    AND c.salesorg = d.salesorg AND c.cust_hie03 IS NOT NULL AND trim(c.cust_hie03) <> '')
"""

CUSTOMER_DEMAND_SQL = f"""
WITH d AS (SELECT {CUST} AS soldto, salesorg, strftime(calday, '%Y%m') AS calmonth, * EXCLUDE (salesorg) FROM daily_sales),
c AS (SELECT DISTINCT {SOLDTO} AS soldto, salesorg, cust_hie03 FROM customer_master)
SELECT d.salesorg, c.cust_hie03, d.calmonth,
  coalesce(sum(sls_qt_so), 0) AS so, coalesce(sum(sls_qt_ret), 0) AS ret, coalesce(sum(sls_qt_foc), 0) AS foc,
  coalesce(sum(sls_qt_dir), 0) AS dir, coalesce(sum(sls_qt_pro), 0) AS pro, coalesce(sum(sls_qt_ic), 0) AS ic,
  coalesce(sum(msqtbuo), 0) AS msl,
  coalesce(sum(sls_qt_so), 0) + coalesce(sum(sls_qt_foc), 0) + coalesce(sum(sls_qt_dir), 0) + coalesce(sum(sls_qt_ic), 0) AS demand
FROM d LEFT JOIN c ON d.soldto = c.soldto AND d.salesorg = c.salesorg GROUP BY ALL
"""

ENRICH_HIERARCHY_SQL = f"""
WITH mo AS (SELECT {MAT} AS material, {CUST} AS soldto, plant, salesorg, strftime(calday, '%Y%m') AS calmonth,
                   sum({Q_SALES}) AS q FROM daily_sales GROUP BY ALL)
SELECT mo.*, m.prdh1, m.prdh2, m.prdh3, m.prdh4, c.cust_hie01, c.cust_hie02, c.cust_hie03, s.prat7
FROM mo LEFT JOIN materials m USING (material)
LEFT JOIN customer_master c ON c.soldto = mo.soldto AND c.salesorg = mo.salesorg
LEFT JOIN material_sales s ON s.material = mo.material AND s.salesorg = mo.salesorg
"""

MATERIAL_VIEW_SQL = """
SELECT mp.material, p.salesorg, mp.plant, m.base_uom, ms.prat7,
       mp.material IN (SELECT material FROM bom_links) AS has_bom
FROM material_plants mp JOIN plants p USING (plant)
JOIN material_sales ms ON ms.material = mp.material AND ms.salesorg = p.salesorg
JOIN materials m ON m.material = mp.material
"""

EXCLUDE_PROMOTIONS_SQL = """
SELECT material, salesorg, plant, calmonth, versmon, vtype, ftype, demnd_qty FROM demand_snapshots s
WHERE EXISTS (SELECT 1 FROM material_sales v WHERE v.material = s.material AND v.salesorg = s.salesorg
              AND v.prat7 IS NOT NULL AND v.prat7 <> '1')
"""

BOM_SCOPE_SQL = EXCLUDE_PROMOTIONS_SQL + " AND material NOT IN (SELECT material FROM bom_links)"

SOURCE_RECONCILIATION_SQL = _with(CURRENT_SALES) + f"""
, a AS (SELECT {MAT} AS material, plant, strftime(calday, '%Y%m') AS calmonth, sum({Q_SALES}) AS qa FROM cur GROUP BY ALL),
p AS (SELECT {MAT} AS material, plant, substr(trim(period), 1, 6) AS calmonth,
        trim(is_qt_so) AS so, trim(is_qt_foc) AS foc FROM invoice_sales),
v AS (SELECT material, plant, calmonth,
        CASE WHEN regexp_full_match(replace(so, '-', ''), '[0-9]+(\\.[0-9]*)?') THEN
             CAST(replace(so, '-', '') AS DOUBLE) * (CASE WHEN so LIKE '%-' OR so LIKE '-%' THEN -1 ELSE 1 END) END AS so,
        CASE WHEN regexp_full_match(replace(foc, '-', ''), '[0-9]+(\\.[0-9]*)?') THEN
             CAST(replace(foc, '-', '') AS DOUBLE) * (CASE WHEN foc LIKE '%-' OR foc LIKE '-%' THEN -1 ELSE 1 END) END AS foc
      FROM p),
b AS (SELECT material, plant, calmonth, sum(coalesce(so, 0) + coalesce(foc, 0)) AS qb FROM v GROUP BY ALL),
j AS (SELECT coalesce(a.material, b.material) AS material, coalesce(a.plant, b.plant) AS plant,
             coalesce(a.calmonth, b.calmonth) AS calmonth, coalesce(qa, 0) AS qa, coalesce(qb, 0) AS qb
      FROM a FULL JOIN b ON a.material IS NOT DISTINCT FROM b.material AND a.plant IS NOT DISTINCT FROM b.plant
                         AND a.calmonth IS NOT DISTINCT FROM b.calmonth)
SELECT material, plant, calmonth, qa, qb, qa - qb AS diff, (qa = floor(qa) AND qb = floor(qb)) AS whole
FROM j WHERE round(qa - qb) <> 0
"""

AGGREGATE_BY_ATTRIBUTE_SQL = _with(LATEST_SNAP, ACTUALS) + """
SELECT salesorg || '_' || plant || '_' || coalesce(m.prdh2, 'NA') AS dfu, calmonth, sum(demnd_qty) AS q
FROM act_rows a JOIN materials m USING (material) GROUP BY ALL
"""

LEVEL_SALES_SQL = _with(LATEST_SNAP, ACTUALS) + """
SELECT m.prdh1_tmd AS label, a.salesorg, s.prat7, a.calmonth, sum(demnd_qty) / 1000 AS q
FROM act_rows a JOIN materials m USING (material)
LEFT JOIN material_sales s ON s.material = a.material AND s.salesorg = a.salesorg GROUP BY ALL
"""

SERIES_COMPLETENESS_SQL = _with(LATEST_SNAP, ACTUALS) + f"""
, mo AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS q FROM act_rows GROUP BY ALL)
SELECT material, plant, salesorg, min(calmonth) AS first_cm, max(calmonth) AS last_cm,
  CAST({MONTHS_DIFF.format(a='max(calmonth)', b='min(calmonth)')} + 1 AS BIGINT) AS n_months,
  CAST({MONTHS_DIFF.format(a='max(calmonth)', b='min(calmonth)')} + 1 - count(q) AS BIGINT) AS n_null,
  count(*) FILTER (WHERE q = 0) AS n_zero
FROM mo GROUP BY ALL
"""

UNIT_SUMMARY_SQL = _with(LATEST_SNAP, ACTUALS) + """
, u AS (SELECT m.base_uom, count(DISTINCT a.material) AS materials, count(*) AS rows, sum(demnd_qty) AS q,
               avg(m.bu2_ea) AS mean_ea FROM act_rows a JOIN materials m USING (material) GROUP BY ALL)
SELECT base_uom, materials, rows, q, mean_ea, CASE WHEN mean_ea > 0 THEN q / mean_ea ELSE 0 END AS q_ea,
       100 * q / nullif(sum(q) OVER (), 0) AS share FROM u
"""

_LEVEL_BASE = _with(LATEST_SNAP, ACTUALS, ACT_MAT)

LEVEL_AGGREGATES_SQL = _LEVEL_BASE + """
SELECT 'material' AS level, prdh1, prdh2, prdh3, prdh4, material, calmonth, sum(demnd_qty) AS q FROM am GROUP BY ALL
UNION ALL SELECT 'prdh4', prdh1, prdh2, prdh3, prdh4, NULL, calmonth, sum(demnd_qty) FROM am GROUP BY ALL
UNION ALL SELECT 'prdh3', prdh1, prdh2, prdh3, NULL, NULL, calmonth, sum(demnd_qty) FROM am GROUP BY ALL
UNION ALL SELECT 'prdh2', prdh1, prdh2, NULL, NULL, NULL, calmonth, sum(demnd_qty) FROM am GROUP BY ALL
UNION ALL SELECT 'prdh1', prdh1, NULL, NULL, NULL, NULL, calmonth, sum(demnd_qty) FROM am GROUP BY ALL
"""

NESTED_ROLLUP_SQL = _LEVEL_BASE + """
SELECT CAST(5 - grouping(prdh1) - grouping(prdh2) - grouping(prdh3) - grouping(prdh4) - grouping(material) AS INTEGER) AS depth,
       prdh1, prdh2, prdh3, prdh4, material, calmonth, sum(demnd_qty) AS q
FROM am GROUP BY calmonth, ROLLUP (prdh1, prdh2, prdh3, prdh4, material)
"""

CROSSED_ROLLUP_SQL = _LEVEL_BASE + """
SELECT CAST(3 - grouping(prdh1) - grouping(prdh2) - grouping(material) AS INTEGER) AS pdepth,
       CAST(3 - grouping(cust_hie01) - grouping(cust_hie02) - grouping(cust_hie03) AS INTEGER) AS cdepth,
       prdh1, prdh2, material, cust_hie01, cust_hie02, cust_hie03, calmonth, sum(demnd_qty) AS q
FROM am GROUP BY calmonth, ROLLUP (prdh1, prdh2, material), ROLLUP (cust_hie01, cust_hie02, cust_hie03)
"""

LEVEL_PAIR_MATRIX_SQL = _LEVEL_BASE + " " + " UNION ALL ".join(
    f"SELECT '{m}|{c}' AS combination, '{m}' AS m_column, '{c}' AS c_column, {m} AS m_value, {c} AS c_value, "
    f"sum(demnd_qty) AS q FROM am GROUP BY {m}, {c}"
    for m in ["prdh1", "prdh2", "material"] for c in ["cust_hie01", "cust_hie02", "cust_hie03"])

SNAPSHOT_PIVOT_SQL = _with(LATEST_SNAP) + "SELECT versmon, " + ", ".join(
    f"coalesce(sum(demnd_qty) FILTER (WHERE calmonth = '2024{m:02d}'), 0) AS m{m:02d}" for m in range(1, 13)) + """
FROM snap WHERE material = '000000000005000001' AND vtype = '060' AND ftype = '1' AND calmonth LIKE '2024%'
GROUP BY versmon
"""

SHARE_OF_TOTAL_SQL = _LEVEL_BASE + """
, pm AS (SELECT material, prdh1, sum(demnd_qty) AS q FROM am GROUP BY ALL)
SELECT material, prdh1, q, 100 * q / nullif(sum(q) OVER (PARTITION BY prdh1), 0) AS pct_group,
       100 * q / nullif(sum(q) OVER (), 0) AS pct_total FROM pm
"""

VOLUME_WEIGHT_SQL = _with(LATEST_SNAP, ACTUALS) + """
, sq AS (SELECT material, plant, salesorg, sum(demnd_qty) AS sq FROM act_rows GROUP BY ALL),
w AS (SELECT *, CASE WHEN sq >= 0 AND max(sq) OVER () > 0 THEN round(sqrt(sq / max(sq) OVER ()), 2) END AS weight FROM sq),
f AS (SELECT material, plant, salesorg, versmon, calmonth, sum(demnd_qty) AS fct FROM snap
      WHERE vtype = '060' AND ftype = '1' GROUP BY ALL)
SELECT f.*, w.weight FROM f LEFT JOIN w USING (material, plant, salesorg)
"""

SEASONAL_PROFILE_SQL = _with(LATEST_SNAP, ACTUALS) + "SELECT material, plant, salesorg, CAST(substr(calmonth, 1, 4) AS INTEGER) AS year, " + ", ".join(
    f"sum(demnd_qty) FILTER (WHERE substr(calmonth, 5, 2) = '{m:02d}') AS m{m:02d}" for m in range(1, 13)) + """
FROM act_rows GROUP BY ALL
"""

HISTORY_FILTER_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS q FROM act_rows GROUP BY ALL)
SELECT material, plant, salesorg, calmonth, q FROM mo
WHERE (material, plant, salesorg) IN (SELECT (material, plant, salesorg) FROM mo GROUP BY ALL HAVING count(*) FILTER (WHERE q > 0) >= 36)
"""

PARETO_TOP_SQL = _with(LATEST_SNAP, ACTUALS) + """
, t AS (SELECT material, sum(demnd_qty) AS total FROM act_rows GROUP BY ALL),
r AS (SELECT material, row_number() OVER (ORDER BY total DESC, material) AS rank,
             sum(total) OVER (ORDER BY total DESC, material ROWS UNBOUNDED PRECEDING) / sum(total) OVER () AS share FROM t),
k AS (SELECT material, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 20 AND share < 0.5)
SELECT k.material, k.rank, a.calmonth, sum(demnd_qty) AS q FROM act_rows a JOIN k USING (material) GROUP BY ALL
"""

DRILL_DOWN_SQL = f"""
WITH d AS (SELECT {MAT} AS material, {CUST} AS soldto, {Q_SALES} AS value FROM daily_sales WHERE customer IS NOT NULL),
b AS (SELECT d.* FROM d WHERE material IN (SELECT material FROM materials WHERE prdh1 = 'B00')),
m AS (SELECT material, sum(value) AS value FROM b GROUP BY ALL ORDER BY value DESC, material LIMIT 3),
mr AS (SELECT 'material' AS level, CAST(row_number() OVER (ORDER BY value DESC, material) AS INTEGER) AS rank,
              material, CAST(NULL AS VARCHAR) AS soldto, value FROM m),
c AS (SELECT material, soldto, sum(value) AS value FROM b WHERE material = (SELECT material FROM mr WHERE rank = 1)
      GROUP BY ALL ORDER BY value DESC, soldto LIMIT 6)
SELECT * FROM mr UNION ALL
SELECT 'customer', CAST(row_number() OVER (ORDER BY value DESC, soldto) AS INTEGER), material, soldto, value FROM c
"""

ABC_BY_ROW_SQL = _with(LATEST_SNAP, ACTUALS) + """
, t AS (SELECT material, plant, salesorg, sum(demnd_qty) AS q FROM act_rows WHERE calmonth LIKE '2024%' GROUP BY ALL),
c AS (SELECT *, sum(q) OVER (ORDER BY q DESC, material, plant, salesorg ROWS UNBOUNDED PRECEDING) AS cumq,
             sum(q) OVER () AS tot FROM t)
SELECT material, plant, salesorg, q, cumq, CASE WHEN tot > 0 THEN cumq / tot END AS fracq,
  CASE WHEN tot <= 0 THEN 'C' WHEN cumq / tot <= 0.8 THEN 'A' WHEN cumq / tot <= 0.95 THEN 'B' ELSE 'C' END AS abc FROM c
"""

ERRORS = f"""
act AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
fct AS (SELECT material, plant, salesorg, versmon, calmonth, sum(demnd_qty) AS fct FROM snap
        WHERE vtype = '060' AND ftype = '1' GROUP BY ALL),
j AS (SELECT coalesce(a.material, f.material) AS material, coalesce(a.plant, f.plant) AS plant,
             coalesce(a.salesorg, f.salesorg) AS salesorg, f.versmon, coalesce(a.calmonth, f.calmonth) AS calmonth,
             coalesce(act, 0) AS act, coalesce(fct, 0) AS fct
      FROM act a FULL JOIN fct f ON a.material = f.material AND a.plant = f.plant AND a.salesorg = f.salesorg
                                 AND a.calmonth = f.calmonth),
e AS (SELECT *, CAST({STEP} AS INTEGER) AS step, act - fct AS e, (act - fct) * (act - fct) AS e2, abs(act - fct) AS ae,
             100 * abs(act - fct) / nullif(act, 0) AS ape, 100 - 100 * abs(act - fct) / nullif(act, 0) AS apa,
             100 * abs(act - fct) / nullif(fct, 0) AS epe, 100 - 100 * abs(act - fct) / nullif(fct, 0) AS epa,
             100 * (act - fct) / nullif(act, 0) AS apb, 100 * (act - fct) / nullif(fct, 0) AS epb FROM j)
"""

SNAPSHOT_ACCURACY_SQL = _with(LATEST_SNAP, ACTUALS, ERRORS) + "SELECT * FROM e"

_REVIEWED_ERRORS = ERRORS.replace("WHERE vtype = '060' AND ftype = '1'", "WHERE vtype = '060' AND ftype = '2'")

SHORT_HORIZON_ACCURACY_SQL = _with(LATEST_SNAP, ACTUALS, _REVIEWED_ERRORS) + """
SELECT material, plant, salesorg, versmon, calmonth, step, 'M-' || step AS step_label, 'APA' AS pe_type, apa AS pe
FROM e WHERE step BETWEEN 1 AND 3
UNION ALL
SELECT material, plant, salesorg, versmon, calmonth, step, 'M-' || step AS step_label, 'EPA' AS pe_type, epa AS pe
FROM e WHERE step BETWEEN 1 AND 3
"""

ACCURACY_BY_STEP_SQL = _with(LATEST_SNAP, ACTUALS, ERRORS) + """
SELECT step, avg(epa) AS epa, avg(apa) AS apa, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, count(*) AS n
FROM e WHERE step BETWEEN 1 AND 12 GROUP BY step
"""

MODEL_DELTA_SQL = _with(LATEST_SNAP, ACTUALS) + f"""
, f AS (SELECT material, versmon, calmonth, sum(demnd_qty) FILTER (WHERE ftype = '1') AS f1,
               sum(demnd_qty) FILTER (WHERE ftype = '2') AS f2 FROM snap
        WHERE vtype = '060' AND ftype IN ('1', '2') AND {STEP} = 1 GROUP BY ALL),
a AS (SELECT material, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
r AS (SELECT f.*, coalesce(a.act, 0) AS act FROM f LEFT JOIN a USING (material, calmonth))
SELECT material, avg(100 - 100 * abs(act - f1) / nullif(f1, 0)) AS epa_1, avg(100 - 100 * abs(act - f2) / nullif(f2, 0)) AS epa_2,
       avg(100 - 100 * abs(act - f2) / nullif(f2, 0)) - avg(100 - 100 * abs(act - f1) / nullif(f1, 0)) AS delta
FROM r GROUP BY material
"""

HOLDOUT_ACCURACY_SQL = _with(LATEST_SNAP, ACTUALS) + """
, f AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS fct FROM snap
        WHERE vtype = '060' AND ftype = '1' AND versmon = '202312' GROUP BY ALL),
a AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
p AS (SELECT act - fct AS e, act FROM f JOIN a USING (material, plant, salesorg, calmonth))
SELECT sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(100 * abs(e) / nullif(abs(act), 0)) AS mape, count(*) AS n FROM p
"""

VERSION_DIFF_SQL = _with(LATEST_SNAP) + """
, s AS (SELECT material, versmon, calmonth, coalesce(sum(demnd_qty) FILTER (WHERE ftype = '1'), 0) AS a,
               coalesce(sum(demnd_qty) FILTER (WHERE ftype = '2'), 0) AS b
        FROM snap WHERE vtype = '060' AND ftype IN ('1', '2') GROUP BY ALL)
SELECT material, versmon, calmonth, a, b, b - a AS diff, abs(b - a) AS abs_diff, 100 * (b - a) / nullif(a, 0) AS pct
FROM s WHERE NOT (a = 0 AND b = 0)
"""

SERIES_EXPORT_SQL = _with(LATEST_SNAP, ACTUALS) + """
SELECT plant || '_' || material AS unique_id, CAST(strptime(calmonth || '01', '%Y%m%d') AS DATE) AS ds, sum(demnd_qty) AS y
FROM act_rows GROUP BY ALL
"""

INGEST_SNAPSHOTS_SQL = _with(LATEST_SNAP) + f"""
SELECT {MAT} AS material, salesorg, plant, cust_hie01, cust_hie02, cust_hie03, calmonth, versmon,
       CAST({STEP} AS INTEGER) AS step, vtype, ftype, base_uom, upd_date, demnd_qty, bseln_qty, promo_qty
FROM snap WHERE (recordmode IS NULL OR recordmode <> 'X')
  AND (NOT (vtype = '010' AND ftype IN ('1', '2')) OR {STEP} = -1)
"""

INGEST_STOCK_SQL = f"""
SELECT {MAT} AS material, plant, calday, strftime(calday, '%Y%m') AS calmonth, end_q, consignment_q, receipt_q,
       issued_q, unres_q, sub_contr_q, qual_insp_q, transit_q, gr_blocked_q, blocked_q FROM stock_levels
"""

INGEST_DAILY_SALES_SQL = _with(CURRENT_SALES) + f"""
SELECT {MAT} AS material, {CUST} AS soldto, plant, salesorg, calday, strftime(calday, '%Y%m') AS calmonth,
       strftime(calday + INTERVAL 1 MONTH, '%Y%m') AS versmon, CAST(-1 AS INTEGER) AS step, '010' AS vtype, '5' AS ftype,
       sls_qt_so, sls_qt_ret, sls_qt_foc, sls_qt_dir, sls_qt_pro, sls_qt_ic, msqtbuo FROM cur
"""

FORECAST_EXPORT_SQL = _with(LATEST_SNAP) + """
SELECT versmon, '210' AS vtype, ftype, CASE WHEN regexp_full_match(material, '0+') THEN '0' ELSE ltrim(material, '0') END AS material,
  cust_hie03 AS cl3, cust_hie02 AS cl2, cust_hie01 AS cl1, plant, salesorg, calmonth,
  CAST(greatest(coalesce(demnd_qty, 0), 0) AS DECIMAL(17,3)) AS demnd_qty,
  CAST(greatest(coalesce(bseln_qty, 0), 0) AS DECIMAL(17,3)) AS bseln_qty,
  CAST(greatest(coalesce(promo_qty, 0), 0) AS DECIMAL(17,3)) AS promo_qty,
  CAST(0 AS DECIMAL(17,3)) AS dmdcp_qty, CAST(0 AS DECIMAL(17,3)) AS prmcp_qty, base_uom AS buom
FROM snap WHERE vtype = '060' AND ftype = '1' AND calmonth BETWEEN '202401' AND '202412'
"""

CALENDAR_WINDOWS_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS q FROM act_rows GROUP BY ALL),
o AS (SELECT strftime(DATE '2023-01-01' + INTERVAL (i) MONTH, '%Y%m') AS versmon FROM range(23) t(i))
SELECT o.versmon, mo.* FROM mo JOIN o ON mo.calmonth <= o.versmon WHERE mo.calmonth >= '202101'
"""

FILL_GAPS_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS q FROM act_rows GROUP BY ALL),
sp AS (SELECT material, plant, salesorg, min(strptime(calmonth, '%Y%m')) AS lo, max(strptime(calmonth, '%Y%m')) AS hi FROM mo GROUP BY ALL),
g AS (SELECT material, plant, salesorg, strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y%m') AS calmonth FROM sp)
SELECT g.*, CASE WHEN mo.calmonth IS NULL THEN 0 ELSE mo.q END AS q FROM g LEFT JOIN mo USING (material, plant, salesorg, calmonth)
"""

DISTINCT_COUNTS_SQL = f"""
SELECT CAST(year(calday) AS INTEGER) AS year, count(DISTINCT {MAT}) AS materials, count(DISTINCT {CUST}) AS customers,
       count(*) AS rows FROM daily_sales GROUP BY ALL
"""

TO_PANEL_SQL = _with(CURRENT_SALES) + f"""
SELECT {MAT} AS material, plant, CAST(date_trunc('week', calday) AS DATE) AS period, sum({Q_SALES}) AS q FROM cur GROUP BY ALL
"""

HOLDOUT_SPLIT_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS q FROM act_rows GROUP BY ALL),
cut AS (SELECT min(calmonth) AS c FROM (SELECT DISTINCT calmonth FROM mo ORDER BY calmonth DESC LIMIT 6))
SELECT mo.*, CASE WHEN calmonth >= (SELECT c FROM cut) THEN 'test' ELSE 'train' END AS part FROM mo
"""

FITTED_RESIDUALS_SQL = FILL_GAPS_SQL.replace("SELECT g.*, CASE WHEN mo.calmonth IS NULL THEN 0 ELSE mo.q END AS q",
                                             "SELECT g.*, CASE WHEN mo.calmonth IS NULL THEN 0 ELSE mo.q END AS y")
FITTED_RESIDUALS_SQL = "WITH f AS (" + FITTED_RESIDUALS_SQL.strip() + """)
SELECT material, plant, salesorg, calmonth, 100 AS model, y, avg(y) OVER (PARTITION BY material, plant, salesorg) AS fitted,
       y - avg(y) OVER (PARTITION BY material, plant, salesorg) AS resid FROM f
UNION ALL
SELECT material, plant, salesorg, calmonth, 110, y, lag(y) OVER w, y - lag(y) OVER w FROM f
WINDOW w AS (PARTITION BY material, plant, salesorg ORDER BY calmonth)
"""

_MA_KS = list(range(1, 25)) + [48]

BACKTEST_MOVING_AVERAGE_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT salesorg || '_' || plant || '_' || material AS dfu, calmonth, sum(demnd_qty) AS y FROM act_rows GROUP BY ALL),
sp AS (SELECT dfu, min(strptime(calmonth, '%Y%m')) AS lo, greatest(max(strptime(calmonth, '%Y%m')), TIMESTAMP '2024-11-01') AS hi
       FROM mo GROUP BY dfu),
g AS (SELECT dfu, strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y%m') AS calmonth FROM sp),
p AS (SELECT g.dfu, g.calmonth, mo.y FROM g LEFT JOIN mo USING (dfu, calmonth)),
st AS (SELECT dfu, calmonth AS versmon, avg(y) OVER (PARTITION BY dfu ORDER BY calmonth ROWS UNBOUNDED PRECEDING) AS m100, """ + \
    ", ".join(f"avg(y) OVER (PARTITION BY dfu ORDER BY calmonth ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS m{200 + k}"
              for k in _MA_KS) + """ FROM p),
models AS (SELECT dfu, versmon, unnest([100, """ + ", ".join(str(200 + k) for k in _MA_KS) + """]) AS model,
                  unnest([m100, """ + ", ".join(f"m{200 + k}" for k in _MA_KS) + """]) AS fct
           FROM st WHERE versmon BETWEEN '202301' AND '202411'),
f AS (SELECT dfu, versmon, model, CAST(h AS INTEGER) AS step,
             strftime(strptime(versmon, '%Y%m') + to_months(CAST(h AS INTEGER)), '%Y%m') AS calmonth, fct
      FROM models, range(1, 13) t(h) WHERE fct IS NOT NULL),
f24 AS (SELECT * FROM f WHERE calmonth LIKE '2024%'),
a24 AS (SELECT * FROM mo WHERE calmonth LIKE '2024%'),
j AS (SELECT coalesce(f.dfu, a.dfu) AS dfu, f.versmon, coalesce(f.calmonth, a.calmonth) AS calmonth, f.model, f.step,
             coalesce(a.y, 0) AS act, coalesce(f.fct, 0) AS fct
      FROM f24 f FULL JOIN a24 a ON f.dfu = a.dfu AND f.calmonth = a.calmonth)
SELECT dfu, versmon, calmonth, model, step, act, fct, act - fct AS e, (act - fct) * (act - fct) AS e2, abs(act - fct) AS ae,
       100 * abs(act - fct) / nullif(act, 0) AS ape, 100 - 100 * abs(act - fct) / nullif(act, 0) AS apa,
       100 * abs(act - fct) / nullif(fct, 0) AS epe, 100 - 100 * abs(act - fct) / nullif(fct, 0) AS epa,
       100 * (act - fct) / nullif(act, 0) AS apb, 100 * (act - fct) / nullif(fct, 0) AS epb
FROM j
"""

FORECAST_SIMPLE_MODELS_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS y FROM act_rows GROUP BY ALL),
sp AS (SELECT material, plant, salesorg, min(strptime(calmonth, '%Y%m')) AS lo,
              greatest(max(strptime(calmonth, '%Y%m')), TIMESTAMP '2024-11-01') AS hi FROM mo GROUP BY ALL),
g AS (SELECT material, plant, salesorg, strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y%m') AS calmonth FROM sp),
p AS (SELECT g.*, coalesce(mo.y, 0) AS y FROM g LEFT JOIN mo USING (material, plant, salesorg, calmonth)),
w AS (SELECT *, row_number() OVER s AS t FROM p WINDOW s AS (PARTITION BY material, plant, salesorg ORDER BY calmonth)),
st AS (SELECT material, plant, salesorg, calmonth AS versmon, y AS yn,
              count(*) OVER u AS n, first_value(y) OVER u AS y1,
              regr_slope(y, t) OVER u AS slope, regr_intercept(y, t) OVER u AS icpt,
              list(y) OVER (PARTITION BY material, plant, salesorg ORDER BY calmonth ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS last12
       FROM w WINDOW u AS (PARTITION BY material, plant, salesorg ORDER BY calmonth ROWS UNBOUNDED PRECEDING)),
o AS (SELECT *, CAST(h AS INTEGER) AS step FROM st, range(1, 13) r(h) WHERE versmon BETWEEN '202301' AND '202411')
SELECT material, plant, salesorg, versmon, model, step,
       strftime(strptime(versmon, '%Y%m') + to_months(step), '%Y%m') AS calmonth, mean FROM (
  SELECT *, 110 AS model, yn AS mean FROM o
  UNION ALL SELECT *, 120, CASE WHEN len(last12) - (12 - step) >= 1 THEN last12[len(last12) - (12 - step)] END FROM o
  UNION ALL SELECT *, 130, CASE WHEN n > 1 THEN yn + step * (yn - y1) / (n - 1) END FROM o
  UNION ALL SELECT *, 150, CASE WHEN n > 1 THEN icpt + slope * (n + step) END FROM o)
"""

MODEL_STEP_MATRIX_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT material, plant, salesorg, calmonth, coalesce(sum(demnd_qty), 0) AS y FROM act_rows GROUP BY ALL),
sp AS (SELECT material, plant, salesorg, min(strptime(calmonth, '%Y%m')) AS lo FROM mo GROUP BY ALL),
g AS (SELECT material, plant, salesorg,
             strftime(unnest(generate_series(lo, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)), '%Y%m') AS calmonth FROM sp),
p AS (SELECT g.*, coalesce(mo.y, 0) AS y FROM g LEFT JOIN mo USING (material, plant, salesorg, calmonth)),
o AS (SELECT DISTINCT calmonth AS versmon FROM p WHERE calmonth BETWEEN '202301' AND '202411'),
h AS (SELECT versmon, material, plant, salesorg, list(y ORDER BY calmonth) AS ys,
             regr_slope(y, t) AS slope, regr_intercept(y, t) AS icpt
      FROM (SELECT *, row_number() OVER (PARTITION BY material, plant, salesorg ORDER BY calmonth) AS t FROM p)
      JOIN o ON calmonth <= versmon GROUP BY ALL),
f AS (SELECT *, len(ys) AS n, CAST(k AS INTEGER) AS step,
             strftime(strptime(versmon, '%Y%m') + to_months(CAST(k AS INTEGER)), '%Y%m') AS calmonth FROM h, range(1, 13) r(k)),
m AS (
  SELECT material, plant, salesorg, calmonth, step, '100' AS model, list_avg(ys) AS fct FROM f
  UNION ALL SELECT material, plant, salesorg, calmonth, step, '110', ys[n] FROM f
  UNION ALL SELECT material, plant, salesorg, calmonth, step, '120', ys[n + step - 12] FROM f WHERE n + step > 12
  UNION ALL SELECT material, plant, salesorg, calmonth, step, '130', ys[n] + step * (ys[n] - ys[1]) / (n - 1) FROM f WHERE n > 1
  UNION ALL SELECT material, plant, salesorg, calmonth, step, '150', icpt + slope * (n + step) FROM f WHERE n > 1
  UNION ALL SELECT material, plant, salesorg, calmonth, step, '212', list_avg(ys[greatest(n - 11, 1):n]) FROM f
  UNION ALL SELECT material, plant, salesorg, calmonth,
                   date_diff('month', strptime(versmon, '%Y%m'), strptime(calmonth, '%Y%m')) AS step, 'F' || ftype, sum(demnd_qty)
            FROM snap WHERE vtype = '060' AND ftype IN ('1', '2') AND versmon BETWEEN '202301' AND '202411'
            GROUP BY material, plant, salesorg, calmonth, versmon, ftype),
e AS (SELECT model, step, 100 - 100 * abs(coalesce(y, 0) - fct) / CASE WHEN abs(fct) >= 0.001 THEN fct END AS epa
      FROM m LEFT JOIN mo USING (material, plant, salesorg, calmonth)
      WHERE calmonth BETWEEN '202401' AND '202412' AND step BETWEEN 1 AND 12)
SELECT model,
       avg(epa) FILTER (step = 1) AS st_01,
       avg(epa) FILTER (step = 2) AS st_02,
       avg(epa) FILTER (step = 3) AS st_03,
       avg(epa) FILTER (step = 4) AS st_04,
       avg(epa) FILTER (step = 5) AS st_05,
       avg(epa) FILTER (step = 6) AS st_06,
       avg(epa) FILTER (step = 7) AS st_07,
       avg(epa) FILTER (step = 8) AS st_08,
       avg(epa) FILTER (step = 9) AS st_09,
       avg(epa) FILTER (step = 10) AS st_10,
       avg(epa) FILTER (step = 11) AS st_11,
       avg(epa) FILTER (step = 12) AS st_12
FROM e GROUP BY model
"""

_STAGE_FLAGS = """
valid AS (SELECT DISTINCT material, salesorg FROM material_sales WHERE prat7 IS NOT NULL AND prat7 <> '1'),
boms AS (SELECT DISTINCT material FROM bom_links),
ea AS (SELECT DISTINCT material FROM materials WHERE base_uom = 'EA')
"""


def _reach(alias: str) -> str:
    return f"""CASE WHEN NOT ({alias}.calmonth LIKE '2024%') THEN 1
      WHEN NOT EXISTS (SELECT 1 FROM valid v WHERE v.material = {alias}.material AND v.salesorg = {alias}.salesorg) THEN 2
      WHEN {alias}.material IN (SELECT material FROM boms) THEN 3
      WHEN {alias}.material NOT IN (SELECT material FROM ea) THEN 4 ELSE 5 END"""


SCOPE_FUNNEL_SQL = _with(LATEST_SNAP, ACTUALS, _STAGE_FLAGS) + f"""
, r AS (SELECT a.*, {_reach('a')} AS reach FROM act_rows a),
t5 AS (SELECT material, coalesce(sum(demnd_qty), 0) AS q FROM r WHERE reach >= 5 GROUP BY material),
c5 AS (SELECT material, sum(q) OVER (ORDER BY q DESC, material ROWS UNBOUNDED PRECEDING) AS cum, sum(q) OVER () AS tot FROM t5),
am AS (SELECT material FROM c5 WHERE tot > 0 AND cum / tot <= 0.8),
r6 AS (SELECT r.*, CASE WHEN reach >= 5 AND material IN (SELECT material FROM am) THEN 6 ELSE reach END AS reach6 FROM r),
v AS (SELECT CAST(s AS INTEGER) AS stage, coalesce(sum(demnd_qty) FILTER (WHERE reach6 >= s), 0) AS volume
      FROM r6, range(1, 7) x(s) GROUP BY s)
SELECT stage, ['all', 'year', 'promotion', 'bom', 'unit', 'a_class'][stage] AS name, volume,
       100 * volume / nullif(first_value(volume) OVER (ORDER BY stage), 0) AS pct_first,
       100 * volume / nullif(lag(volume) OVER (ORDER BY stage), 0) AS pct_prev
FROM v
"""

FORECAST_SCOPE_SQL = _with(LATEST_SNAP, ACTUALS, _STAGE_FLAGS) + f"""
, r AS (SELECT a.*, {_reach('a')} AS reach FROM act_rows a),
t5 AS (SELECT material, coalesce(sum(demnd_qty), 0) AS q FROM r WHERE reach >= 5 GROUP BY material),
c5 AS (SELECT material, sum(q) OVER (ORDER BY q DESC, material ROWS UNBOUNDED PRECEDING) AS cum, sum(q) OVER () AS tot FROM t5),
am AS (SELECT material FROM c5 WHERE tot > 0 AND cum / tot <= 0.8)
SELECT DISTINCT material, salesorg, plant FROM r WHERE reach >= 5 AND material IN (SELECT material FROM am)
"""

ACCURACY_FUNNEL_SQL = _with(LATEST_SNAP, ACTUALS, ERRORS, _STAGE_FLAGS) + f"""
, r AS (SELECT e.*, {_reach('e')} AS reach FROM e WHERE step BETWEEN 1 AND 12),
x AS (SELECT r.*, CAST(s AS INTEGER) AS stage FROM r, range(1, 6) y(s) WHERE s <= reach),
st AS (SELECT stage, step, avg(epa) AS epa, avg(apa) AS apa, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM x GROUP BY ALL),
vol AS (SELECT stage, coalesce(sum(act) FILTER (WHERE step = 1), 0) AS volume FROM x GROUP BY stage)
SELECT st.*, vol.volume FROM st JOIN vol USING (stage)
"""


def _abc_level(keys: list[str], name: str) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in keys)
    return f"""{name} AS (SELECT {k}, CASE WHEN sum(v) OVER () <= 0 THEN 'C'
        WHEN sum(v) OVER (ORDER BY v DESC, {order} ROWS UNBOUNDED PRECEDING) / sum(v) OVER () <= 0.8 THEN 'A'
        WHEN sum(v) OVER (ORDER BY v DESC, {order} ROWS UNBOUNDED PRECEDING) / sum(v) OVER () <= 0.95 THEN 'B' ELSE 'C' END AS {name}
      FROM (SELECT {k}, sum(v) AS v FROM base GROUP BY ALL))"""


ABC_MULTI_LEVEL_SQL = f"""
WITH base AS (SELECT {MAT} AS material, {CUST} AS soldto, plant, salesorg, sum({Q_SALES}) AS v
              FROM daily_sales WHERE year(calday) = 2024 GROUP BY ALL),
{_abc_level(['salesorg'], 'abc_salesorg')},
{_abc_level(['plant'], 'abc_plant')},
{_abc_level(['material'], 'abc_material')},
{_abc_level(['material', 'soldto'], 'abc_matcust')}
SELECT b.material, b.soldto, b.plant, b.salesorg, s.abc_salesorg, p.abc_plant, m.abc_material, mc.abc_matcust
FROM base b JOIN abc_salesorg s ON b.salesorg IS NOT DISTINCT FROM s.salesorg
JOIN abc_plant p ON b.plant IS NOT DISTINCT FROM p.plant
JOIN abc_material m ON b.material IS NOT DISTINCT FROM m.material
JOIN abc_matcust mc ON b.material IS NOT DISTINCT FROM mc.material AND b.soldto IS NOT DISTINCT FROM mc.soldto
"""

POINT_ACCURACY_SQL = _with(LATEST_SNAP, ACTUALS) + f"""
, a AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
f AS (SELECT material, plant, salesorg, versmon, calmonth, sum(demnd_qty) AS fct FROM snap
      WHERE vtype = '060' AND ftype = '1' AND {STEP} = 1 GROUP BY ALL),
p AS (SELECT a.*, f.fct, act - fct AS e FROM a JOIN f USING (material, plant, salesorg, calmonth)),
stats AS (SELECT material, plant, salesorg, avg(e) AS me, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
                 avg(100 * e / nullif(act, 0)) AS mpe, avg(100 * abs(e) / nullif(act, 0)) AS mape FROM p GROUP BY ALL),
sp AS (SELECT material, plant, salesorg, min(strptime(calmonth, '%Y%m')) AS lo, max(strptime(calmonth, '%Y%m')) AS hi FROM a GROUP BY ALL),
g AS (SELECT material, plant, salesorg, strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y%m') AS calmonth FROM sp),
z AS (SELECT g.*, coalesce(a.act, 0) AS y FROM g LEFT JOIN a USING (material, plant, salesorg, calmonth)),
sc AS (SELECT material, plant, salesorg, avg(d) AS scale FROM (
         SELECT *, abs(y - lag(y, 12) OVER (PARTITION BY material, plant, salesorg ORDER BY calmonth)) AS d FROM z) GROUP BY ALL)
SELECT stats.*, CASE WHEN scale > 0 THEN mae / scale END AS mase FROM stats LEFT JOIN sc USING (material, plant, salesorg)
"""

ERROR_DISTRIBUTION_SQL = _with(LATEST_SNAP, ACTUALS) + f"""
, a AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
f AS (SELECT material, plant, salesorg, versmon, calmonth, sum(demnd_qty) AS fct FROM snap
      WHERE vtype = '060' AND ftype = '1' GROUP BY ALL),
p AS (SELECT CAST({STEP} AS INTEGER) AS step, abs(act - fct) AS ae FROM a JOIN f USING (material, plant, salesorg, calmonth)
      WHERE {STEP} BETWEEN 1 AND 12),
r AS (SELECT step, ae, row_number() OVER (PARTITION BY step ORDER BY ae) AS k, count(*) OVER (PARTITION BY step) AS n FROM p),
h AS (SELECT *, CAST(ceil(n / 2) AS BIGINT) AS hh FROM r)
SELECT step, n, min(ae) AS min,
  avg(ae) FILTER (WHERE k IN (floor((1 + hh) / 2), ceil((1 + hh) / 2))) AS lower_hinge,
  avg(ae) FILTER (WHERE k IN (floor((1 + n) / 2), ceil((1 + n) / 2))) AS median,
  avg(ae) FILTER (WHERE k IN (floor((n - hh + 1 + n) / 2), ceil((n - hh + 1 + n) / 2))) AS upper_hinge,
  max(ae) AS max
FROM h GROUP BY step, n
"""

ERROR_DENSITY_SQL = _with(LATEST_SNAP, ACTUALS) + f"""
, a AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
f AS (SELECT material, plant, salesorg, versmon, calmonth, sum(demnd_qty) AS fct FROM snap
      WHERE vtype = '060' AND ftype = '1' GROUP BY ALL),
p AS (SELECT CAST({STEP} AS INTEGER) AS step, CAST(floor(round(abs(act - fct), 6) / 100) AS BIGINT) AS bin
      FROM a JOIN f USING (material, plant, salesorg, calmonth) WHERE {STEP} BETWEEN 1 AND 12),
s AS (SELECT step, count(*) AS total, max(bin) AS last FROM p GROUP BY step),
g AS (SELECT step, total, unnest(range(last + 1)) AS bin FROM s)
SELECT step, bin * 100.0 AS bin_from, count(p.bin) AS n, count(p.bin) / (100.0 * total) AS density
FROM g LEFT JOIN p USING (step, bin) GROUP BY step, bin, total
"""

_STORED_LEAVES = _with(LATEST_SNAP) + """
, lf AS (SELECT material, versmon, calmonth, sum(demnd_qty) FILTER (WHERE ftype = '1') AS f1,
                coalesce(sum(demnd_qty) FILTER (WHERE ftype = '2'), 0) AS f2
         FROM snap WHERE vtype = '060' AND ftype IN ('1', '2') GROUP BY ALL HAVING count(*) FILTER (WHERE ftype = '1') > 0),
lv AS (SELECT lf.*, m.prdh1, m.prdh2 FROM lf JOIN materials m USING (material))
"""

RECONCILE_BOTTOM_UP_SQL = _STORED_LEAVES + """
SELECT CAST(3 - grouping(prdh1) - grouping(prdh2) - grouping(material) AS INTEGER) AS depth, prdh1, prdh2, material,
       versmon, calmonth, sum(f1) AS q
FROM lv GROUP BY versmon, calmonth, ROLLUP (prdh1, prdh2, material)
"""

RECONCILE_TOP_DOWN_SQL = _STORED_LEAVES + """
, t0 AS (SELECT versmon, calmonth, sum(f2) AS r FROM lv GROUP BY ALL),
b1 AS (SELECT versmon, calmonth, prdh1, sum(f2) AS b FROM lv GROUP BY ALL),
t1 AS (SELECT b1.versmon, b1.calmonth, b1.prdh1,
              t0.r * CASE WHEN sum(b) OVER s <> 0 THEN b / sum(b) OVER s ELSE 1.0 / count(*) OVER s END AS r
       FROM b1 JOIN t0 USING (versmon, calmonth) WINDOW s AS (PARTITION BY b1.versmon, b1.calmonth)),
b2 AS (SELECT versmon, calmonth, prdh1, prdh2, sum(f2) AS b FROM lv GROUP BY ALL),
t2 AS (SELECT b2.versmon, b2.calmonth, b2.prdh1, b2.prdh2,
              t1.r * CASE WHEN sum(b) OVER s <> 0 THEN b / sum(b) OVER s ELSE 1.0 / count(*) OVER s END AS r
       FROM b2 JOIN t1 ON b2.versmon = t1.versmon AND b2.calmonth = t1.calmonth AND b2.prdh1 IS NOT DISTINCT FROM t1.prdh1
       WINDOW s AS (PARTITION BY b2.versmon, b2.calmonth, b2.prdh1)),
t3 AS (SELECT lv.versmon, lv.calmonth, lv.prdh1, lv.prdh2, lv.material,
              t2.r * CASE WHEN sum(f1) OVER s <> 0 THEN f1 / sum(f1) OVER s ELSE 1.0 / count(*) OVER s END AS r
       FROM lv JOIN t2 ON lv.versmon = t2.versmon AND lv.calmonth = t2.calmonth AND lv.prdh1 IS NOT DISTINCT FROM t2.prdh1
                       AND lv.prdh2 IS NOT DISTINCT FROM t2.prdh2
       WINDOW s AS (PARTITION BY lv.versmon, lv.calmonth, lv.prdh1, lv.prdh2))
SELECT 0 AS depth, NULL AS prdh1, NULL AS prdh2, NULL AS material, versmon, calmonth, r AS q FROM t0
UNION ALL SELECT 1, prdh1, NULL, NULL, versmon, calmonth, r FROM t1
UNION ALL SELECT 2, prdh1, prdh2, NULL, versmon, calmonth, r FROM t2
UNION ALL SELECT 3, prdh1, prdh2, material, versmon, calmonth, r FROM t3
"""

LEAF_FORECASTS_SQL = _STORED_LEAVES + f"""
SELECT 'bottom_up' AS method, prdh1, prdh2, material, versmon, CAST({STEP} AS INTEGER) AS step, calmonth, f1 AS q FROM lv
"""


def _num(col: str) -> str:
    t = f"trim({col})"
    body = f"regexp_replace(regexp_replace({t}, '-$', ''), '^-', '')"
    return (f"CASE WHEN regexp_full_match({body}, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN "
            f"CAST({body} AS DOUBLE) * (CASE WHEN {t} LIKE '%-' OR {t} LIKE '-%' THEN -1 ELSE 1 END) END")


INGEST_INVOICE_SALES_SQL = f"""
SELECT {MAT} AS material, {CUST} AS soldto, plant, salesorg, CAST(strptime(trim(period), '%Y%m%d') AS DATE) AS calday,
       strftime(strptime(trim(period), '%Y%m%d'), '%Y%m') AS calmonth,
       strftime(strptime(trim(period), '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m') AS versmon,
       CAST(-1 AS INTEGER) AS step, '010' AS vtype, '6' AS ftype,
       {_num('is_qt_so')} AS sls_qt_so, {_num('is_qt_ret')} AS sls_qt_ret, {_num('is_qt_foc')} AS sls_qt_foc,
       {_num('is_qt_dir')} AS sls_qt_dir, {_num('is_qt_pro')} AS sls_qt_pro, {_num('is_qt_ic')} AS sls_qt_ic,
       {_num('msqtbuo')} AS msqtbuo
FROM invoice_sales
"""

ONE_HOT_SQL = """
WITH lv AS (SELECT DISTINCT 'base_uom' AS column_name, base_uom AS level FROM materials WHERE base_uom IS NOT NULL
            UNION SELECT DISTINCT 'matl_type', matl_type FROM materials WHERE matl_type IS NOT NULL)
SELECT m.material, lv.column_name, lv.level,
       CAST(CASE WHEN (lv.column_name = 'base_uom' AND m.base_uom = lv.level)
                   OR (lv.column_name = 'matl_type' AND m.matl_type = lv.level) THEN 1 ELSE 0 END AS INTEGER) AS value
FROM materials m CROSS JOIN lv
"""


def _constant_columns_sql(columns: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
             f"count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END AS nd FROM materials"
             for i, c in enumerate(columns)]
    return "SELECT column_name, position FROM (" + " UNION ALL ".join(parts) + ") WHERE nd <> 1"


_MATERIAL_COLUMNS = ["material", "prdh1", "prdh2", "prdh3", "prdh4", "prdh1_tmd", "prdh2_tmd", "prdh3_tmd",
                     "prdh4_tmd", "txtmd", "base_uom", "matl_type", "matl_group", "lvorm", "bu2_pal", "bu2_ccg",
                     "bu2_lay", "bu2_cs", "bu2_pac", "bu2_l", "bu2_kg", "bu2_ds", "bu2_cnt", "bu2_ea"]
DROP_CONSTANT_COLUMNS_SQL = _constant_columns_sql(_MATERIAL_COLUMNS)

INGEST_MASTER_DATA_SQL = f"""
SELECT {MAT} AS material, prdh1, prdh2, prdh3, prdh4, prdh1_tmd, prdh2_tmd, prdh3_tmd, prdh4_tmd, base_uom,
       matl_type, matl_group, coalesce(lvorm = 'X', false) AS deleted, bu2_pal, bu2_cs, bu2_ea FROM materials
"""

RULE_TRANSFORM_SQL = """
SELECT lpad(trim(material), 18, '0') AS material, lpad(trim(customer), 10, '0') AS soldto, plant, salesorg, calday,
       strftime(calday, '%Y%m') AS calmonth, '010' AS vtype, '5' AS ftype, CAST(-1 AS INTEGER) AS step,
       strftime(calday + INTERVAL 1 MONTH, '%Y%m') AS versmon, sls_qt_so, sls_qt_ret, sls_qt_foc, sls_qt_dir,
       sls_qt_pro, sls_qt_ic, msqtbuo
FROM daily_sales
"""

RULES_OVERLAY_SQL = """
WITH gen AS (
  SELECT table_name AS ohdest, CAST(100 * ordinal_position AS INTEGER) AS posit, 'CHAR' AS datatype,
         upper(column_name) AS fldnm_in, 'VARCHAR' AS fieldtp, upper(column_name) AS trnsfrm,
         upper(column_name) AS fldnm_out, CAST(NULL AS VARCHAR) AS where_clause
  FROM information_schema.columns
  WHERE table_name IN ('daily_sales', 'invoice_sales', 'demand_snapshots', 'stock_levels')),
hand AS (SELECT ohdest, posit, datatype, fldnm_in, fieldtp, trnsfrm, fldnm_out, where_clause FROM transform_rules
         WHERE ohdest IN ('daily_sales', 'invoice_sales', 'demand_snapshots', 'stock_levels'))
SELECT * FROM gen WHERE NOT EXISTS (SELECT 1 FROM hand h WHERE h.ohdest = gen.ohdest AND h.posit = gen.posit)
UNION ALL SELECT * FROM hand
"""

FORECAST_IMPORT_SQL = "WITH ex AS (" + FORECAST_EXPORT_SQL.strip() + f""")
SELECT {_pad('material', 18)} AS material, salesorg, plant, cl1 AS cust_hie01, cl2 AS cust_hie02, cl3 AS cust_hie03,
       calmonth, versmon, CAST({STEP} AS INTEGER) AS step, '060' AS vtype, ftype, vtype AS model,
       CAST(demnd_qty AS DOUBLE) AS demnd_qty, CAST(bseln_qty AS DOUBLE) AS bseln_qty, CAST(promo_qty AS DOUBLE) AS promo_qty
FROM ex
"""

PREDICTION_INTERVALS_SQL = _with(LATEST_SNAP, ACTUALS) + """
, mo AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS y FROM act_rows GROUP BY ALL),
sp AS (SELECT material, plant, salesorg, min(strptime(calmonth, '%Y%m')) AS lo FROM mo GROUP BY ALL),
g AS (SELECT material, plant, salesorg, strftime(unnest(generate_series(lo, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)), '%Y%m') AS calmonth
      FROM sp WHERE lo <= TIMESTAMP '2024-12-01'),
p AS (SELECT g.*, coalesce(mo.y, 0) AS y FROM g LEFT JOIN mo USING (material, plant, salesorg, calmonth)),
r AS (SELECT *, y - lag(y) OVER (PARTITION BY material, plant, salesorg ORDER BY calmonth) AS res FROM p),
s AS (SELECT material, plant, salesorg, arg_max(y, calmonth) AS mean, sqrt(avg(res * res)) AS sigma, count(*) AS n
      FROM r GROUP BY ALL)
SELECT material, plant, salesorg, CAST(h AS INTEGER) AS step, mean,
       CASE WHEN n >= 2 THEN sigma * sqrt(h) END AS sd,
       mean - 1.2815515655446004 * CASE WHEN n >= 2 THEN sigma * sqrt(h) END AS lower_bound,
       mean + 1.2815515655446004 * CASE WHEN n >= 2 THEN sigma * sqrt(h) END AS upper_bound
FROM s, range(1, 13) t(h)
"""

_MPS_CLASSES = _class_sql(["material", "plant", "salesorg"], {"material": MAT})

PATTERN_BY_LENGTH_SQL = "WITH c AS (" + _MPS_CLASSES.strip() + """),
g AS (SELECT slen, sbc, count(*) AS series, CAST(sum(n) AS BIGINT) AS months FROM c GROUP BY ALL),
h AS (SELECT *, 100 * series / sum(series) OVER () AS pct_all, 100 * months / sum(months) OVER (PARTITION BY slen) AS pct_len FROM g)
SELECT slen, sbc, series, months, pct_len, pct_all, sum(pct_all) OVER (ORDER BY slen, sbc ROWS UNBOUNDED PRECEDING) AS cum_pct FROM h
"""

PATTERN_SUMMARY_SQL = "WITH c AS (" + DEMAND_CLASSES_SQL.strip() + """)
SELECT 'MATERIAL' AS math, 'SOLDTO' AS cush,
  printf('%.1f', round(100.0 * count(*) FILTER (WHERE sbc = 'Smooth') / count(*), 1)) || ' / ' ||
  printf('%.1f', round(100.0 * count(*) FILTER (WHERE sbc = 'Erratic') / count(*), 1)) || ' / ' ||
  printf('%.1f', round(100.0 * count(*) FILTER (WHERE sbc = 'Intermittent') / count(*), 1)) || ' / ' ||
  printf('%.1f', round(100.0 * count(*) FILTER (WHERE sbc = 'Lumpy') / count(*), 1)) AS siel
FROM c
"""


def _cell(where: str) -> str:
    def pct(x):
        return (f"CASE WHEN count(*) FILTER (WHERE {where}) > 0 THEN regexp_replace(printf('%.1f', round(100.0 * "
                f"count(*) FILTER (WHERE {where} AND xyz = '{x}') / count(*) FILTER (WHERE {where}), 1)), '\\.0$', '') "
                f"ELSE '0' END || '%'")
    return "'(' || " + " || ', ' || ".join(pct(x) for x in "XYZ") + " || ')'"


CLASS_CROSSTAB_SQL = "WITH c AS (" + _MPS_CLASSES.strip() + """)
SELECT abc, """ + ", ".join(f"{_cell(f'sbc = {chr(39)}{p}{chr(39)}')} AS {p.lower()}"
                            for p in ["Smooth", "Erratic", "Intermittent", "Lumpy"]) + f""", {_cell('true')} AS total
FROM c GROUP BY abc
"""

RECONCILE_MIDDLE_OUT_SQL = _STORED_LEAVES + """
, t2 AS (SELECT versmon, calmonth, prdh1, prdh2, sum(f2) AS r FROM lv GROUP BY ALL),
t1 AS (SELECT versmon, calmonth, prdh1, sum(r) AS r FROM t2 GROUP BY ALL),
t0 AS (SELECT versmon, calmonth, sum(r) AS r FROM t2 GROUP BY ALL),
t3 AS (SELECT lv.versmon, lv.calmonth, lv.prdh1, lv.prdh2, lv.material,
              t2.r * CASE WHEN sum(f1) OVER s <> 0 THEN f1 / sum(f1) OVER s ELSE 1.0 / count(*) OVER s END AS r
       FROM lv JOIN t2 ON lv.versmon = t2.versmon AND lv.calmonth = t2.calmonth AND lv.prdh1 IS NOT DISTINCT FROM t2.prdh1
                       AND lv.prdh2 IS NOT DISTINCT FROM t2.prdh2
       WINDOW s AS (PARTITION BY lv.versmon, lv.calmonth, lv.prdh1, lv.prdh2))
SELECT 0 AS depth, NULL AS prdh1, NULL AS prdh2, NULL AS material, versmon, calmonth, r AS q FROM t0
UNION ALL SELECT 1, prdh1, NULL, NULL, versmon, calmonth, r FROM t1
UNION ALL SELECT 2, prdh1, prdh2, NULL, versmon, calmonth, r FROM t2
UNION ALL SELECT 3, prdh1, prdh2, material, versmon, calmonth, r FROM t3
"""

PATTERN_LENGTH_GRID_SQL = "WITH p AS (" + PATTERN_BY_LENGTH_SQL.strip() + ")\nSELECT slen, " + ", ".join(
    [f"coalesce(sum(pct_all) FILTER (WHERE sbc = '{c}'), 0) AS pot_{c.lower()}" for c in ("Smooth", "Erratic", "Intermittent", "Lumpy")]
    + [f"coalesce(sum(series) FILTER (WHERE sbc = '{c}'), 0) AS cnt_{c.lower()}" for c in ("Smooth", "Erratic", "Intermittent", "Lumpy")]
) + " FROM p GROUP BY slen"

SCOPE_PLANTS_SQL = _with(LATEST_SNAP, ACTUALS) + """
SELECT DISTINCT salesorg, plant FROM act_rows WHERE salesorg IN ('S100', 'S300')
"""


def _profile_part(name: str, kind: str, table: str) -> str:
    """One column's profile: distinct count (NULL one value), rows per value, ten smallest values."""
    value = f"(CASE WHEN {name} = 0 THEN 0.0 ELSE {name} END)" if kind == "double" else name
    order = f"CAST({value} AS DOUBLE)" if kind == "double" else name
    text = f"CAST({value} AS VARCHAR)"
    return f"""SELECT '{name.upper()}' AS fldnm,
  count(DISTINCT {name}) + max(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END) AS ucount,
  count(*) AS n_rows,
  (SELECT string_agg(v, '/' ORDER BY o) FROM (SELECT DISTINCT {order} AS o, {text} AS v FROM {table}
     WHERE {name} IS NOT NULL ORDER BY o LIMIT 10)) AS examp0
FROM {table}"""


def column_profile_sql(table: str = "demand_snapshots") -> str:
    """Reference SQL of the per-column profile, built from the table's declared schema."""
    from ..sources.schemas import SCHEMAS
    parts = [_profile_part(f.name, f.dataType.typeName(), table) for f in SCHEMAS[table].fields]
    return ("WITH p AS (" + "\nUNION ALL\n".join(parts) + """)
SELECT fldnm, CAST(ucount AS BIGINT) AS ucount, CAST(round(n_rows / ucount) AS BIGINT) AS ratio,
       coalesce(CASE WHEN starts_with(examp0, '/') THEN '#' || examp0 ELSE examp0 END, '') AS examp FROM p""")


COLUMN_PROFILE_SQL = column_profile_sql()

_SERIES_KEYS = "material, plant, salesorg"


def _acf_cte(name: str, src: str, lags: list[int]) -> str:
    """Per series of ``src`` (keys, calmonth, y): ``ss`` and the lagged cross sums ``s<k>``."""
    leads = ", ".join(f"d * lead(d, {k}) OVER w AS p{k}" for k in lags)
    sums = ", ".join(f"sum(p{k}) AS s{k}" for k in lags)
    return f"""{name} AS (SELECT {_SERIES_KEYS}, sum(d * d) AS ss, {sums} FROM (
  SELECT {_SERIES_KEYS}, d, {leads} FROM (
    SELECT {_SERIES_KEYS}, calmonth, y - avg(y) OVER (PARTITION BY {_SERIES_KEYS}) AS d FROM {src})
  WINDOW w AS (PARTITION BY {_SERIES_KEYS} ORDER BY calmonth)) GROUP BY ALL)"""


def _diff_cte(name: str, src: str) -> str:
    return f"""{name} AS (SELECT * FROM (SELECT {_SERIES_KEYS}, calmonth,
  y - lag(y) OVER (PARTITION BY {_SERIES_KEYS} ORDER BY calmonth) AS y FROM {src}) WHERE y IS NOT NULL)"""


def _r(alias: str, k: int) -> str:
    return f"{alias}.s{k} / nullif({alias}.ss, 0)"


def _sumsq(alias: str) -> str:
    return " + ".join(f"({_r(alias, k)}) * ({_r(alias, k)})" for k in range(1, 11))


ACF_FEATURES_SQL = ("WITH f AS (" + FILL_GAPS_SQL.strip() + "),\n"
                    + f"y0 AS (SELECT {_SERIES_KEYS}, calmonth, q AS y FROM f),\n"
                    + _diff_cte("y1", "y0") + ",\n" + _diff_cte("y2", "y1") + ",\n"
                    + _acf_cte("x", "y0", list(range(1, 11)) + [12]) + ",\n"
                    + _acf_cte("a", "y1", list(range(1, 11))) + ",\n"
                    + _acf_cte("b", "y2", list(range(1, 11))) + f"""
SELECT {_SERIES_KEYS}, {_r("x", 1)} AS x_acf1, {_sumsq("x")} AS x_acf10,
       {_r("a", 1)} AS diff1_acf1, {_sumsq("a")} AS diff1_acf10,
       {_r("b", 1)} AS diff2_acf1, {_sumsq("b")} AS diff2_acf10, {_r("x", 12)} AS seas_acf1
FROM x LEFT JOIN a USING ({_SERIES_KEYS}) LEFT JOIN b USING ({_SERIES_KEYS})""")


CATALOG_TEXT_JOIN_SQL = """
SELECT c.tabname, posit, c.fieldnm, txtsh, txtlg, infoarea, keyflag, datatype, leng
FROM field_catalog c LEFT JOIN field_texts t ON t.tabname = c.tabname AND t.fieldnm = c.fieldnm AND langu = 'EN'
WHERE infoarea IN ('SALES', 'MASTER')
"""

CATALOG_PROJECTION_SQL = """
WITH cells AS (
  UNPIVOT (SELECT soldto AS k1, salesorg AS k2, * FROM customer_master)
  ON soldto, salesorg, cust_hie01, cust_hie02, cust_hie03, cust_hie04, distr_chan, name1 INTO NAME f VALUE v),
grid AS (
  SELECT soldto, salesorg, fieldnm FROM customer_master,
    (SELECT DISTINCT upper(fieldnm) AS fieldnm FROM field_catalog WHERE tabname = 'customer_master' AND relevant = 'YES'
       AND lower(fieldnm) IN ('soldto', 'salesorg', 'cust_hie01', 'cust_hie02', 'cust_hie03', 'cust_hie04', 'distr_chan', 'name1')))
SELECT soldto, salesorg, fieldnm, v AS value
FROM grid LEFT JOIN cells ON k1 = soldto AND k2 = salesorg AND upper(f) = fieldnm
"""

VALID_MASTER_JOIN_SQL = """
SELECT * FROM material_sales
WHERE material IN (SELECT material FROM materials) AND material IN (SELECT material FROM material_plants)
"""

CUSTOM_MEASURES_SQL = _with(LATEST_SNAP, ACTUALS) + """
, a AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
f AS (SELECT material, plant, salesorg, versmon, calmonth, sum(demnd_qty) AS fct FROM snap WHERE vtype = '060' AND ftype = '1' GROUP BY ALL),
p AS (SELECT *, abs(act - fct) AS ae FROM a JOIN f USING (material, plant, salesorg, calmonth)),
m AS (SELECT material, plant, salesorg, sqrt(avg(ae * ae)) AS rmse, avg(100 * ae / nullif(act, 0)) AS ape, avg(100 * ae / nullif(fct, 0)) AS epe FROM p GROUP BY ALL)
SELECT material, plant, salesorg, 'RMSE' AS measure, rmse AS value FROM m
UNION ALL SELECT material, plant, salesorg, 'APE', ape FROM m
UNION ALL SELECT material, plant, salesorg, 'APA', 100 - ape FROM m
UNION ALL SELECT material, plant, salesorg, 'EPE', epe FROM m
UNION ALL SELECT material, plant, salesorg, 'EPA', 100 - epe FROM m
"""

SHIFT_FEATURES_SQL = _with(LATEST_SNAP, ACTUALS) + """
, a AS (SELECT material, plant, salesorg, calmonth, sum(demnd_qty) AS act FROM act_rows GROUP BY ALL),
sp AS (SELECT material, plant, salesorg, min(strptime(calmonth, '%Y%m')) AS lo, max(strptime(calmonth, '%Y%m')) AS hi FROM a GROUP BY ALL),
g AS (SELECT material, plant, salesorg, strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y%m') AS calmonth FROM sp),
z AS (SELECT g.*, coalesce(act, 0) AS y FROM g LEFT JOIN a USING (material, plant, salesorg, calmonth)),
s AS (SELECT material, plant, salesorg, calmonth, count(*) OVER b = 12 AND count(*) OVER f = 12 AS whole,
             round(abs(avg(y) OVER f - avg(y) OVER b), 6) AS l, round(abs(var_samp(y) OVER f - var_samp(y) OVER b), 6) AS v
      FROM z WINDOW b AS (PARTITION BY material, plant, salesorg ORDER BY calmonth ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
                    f AS (PARTITION BY material, plant, salesorg ORDER BY calmonth ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING)),
best AS (SELECT material, plant, salesorg, max(l) FILTER (whole) AS level_shift, max(v) FILTER (whole) AS var_shift FROM s GROUP BY ALL)
SELECT material, plant, salesorg, level_shift, min(calmonth) FILTER (whole AND l = level_shift) AS level_month,
       var_shift, min(calmonth) FILTER (whole AND v = var_shift) AS var_month
FROM best JOIN s USING (material, plant, salesorg) GROUP BY ALL
"""
