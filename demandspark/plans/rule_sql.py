"""Reference SQL (DuckDB, tables registered as views under their names) stating
what the jobs of ``rule_jobs`` return, for the comparison tests.  Run times are
left out: they are those of the clock."""

from __future__ import annotations

from demandspark.operators.rule_forecast import STEP_COLUMNS
from demandspark.plans.rule_forecast import (_ASOF, _BASE_ROWS, _BY_PROMO, _FORECAST_BASE, _RUN_TS, _UNITS, _day, _int,
                                             _num, _r)


def _sheet(name: str, columns: dict[str, object], first_per: str = "") -> str:
    """Typed lines of a planners' sheet, copies once; with ``first_per`` the first line of each group."""
    typed = ", ".join(f"{cast(c) if cast else c} AS {c}" for c, cast in columns.items())
    first = f"QUALIFY row_number() OVER (PARTITION BY {first_per} ORDER BY line) = 1" if first_per else ""
    return f"(SELECT {typed} FROM (SELECT DISTINCT * FROM planner_sheets WHERE sheet = '{name}') {first})"


def _expand(source: str, keys: list[str], value: str, name: str) -> str:
    k = ", ".join(keys)
    return f"""{name}_v AS (SELECT * FROM {source} WHERE start_date IS NOT NULL AND end_date IS NOT NULL
                AND rule_seq IS NOT NULL AND end_date >= start_date),
{name}_d AS (SELECT {k}, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS fdate_,
             {value}, rule_seq FROM {name}_v),
{name} AS (SELECT {k}, fdate_, {value}, rule_seq FROM {name}_d
           QUALIFY row_number() OVER (PARTITION BY {k}, fdate_ ORDER BY rule_seq DESC, {value} DESC NULLS LAST) = 1)"""


_PARAMS = f"""pair AS (SELECT DISTINCT * FROM pair_parameters),
sw AS (SELECT country_code, wh_code, sku, weights FROM pair),
rp AS (SELECT country_code, wh_code, sku, final_price FROM pair),
pp AS (SELECT DISTINCT * FROM promo_prices),
el AS (SELECT country_code, wh_code, sku, 'weekday' AS weekday, weekday_demand_change AS demand_change,
              weekday_price_change AS price_change FROM pair
       UNION ALL
       SELECT country_code, wh_code, sku, 'weekend', weekend_demand_change, weekend_price_change FROM pair),
cv AS (SELECT country_code, wh_code, sku, conv FROM pair),
eq AS {_sheet("equations", {"country_code": None, "sku_tier": None} | dict.fromkeys(("x6", "x5", "x4", "x3", "x2", "x", "a"), _num), "country_code, sku_tier")},
cap AS {_sheet("cappings", {"country_code": None, "sku_tier": None, "ub": _num, "lb": _num}, "country_code, sku_tier")},
sub AS (SELECT country_code, sku, coalesce(en_name, '-') AS sub_category FROM product_categories
        WHERE is_active = 1 AND country_code IN ('ae', 'sa')
        QUALIFY row_number() OVER (PARTITION BY country_code, sku ORDER BY id_product_category) = 1)"""

_CATEGORY_BASE = f"""sl AS (SELECT country_code, sku, sum(units_sold) AS sales FROM br
       WHERE date_ NOT BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' GROUP BY country_code, sku),
sh AS (SELECT *, sum(sales) OVER (PARTITION BY country_code ORDER BY sales DESC)
                 / nullif(sum(sales) OVER (PARTITION BY country_code), 0) AS share FROM sl),
tiers AS (SELECT country_code, sku, CASE WHEN share <= 0.8 THEN 'top' WHEN share <= 0.9 THEN 'mid' ELSE 'bottom' END
            AS sku_tier FROM sh),
cb AS (SELECT DISTINCT br.country_code, br.date_, br.wh_code, br.sku, coalesce(t.sku_tier, 'bottom') AS sku_tier,
              br.category, s.sub_category, br.units_sold, br.units_liq, br.units_event, br.asp, br.liq_asp, br.event_asp,
              br.wt_avail, br.tot_orders, {_RUN_TS} AS updated_at
       FROM br LEFT JOIN tiers t ON t.country_code = br.country_code AND t.sku = br.sku
       LEFT JOIN sub s ON s.country_code = br.country_code AND s.sku = br.sku)"""

_FACTORS = f"""ca0 AS (SELECT cb.country_code, cb.wh_code, cb.category, cb.date_, sum(cb.wt_avail * sw.weights) AS num,
               sum(sw.weights) AS den
        FROM cb LEFT JOIN sw ON sw.country_code = cb.country_code AND sw.wh_code = cb.wh_code AND sw.sku = cb.sku
        WHERE cb.date_ BETWEEN {_ASOF} - 60 AND {_ASOF} - 1
        GROUP BY cb.country_code, cb.wh_code, cb.category, cb.date_),
ca AS (SELECT country_code, wh_code, category, date_, {_r("num / nullif(den, 0)", 4)} AS ds_wt_avail,
              {_r("sum(num) OVER (PARTITION BY country_code, category, date_) / nullif(sum(den) OVER (PARTITION BY country_code, category, date_), 0)", 4)} AS cc_wt_avail
       FROM ca0),
cl AS (SELECT DISTINCT country_code, wh_code, date_, order_nr FROM us
       WHERE date_ >= {_ASOF} - 80 AND (country_code, sku) IN (SELECT (country_code, sku) FROM cs)),
dsc AS (SELECT country_code, wh_code, date_, count(DISTINCT order_nr) AS cat_ds_orders FROM cl GROUP BY ALL),
ccc AS (SELECT country_code, date_, count(DISTINCT order_nr) AS cc_orders FROM cl GROUP BY ALL),
co AS (SELECT dsc.country_code, 'Fruit & Vegetables' AS category, dsc.wh_code, dsc.date_, dayofweek(dsc.date_) + 1 AS dow,
              ccc.cc_orders, dsc.cat_ds_orders
       FROM dsc JOIN ccc ON ccc.country_code = dsc.country_code AND ccc.date_ = dsc.date_),
pj AS (SELECT co.*, ca.ds_wt_avail, ca.cc_wt_avail FROM co LEFT JOIN ca ON ca.country_code = co.country_code
         AND ca.category = co.category AND ca.wh_code = co.wh_code AND ca.date_ = co.date_
       WHERE NOT co.date_ BETWEEN DATE '2025-02-28' AND DATE '2025-03-09'
         AND NOT co.date_ BETWEEN DATE '2025-03-29' AND DATE '2025-03-31'),
pc AS (SELECT *, {_r("cat_ds_orders * (1 + 0.85 * (1 - ds_wt_avail))", 0)} AS corr_ds,
              {_r("cc_orders * (1 + 0.85 * (1 - cc_wt_avail))", 0)} AS corr_cc FROM pj),
pk AS (SELECT * FROM pc QUALIFY rank() OVER (PARTITION BY country_code, category, dow, wh_code ORDER BY date_ DESC) <= 4),
wp AS (SELECT country_code, wh_code, category, dow, sum(corr_cc) AS t_cc_carts, {_r("avg(corr_cc)", 0)} AS a_cc_carts,
              sum(corr_ds) AS t_ds_carts, {_r("avg(corr_ds)", 0)} AS a_ds_carts
       FROM pk GROUP BY country_code, wh_code, category, dow),
wn AS (SELECT f.country_code, f.category, f.dow AS fdow, CAST(d.dw AS INTEGER) AS dow, f.wh_code,
              f.t_ds_carts AS ft_ds, p2.t_ds_carts AS dt_ds, f.t_cc_carts AS ft_cc, p2.t_cc_carts AS dt_cc,
              f.a_ds_carts AS fa_ds, p2.a_ds_carts AS da_ds, f.a_cc_carts AS fa_cc, p2.a_cc_carts AS da_cc,
              {_r("f.t_ds_carts / nullif(p2.t_ds_carts, 0)", 2)} AS tf_ds,
              {_r("f.a_ds_carts / nullif(p2.a_ds_carts, 0)", 2)} AS af_ds,
              {_r("f.t_cc_carts / nullif(p2.t_cc_carts, 0)", 2)} AS tf_cc,
              {_r("f.a_cc_carts / nullif(p2.a_cc_carts, 0)", 2)} AS af_cc, {_RUN_TS} AS updated_at
       FROM wp f CROSS JOIN range(1, 8) d(dw)
       LEFT JOIN wp p2 ON p2.country_code = f.country_code AND p2.category = f.category AND p2.wh_code = f.wh_code
        AND p2.dow = d.dw)"""


def _clamp(x: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END"


def _pct(lst: str, p: str) -> str:
    return f"CASE WHEN len({lst}) > 0 THEN {lst}[greatest(1, CAST(ceil({p} * len({lst}) / 100.0) AS INTEGER))] END"


_STEPS = f"""hi AS (SELECT cb.*, rank() OVER (PARTITION BY wh_code, sku ORDER BY date_ DESC) AS rnk FROM cb
       WHERE country_code IN ('ae', 'sa') AND wt_avail > 0 AND NOT date_ BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
         AND date_ NOT IN (DATE '2025-05-10', DATE '2025-05-11', DATE '2025-06-05', DATE '2025-06-06', DATE '2025-06-07')),
h7 AS (SELECT * FROM hi WHERE rnk <= 7),
upl AS (SELECT h7.*, eq.x6 * pow(wt_avail, 6) + eq.x5 * pow(wt_avail, 5) + eq.x4 * pow(wt_avail, 4)
                    + eq.x3 * pow(wt_avail, 3) + eq.x2 * pow(wt_avail, 2) + eq.x * wt_avail + eq.a AS init_fc
        FROM h7 LEFT JOIN eq ON eq.country_code = h7.country_code AND eq.sku_tier = h7.sku_tier),
up2 AS (SELECT *, CASE WHEN wt_avail > 0.97 THEN 0.0 WHEN wt_avail > 0.95 THEN 0.02 WHEN init_fc < 0 THEN 0.01
                       ELSE init_fc END AS fc FROM upl),
hz2 AS (SELECT up2.*, f.fdate_, dayofweek(f.fdate_) + 1 AS fdow FROM up2,
        (VALUES ({_ASOF} + 1), ({_ASOF} + 2)) f(fdate_)),
tfj AS (SELECT hz2.*, CASE WHEN coalesce(wn.tf_ds, wn.tf_cc) >= 2.5 THEN 2.5 ELSE coalesce(wn.tf_ds, wn.tf_cc) END AS tf
        FROM hz2 LEFT JOIN wn ON wn.country_code = hz2.country_code AND wn.category = hz2.category
         AND wn.wh_code = hz2.wh_code AND wn.fdow = hz2.fdow AND wn.dow = dayofweek(hz2.date_) + 1),
bd AS (SELECT *, {_r("(units_sold - units_liq) * (1 + fc)", 2)} AS init_fps,
              {_r("(units_sold - units_liq) * (1 + fc) * tf", 2)} AS nor_fps,
              CASE WHEN units_sold - units_liq = 0 THEN 0.0
                   ELSE {_r("(units_sold * asp - units_liq * liq_asp) / (units_sold - units_liq)", 2)} END AS init_asp
       FROM tfj),
pr AS (SELECT bd.*, coalesce(pp.sale_promo_price, pp.promo_price) AS promo_asp, rp.final_price AS bau_asp,
              coalesce(el.demand_change, 0.0) AS dc, coalesce(el.price_change, 0.0) AS pc, coalesce(cv.conv, 0.8) AS conv
       FROM bd LEFT JOIN pp ON pp.country_code = bd.country_code AND pp.wh_code = bd.wh_code AND pp.sku = bd.sku
         AND pp.dt = bd.fdate_
       LEFT JOIN rp ON rp.country_code = bd.country_code AND rp.wh_code = bd.wh_code AND rp.sku = bd.sku
       LEFT JOIN el ON el.country_code = bd.country_code AND el.wh_code = bd.wh_code AND el.sku = bd.sku
         AND el.weekday = CASE WHEN dayofweek(bd.date_) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
       LEFT JOIN cv ON cv.country_code = bd.country_code AND cv.wh_code = bd.wh_code AND cv.sku = bd.sku),
pr2 AS (SELECT *, coalesce(promo_asp, bau_asp, asp) AS future_asp, CASE WHEN dc * pc < 0 THEN 1 ELSE 0 END AS is_elastic
        FROM pr),
ef AS (SELECT *, CASE WHEN init_asp = 0 THEN 0.0 ELSE future_asp / init_asp - 1 END AS r1,
              CASE WHEN pc = 0 THEN 0.0 ELSE dc / pc END AS r2, greatest(conv, 0.8) AS c FROM pr2),
ef2 AS (SELECT *, CASE WHEN r1 * r2 < 0 THEN r1 * r2 * (2 - c) ELSE r1 * r2 * c END AS e FROM ef),
ef3 AS (SELECT *, 1 + CASE WHEN e > 0.4 THEN 0.4 WHEN e < -0.4 THEN -0.4 ELSE e END AS elastic_factor FROM ef2),
ef4 AS (SELECT *, CASE WHEN is_elastic = 1 THEN {_r("elastic_factor * nor_fps", 2)} ELSE nor_fps END AS els_fps FROM ef3),
cpj AS (SELECT ef4.*, CAST({_r("coalesce(cap.lb, 0.25) * 100", 0)} AS INTEGER) AS lbp,
               CAST({_r("coalesce(cap.ub, 0.75) * 100", 0)} AS INTEGER) AS ubp
        FROM ef4 LEFT JOIN cap ON cap.country_code = ef4.country_code AND cap.sku_tier = ef4.sku_tier),
cl2 AS (SELECT *, list_sort(list_filter(list(nor_fps) OVER w, lambda v: v IS NOT NULL)) AS ln,
               list_sort(list_filter(list(els_fps) OVER w, lambda v: v IS NOT NULL)) AS le
        FROM cpj WINDOW w AS (PARTITION BY wh_code, sku, fdate_)),
cl3 AS (SELECT *, {_pct("ln", "lbp")} AS lb_nor, {_pct("ln", "ubp")} AS ub_nor, {_pct("le", "lbp")} AS lb_els,
               {_pct("le", "ubp")} AS ub_els FROM cl2),
cl4 AS (SELECT *, {_clamp("nor_fps", "lb_nor", "ub_nor")} AS corr_nor_fps,
               {_clamp("els_fps", "lb_els", "ub_els")} AS corr_els_fps FROM cl3),
rw AS (SELECT *, CASE WHEN dayofweek(date_) = dayofweek(fdate_) THEN rnk ELSE rnk + 30 END AS rnk2 FROM cl4),
rw2 AS (SELECT *, rank() OVER (PARTITION BY wh_code, sku, fdow ORDER BY rnk2) AS corr_rnk FROM rw),
st AS (SELECT *, {_r("(max(corr_rnk) OVER (PARTITION BY wh_code, sku, fdow) - corr_rnk + 1) / sum(corr_rnk) OVER (PARTITION BY wh_code, sku, fdow)", 4)} AS wt
       FROM rw2)"""

_RULE = {"start_date": _day, "end_date": _day, "rule_seq": _int}

_FINAL = f"""wf AS (SELECT country_code, category, sub_category, wh_code, sku, sku_tier, fdate_,
              {_r("sum(wt_avail * wt)", 4)} AS wt_avail, CAST({_r("avg(is_elastic)", 0)} AS INTEGER) AS is_elastic,
              {_r("sum((units_sold - units_liq) * init_asp * wt) / nullif(sum((units_sold - units_liq) * wt), 0)", 2)} AS asp,
              {_r("avg(promo_asp)", 2)} AS promo_asp, {_r("avg(bau_asp)", 2)} AS bau_asp,
              {_r("avg(future_asp)", 2)} AS future_asp, {_r("sum(nor_fps * wt)", 2)} AS init_nor_fps,
              {_r("sum(elastic_factor * wt)", 4)} AS elastic_factor, {_r("sum(corr_nor_fps * wt)", 2)} AS init_corr_fps,
              {_r("sum(corr_els_fps * wt)", 2)} AS fps
       FROM st GROUP BY country_code, category, sub_category, wh_code, sku, sku_tier, fdate_),
sgt AS (SELECT wh_code, sku, {_day("start_date")} AS start_date, {_day("end_date")} AS end_date,
               {_num("growth_factor")} AS growth_factor, {_int("rule_seq")} AS rule_seq FROM sku_growth),
{_expand("sgt", ["wh_code", "sku"], "growth_factor", "g1")},
cgt AS (SELECT * REPLACE (trim(wh_code) AS wh_code, trim(category) AS category) FROM
        {_sheet("category_growth", {"wh_code": None, "category": None, "growth_factor": _num} | _RULE)}),
{_expand("cgt", ["wh_code", "category"], "growth_factor", "g2")},
go AS (SELECT wf.* EXCLUDE (fps),
              {_r("wf.fps * coalesce(g1.growth_factor, 1.0) * coalesce(g2.growth_factor, 1.0)", 2)} AS fps,
              coalesce(g1.growth_factor, 1.0) AS gf1, coalesce(g2.growth_factor, 1.0) AS gf2
       FROM wf LEFT JOIN g1 ON g1.wh_code = wf.wh_code AND g1.sku = wf.sku AND g1.fdate_ = wf.fdate_
       LEFT JOIN g2 ON g2.wh_code = wf.wh_code AND g2.category = wf.category AND g2.fdate_ = wf.fdate_),
dmt AS {_sheet("demand_mapping", {"wh_code": None, "parent_sku": None, "child_sku": None, "demand_shift_perc": _num} | _RULE)},
{_expand("dmt", ["wh_code", "parent_sku", "child_sku"], "demand_shift_perc", "dme")},
mv AS (SELECT go.*, dme.child_sku, {_r("go.fps * dme.demand_shift_perc", 2)} AS moved
       FROM go JOIN dme ON dme.wh_code = go.wh_code AND dme.parent_sku = go.sku AND dme.fdate_ = go.fdate_
       WHERE dme.demand_shift_perc IS NOT NULL),
mt AS (SELECT wh_code, sku, fdate_, sum(moved) AS m FROM mv GROUP BY wh_code, sku, fdate_),
dtr AS (SELECT go.country_code, go.category, go.sub_category, go.wh_code, go.sku, go.sku_tier, go.fdate_, go.wt_avail,
               go.is_elastic, go.asp, go.promo_asp, go.bau_asp, go.future_asp, go.init_nor_fps, go.elastic_factor,
               go.init_corr_fps, {_r("go.fps - coalesce(mt.m, 0.0)", 2)} AS fps, go.sku AS source_sku
        FROM go LEFT JOIN mt ON mt.wh_code = go.wh_code AND mt.sku = go.sku AND mt.fdate_ = go.fdate_
        UNION ALL
        SELECT country_code, category, sub_category, wh_code, child_sku, sku_tier, fdate_, wt_avail, is_elastic, asp,
               promo_asp, bau_asp, future_asp, init_nor_fps, elastic_factor, init_corr_fps, moved, sku FROM mv)"""

_CHAIN = f"WITH {_UNITS}, {_FORECAST_BASE}, {_BASE_ROWS}, {_PARAMS}, {_CATEGORY_BASE}"
_WITH_STEPS = f"{_CHAIN}, {_FACTORS}, {_STEPS}"

CATEGORY_BASE_SQL = f"{_CHAIN} SELECT * FROM cb"
CATEGORY_AVAILABILITY_SQL = f"{_CHAIN}, {_FACTORS} SELECT * FROM ca"
WEEKDAY_PROFILE_SQL = f"{_CHAIN}, {_FACTORS} SELECT * FROM wp"
WEEKDAY_NORMALIZATION_SQL = f"{_CHAIN}, {_FACTORS} SELECT * FROM wn"
AVAILABILITY_UPLIFT_SQL = (f"{_WITH_STEPS} SELECT country_code, wh_code, sku, date_, sku_tier, wt_avail, init_fc, fc "
                           f"FROM up2")
BASELINE_DEMAND_SQL = f"{_WITH_STEPS} SELECT wh_code, sku, fdate_, date_, fc, tf, init_fps, nor_fps, init_asp FROM st"
PRICE_ELASTICITY_SQL = (f"{_WITH_STEPS} SELECT wh_code, sku, fdate_, date_, bau_asp, promo_asp, future_asp, "
                        f"is_elastic, dc, pc, elastic_factor, els_fps FROM st")
QUANTILE_CAPPING_SQL = (f"{_WITH_STEPS} SELECT wh_code, sku, fdate_, date_, lb_nor, ub_nor, corr_nor_fps, lb_els, "
                        f"ub_els, corr_els_fps FROM st")
RECENCY_WEIGHTS_FULL_SQL = f"{_WITH_STEPS} SELECT wh_code, sku, fdate_, date_, corr_rnk, wt FROM st"
FORECAST_STEPS_SQL = f"{_WITH_STEPS} SELECT {", ".join(STEP_COLUMNS)} FROM st"
LATEST_RUN_SQL = f"{_WITH_STEPS} SELECT wh_code, sku, fdate_, date_, corr_els_fps, wt FROM st"
WEIGHTED_FORECAST_SQL = f"{_WITH_STEPS}, {_FINAL} SELECT * FROM wf"
GROWTH_OVERRIDES_SQL = f"{_WITH_STEPS}, {_FINAL} SELECT * FROM go"
DEMAND_TRANSFER_SQL = f"{_WITH_STEPS}, {_FINAL} SELECT * FROM dtr"
FINAL_FORECAST_SQL = f"{_WITH_STEPS}, {_FINAL} SELECT * FROM dtr"

RULE_FORECAST_ACCURACY_SQL = f"""WITH fc AS (
  {DEMAND_TRANSFER_SQL.replace(_ASOF, "DATE '2024-12-29'")}
), {_UNITS}, {_BY_PROMO}, {_PARAMS}
SELECT f.country_code, f.wh_code, f.sku, f.fdate_, sub.sub_category, f.fps,
       CAST(coalesce(d.units_sold - d.units_liq, 0) AS BIGINT) AS units,
       f.fps - coalesce(d.units_sold - d.units_liq, 0) AS error
FROM (SELECT country_code, wh_code, sku, fdate_, sum(fps) AS fps FROM fc GROUP BY ALL) f
LEFT JOIN dsp d ON d.wh_code = f.wh_code AND d.date_ = f.fdate_ AND d.sku = f.sku
LEFT JOIN sub ON sub.country_code = f.country_code AND sub.sku = f.sku"""

REPLENISHMENT_NEED_SQL = f"""WITH fc AS ({DEMAND_TRANSFER_SQL}),
f AS (SELECT country_code, wh_code, sku, sum(fps) AS fps FROM fc GROUP BY ALL),
s AS (SELECT country_code, wh_code, sku, greatest(stock_net, 0) AS stock FROM stock_snapshots
      WHERE stock_net IS NOT NULL AND recorded_at - CASE country_code WHEN 'ae' THEN INTERVAL 0 HOUR
                                                                      WHEN 'sa' THEN INTERVAL 1 HOUR END < {_ASOF}
      QUALIFY row_number() OVER (PARTITION BY country_code, wh_code, sku ORDER BY recorded_at DESC, stock_net) = 1)
SELECT f.country_code, f.wh_code, f.sku, f.fps, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       CASE WHEN f.fps IS NOT NULL THEN greatest(f.fps - coalesce(s.stock, 0), 0) END AS need
FROM f LEFT JOIN s ON s.country_code = f.country_code AND s.wh_code = f.wh_code AND s.sku = f.sku"""

UNIT_RECONCILIATION_SQL = f"""WITH {_UNITS}, {_FORECAST_BASE},
ord AS (SELECT DISTINCT order_id, country_code, status, address_key,
               CAST(created_at + CASE country_code WHEN 'ae' THEN INTERVAL 4 HOUR ELSE INTERVAL 3 HOUR END AS DATE) AS date_
        FROM order_headers WHERE country_code IN ('ae', 'sa')),
un AS (SELECT DISTINCT i.item_nr, i.order_id, i.sku, i.cancel_reason_code, ord.country_code, ord.status, ord.date_
       FROM order_items i JOIN ord ON ord.order_id = i.order_id WHERE ord.date_ BETWEEN {_ASOF} - 120 AND {_ASOF} - 1)
SELECT country_code, date_,
       CASE WHEN status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN cancel_reason_code IS NOT NULL THEN 'cancelled'
            WHEN order_id NOT IN (SELECT order_id FROM pts) THEN 'no_location'
            WHEN order_id NOT IN (SELECT order_id FROM zoned) THEN 'outside_zones'
            WHEN date_ BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' THEN 'blackout'
            WHEN (order_id, sku) NOT IN (
                   SELECT (z.order_id, fb.sku) FROM zoned z JOIN fb ON fb.country_code = z.country_code
                     AND fb.wh_code = z.wh_code AND fb.date_ = CAST(z.local_ts AS DATE)) THEN 'no_stock'
            ELSE 'counted' END AS outcome, count(*) AS units
FROM un GROUP BY ALL"""
