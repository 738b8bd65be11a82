"""Declared schemas of the input tables.

Inputs are read with these schemas instead of inferring them, so a changed
export fails loudly rather than silently changing types.
"""

from pyspark.sql import types as T

S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.TimestampNTZType(), T.DateType())


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _schema(("order_id", L), ("order_nr", S), ("country_code", S), ("created_at", TS),
                        ("status", S), ("address_key", S))
ORDER_ITEMS = _schema(("order_id", L), ("item_nr", S), ("sku", S), ("price", D), ("misc", S),
                      ("cancel_reason_code", S))
ADDRESSES = _schema(("address_code", S), ("address_version", L), ("lat", D), ("lng", D))
STOCK_SNAPSHOTS = _schema(("country_code", S), ("wh_code", S), ("sku", S), ("partner_id", L),
                          ("recorded_at", TS), ("date_", DT), ("stock_net", L), ("offer_price", D))
DELIVERY_POLYGONS = _schema(("wh_code", S), ("polygon", S), ("is_beta", I))
PROMOTIONS = _schema(("country_code", S), ("promo_code", S), ("is_active", I), ("is_vendor_funded", I))
CATEGORY_MAPPING = _schema(("country_code", S), ("sku", S), ("category", S))
ZONE_SALES = _schema(("platform", S), ("wh_id", S), ("geo_id", S), ("order_created_ts", TS), ("order_id", S))
WAREHOUSE_ZONES = _schema(("wh_id", S), ("geo_id", S), ("geo_type", S))
INVENTORY_SNAPSHOTS = _schema(("platform", S), ("wh_id", S), ("product_id", S), ("available_qty", D))
DAILY_SALES_TEXT = _schema(("date", S), ("store", I), ("item", I), ("sales", D))

# Planners' parameter sheets: every column is text and is cast on load.
SKU_GROWTH = _schema(("wh_code", S), ("sku", S), ("start_date", S), ("end_date", S), ("growth_factor", S),
                     ("rule_seq", S))
CATEGORY_GROWTH = _schema(("wh_code", S), ("category", S), ("start_date", S), ("end_date", S),
                          ("growth_factor", S), ("rule_seq", S))
DEMAND_MAPPING = _schema(("wh_code", S), ("parent_sku", S), ("child_sku", S), ("demand_shift_perc", S),
                         ("start_date", S), ("end_date", S), ("rule_seq", S))
EQUATIONS = _schema(("country_code", S), ("sku_tier", S), ("x6", S), ("x5", S), ("x4", S), ("x3", S),
                    ("x2", S), ("x", S), ("a", S))
CAPPINGS = _schema(("country_code", S), ("sku_tier", S), ("ub", S), ("lb", S))

# All lines of the planners' sheets in one table; each sheet fills its own columns.
PLANNER_SHEETS = _schema(("sheet", S), ("line", L), ("country_code", S), ("sku_tier", S), ("x6", S), ("x5", S),
                         ("x4", S), ("x3", S), ("x2", S), ("x", S), ("a", S), ("ub", S), ("lb", S), ("wh_code", S),
                         ("category", S), ("start_date", S), ("end_date", S), ("growth_factor", S), ("rule_seq", S),
                         ("parent_sku", S), ("child_sku", S), ("demand_shift_perc", S))
# Typed lookup tables of the rule-based forecast.
PAIR_PARAMETERS = _schema(("country_code", S), ("wh_code", S), ("sku", S), ("weights", D), ("final_price", D),
                          ("conv", D), ("weekday_demand_change", D), ("weekday_price_change", D),
                          ("weekend_demand_change", D), ("weekend_price_change", D))
PROMO_PRICES = _schema(("country_code", S), ("wh_code", S), ("sku", S), ("dt", DT), ("sale_promo_price", D),
                       ("promo_price", D))
PRODUCT_CATEGORIES = _schema(("id_product_category", L), ("sku", S), ("id_category", L), ("is_active", I),
                             ("country_code", S), ("en_name", S), ("id_category_parent", L), ("parent_name", S))

TABLES = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "addresses": ADDRESSES,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "delivery_polygons": DELIVERY_POLYGONS,
    "promotions": PROMOTIONS,
    "category_mapping": CATEGORY_MAPPING,
    "zone_sales": ZONE_SALES,
    "warehouse_zones": WAREHOUSE_ZONES,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "daily_sales": DAILY_SALES_TEXT,
    "sku_growth": SKU_GROWTH,
    "planner_sheets": PLANNER_SHEETS,
    "pair_parameters": PAIR_PARAMETERS,
    "promo_prices": PROMO_PRICES,
    "product_categories": PRODUCT_CATEGORIES,
}
