"""Ad-hoc SQL over the warehouse through named views.

Every stored table of a warehouse is registered as a temporary view under its own
name, so analysts query it with ``spark.sql``; Catalyst prunes columns and pushes
filters into the Parquet scans behind the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changehouse.operators.history import dimension_changes
from changehouse.plans.batch import DIMENSIONS, backfill
from changehouse.plans.dimensions import messages, store_history
from changehouse.plans.gold import gold_sales
from changehouse.plans.warehouse import Warehouse
from changehouse.specs import ENTITIES, PRODUCTS

# Product versions opened per landing month, and how many of them are still current.
VERSIONS_PER_MONTH = """
SELECT d.calendar_year,
       d.month_number,
       d.month_name,
       count(*) AS versions_opened,
       sum(CASE WHEN p.is_current THEN 1 ELSE 0 END) AS still_current
FROM dim_product p
JOIN dim_date d ON d.full_date_alternate_key = date_sub(p.effective_date, 1)
GROUP BY d.calendar_year, d.month_number, d.month_name
"""

# The versions of a dimension that count on a day.
_AS_OF = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}_at(day DATE) RETURNS TABLE ({columns})
RETURN SELECT * FROM {name} v
       WHERE v.effective_date <= {name}_at.day AND (v.expiration_date IS NULL OR v.expiration_date > {name}_at.day)
"""


def register_views(warehouse: Warehouse) -> list[str]:
    """Register the warehouse tables as temporary views; returns the view names.

    Each dimension also gets a table function, ``dim_product_at(day)`` and
    ``dim_customer_at(day)``, that gives its versions as of a day named in the query.
    """
    spark = warehouse.spark
    views = {f"silver_{e.table}": warehouse.read_silver(e) for e in ENTITIES if warehouse.table(f"silver/{e.table}").exists()}
    views |= {e.dimension: warehouse.dimension(e).read() for e in DIMENSIONS}
    views |= {name: warehouse.table(name).read() for name in ("dim_date", "dim_level")}
    views["gold_sales"] = gold_sales(warehouse).keyed()
    views = {name: rows for name, rows in views.items() if rows is not None}
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    for entity in DIMENSIONS:
        if entity.dimension in views:
            spark.sql(_AS_OF.format(name=entity.dimension, columns=views[entity.dimension].schema.toDDL()))
    return list(views)


def warehouse_sql(spark: SparkSession, base_dir: str, query: str = VERSIONS_PER_MONTH) -> DataFrame:
    """Build the warehouse from the landed feed, register its views and run ``query``."""
    wh = Warehouse.fresh(spark, "warehouse_sql")
    backfill(wh, messages(spark, base_dir), gold=True)
    register_views(wh)
    return spark.sql(query)


# Stock on every day: what versions add when they open and take away when they expire,
# summed over the calendar.
STOCK_BY_DAY = """
WITH moves AS (
    SELECT effective_date AS day, 1 AS products, quantity_in_stock AS units, quantity_in_stock * price AS value FROM dim_product
    UNION ALL
    SELECT expiration_date, -1, -quantity_in_stock, -quantity_in_stock * price FROM dim_product WHERE expiration_date IS NOT NULL
), daily AS (
    SELECT day, sum(products) AS products, coalesce(sum(units), 0) AS units, coalesce(sum(value), 0) AS value FROM moves GROUP BY day
), calendar AS (
    SELECT explode(sequence(min(day), max(day))) AS day FROM daily
)
SELECT day,
       coalesce(sum(products) OVER w, 0) AS products,
       coalesce(sum(units) OVER w, 0) AS units,
       CAST(coalesce(sum(value) OVER w, 0) AS DECIMAL(38, 2)) AS stock_value
FROM calendar LEFT JOIN daily USING (day)
WINDOW w AS (ORDER BY day)
"""


def stock_value_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, units and value in stock on every day, from the first version to the last change."""
    wh = Warehouse.fresh(spark, "stock_value_daily")
    store_history(wh, dimension_changes(messages(spark, base_dir), PRODUCTS, distinct=False), PRODUCTS)
    register_views(wh)
    return spark.sql(STOCK_BY_DAY)
