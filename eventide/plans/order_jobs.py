"""Order jobs over ``regular_orders`` and ``vip_orders``: leaders, spend, tiers, merges and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import approx, keyed, rows, timeops
from eventide.session import run_dir
from eventide.sources.tables import load, utc_day_of_ts

ORDER_COLUMNS = ["order_id", "product_name", "price", "customer_name", "order_ts"]
TWO_TIER_SCHEMA = ("order_id bigint, tier string, product_name string, price int, customer_name string, "
                   "order_ts timestamp, actual_price double")

PRODUCT_PRICE_MAX_SQL = """
SELECT product_name,
       CASE WHEN price IS NOT NULL THEN order_id END AS order_id, price,
       CASE WHEN price IS NOT NULL THEN customer_name END AS customer_name,
       CASE WHEN price IS NOT NULL THEN order_ts END AS order_ts
FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY price DESC NULLS LAST, order_id) AS rn
      FROM regular_orders WHERE product_name IS NOT NULL)
WHERE rn = 1
"""

CUSTOMER_SPEND_TOTAL_SQL = """
SELECT customer_name, sum(price)::BIGINT AS total_price, count(*)::BIGINT AS orders
FROM regular_orders GROUP BY customer_name
"""

CUSTOMER_RUNNING_SPEND_SQL = """
SELECT order_id, customer_name, price,
       (sum(price) OVER (PARTITION BY customer_name ORDER BY order_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_price
FROM regular_orders WHERE customer_name IS NOT NULL
"""

DAILY_PRICE_LEADERS_SQL = """
SELECT day, product_name,
       CASE WHEN price IS NOT NULL THEN order_id END AS order_id, price,
       CASE WHEN price IS NOT NULL THEN customer_name END AS customer_name
FROM (SELECT *, order_ts::DATE AS day,
             row_number() OVER (PARTITION BY order_ts::DATE, product_name
                                ORDER BY price DESC NULLS LAST, order_id) AS rn
      FROM regular_orders WHERE product_name IS NOT NULL)
WHERE rn = 1
"""

PRODUCT_PRICE_LEADER_SQL = """
SELECT order_id, product_name, b.oid AS leader_order_id, b.p AS leader_price,
       b.c AS leader_customer_name
FROM (SELECT order_id, product_name,
             max(CASE WHEN price IS NOT NULL
                      THEN {'p': price, 't': -order_id, 'oid': order_id, 'c': customer_name} END)
               OVER (PARTITION BY product_name ORDER BY order_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
      FROM regular_orders WHERE product_name IS NOT NULL)
"""

TWO_TIER_ORDER_PRICING_SQL = """
SELECT order_id, 'regular' AS tier, product_name, price, customer_name, order_ts,
       price::DOUBLE * 0.8::DOUBLE AS actual_price
FROM regular_orders
UNION ALL
SELECT order_id, 'vip' AS tier, product_name, price, customer_name, order_ts,
       (price::DOUBLE * 0.8::DOUBLE) * 0.7::DOUBLE AS actual_price
FROM vip_orders
"""

VIP_SHARE_PER_PRODUCT_SQL = f"""
SELECT product_name, regular_revenue, vip_revenue,
       CASE WHEN regular_revenue + vip_revenue <> 0
            THEN vip_revenue / (regular_revenue + vip_revenue) END AS vip_share
FROM (SELECT product_name,
             coalesce(sum(CASE WHEN tier = 'regular' THEN actual_price END), 0.0) AS regular_revenue,
             coalesce(sum(CASE WHEN tier = 'vip' THEN actual_price END), 0.0) AS vip_revenue
      FROM ({TWO_TIER_ORDER_PRICING_SQL}) WHERE product_name IS NOT NULL GROUP BY product_name)
"""

MERGED_ORDER_STREAM_SQL = """
SELECT order_id, product_name, price, customer_name, order_ts FROM regular_orders
UNION ALL
SELECT order_id, product_name, price, customer_name, order_ts FROM vip_orders
"""

VALID_ORDER_PROJECTION_SQL = """
SELECT order_id, product_name AS product, price AS amount, customer_name AS customer
FROM regular_orders
WHERE product_name IS NOT NULL AND price IS NOT NULL AND customer_name IS NOT NULL
"""

SPLIT_ORDERS_BY_PRICE_BAND_SQL = """
SELECT order_id, price,
       CASE WHEN price IS NULL THEN 'unpriced' WHEN price < 100 THEN 'low'
            WHEN price < 1000 THEN 'mid' ELSE 'high' END AS branch
FROM regular_orders
"""

APPROX_DISTINCT_CUSTOMERS_SQL = """
SELECT product_name, count(DISTINCT customer_name)::BIGINT AS customers
FROM (SELECT product_name, customer_name FROM regular_orders
      UNION ALL SELECT product_name, customer_name FROM vip_orders)
WHERE product_name IS NOT NULL GROUP BY product_name
"""


SLIDING_ORDER_REVENUE_SQL = """
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS orders,
       sum(price)::BIGINT AS revenue
FROM (SELECT price, time_bucket(INTERVAL 15 MINUTE, order_ts) - k * INTERVAL 15 MINUTE AS ws
      FROM regular_orders, range(4) AS t(k))
GROUP BY ws
"""


def price_bands() -> dict:
    """Price bands of the split job, in order: the first that holds takes the row."""
    return {
        "unpriced": F.col("price").isNull(),
        "low": F.col("price") < 100,
        "mid": F.col("price") < 1000,
        "high": F.col("price") >= 1000,
    }


def regular(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "regular_orders")


def vip(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "vip_orders")


def product_price_max(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the whole order with the highest price; the smallest order_id wins a tie."""
    orders = regular(spark, root).where(F.col("product_name").isNotNull())
    return keyed.keyed_max_by(orders, "product_name", "price", "order_id",
                              ["price", "customer_name", "order_ts"])


def customer_spend_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of prices and number of orders per customer (null customers form one group)."""
    return (regular(spark, root).groupBy("customer_name")
            .agg(F.sum("price").cast("long").alias("total_price"), F.count(F.lit(1)).alias("orders")))


def customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """For every order, the customer's cumulative spend so far in order_id order."""
    orders = regular(spark, root).where(F.col("customer_name").isNotNull())
    out = keyed.running_sum(orders, "customer_name", F.col("price").cast("long"), ["order_id"], "running_price")
    return out.select("order_id", "customer_name", "price", "running_price")


def daily_price_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and product, the highest-priced order, the earliest winning a tie."""
    orders = regular(spark, root).where(F.col("product_name").isNotNull()).withColumn("day", utc_day_of_ts("order_ts"))
    best = keyed.keyed_max_by(orders, ["day", "product_name"], "price", "order_id", ["price", "customer_name"])
    return best.select("day", "product_name", "order_id", "price", "customer_name")


def price_leaders(orders: DataFrame, bucket_width: int = keyed.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """For every order, the highest-priced order of its product so far, in order_id order."""
    kept = orders.where(F.col("product_name").isNotNull())
    out = keyed.running_max_by(kept, "product_name", "price", "order_id", ["price", "customer_name"],
                               "leader_", True, bucket_width)
    return out.select("order_id", "product_name", "leader_order_id", "leader_price", "leader_customer_name")


def product_price_leader_table(spark: SparkSession, root: str) -> DataFrame:
    """Running price leader per product over the stored table."""
    return price_leaders(regular(spark, root))


def two_tier(regular_orders: DataFrame, vip_orders: DataFrame) -> DataFrame:
    """Both order streams merged, regular orders at 80 percent, VIP orders at 80 then 70 percent."""
    def tier(name, factors):
        def f(df):
            priced = rows.apply_discount(df, "price", factors)
            return priced.select("order_id", F.lit(name).alias("tier"), "product_name", "price",
                                 "customer_name", "order_ts", "actual_price")
        return f

    return rows.co_map(regular_orders, vip_orders, tier("regular", rows.REGULAR_FACTORS),
                       tier("vip", rows.VIP_FACTORS))


def two_tier_order_pricing_table(spark: SparkSession, root: str) -> DataFrame:
    return two_tier(regular(spark, root), vip(spark, root))


def vip_share_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product, revenue after discounts from each tier and the VIP share of it."""
    priced = two_tier(regular(spark, root), vip(spark, root)).where(F.col("product_name").isNotNull())
    sums = priced.groupBy("product_name").agg(
        F.coalesce(F.sum(F.when(F.col("tier") == "regular", F.col("actual_price"))), F.lit(0.0)).alias("regular_revenue"),
        F.coalesce(F.sum(F.when(F.col("tier") == "vip", F.col("actual_price"))), F.lit(0.0)).alias("vip_revenue"))
    total = F.col("regular_revenue") + F.col("vip_revenue")
    return sums.withColumn("vip_share", F.when(total != 0, F.col("vip_revenue") / total))


def merged_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """All rows of both order tables, duplicates kept."""
    return rows.merge_streams(regular(spark, root).select(*ORDER_COLUMNS), vip(spark, root).select(*ORDER_COLUMNS))


def valid_order_projection(spark: SparkSession, root: str) -> DataFrame:
    """Complete orders only, with renamed columns."""
    kept = rows.require_present(regular(spark, root), "product_name", "price", "customer_name")
    return rows.project(kept, order_id="order_id", product="product_name", amount="price", customer="customer_name")


def split_orders_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    """Each order tagged with its price band and written to the band's own folder, then read back.

    One pass writes all bands: the band column drives ``partitionBy``, so every band lands in its
    own ``branch=<band>`` folder.
    """
    out = run_dir(spark, "price-bands")
    tagged = regular(spark, root).select("order_id", "price", rows.branch_column(price_bands()).alias("branch"))
    tagged.write.mode("overwrite").partitionBy("branch").parquet(out)
    return spark.read.parquet(out).select("order_id", "price", "branch")


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per product over both order tables."""
    both = rows.merge_streams(regular(spark, root).select("product_name", "customer_name"),
                              vip(spark, root).select("product_name", "customer_name"))
    return approx.distinct_count(both, "product_name", "customer_name", "customers")


def sliding_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue in one-hour event-time windows sliding every fifteen minutes."""
    out = timeops.window_agg(regular(spark, root), [], "order_ts", "1 hour",
                             [F.count(F.lit(1)).alias("orders"), F.sum("price").cast("long").alias("revenue")],
                             "15 minutes")
    return out.select("window_start", "window_end", "orders", "revenue")
