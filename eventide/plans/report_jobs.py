"""Reports over several tables: daily product sales, the fleet's day, car logbooks and visits to New York."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.operators import rows, timeops, visits
from eventide.plans import order_jobs
from eventide.plans.geo_jobs import _CELL, _INSIDE, TRIP_DISTANCE_KM_SQL
from eventide.session import run_dir
from eventide.sources.tables import load, utc_day_of_ms, utc_day_of_ts, written

HOUR_MS = 3_600_000

DAILY_PRODUCT_SALES_SQL = """
WITH o AS (SELECT DISTINCT 'regular' AS tier, * FROM regular_orders UNION ALL SELECT DISTINCT 'vip', * FROM vip_orders),
     p AS (SELECT *, lower(regexp_replace(trim(product_name, ' '), ' +', ' ', 'g')) AS product,
                  price * 0.8::DOUBLE * CASE tier WHEN 'vip' THEN 0.7::DOUBLE ELSE 1 END AS paid FROM o)
SELECT order_ts::DATE AS day, product, count(*)::BIGINT AS orders, count_if(tier = 'vip')::BIGINT AS orders_vip,
       sum(paid) AS revenue, count(DISTINCT customer_name)::BIGINT AS customers
FROM p WHERE price IS NOT NULL AND product <> '' GROUP BY ALL
"""

FLEET_DAILY_REPORT_SQL = f"""
WITH r AS (SELECT car_id, epoch_ms(ts_ms)::DATE AS day, count(*) AS readings, sum(speed) FILTER (speed BETWEEN 0 AND 100) / 3600::DOUBLE AS km,
                  max(speed) FILTER (speed BETWEEN 0 AND 100) AS top_speed
           FROM (SELECT * FROM car_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)
           WHERE car_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL),
     p AS (SELECT car_id, epoch_ms(ts_ms)::DATE AS day, count(*) AS fixes, count_if({_INSIDE.format(lon='lon', lat='lat')}) AS fixes_in_nyc
           FROM (SELECT * FROM car_positions QUALIFY row_number() OVER (PARTITION BY point_id) = 1)
           WHERE car_id IS NOT NULL GROUP BY ALL),
     t AS (SELECT car_id, pickup_ts::DATE AS day, count(*) AS trips, sum(km) AS trip_km
           FROM (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1)
           LEFT JOIN (SELECT trip_id, any_value(distance_km_corrected) AS km FROM ({TRIP_DISTANCE_KM_SQL}) GROUP BY trip_id) USING (trip_id)
           WHERE car_id IS NOT NULL GROUP BY ALL)
SELECT car_id, day, coalesce(readings, 0)::BIGINT AS readings, coalesce(km, 0) AS km, top_speed, coalesce(fixes, 0)::BIGINT AS fixes,
       coalesce(fixes_in_nyc, 0)::BIGINT AS fixes_in_nyc, coalesce(trips, 0)::BIGINT AS trips, coalesce(trip_km, 0) AS trip_km
FROM r FULL JOIN p USING (car_id, day) FULL JOIN t USING (car_id, day)
"""

DRIVE_LOGBOOK_SQL = f"""
WITH r AS (SELECT * FROM car_readings WHERE ts_ms IS NOT NULL QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
     g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) > 300000, false) AS new FROM r),
     s AS (SELECT *, count_if(new) OVER (PARTITION BY car_id ORDER BY ts_ms) AS drive FROM g),
     d AS (SELECT car_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*)::BIGINT AS readings,
                  coalesce(sum(speed) FILTER (speed BETWEEN 0 AND 100), 0) / 3600::DOUBLE AS km,
                  max(speed) FILTER (speed BETWEEN 0 AND 100) AS top_speed FROM s GROUP BY car_id, drive),
     c AS (SELECT car_id, start_ms, {_CELL.format(lon='lon', lat='lat')} AS cell, row_number() OVER (PARTITION BY car_id, start_ms ORDER BY ts_ms, point_id) AS a,
                  row_number() OVER (PARTITION BY car_id, start_ms ORDER BY ts_ms DESC, point_id DESC) AS z
           FROM d JOIN car_positions p USING (car_id) WHERE ts_ms BETWEEN start_ms AND end_ms AND {_INSIDE.format(lon='lon', lat='lat')})
SELECT d.*, f.cell AS first_cell, l.cell AS last_cell
FROM d LEFT JOIN c f ON f.car_id = d.car_id AND f.start_ms = d.start_ms AND f.a = 1
       LEFT JOIN c l ON l.car_id = d.car_id AND l.start_ms = d.start_ms AND l.z = 1
"""

GEOFENCE_VISITS_SQL = f"""
WITH f AS (SELECT DISTINCT car_id, ts_ms, point_id, {_INSIDE.format(lon='lon', lat='lat')} AS inside FROM car_positions
           WHERE car_id IS NOT NULL AND lower(lon::VARCHAR) <> 'nan' AND lower(lat::VARCHAR) <> 'nan'),
     n AS (SELECT *, lead(inside) OVER w AS next_inside FROM f WINDOW w AS (PARTITION BY car_id ORDER BY ts_ms, point_id)),
     s AS (SELECT *, last_value(CASE WHEN inside = next_inside THEN inside END IGNORE NULLS) OVER
                     (PARTITION BY car_id ORDER BY ts_ms, point_id ROWS UNBOUNDED PRECEDING) AS within FROM n),
     c AS (SELECT *, within IS DISTINCT FROM lag(within) OVER (PARTITION BY car_id ORDER BY ts_ms, point_id) AS turn FROM s),
     g AS (SELECT *, count_if(turn) OVER (PARTITION BY car_id ORDER BY ts_ms, point_id) AS spell FROM c WHERE within IS NOT NULL),
     v AS (SELECT car_id, spell, within, min(ts_ms) AS enter_ms, count_if(inside)::BIGINT AS fixes, count_if(NOT inside)::BIGINT AS strays
           FROM g GROUP BY car_id, spell, within),
     l AS (SELECT *, lead(enter_ms) OVER (PARTITION BY car_id ORDER BY spell) AS leave_ms FROM v)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY spell)::INTEGER AS visit, enter_ms, leave_ms, fixes, strays FROM l WHERE within
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT * FROM regular_orders UNION ALL SELECT * FROM vip_orders),
     b AS (SELECT DISTINCT customer_name, order_ts::DATE AS day, lower(regexp_replace(trim(product_name, ' '), ' +', ' ', 'g')) AS product
           FROM o WHERE customer_name IS NOT NULL AND trim(product_name, ' ') <> ''),
     each AS (SELECT product, count(*) AS n FROM b GROUP BY product),
     total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_name, day FROM b)),
     pairs AS (SELECT x.product AS product_a, y.product AS product_b, count(*)::BIGINT AS baskets
               FROM b x JOIN b y ON x.customer_name = y.customer_name AND x.day = y.day AND x.product < y.product GROUP BY ALL)
SELECT product_a, product_b, baskets, a.n::BIGINT AS baskets_a, z.n::BIGINT AS baskets_b,
       (baskets * (SELECT n FROM total))::DOUBLE / (a.n * z.n)::DOUBLE AS lift
FROM pairs JOIN each a ON a.product = product_a JOIN each z ON z.product = product_b
"""


def product_key(name: str) -> Column:
    """A product's name in lower case, without outer spaces and with single inner ones."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def sales_by_day(orders: DataFrame, quarantine: str) -> DataFrame:
    """Orders, revenue and customers per day and product of tier-priced ``orders``.

    Redelivered orders count once. Orders without a price or a product go to the new folder ``quarantine``.
    """
    orders = orders.withColumn("product", product_key("product_name"))
    # Copies of an order are equal, so each side can drop its own.
    complete = F.col("price").isNotNull() & F.coalesce(F.col("product") != "", F.lit(False))
    orders.where(~complete).dropDuplicates(["tier", "order_id"]).drop("product").write.parquet(quarantine)
    sold = orders.where(complete).dropDuplicates(["tier", "order_id"])
    return sold.groupBy(utc_day_of_ts("order_ts").alias("day"), "product").agg(
        F.count("*").alias("orders"), F.count_if(F.col("tier") == "vip").alias("orders_vip"), F.sum("actual_price").alias("revenue"),
        F.count_distinct("customer_name").alias("customers"))


def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per product over both order streams; incomplete orders go to a quarantine table."""
    orders = order_jobs.two_tier(order_jobs.regular(spark, root), order_jobs.vip(spark, root))
    return sales_by_day(orders, f"{run_dir(spark, 'daily-sales')}/quarantine")


def valid_speed() -> Column:
    """The speed of a reading, null where it can't be right."""
    return F.when(F.col("speed").between(0, 100), F.col("speed"))


def fleet_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per car and UTC day from telemetry, GPS fixes and trips.

    Each table is first reduced to a row per car and day, so only those meet.
    """
    ms_day = utc_day_of_ms("ts_ms").alias("day")
    readings = load(spark, root, "car_readings").where("car_id IS NOT NULL AND ts_ms IS NOT NULL").dropDuplicates(["reading_id"]).groupBy(
        "car_id", ms_day).agg(F.count("*").alias("readings"), (F.sum(valid_speed()) / 3600.0).alias("km"), F.max(valid_speed()).alias("top_speed"))
    fixes = load(spark, root, "car_positions").where("car_id IS NOT NULL").dropDuplicates(["point_id"]).groupBy(
        "car_id", ms_day).agg(F.count("*").alias("fixes"), F.count_if(geo.inside("lon", "lat")).alias("fixes_in_nyc"))
    trips = load(spark, root, "trips").where("car_id IS NOT NULL").dropDuplicates(["trip_id"]).groupBy(
        "car_id", utc_day_of_ts("pickup_ts").alias("day")).agg(
        F.count("*").alias("trips"), F.sum(geo.distance_km("lon1", "lat1", "lon2", "lat2", True)).alias("trip_km"))
    days = readings.unionByName(fixes, allowMissingColumns=True).unionByName(trips, allowMissingColumns=True)
    measures = [c for c in days.columns if c not in ("car_id", "day")]
    # At most one row per table and day has each value.
    return days.groupBy("car_id", "day").agg(*[F.max(c).alias(c) for c in measures]).fillna(0, [c for c in measures if c != "top_speed"])


def drive_logbook(spark: SparkSession, root: str) -> DataFrame:
    """Each car's drives with start, end, kilometres and top speed, and the first and last grid cell by GPS."""
    readings = rows.without_copies(load(spark, root, "car_readings").select("reading_id", "car_id", "ts_ms", "speed"), "reading_id")
    drives = timeops.sessions(readings, "car_id", "ts_ms", 300_000, sums={"driven": valid_speed()}, tops={"top_speed": valid_speed()})
    drives = drives.select("car_id", F.col("first_ts").alias("start_ms"), F.col("last_ts").alias("end_ms"), "readings",
                           (F.coalesce("driven", F.lit(0)) / 3600.0).alias("km"), "top_speed")
    drives = written(drives, f"{run_dir(spark, 'logbook')}/drives")
    # Drives and fixes meet per car and hour, so a busy car is spread over many tasks.
    hour = lambda ms: F.floor(F.col(ms) / HOUR_MS)
    spans = drives.select("car_id", "start_ms", "end_ms", F.explode(F.sequence(hour("start_ms"), hour("end_ms"))).alias("hour"))
    fixes = load(spark, root, "car_positions").where(F.col("car_id").isNotNull() & geo.inside("lon", "lat")).select(
        "car_id", "ts_ms", "point_id", geo.cell("lon", "lat").alias("cell"), hour("ts_ms").alias("hour"))
    place = F.struct("ts_ms", "point_id", "cell")
    cells = fixes.join(spans.hint("merge"), ["car_id", "hour"]).where("ts_ms BETWEEN start_ms AND end_ms").groupBy("car_id", "start_ms").agg(
        F.min(place)["cell"].alias("first_cell"), F.max(place)["cell"].alias("last_cell"))
    return drives.join(cells, ["car_id", "start_ms"], "left").select(*drives.columns, "first_cell", "last_cell")


def geofence_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every car's visits to New York, in which a single stray fix changes nothing."""
    fixes = load(spark, root, "car_positions").where(F.col("car_id").isNotNull() & geo.usable("lon", "lat")).dropDuplicates(["point_id"])
    return visits.visits(fixes, "car_id", "ts_ms", "point_id", geo.inside("lon", "lat"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that customers buy on the same day, with how much more often than chance.

    A basket is a customer's distinct products of a day. Equal baskets are counted first, so each kind of
    basket gives its pairs once however many customers bought it. ``lift`` is 1 for products bought independently.
    """
    orders = order_jobs.regular(spark, root).unionByName(order_jobs.vip(spark, root)).withColumn("product", product_key("product_name"))
    kinds = (orders.where("customer_name IS NOT NULL AND product <> ''").groupBy("customer_name", utc_day_of_ts("order_ts").alias("day"))
             .agg(F.sort_array(F.collect_set("product")).alias("products")).groupBy("products").agg(F.count("*").alias("n")))
    kinds = written(kinds, f"{run_dir(spark, 'baskets')}/kinds")
    each = kinds.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    firsts = kinds.select("products", "n", F.posexplode("products").alias("at", "product_a"))
    rest = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(rest).alias("product_b"), "n").groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(each.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}")
    share = F.col("baskets").cast("double") * kinds.select(F.sum("n")).scalar()
    return pairs.withColumn("lift", share / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", "lift")
