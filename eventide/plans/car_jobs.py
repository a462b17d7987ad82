"""Telemetry jobs over ``car_readings`` (and ``car_positions`` for the joins)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.operators import approx, joins, keyed, segmented, timeops
from eventide.sources.tables import load, utc_day_of_ms

CAR_ODOMETER_SQL = """
SELECT reading_id, car_id, speed,
       coalesce(sum(speed) OVER (PARTITION BY car_id ORDER BY reading_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DOUBLE / 3.6::DOUBLE
         AS odometer_m
FROM car_readings
"""

CAR_SPEED_REDUCE_SQL = """
SELECT car_id, count(*)::BIGINT AS readings, count(speed)::BIGINT AS speeds, min(speed) AS min_speed,
       max(speed) AS max_speed, sum(speed)::BIGINT AS sum_speed
FROM car_readings GROUP BY car_id
"""

TRIP_START_READING_SQL = """
SELECT t.trip_id, t.car_id, t.pickup_ts, r.reading_id, r.ts_ms AS reading_ts_ms, r.speed, r.distance
FROM trips t ASOF LEFT JOIN (
    SELECT * FROM car_readings WHERE ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_id, ts_ms ORDER BY reading_id DESC) = 1
) r ON t.car_id = r.car_id AND epoch_ms(t.pickup_ts) >= r.ts_ms
"""

SPEED_BAND_COUNTS_SQL = """
SELECT car_id, (floor(speed / 10) * 10)::INTEGER AS band, count(*)::BIGINT AS readings
FROM car_readings GROUP BY ALL
"""

CAR_DAILY_DISTANCE_SQL = """
SELECT car_id, epoch_ms(ts_ms)::DATE AS day, sum(speed)::DOUBLE / 3600::DOUBLE AS km, count(*)::BIGINT AS readings
FROM car_readings WHERE ts_ms IS NOT NULL AND speed IS NOT NULL GROUP BY ALL
"""

READINGS_QUARANTINE_SQL = """
SELECT reading_id, car_id, reason IS NULL AS good, reason FROM (
  SELECT reading_id, car_id,
         CASE WHEN ts_ms IS NULL THEN 'no_time'
              WHEN speed IS NULL THEN 'no_speed'
              WHEN speed < 0 OR speed > 100 OR speed % 5 <> 0 THEN 'bad_speed'
              WHEN distance IS NULL OR (lower(distance::VARCHAR) = 'nan') OR distance < 0 THEN 'bad_distance' END AS reason
  FROM car_readings)
"""

GATEWAY_WATERMARK_SQL = """
SELECT gateway, max(ts_ms) AS max_ts_ms, min(max(ts_ms)) OVER () AS combined_ms
FROM car_readings GROUP BY gateway
"""

_LATE = """
SELECT reading_id, car_id, gateway, ts_ms, max_prev_ts, max_prev_ts - ts_ms AS lateness_ms FROM (
  SELECT *, max(ts_ms) OVER (ORDER BY reading_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prev_ts
  FROM car_readings WHERE ts_ms IS NOT NULL)
WHERE max_prev_ts > ts_ms
"""
LATE_READINGS_SQL = _LATE

GATEWAY_LATE_REPORT_SQL = f"""
SELECT a.gateway, a.readings, coalesce(l.late_readings, 0)::BIGINT AS late_readings, l.max_lateness_ms
FROM (SELECT gateway, count(*)::BIGINT AS readings FROM car_readings GROUP BY gateway) a
LEFT JOIN (SELECT gateway, count(*)::BIGINT AS late_readings, max(lateness_ms) AS max_lateness_ms
           FROM ({_LATE}) GROUP BY gateway) l USING (gateway)
"""

TUMBLING_SPEED_STATS_SQL = """
SELECT car_id, epoch_ms((ts_ms // 60000) * 60000) AS window_start, count(*)::BIGINT AS readings,
       avg(speed) AS avg_speed, max(speed) AS max_speed
FROM car_readings WHERE ts_ms IS NOT NULL GROUP BY ALL
"""

CAR_DRIVE_SESSIONS_SQL = """
WITH g AS (
  SELECT car_id, ts_ms,
         CASE WHEN lag(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) IS NULL
                OR ts_ms - lag(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) > 300000 THEN 1 ELSE 0 END AS s
  FROM car_readings WHERE ts_ms IS NOT NULL),
h AS (SELECT *, sum(s) OVER (PARTITION BY car_id ORDER BY ts_ms, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT car_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*)::BIGINT AS readings
FROM h GROUP BY car_id, sid
"""

CAR_IDLE_GAPS_SQL = """
SELECT car_id, ts_ms AS gap_start_ms, nxt AS gap_end_ms, nxt - ts_ms AS gap_ms FROM (
  SELECT car_id, ts_ms, lead(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) AS nxt
  FROM (SELECT DISTINCT car_id, ts_ms FROM car_readings WHERE ts_ms IS NOT NULL))
WHERE nxt - ts_ms > 60000
"""

READINGS_TIME_ORDERED_SQL = """
SELECT row_number() OVER (ORDER BY ts_ms NULLS LAST, reading_id)::BIGINT AS position,
       reading_id, car_id, speed, ts_ms
FROM car_readings
"""

TRAILING_MINUTE_SPEED_SQL = """
SELECT reading_id, car_id, ts_ms, count(*) OVER w AS readings_1m, avg(speed) OVER w AS avg_speed_1m
FROM car_readings WHERE ts_ms IS NOT NULL
WINDOW w AS (PARTITION BY car_id ORDER BY ts_ms RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW)
"""

TRAILING_TOP_SPEED_SQL = """
SELECT reading_id, car_id, ts_ms, b.rid AS top_reading_id, b.s AS top_speed FROM (
  SELECT reading_id, car_id, ts_ms,
         max(CASE WHEN speed IS NOT NULL THEN {'s': speed, 't': -reading_id, 'rid': reading_id} END)
           OVER (PARTITION BY car_id ORDER BY ts_ms RANGE BETWEEN 9999 PRECEDING AND CURRENT ROW) AS b
  FROM car_readings WHERE ts_ms IS NOT NULL)
"""

READING_POSITION_JOIN_SQL = """
SELECT r.reading_id, p.point_id, r.car_id, r.ts_ms AS reading_ts_ms, p.ts_ms AS point_ts_ms, r.speed, p.lon, p.lat
FROM car_readings r JOIN car_positions p
  ON r.car_id = p.car_id AND abs(p.ts_ms - r.ts_ms) <= 1000
WHERE r.ts_ms IS NOT NULL
"""

NYC_SPEED_BY_CAR_SQL = """
SELECT car_id, count(*)::BIGINT AS readings_in_nyc, avg(speed) AS avg_speed FROM (
  SELECT DISTINCT r.reading_id, r.car_id, r.speed
  FROM car_readings r JOIN car_positions p
    ON r.car_id = p.car_id AND abs(p.ts_ms - r.ts_ms) <= 1000
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND NOT (lower(p.lon::VARCHAR) = 'nan') AND NOT (lower(p.lat::VARCHAR) = 'nan')
    AND p.lon::DOUBLE >= -74.05::DOUBLE AND p.lon::DOUBLE <= -73.7::DOUBLE
    AND p.lat::DOUBLE >= 40.5::DOUBLE AND p.lat::DOUBLE <= 41.0::DOUBLE)
GROUP BY car_id
"""

TELEMETRY_STREAM_INGEST_SQL = """
SELECT reading_id, car_id, speed, distance, ts_ms, gateway, epoch_ms(ts_ms) AS event_ts FROM car_readings
"""

DEDUP_READINGS_STREAM_SQL = """
SELECT DISTINCT reading_id, car_id, speed, distance, ts_ms, gateway FROM car_readings
"""

# Distance trigger, stated as a recursive walk over each car's readings in order.
DISTANCE_TRIGGER_FIRINGS_SQL = """
WITH RECURSIVE n AS (
  SELECT car_id, reading_id, distance,
         row_number() OVER (PARTITION BY car_id ORDER BY reading_id) AS rn
  FROM car_readings WHERE distance IS NOT NULL),
walk AS (
  SELECT car_id, rn, reading_id, distance, distance AS anchor, distance AS prev_anchor, false AS fired
  FROM n WHERE rn = 1
  UNION ALL
  SELECT n.car_id, n.rn, n.reading_id, n.distance,
         CASE WHEN n.distance - w.anchor > 50 THEN n.distance ELSE w.anchor END,
         w.anchor, n.distance - w.anchor > 50
  FROM walk w JOIN n ON n.car_id = w.car_id AND n.rn = w.rn + 1)
SELECT reading_id, car_id, distance, prev_anchor AS anchor FROM walk WHERE fired
"""


def readings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "car_readings")


def car_odometer(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative metres per car, speed / 3.6 per reading, in reading_id order."""
    out = keyed.odometer(readings(spark, root), "car_id", "speed", "reading_id")
    return out.select("reading_id", "car_id", "speed", F.coalesce("odometer_m", F.lit(0.0)).alias("odometer_m"))


SPEED_STATE_SCHEMA = "car_id int, readings long, speeds long, min_speed int, max_speed int, sum_speed long"


def lift_speeds(pdf: pd.DataFrame) -> pd.DataFrame:
    """State rows of the speed reduce: one per reading."""
    speed = pdf["speed"].astype("Int64")
    return pd.DataFrame({"car_id": pdf["car_id"], "readings": 1, "speeds": speed.notna().astype("int64"),
                         "min_speed": speed, "max_speed": speed, "sum_speed": speed})


def combine_speeds(pdf: pd.DataFrame) -> pd.DataFrame:
    """Associative, commutative merge of speed states per car."""
    g = pdf.groupby("car_id", sort=False)
    out = pd.DataFrame({
        "readings": g["readings"].sum(), "speeds": g["speeds"].sum(),
        "min_speed": g["min_speed"].min(), "max_speed": g["max_speed"].max(),
        "sum_speed": g["sum_speed"].sum(min_count=1)}).reset_index()
    for c in ("min_speed", "max_speed"):
        out[c] = out[c].astype("Int32")
    out["sum_speed"] = out["sum_speed"].astype("Int64")
    return out


def car_speed_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per car, a user-supplied reduce over its readings: count, lowest, highest and summed speed."""
    return keyed.keyed_reduce(readings(spark, root).select("car_id", "speed"), "car_id", lift_speeds,
                              combine_speeds, SPEED_STATE_SCHEMA)


def speed_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per car and user-computed speed band of 10 km/h."""
    band = (F.floor(F.col("speed") / F.lit(10)) * F.lit(10)).cast("int")
    banded = keyed.key_by(readings(spark, root), "band", band)
    return banded.groupBy("car_id", "band").agg(F.count(F.lit(1)).alias("readings"))


def car_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres per car and UTC day, each reading one second at its speed."""
    r = readings(spark, root).where(F.col("ts_ms").isNotNull() & F.col("speed").isNotNull())
    return (r.withColumn("day", utc_day_of_ms("ts_ms")).groupBy("car_id", "day")
            .agg((F.sum("speed") / F.lit(3600.0)).alias("km"), F.count(F.lit(1)).alias("readings")))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of speed per car."""
    return approx.quantiles(readings(spark, root), "car_id", "speed", [0.5, 0.95], ["p50", "p95"])


def reading_checks() -> dict:
    """Validation rules of telemetry readings, in order; the first failure names the reason."""
    return {
        "no_time": F.col("ts_ms").isNull(),
        "no_speed": F.col("speed").isNull(),
        "bad_speed": (F.col("speed") < 0) | (F.col("speed") > 100) | (F.col("speed") % 5 != 0),
        "bad_distance": F.col("distance").isNull() | F.isnan("distance") | (F.col("distance") < 0),
    }


def validate_readings(df: DataFrame) -> DataFrame:
    """Adds ``reason`` (the first failed check, null for a good reading) and ``good``."""
    reason = None
    for name, cond in reading_checks().items():
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return df.withColumn("reason", reason).withColumn("good", F.col("reason").isNull())


def gateway_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Newest event time per gateway and the combined watermark, the minimum across gateways."""
    return timeops.source_watermarks(readings(spark, root), "gateway", "ts_ms")


def late_table(df: DataFrame, bucket_width: int = keyed.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return timeops.late_rows(df, "ts_ms", "reading_id", 0, bucket_width=bucket_width)


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings older than a reading that arrived before them, with the lateness."""
    late = late_table(readings(spark, root))
    return late.select("reading_id", "car_id", "gateway", "ts_ms", "max_prev_ts", "lateness_ms")


def gateway_late_report(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway: all readings, late readings and the largest lateness."""
    r = readings(spark, root)
    late = late_table(r).groupBy("gateway").agg(F.count(F.lit(1)).alias("late_readings"),
                                                 F.max("lateness_ms").alias("max_lateness_ms"))
    total = r.groupBy("gateway").agg(F.count(F.lit(1)).alias("readings"))
    return (total.join(late, "gateway", "left")
            .select("gateway", "readings", F.coalesce("late_readings", F.lit(0)).cast("long").alias("late_readings"),
                    "max_lateness_ms"))


def tumbling_speed_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per car and one-minute event-time window: readings, average and top speed."""
    r = timeops.with_event_time(readings(spark, root).where(F.col("ts_ms").isNotNull()), "ts_ms")
    out = timeops.window_agg(r, ["car_id"], "event_ts", "1 minute",
                             [F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"),
                              F.max("speed").alias("max_speed")])
    return out.drop("window_end")


def car_drive_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per car split at gaps of more than five minutes."""
    s = timeops.sessions(readings(spark, root), "car_id", "ts_ms", 300_000)
    return s.select("car_id", F.col("first_ts").alias("first_ts_ms"), F.col("last_ts").alias("last_ts_ms"), "readings")


def car_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Spells of more than a minute without a reading, per car."""
    g = timeops.idle_gaps(readings(spark, root), "car_id", "ts_ms", 60_000)
    return g.select("car_id", F.col("gap_start").alias("gap_start_ms"), F.col("gap_end").alias("gap_end_ms"),
                    F.col("gap").alias("gap_ms"))


def readings_time_ordered(spark: SparkSession, root: str) -> DataFrame:
    """All readings by event time (nulls last), then reading_id, with a 1-based position."""
    r = readings(spark, root).select("reading_id", "car_id", "speed", "ts_ms")
    out = timeops.sort_positions(r, [F.col("ts_ms").asc_nulls_last(), F.col("reading_id").asc()])
    return out.select("position", "reading_id", "car_id", "speed", "ts_ms")


def trailing_minute_speed(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the car's reading count and average speed over the preceding minute."""
    out = timeops.trailing_frame(readings(spark, root), "car_id", "ts_ms", 60_000,
                                 {"readings_1m": F.count(F.lit(1)), "avg_speed_1m": F.avg("speed")})
    return out.select("reading_id", "car_id", "ts_ms", "readings_1m", "avg_speed_1m")


def trailing_top(df: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Per reading, the fastest reading of its car in the ten seconds of event time up to it."""
    best = F.max(F.when(F.col("speed").isNotNull(),
                        F.struct(F.col("speed").alias("s"), (-F.col("reading_id")).alias("t"),
                                 F.col("reading_id").alias("rid"))))
    out = timeops.trailing_frame(df, "car_id", "ts_ms", 9_999, {"_best": best}, bucket_width)
    return out.select("reading_id", "car_id", "ts_ms", F.col("_best.rid").alias("top_reading_id"),
                      F.col("_best.s").alias("top_speed"))


def trailing_top_speed(spark: SparkSession, root: str) -> DataFrame:
    return trailing_top(readings(spark, root))


def distance_trigger_firings(spark: SparkSession, root: str) -> DataFrame:
    """Readings at which the reported distance grew by more than 50 m since the last firing.

    Segmented and verified (``operators.segmented``), so a car with a large share of the readings
    is spread over many tasks; equal to the ordered scan ``triggers.distance_firings``.
    """
    return segmented.segmented_firings(readings(spark, root))


def car_top_speed_table(spark: SparkSession, root: str, horizon: int = 10) -> DataFrame:
    """The top-speed window over the stored readings (horizon in milliseconds), without a per-car task."""
    return segmented.segmented_top_speed(readings(spark, root), horizon)


def paired_with_positions(r: DataFrame, p: DataFrame) -> DataFrame:
    """Readings paired with the same car's position fixes within one second."""
    pairs = joins.band_join(r.where(F.col("ts_ms").isNotNull()).withColumnRenamed("ts_ms", "reading_ts_ms"),
                            p.withColumnRenamed("car_id", "p_car_id").withColumnRenamed("ts_ms", "point_ts_ms"),
                            "car_id", "p_car_id", "reading_ts_ms", "point_ts_ms", 1000)
    return pairs.select("reading_id", "point_id", "car_id", "reading_ts_ms", "point_ts_ms", "speed", "lon", "lat")


def reading_position_join_table(spark: SparkSession, root: str) -> DataFrame:
    return paired_with_positions(readings(spark, root), load(spark, root, "car_positions"))


def nyc_speed_by_car(spark: SparkSession, root: str) -> DataFrame:
    """Per car, the readings taken inside New York (a fix within a second is inside) and their speed."""
    inside = load(spark, root, "car_positions").where(geo.inside("lon", "lat"))
    pairs = paired_with_positions(readings(spark, root), inside)
    once = pairs.groupBy("reading_id", "car_id").agg(F.first("speed").alias("speed"))
    return once.groupBy("car_id").agg(F.count(F.lit(1)).alias("readings_in_nyc"), F.avg("speed").alias("avg_speed"))


def gateway_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway: readings, the share that arrived late, and the median and 95th percentile of
    their lateness in milliseconds, the figures that size a stream's watermark delay per source.

    Lateness as in ``late_readings`` (delay 0); the percentiles are approximate (rank error at most
    one in ten thousand) and null for a gateway without late readings.
    """
    r = readings(spark, root)
    late = late_table(r).groupBy("gateway").agg(
        F.count(F.lit(1)).alias("late_readings"),
        F.percentile_approx("lateness_ms", [0.5, 0.95], 10_000).alias("_q"))
    total = r.groupBy("gateway").agg(F.count(F.lit(1)).alias("readings"))
    out = total.join(late, "gateway", "left")
    late_n = F.coalesce("late_readings", F.lit(0)).cast("long")
    return out.select("gateway", "readings", late_n.alias("late_readings"),
                      (late_n / F.col("readings")).alias("late_share"),
                      F.col("_q")[0].cast("long").alias("p50_lateness_ms"),
                      F.col("_q")[1].cast("long").alias("p95_lateness_ms"))


def trip_start_reading(spark: SparkSession, root: str, bucket_ms: int = 3_600_000) -> DataFrame:
    """For every trip, its car's latest reading at or before the pickup: speed and odometer at the start.

    An as-of join as a running maximum: trips and readings form one timeline per car, cut into buckets
    of ``bucket_ms``, and the latest reading so far is carried along. So a car with very many readings
    is spread over tasks, and a reading counts however old it is. Trips without one keep their row.
    """
    reading = F.struct(F.col("ts_ms").alias("reading_ts_ms"), "reading_id", "speed", "distance")
    seen = readings(spark, root).where(F.col("ts_ms").isNotNull()).select(
        "car_id", F.col("ts_ms").alias("at"), F.lit(0).alias("is_trip"), reading.alias("reading"))
    trips = load(spark, root, "trips").select(
        "car_id", F.unix_millis("pickup_ts").alias("at"), F.lit(1).alias("is_trip"), "trip_id", "pickup_ts")
    timeline = seen.unionByName(trips, allowMissingColumns=True)
    latest = keyed.running_agg(timeline, "car_id", ["at", "is_trip"], F.col("reading"), "max", "latest", bucket_ms)
    return latest.where("is_trip = 1").select("trip_id", "car_id", "pickup_ts", "latest.reading_id",
                                              "latest.reading_ts_ms", "latest.speed", "latest.distance")
