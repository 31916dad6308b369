"""Station readings: extreme temperatures per station in Fahrenheit.

Readings are tenths of a degree Celsius.  The conversion and rounding run in
decimal arithmetic on the per-station extreme, after the grouped min/max, so
only one value per station is converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.measures import fahrenheit_from_tenths
from spendscope.functions.parsing import read_day_key
from spendscope.sources.files import read_table
from spendscope.sources.schemas import READING, bind_schema


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_schema(read_table(spark, data_dir, "station_readings"), READING)


def min_temperature_by_station(readings: DataFrame) -> DataFrame:
    """Lowest reading of any measure type per station, in Fahrenheit."""
    return readings.groupBy("stationID").agg(
        fahrenheit_from_tenths(F.min("temperature")).alias("minT")
    )


def run_min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest reading per station over all measure types, ascending."""
    return min_temperature_by_station(_readings(spark, data_dir)).orderBy("minT", "stationID")


def _of_type(readings: DataFrame, measure: str) -> DataFrame:
    return readings.where(F.col("measure_type").isNotNull() & (F.upper(F.trim("measure_type")) == measure))


def run_min_tmin_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest daily-minimum reading per station."""
    kept = _of_type(_readings(spark, data_dir), "TMIN")
    return kept.groupBy("stationID").agg(
        fahrenheit_from_tenths(F.min("temperature")).alias("minT"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def run_max_tmax_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest daily-maximum reading per station."""
    kept = _of_type(_readings(spark, data_dir), "TMAX")
    return kept.groupBy("stationID").agg(
        fahrenheit_from_tenths(F.max("temperature")).alias("maxT"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Unbroken stretches of days between a station's first and last reading of a measure that have none.

    Readings without a value, a measure or a valid date don't count; measures
    are trimmed and upper-cased.  Each series is put in order by its distinct
    days, which are few however many readings a station has.
    """
    day, measure = read_day_key(F.col("date").cast("string")), F.upper(F.trim("measure_type"))
    days = readings.where("temperature is not null and not isnan(temperature)").select(
        "stationID", measure.alias("measure_type"), day.alias("day")
    ).dropna(subset=["measure_type", "day"]).distinct()
    following = F.lead("day").over(Window.partitionBy("stationID", "measure_type").orderBy("day"))
    return days.withColumn("next", following).where(F.datediff("next", "day") > 1).select(
        "stationID", "measure_type", F.date_add("day", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
        (F.datediff("next", "day") - 1).alias("n_days"),
    )


def run_station_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station lacks readings of a measure, as stretches."""
    return reading_gaps(_readings(spark, data_dir))


# Reference SQL (DuckDB over station_readings) stating what the jobs return.
def _fahrenheit_sql(agg: str) -> str:
    return f"CAST(round(CAST({agg}(temperature) AS DECIMAL(24,6)) * 0.18 + 32, 2) AS DOUBLE)"


MIN_TEMPERATURE_BY_STATION_SQL = (
    f"SELECT stationID, {_fahrenheit_sql('min')} AS minT FROM station_readings GROUP BY stationID"
)
MIN_TMIN_BY_STATION_SQL = f"""
SELECT stationID, {_fahrenheit_sql('min')} AS minT, count(*) AS n_readings
FROM station_readings WHERE upper(trim(measure_type)) = 'TMIN' GROUP BY stationID
"""
MAX_TMAX_BY_STATION_SQL = f"""
SELECT stationID, {_fahrenheit_sql('max')} AS maxT, count(*) AS n_readings
FROM station_readings WHERE upper(trim(measure_type)) = 'TMAX' GROUP BY stationID
"""
STATION_READING_GAPS_SQL = """
WITH days AS (
    SELECT DISTINCT stationID, upper(trim(measure_type)) AS measure_type,
           CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM station_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND measure_type IS NOT NULL
), following AS (
    SELECT *, lead(day) OVER (PARTITION BY stationID, measure_type ORDER BY day) AS next FROM days WHERE day IS NOT NULL
)
SELECT stationID, measure_type, day + 1 AS gap_start, next - 1 AS gap_end, CAST(next - day - 1 AS INTEGER) AS n_days
FROM following WHERE next - day > 1
"""
