"""Hospital vitals jobs: patient summaries, peaks, missing days, ward fever
counts and a validated load.

Readings are de-duplicated by ``reading_id``; second readings of a patient
and day are real and all count. ``reading_date`` text is accepted only as a
real ``yyyy-MM-dd`` day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import avg_gap_days, iso_date
from eventlens.operators.cadence import date_islands, missing_dates
from eventlens.operators.quality import split_tagged, tag_failures
from eventlens.operators.status import risk_level, threshold_count
from eventlens.plans import feeds
from eventlens.plans.output import job_dir
from eventlens.sources import write_table

FEVER_F = 100.4
LOW_OXYGEN = 95
# Plausible ranges of each measure, ends included (NULL is allowed).
VITAL_RANGES = {
    "temperature": (90, 110),
    "pulse": (20, 250),
    "bp": (50, 260),
    "oxygen": (50, 100),
}


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rd = feeds.readings(spark, data_dir)
    return rd.filter(F.col("reading_day").isNotNull())


def patient_vitals_summary(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Per patient: first/latest day, fever spikes, mean gap, peak pulse, risk.

    Risk comes from the latest reading only (greatest day, then reading_id),
    taken with ``max_by`` inside the same single aggregate. Written as a table.
    """
    base = job_dir(spark, "patient_vitals_summary", out_dir)
    rd = valid_readings(spark, data_dir)
    latest = F.max_by(F.struct("temperature", "oxygen"), F.struct("reading_day", "reading_id"))
    summary = (rd.groupBy("patient_id")
                 .agg(F.min("reading_day").alias("first_reading_date"),
                      F.max("reading_day").alias("latest_reading_date"),
                      threshold_count("temperature", FEVER_F).alias("spike_count"),
                      F.count(F.lit(1)).alias("_n"),
                      F.max("pulse").alias("max_pulse"),
                      latest.alias("_last"))
                 .select("patient_id", "first_reading_date", "latest_reading_date",
                         "spike_count",
                         avg_gap_days("first_reading_date", "latest_reading_date", "_n")
                         .alias("avg_days_gap"),
                         "max_pulse",
                         risk_level("_last.temperature", "_last.oxygen", FEVER_F, LOW_OXYGEN)
                         .alias("risk_level")))
    return write_table(summary, f"{base}/summary", keys=["patient_id"])


def peak_pulse_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest pulse per patient and the earliest day it was reached."""
    rd = valid_readings(spark, data_dir).filter(F.col("pulse").isNotNull())
    peak = F.max(F.struct(F.col("pulse"), F.negative(F.unix_date("reading_day")).alias("nd")))
    return (rd.groupBy("patient_id").agg(peak.alias("_p"))
              .select("patient_id", F.col("_p.pulse").alias("max_pulse"),
                      F.date_from_unix_date(F.negative("_p.nd")).alias("peak_date")))


def patient_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day without a reading between each patient's first and last reading."""
    return missing_dates(valid_readings(spark, data_dir), "patient_id", "reading_day",
                         "missing_date")


def ward_daily_fever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and day: readings, patients, and patients with a fever spike."""
    rd = valid_readings(spark, data_dir)
    fever = F.when(F.col("temperature") > F.lit(FEVER_F), F.col("patient_id"))
    return (rd.groupBy("ward", F.col("reading_day"))
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.countDistinct("patient_id").alias("patients"),
                   F.countDistinct(fever).alias("fever_patients")))


def ward_fever_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward, each run of consecutive days with at least one fever patient.

    Fever days are reduced to distinct (ward, day) pairs first, so a ward's
    window sees at most one row per day.
    """
    fever_days = (valid_readings(spark, data_dir)
                  .filter(F.col("temperature") > F.lit(FEVER_F))
                  .select("ward", "reading_day"))
    return date_islands(fever_days, "ward", "reading_day", "streak_from", "streak_to",
                        "streak_days")


def vital_checks() -> list[tuple[str, Column]]:
    checks = [("reading_date_valid", iso_date("reading_date").isNotNull())]
    for measure, (lo, hi) in VITAL_RANGES.items():
        c = F.col(measure)
        checks.append((f"{measure}_in_range", c.isNull() | c.between(lo, hi)))
    return checks


def vitals_validated_load(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Readings with a valid day and plausible measures; others quarantined
    with the first failed check."""
    base = job_dir(spark, "vitals_validated_load", out_dir)
    raw = feeds.unique_by(feeds.feed(spark, data_dir, "vital_readings"), "reading_id")
    with feeds.cached(tag_failures(raw, vital_checks(), "failed_check")) as tagged:
        valid, bad = split_tagged(tagged, "failed_check")
        write_table(bad, f"{base}/quarantine")
        clean = valid.select("reading_id", "patient_id",
                             iso_date("reading_date").alias("reading_date"),
                             "temperature", "pulse", "bp", "oxygen", "ward")
        return write_table(clean, f"{base}/clean", keys=["patient_id"])


PATIENT_VITALS_SPARK_SQL = """
WITH r AS (
  SELECT * FROM (
    SELECT *, CASE WHEN btrim(reading_date, :white_space) RLIKE :date_pattern
                   THEN try_to_date(btrim(reading_date, :white_space), 'yyyy-MM-dd') END AS d
    FROM (SELECT DISTINCT * FROM vital_readings))
  WHERE d IS NOT NULL)
SELECT patient_id, MIN(d) AS first_reading_date, MAX(d) AS latest_reading_date,
       count_if(temperature > :fever) AS spike_count,
       try_divide(CAST(datediff(MAX(d), MIN(d)) AS DOUBLE), CAST(COUNT(*) - 1 AS DOUBLE))
         AS avg_days_gap,
       MAX(pulse) AS max_pulse,
       CASE WHEN max_by(temperature, struct(d, reading_id)) > :fever THEN 'High Risk'
            WHEN max_by(oxygen, struct(d, reading_id)) < :low_oxygen THEN 'Medium Risk'
            ELSE 'Normal' END AS risk_level
FROM r GROUP BY patient_id
"""


def sql_patient_vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient summary as one SQL statement with named thresholds."""
    from eventlens.functions.columns import ISO_DATE_PATTERN, WHITE_SPACE

    feeds.feed(spark, data_dir, "vital_readings").createOrReplaceTempView("vital_readings")
    return spark.sql(PATIENT_VITALS_SPARK_SQL,
                     args={"date_pattern": ISO_DATE_PATTERN, "white_space": WHITE_SPACE, "fever": FEVER_F,
                           "low_oxygen": LOW_OXYGEN})


# Reference results in DuckDB SQL over the raw tables, used by the tests.

_READINGS = """(SELECT *, CASE WHEN regexp_full_match(trim(reading_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(trim(reading_date), '%Y-%m-%d')::DATE END AS d
               FROM (SELECT DISTINCT ON (reading_id) * FROM vital_readings))"""

PATIENT_VITALS_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM {_READINGS} WHERE d IS NOT NULL),
last AS (SELECT patient_id, temperature, oxygen FROM (
           SELECT *, row_number() OVER (PARTITION BY patient_id
                                        ORDER BY d DESC, reading_id DESC) AS rn FROM r)
         WHERE rn = 1),
agg AS (SELECT patient_id, MIN(d) AS f, MAX(d) AS l,
               COUNT(*) FILTER (WHERE temperature > 100.4) AS spikes, COUNT(*) AS n,
               MAX(pulse) AS max_pulse FROM r GROUP BY 1)
SELECT agg.patient_id, f AS first_reading_date, l AS latest_reading_date,
       CAST(spikes AS BIGINT) AS spike_count,
       CASE WHEN n > 1 THEN (l - f)::DOUBLE / (n - 1) END AS avg_days_gap, max_pulse,
       CASE WHEN last.temperature > 100.4 THEN 'High Risk'
            WHEN last.oxygen < 95 THEN 'Medium Risk' ELSE 'Normal' END AS risk_level
FROM agg JOIN last USING (patient_id)
"""

PEAK_PULSE_WITH_DATE_SQL = f"""
WITH r AS (SELECT * FROM {_READINGS} WHERE d IS NOT NULL AND pulse IS NOT NULL),
m AS (SELECT patient_id, MAX(pulse) AS max_pulse FROM r GROUP BY 1)
SELECT m.patient_id, m.max_pulse, MIN(r.d) AS peak_date
FROM m JOIN r ON r.patient_id = m.patient_id AND r.pulse = m.max_pulse GROUP BY 1, 2
"""

PATIENT_MISSING_DAYS_SQL = f"""
WITH r AS (SELECT DISTINCT patient_id, d FROM {_READINGS} WHERE d IS NOT NULL),
span AS (SELECT patient_id, MIN(d) AS lo, MAX(d) AS hi FROM r GROUP BY 1),
cal AS (SELECT patient_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT cal.patient_id, cal.day AS missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.patient_id = cal.patient_id AND r.d = cal.day)
"""

WARD_DAILY_FEVER_SQL = f"""
SELECT ward, d AS reading_day, CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS patients,
       CAST(COUNT(DISTINCT patient_id) FILTER (WHERE temperature > 100.4) AS BIGINT)
         AS fever_patients
FROM {_READINGS} WHERE d IS NOT NULL GROUP BY 1, 2
"""

VITALS_VALIDATED_LOAD_SQL = f"""
SELECT reading_id, patient_id, d AS reading_date, temperature, pulse, bp, oxygen, ward
FROM {_READINGS}
WHERE d IS NOT NULL
  AND (temperature IS NULL OR temperature BETWEEN 90 AND 110)
  AND (pulse IS NULL OR pulse BETWEEN 20 AND 250)
  AND (bp IS NULL OR bp BETWEEN 50 AND 260)
  AND (oxygen IS NULL OR oxygen BETWEEN 50 AND 100)
"""

WARD_FEVER_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT ward, d FROM {_READINGS} WHERE d IS NOT NULL AND temperature > 100.4),
g AS (SELECT ward, d, d - CAST(row_number() OVER (PARTITION BY ward ORDER BY d) AS INTEGER) AS grp
      FROM d)
SELECT ward, MIN(d) AS streak_from, MAX(d) AS streak_to, CAST(COUNT(*) AS BIGINT) AS streak_days
FROM g GROUP BY ward, grp
"""
