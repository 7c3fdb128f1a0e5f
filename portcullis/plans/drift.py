"""Drift, experiment and fairness jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import drift as DR
from portcullis.plans.load import events, shared_events, table, with_events_sql

DRIFT_COLUMNS = ("ts", "access_result", "door_held_open_time")


def drift_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return DR.drift_metrics(shared_events(spark, base_dir, DRIFT_COLUMNS))


def drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return DR.drift_alerts(DR.drift_metrics(shared_events(spark, base_dir, DRIFT_COLUMNS)))


_MONITORED_SQL = """
v AS (SELECT 'door_held_open_time' AS column_name,
             CASE WHEN ts < TIMESTAMPTZ '2025-02-20 00:00:00+00' THEN 'base' ELSE 'live' END AS period,
             door_held_open_time AS v FROM events WHERE door_held_open_time IS NOT NULL
      UNION ALL
      SELECT 'hour', CASE WHEN ts < TIMESTAMPTZ '2025-02-20 00:00:00+00' THEN 'base' ELSE 'live' END,
             CAST(hour(ts) AS DOUBLE) FROM events),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM v WHERE period = 'base' GROUP BY 1),
b AS (SELECT v.column_name, v.period,
             CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / (hi - lo) * 10), 9) END AS bin
      FROM v JOIN r USING (column_name) WHERE v BETWEEN lo AND hi),
bins AS (SELECT column_name, unnest(range(0, 10)) AS bin FROM r),
c AS (SELECT bins.column_name, bins.bin,
             count(b.bin) FILTER (WHERE b.period = 'base') AS nb, count(b.bin) FILTER (WHERE b.period = 'live') AS nl
      FROM bins LEFT JOIN b ON b.column_name = bins.column_name AND b.bin = bins.bin GROUP BY 1, 2),
s AS (SELECT column_name,
             CASE WHEN nb = 0 THEN 1e-6 ELSE nb / sum(nb) OVER (PARTITION BY column_name) END AS sb,
             CASE WHEN nl = 0 THEN 1e-6 ELSE nl / sum(nl) OVER (PARTITION BY column_name) END AS sl FROM c),
p AS (SELECT column_name, sum((sl - sb) * ln(sl / sb)) AS psi FROM s GROUP BY 1),
cv AS (SELECT column_name, v, count(*) FILTER (WHERE period = 'base') AS cb,
              count(*) FILTER (WHERE period = 'live') AS cl FROM v GROUP BY 1, 2),
cdf AS (SELECT column_name, v,
               abs(sum(cb) OVER w / sum(cb) OVER (PARTITION BY column_name)
                   - sum(cl) OVER w / sum(cl) OVER (PARTITION BY column_name)) AS gap,
               lead(v) OVER (PARTITION BY column_name ORDER BY v) AS next_v
        FROM cv WINDOW w AS (PARTITION BY column_name ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT column_name, max(gap) AS ks, coalesce(sum(gap * (next_v - v)), 0.0) AS wasserstein FROM cdf GROUP BY 1),
m AS (SELECT p.column_name, p.psi, k.ks, k.wasserstein FROM p JOIN k USING (column_name))
"""

DRIFT_METRICS_SQL = with_events_sql(f"WITH {_MONITORED_SQL} SELECT * FROM m")

DRIFT_ALERTS_SQL = with_events_sql(f"""WITH {_MONITORED_SQL}
SELECT column_name, metric, value FROM m UNPIVOT (value FOR metric IN (psi, ks, wasserstein)) WHERE value > 0.1
""")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return DR.feature_drift(events(spark, base_dir))


FEATURE_DRIFT_SQL = with_events_sql("""
WITH l AS (
  SELECT CASE WHEN ts < TIMESTAMPTZ '2025-02-20 00:00:00+00' THEN 'base' ELSE 'live' END AS period, f.feature, f.x
  FROM events, LATERAL (VALUES ('hour', CAST(hour(ts) AS DOUBLE)),
                               ('is_after_hours', CAST(NOT (hour(ts) BETWEEN 9 AND 17) AS DOUBLE)),
                               ('access_denied', CAST(access_result = 'Denied' AS DOUBLE)),
                               ('door_held_open_time', door_held_open_time)) f(feature, x)
  WHERE f.x IS NOT NULL),
s AS (SELECT feature, avg(x) FILTER (WHERE period = 'base') AS base_mean,
             stddev_pop(x) FILTER (WHERE period = 'base') AS base_sd,
             avg(x) FILTER (WHERE period = 'live') AS live_mean FROM l GROUP BY 1)
SELECT feature, base_mean, base_sd, live_mean, score, score > 3 AS drifted FROM (
  SELECT *, CASE WHEN base_sd = 0 THEN CASE WHEN live_mean = base_mean THEN 0.0 ELSE 'inf'::DOUBLE END
                 ELSE abs(live_mean - base_mean) / base_sd END AS score FROM s)
""")


def ab_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return DR.ab_assignment(table(spark, base_dir, "people"))


AB_ASSIGNMENT_SQL = """
SELECT person_id, bucket, CASE WHEN bucket < 0.5 THEN 'control' ELSE 'treatment' END AS variant
FROM (SELECT DISTINCT upper(trim(person_id)) AS person_id FROM people) p,
     LATERAL (SELECT ('0x' || substr(md5(p.person_id), 1, 13))::BIGINT / 4503599627370496.0 AS bucket)
"""


def ab_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return DR.ab_evaluation(table(spark, base_dir, "people"), events(spark, base_dir))


def fairness_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return DR.fairness_metrics(table(spark, base_dir, "incident_tickets"), table(spark, base_dir, "people"))


FAIRNESS_METRICS_SQL = """
WITH lp AS (SELECT upper(trim(person_id)) AS person_id, department,
                   row_number() OVER (PARTITION BY upper(trim(person_id)) ORDER BY updated_at DESC) AS v FROM people),
     t AS (SELECT coalesce(upper(substr(trim(lp.department), 1, 1)) || lower(substr(trim(lp.department), 2)), 'Unknown') AS grp,
                  resolution_type = 'true_positive' AS y_true, threat_score >= 50 AS y_pred
           FROM incident_tickets i LEFT JOIN lp ON lp.person_id = upper(trim(i.person_id)) AND lp.v = 1
           WHERE resolution_type IS NOT NULL),
     g AS (SELECT grp AS "group", count(*) AS n, avg(CAST(y_pred = y_true AS DOUBLE)) AS accuracy,
                  avg(CAST(y_pred AS DOUBLE)) AS selection_rate FROM t GROUP BY 1),
     a AS (SELECT '__all__' AS "group", count(*) AS n, avg(CAST(y_pred = y_true AS DOUBLE)) AS accuracy,
                  avg(CAST(y_pred AS DOUBLE)) AS selection_rate FROM t),
     gap AS (SELECT max(accuracy) - min(accuracy) AS accuracy_gap,
                    max(selection_rate) - min(selection_rate) AS selection_gap FROM g)
SELECT u.*, gap.accuracy_gap, gap.selection_gap FROM (SELECT * FROM g UNION ALL SELECT * FROM a) u, gap
"""


def model_version_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return DR.model_version_regression(table(spark, base_dir, "model_predictions"))


MODEL_VERSION_REGRESSION_SQL = r"""
WITH p AS (SELECT trim(model_name) AS model_name, trim(model_version) AS model_version, score >= 0.5 AS predicted, label FROM model_predictions
           WHERE score IS NOT NULL AND label IS NOT NULL AND regexp_full_match(trim(model_version), '[0-9]+(\.[0-9]+)*')),
m AS (SELECT model_name, model_version, count(*) AS predictions, avg((predicted = label)::INT) AS accuracy,
             coalesce(count(*) FILTER (predicted AND label) / nullif(count(*) FILTER (predicted), 0), 0.0) AS precision,
             coalesce(count(*) FILTER (predicted AND label) / nullif(count(*) FILTER (label), 0), 0.0) AS recall
      FROM p GROUP BY 1, 2)
SELECT *, lag(model_version) OVER w AS previous_version,
       coalesce(accuracy < lag(accuracy) OVER w OR precision < lag(precision) OVER w OR recall < lag(recall) OVER w, false) AS regressed
FROM m WINDOW w AS (PARTITION BY model_name ORDER BY list_transform(string_split(model_version, '.'), lambda x: x::HUGEINT))
"""
