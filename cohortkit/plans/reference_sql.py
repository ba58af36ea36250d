"""Reference SQL (DuckDB dialect, raw tables as views by name) for jobs whose
result plain SQL can state.  Tests run each next to its Spark job and compare
the rows.  Shared pieces are composed from the cohort definitions below."""

from __future__ import annotations


def hours(start: str, end: str) -> str:
    """Whole hours from start to end, floored."""
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 3600000000) AS BIGINT)"


ICU_COHORT = f"""
SELECT s.subject_id, s.stay_id AS visit_id, s.hadm_id, s.intime AS admit_ts, s.outtime AS disch_ts, s.los,
       p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
       CASE WHEN CAST(p.dod AS TIMESTAMP) BETWEEN s.intime AND s.outtime THEN 1 ELSE 0 END AS label
FROM icustays s JOIN patients p ON p.subject_id = s.subject_id JOIN admissions a ON a.hadm_id = s.hadm_id
WHERE p.anchor_age >= 18 AND s.intime IS NOT NULL AND s.outtime IS NOT NULL"""

HOSP_COHORT = f"""
SELECT a.subject_id, a.hadm_id AS visit_id, a.hadm_id, a.admittime AS admit_ts, a.dischtime AS disch_ts,
       CAST(floor(date_diff('microsecond', a.admittime, a.dischtime) / 86400000000) AS DOUBLE) AS los,
       p.anchor_age AS age, p.gender, a.race AS ethnicity, a.insurance, p.dod,
       CASE WHEN CAST(p.dod AS TIMESTAMP) BETWEEN a.admittime AND a.dischtime THEN 1 ELSE 0 END AS label
FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
WHERE p.anchor_age >= 18 AND a.admittime IS NOT NULL AND a.dischtime IS NOT NULL"""

ICD_LOOKUP = """
icd_ord AS (SELECT *, row_number() OVER () - 1 AS map_ord FROM icd_map),
icd_lookup AS (SELECT diagnosis_code, arg_min_null(icd10cm, map_ord) AS icd10 FROM icd_ord GROUP BY diagnosis_code)"""

NDC_PAIRS = """
ndc_ord AS (SELECT *, row_number() OVER () - 1 AS map_ord FROM ndc_map),
ndc_keyed AS (
  SELECT CASE WHEN length(split_part(productndc, '-', 1)) >= 5 THEN split_part(productndc, '-', 1)
              ELSE lpad(split_part(productndc, '-', 1), 5, '0') END
      || CASE WHEN length(split_part(productndc, '-', 2)) >= 4 THEN split_part(productndc, '-', 2)
              ELSE lpad(split_part(productndc, '-', 2), 4, '0') END AS product,
         coalesce(lower(nonproprietaryname), '') AS generic_name, pharm_classes, map_ord
  FROM ndc_ord),
ndc_pairs AS (SELECT product, generic_name, arg_min_null(pharm_classes, map_ord) AS pharm_classes
              FROM ndc_keyed GROUP BY product, generic_name)"""

NDC_PRODUCT = ("CASE WHEN ndc IS NULL OR ndc < 0 OR length(CAST(ndc AS VARCHAR)) > 11 THEN NULL "
               "ELSE substr(lpad(CAST(ndc AS VARCHAR), 11, '0'), 1, 9) END")

DOSE = ("CASE WHEN regexp_full_match(trim(dose_val_rx), '[+-]?[0-9]+(\\.[0-9]+)?') "
        "THEN CAST(trim(dose_val_rx) AS DOUBLE) END")

CHART_EVENTS = f"""
SELECT DISTINCT c.visit_id, e.itemid AS feature, e.charttime AS event_ts, {hours('c.admit_ts', 'e.charttime')} AS hour,
       e.valuenum AS value, e.valueuom AS unit
FROM chartevents e JOIN ({ICU_COHORT}) c ON c.visit_id = e.stay_id
WHERE e.valuenum IS NOT NULL AND e.valueuom IS NOT NULL"""

INFUSIONS = f"""
SELECT c.visit_id, i.itemid AS feature, i.orderid AS order_id, {hours('c.admit_ts', 'i.starttime')} AS start_hour,
       {hours('c.admit_ts', 'i.endtime')} AS stop_hour, i.rate, i.amount
FROM inputevents i JOIN ({ICU_COHORT}) c ON c.visit_id = i.stay_id
WHERE i.itemid IS NOT NULL AND i.starttime IS NOT NULL AND i.endtime IS NOT NULL AND i.rate IS NOT NULL
  AND i.amount IS NOT NULL AND i.orderid IS NOT NULL"""

HOSP_PROCEDURES = f"""
SELECT DISTINCT c.visit_id, p.icd_code AS feature, p.chartdate,
       {hours('c.admit_ts', 'CAST(p.chartdate AS TIMESTAMP)')} AS hour
FROM procedures_icd p JOIN ({HOSP_COHORT}) c ON c.hadm_id = p.hadm_id"""

ICU_DIAGNOSES = f"""
WITH {ICD_LOOKUP}
SELECT DISTINCT c.visit_id, substr(CASE WHEN d.icd_version = 9 THEN l.icd10 ELSE d.icd_code END, 1, 3) AS feature
FROM diagnoses_icd d JOIN ({ICU_COHORT}) c ON c.hadm_id = d.hadm_id
LEFT JOIN icd_lookup l ON d.icd_version = 9 AND l.diagnosis_code = substr(d.icd_code, 1, 3)
WHERE feature IS NOT NULL"""

ASSIGNED_LABS = """
adm_days AS (SELECT subject_id, hadm_id, CAST(admittime AS DATE) AS ad, CAST(dischtime AS DATE) AS dd
             FROM admissions WHERE admittime IS NOT NULL AND dischtime IS NOT NULL),
cand AS (SELECT l.labevent_id, d.hadm_id,
                row_number() OVER (PARTITION BY l.labevent_id ORDER BY d.ad DESC, d.hadm_id ASC) AS rn
         FROM lab l JOIN adm_days d ON d.subject_id = l.subject_id
          AND CAST(l.charttime AS DATE) BETWEEN d.ad AND d.dd
         WHERE l.hadm_id IS NULL),
filled AS (SELECT l.*, coalesce(l.hadm_id, f.hadm_id) AS hid, l.hadm_id IS NULL AND f.hadm_id IS NOT NULL AS assigned
           FROM lab l LEFT JOIN (SELECT labevent_id, hadm_id FROM cand WHERE rn = 1) f USING (labevent_id))"""

ASSIGN_EVENTS_TO_VISITS = f"""
WITH lab AS (SELECT labevent_id, subject_id, hadm_id, charttime FROM labevents), {ASSIGNED_LABS}
SELECT labevent_id, subject_id, hid AS hadm_id, assigned FROM filled"""

LABS = f"""
WITH c AS ({HOSP_COHORT}),
lab AS (SELECT labevent_id, subject_id, hadm_id, itemid, charttime, valuenum, coalesce(valueuom, '0') AS unit
        FROM labevents WHERE valuenum IS NOT NULL AND subject_id IN (SELECT subject_id FROM c)),
{ASSIGNED_LABS}
SELECT c.visit_id, f.itemid AS feature, f.charttime AS event_ts, {hours('c.admit_ts', 'f.charttime')} AS hour,
       f.valuenum AS value, f.unit
FROM filled f JOIN c ON c.hadm_id = f.hid"""

PRESCRIPTIONS = f"""
WITH {NDC_PAIRS},
rx AS (SELECT c.visit_id, c.admit_ts, r.* FROM prescriptions r JOIN ({HOSP_COHORT}) c ON c.hadm_id = r.hadm_id),
mapped AS (SELECT rx.*, p.generic_name FROM rx JOIN ndc_pairs p ON p.product = {NDC_PRODUCT.replace('ndc', 'rx.ndc')})
SELECT visit_id, nullif(generic_name, '') AS feature, {hours('admit_ts', 'starttime')} AS start_hour,
       {hours('admit_ts', 'stoptime')} AS stop_hour, {DOSE} AS dose
FROM mapped
WHERE nullif(generic_name, '') IS NOT NULL AND starttime IS NOT NULL AND stoptime IS NOT NULL AND {DOSE} IS NOT NULL"""

ELAPSED_HOURS = f"""
SELECT l.labevent_id, {hours('a.admittime', 'l.charttime')} AS hour
FROM labevents l JOIN admissions a ON a.hadm_id = l.hadm_id"""

NORMALIZE_NDC = f"SELECT DISTINCT ndc, {NDC_PRODUCT} AS product FROM prescriptions WHERE ndc IS NOT NULL"

MAP_NDC_TO_GENERIC = f"""
WITH {NDC_PAIRS}
SELECT r.prescription_id, r.hadm_id, p.product, p.generic_name, p.pharm_classes
FROM prescriptions r JOIN ndc_pairs p ON p.product = {NDC_PRODUCT.replace('ndc', 'r.ndc')}"""

NORMALIZE_DRUG_NAME = """
SELECT DISTINCT drug,
       replace(regexp_replace(lower(coalesce(drug, '')), '^\\s+|\\s+$', '', 'g'), ' ', '_') AS name
FROM prescriptions"""

COERCE_DOSE = f"SELECT DISTINCT dose_val_rx, {DOSE} AS dose FROM prescriptions"

EXTRACT_DRUG_CLASSES = """
SELECT row_number() OVER () - 1 AS map_ord,
       list_filter(string_split(pharm_classes, ','), lambda x: contains(x, '[EPC]')) AS classes
FROM ndc_map"""

MAP_HYPHENATED_NDC = """
WITH ndc_ord AS (SELECT *, row_number() OVER () - 1 AS map_ord FROM ndc_map),
firsts AS (SELECT productndc, arg_min_null(lower(nonproprietaryname), map_ord) AS generic FROM ndc_ord GROUP BY productndc),
codes AS (SELECT DISTINCT productndc || '-01' AS code FROM ndc_map)
SELECT c.code, f.generic FROM codes c
LEFT JOIN firsts f ON f.productndc = array_to_string(string_split(c.code, '-')[1:2], '-')"""

DOMINANT_UNIT_FILTER = f"""
WITH e AS ({LABS}),
cnt AS (SELECT feature, unit, count(*) AS n FROM e GROUP BY feature, unit),
tot AS (SELECT feature, sum(n) AS total FROM cnt GROUP BY feature),
best AS (SELECT feature, unit AS dom, n FROM (
          SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, unit ASC) AS rn FROM cnt) WHERE rn = 1)
SELECT e.* FROM e JOIN best b ON b.feature = e.feature JOIN tot t ON t.feature = e.feature
WHERE NOT (b.n / t.total > 0.95) OR e.unit = b.dom"""

OUTLIER_BOUNDS_CTE = f"""
e AS ({CHART_EVENTS}),
bounds AS (SELECT feature, count(*) AS n, quantile_cont(value, 0.0) AS lo, quantile_cont(value, 0.98) AS hi
           FROM e WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY feature)"""

OUTLIER_BOUNDS = f"WITH {OUTLIER_BOUNDS_CTE} SELECT * FROM bounds"

OUTLIER_CLIP = f"""
WITH {OUTLIER_BOUNDS_CTE}
SELECT e.visit_id, e.feature, e.event_ts, e.hour, least(greatest(e.value, b.lo), b.hi) AS value, e.unit
FROM e JOIN bounds b ON b.feature = e.feature"""

OUTLIER_REMOVE = f"""
WITH {OUTLIER_BOUNDS_CTE}
SELECT e.* FROM e JOIN bounds b ON b.feature = e.feature WHERE e.value BETWEEN b.lo AND b.hi"""

FEATURE_FREQUENCY = f"""
WITH e AS ({LABS})
SELECT feature, count(*) AS total_count, count(DISTINCT visit_id) AS visits,
       count(*) / count(DISTINCT visit_id) AS mean_frequency
FROM e GROUP BY feature"""

FEATURE_MISSINGNESS = f"""
WITH e AS ({LABS})
SELECT feature, count(*) AS total_count, count(*) FILTER (WHERE value = 0) AS missing_count,
       100.0 * count(*) FILTER (WHERE value = 0) / count(*) AS missing_pct
FROM e GROUP BY feature"""

TOP_K_FEATURES = f"""
WITH c AS ({HOSP_COHORT}),
lab AS (SELECT e.feature, c.subject_id FROM ({LABS}) e JOIN c ON c.visit_id = e.visit_id),
med AS (SELECT e.feature, c.subject_id FROM ({PRESCRIPTIONS}) e JOIN c ON c.visit_id = e.visit_id),
lab_n AS (SELECT 'LAB' AS modality, feature, count(DISTINCT subject_id) AS patients FROM lab GROUP BY feature),
med_n AS (SELECT 'MEDS' AS modality, feature, count(DISTINCT subject_id) AS patients FROM med GROUP BY feature),
ranked AS (
  SELECT modality, CAST(row_number() OVER (ORDER BY patients DESC, feature ASC) AS INTEGER) AS rank,
         CAST(feature AS VARCHAR) AS feature, patients FROM lab_n
  UNION ALL
  SELECT modality, CAST(row_number() OVER (ORDER BY patients DESC, feature ASC) AS INTEGER) AS rank,
         feature, patients FROM med_n)
SELECT * FROM ranked WHERE rank <= 20"""

REFERENCE_SQL = {
    "extract_chart_events": CHART_EVENTS,
    "extract_infusions": INFUSIONS,
    "extract_hosp_procedures": HOSP_PROCEDURES,
    "extract_diagnoses": ICU_DIAGNOSES,
    "assign_events_to_visits": ASSIGN_EVENTS_TO_VISITS,
    "extract_labs": LABS,
    "extract_prescriptions": PRESCRIPTIONS,
    "elapsed_hours": ELAPSED_HOURS,
    "normalize_ndc": NORMALIZE_NDC,
    "map_ndc_to_generic": MAP_NDC_TO_GENERIC,
    "normalize_drug_name": NORMALIZE_DRUG_NAME,
    "coerce_dose": COERCE_DOSE,
    "extract_drug_classes": EXTRACT_DRUG_CLASSES,
    "map_hyphenated_ndc": MAP_HYPHENATED_NDC,
    "dominant_unit_filter": DOMINANT_UNIT_FILTER,
    "outlier_bounds": OUTLIER_BOUNDS,
    "outlier_clip": OUTLIER_CLIP,
    "outlier_remove": OUTLIER_REMOVE,
    "feature_frequency": FEATURE_FREQUENCY,
    "feature_missingness": FEATURE_MISSINGNESS,
    "top_k_features": TOP_K_FEATURES,
}


# ----------------------------------------------------------------------------
# Windows and series (ICU: W = 24, b = 1, T = 24; hospital: W = 72, b = 24, T = 3)

ICU_STAY_HOURS = f"SELECT visit_id, {hours('admit_ts', 'disch_ts')} AS los_hours FROM ({ICU_COHORT})"

ICU_WINDOW_VISITS = f"SELECT visit_id, los_hours FROM ({ICU_STAY_HOURS}) WHERE los_hours >= 24"

ICU_WINDOW_POINTS = f"""
SELECT e.* FROM ({CHART_EVENTS}) e WHERE e.visit_id IN (SELECT visit_id FROM ({ICU_WINDOW_VISITS})) AND e.hour <= 24"""

ICU_WINDOW_INTERVALS = f"""
SELECT visit_id, feature, order_id, start_hour, least(stop_hour, 24) AS stop_hour, rate, amount
FROM ({INFUSIONS}) WHERE visit_id IN (SELECT visit_id FROM ({ICU_WINDOW_VISITS})) AND start_hour <= 24"""

FILTER_EVENTS_IN_STAY = f"""
SELECT e.visit_id, e.feature, e.hour, e.value
FROM ({CHART_EVENTS}) e JOIN ({ICU_STAY_HOURS}) v ON v.visit_id = e.visit_id
WHERE v.los_hours > 0 AND e.hour >= 0 AND e.hour < v.los_hours"""

CLIP_INTERVALS_TO_STAY = f"""
SELECT i.visit_id, i.feature, i.order_id, i.start_hour, least(i.stop_hour, v.los_hours) AS stop_hour, i.rate, i.amount
FROM ({INFUSIONS}) i JOIN ({ICU_STAY_HOURS}) v ON v.visit_id = i.visit_id
WHERE v.los_hours > 0 AND i.stop_hour > i.start_hour AND i.start_hour < v.los_hours"""


def _first_hours(min_hours: int) -> str:
    visits = f"SELECT visit_id FROM ({ICU_STAY_HOURS}) WHERE los_hours >= {min_hours}"
    return f"""
SELECT visit_id, 'point' AS kind, feature, hour, CAST(NULL AS BIGINT) AS stop_hour, value
FROM ({CHART_EVENTS}) WHERE visit_id IN ({visits}) AND hour <= 24
UNION ALL
SELECT visit_id, 'interval' AS kind, feature, start_hour AS hour, least(stop_hour, 24) AS stop_hour, amount AS value
FROM ({INFUSIONS}) WHERE visit_id IN ({visits}) AND start_hour <= 24"""


WINDOW_FIRST_HOURS = _first_hours(24)
WINDOW_FIRST_HOURS_WITH_GAP = _first_hours(26)

WINDOW_LAST_HOURS = f"""
WITH v AS (SELECT visit_id, los_hours - 24 AS s FROM ({ICU_STAY_HOURS}) WHERE los_hours >= 24)
SELECT e.visit_id, 'point' AS kind, e.feature, e.hour - v.s AS hour, CAST(NULL AS BIGINT) AS stop_hour, e.value
FROM ({CHART_EVENTS}) e JOIN v ON v.visit_id = e.visit_id WHERE e.hour - v.s >= 0
UNION ALL
SELECT i.visit_id, 'interval' AS kind, i.feature, greatest(i.start_hour - v.s, 0) AS hour, i.stop_hour - v.s AS stop_hour,
       i.amount AS value
FROM ({INFUSIONS}) i JOIN v ON v.visit_id = i.visit_id WHERE i.stop_hour - v.s >= 0"""

BUCKET_MEASUREMENTS = f"""
SELECT visit_id, feature, CAST(floor(hour / 1) AS INTEGER) AS t, avg(value) AS value, count(*) AS n
FROM ({ICU_WINDOW_POINTS}) WHERE floor(hour / 1) >= 0 AND floor(hour / 1) < 24
GROUP BY visit_id, feature, CAST(floor(hour / 1) AS INTEGER)"""

BUCKET_MEDICATIONS = f"""
SELECT visit_id, feature, order_id, CAST(floor(start_hour / 1) AS INTEGER) AS t, max(stop_hour) / 1.0 AS stop,
       avg(rate) AS rate, avg(amount) AS amount
FROM ({ICU_WINDOW_INTERVALS}) WHERE floor(start_hour / 1) >= 0
GROUP BY visit_id, feature, order_id, CAST(floor(start_hour / 1) AS INTEGER)"""

HOSP_STAY_HOURS = f"SELECT visit_id, {hours('admit_ts', 'disch_ts')} AS los_hours FROM ({HOSP_COHORT})"

BUCKET_PRESENCE = f"""
SELECT DISTINCT visit_id, feature, CAST(floor(hour / 24) AS INTEGER) AS t, 1 AS signal
FROM ({HOSP_PROCEDURES})
WHERE visit_id IN (SELECT visit_id FROM ({HOSP_STAY_HOURS}) WHERE los_hours >= 72)
  AND hour <= 72 AND floor(hour / 24) >= 0 AND floor(hour / 24) < 3"""

DENSIFY_TIME_GRID = f"""
WITH b AS ({BUCKET_MEASUREMENTS}),
grid AS (SELECT DISTINCT b.visit_id, b.feature, CAST(r.range AS INTEGER) AS t FROM b, range(24) r)
SELECT g.visit_id, g.feature, g.t, b.value FROM grid g
LEFT JOIN b ON b.visit_id = g.visit_id AND b.feature = g.feature AND b.t = g.t"""

IMPUTE_SERIES = f"""
SELECT visit_id, feature, t,
       coalesce(value,
                last_value(value IGNORE NULLS) OVER (PARTITION BY visit_id, feature ORDER BY t
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (PARTITION BY visit_id, feature ORDER BY t
                                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                0.0) AS value
FROM ({DENSIFY_TIME_GRID})"""

OBSERVATION_MASK = f"""
SELECT visit_id, feature, t, CASE WHEN value IS NULL THEN 0 ELSE 1 END AS observed FROM ({DENSIFY_TIME_GRID})"""


def _exposure(cells: str, length: int, amount: str, rate: str | None) -> str:
    rate_cols = f", avg({rate}) AS {rate}" if rate else ""
    rate_fill = (f", last_value({rate} IGNORE NULLS) OVER w AS {rate}" if rate else "")
    rate_out = (f", CASE WHEN stop > t THEN coalesce({rate}, -1.0) ELSE 0.0 END AS rate" if rate else "")
    return f"""
WITH cell AS (SELECT visit_id, feature, t, avg(stop) AS stop, avg({amount}) AS {amount}{rate_cols}
              FROM ({cells}) GROUP BY visit_id, feature, t),
grid AS (SELECT DISTINCT c.visit_id, c.feature, CAST(r.range AS INTEGER) AS t FROM cell c, range({length}) r),
dense AS (SELECT g.visit_id, g.feature, g.t, c.stop, c.{amount}{', c.' + rate if rate else ''}
          FROM grid g LEFT JOIN cell c ON c.visit_id = g.visit_id AND c.feature = g.feature AND c.t = g.t),
filled AS (SELECT visit_id, feature, t, last_value(stop IGNORE NULLS) OVER w AS stop,
                  last_value({amount} IGNORE NULLS) OVER w AS {amount}{rate_fill}
           FROM dense WINDOW w AS (PARTITION BY visit_id, feature ORDER BY t
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT visit_id, feature, t, CASE WHEN stop > t THEN 1 ELSE 0 END AS signal,
       CASE WHEN stop > t THEN coalesce({amount}, -1.0) ELSE 0.0 END AS value{rate_out}
FROM filled"""


MEDICATION_EXPOSURE = _exposure(BUCKET_MEDICATIONS, 24, "amount", "rate")

SEQUENCE_SIZE_STATS = f"""
SELECT 'DIAG' AS modality, max(n) AS max_rows, 24 AS T FROM (SELECT visit_id, count(*) AS n FROM ({ICU_DIAGNOSES}) GROUP BY visit_id)
UNION ALL
SELECT 'CHART', max(n), 24 FROM (SELECT visit_id, count(*) AS n FROM ({BUCKET_MEASUREMENTS}) GROUP BY visit_id)
UNION ALL
SELECT 'MEDS', max(n), 24 FROM (SELECT visit_id, count(*) AS n FROM ({BUCKET_MEDICATIONS}) GROUP BY visit_id)"""

HOSP_WINDOW_VISITS = f"SELECT visit_id FROM ({HOSP_STAY_HOURS}) WHERE los_hours >= 72"

_HOSP_LAB_BUCKETS = f"""
SELECT visit_id, feature, CAST(floor(hour / 24) AS INTEGER) AS t, avg(value) AS value
FROM ({LABS}) WHERE visit_id IN ({HOSP_WINDOW_VISITS}) AND hour <= 72 AND floor(hour / 24) >= 0 AND floor(hour / 24) < 3
GROUP BY visit_id, feature, CAST(floor(hour / 24) AS INTEGER)"""

_HOSP_LAB_FILLED = f"""
WITH b AS ({_HOSP_LAB_BUCKETS}),
grid AS (SELECT DISTINCT b.visit_id, b.feature, CAST(r.range AS INTEGER) AS t FROM b, range(3) r),
dense AS (SELECT g.*, b.value FROM grid g LEFT JOIN b ON b.visit_id = g.visit_id AND b.feature = g.feature AND b.t = g.t)
SELECT visit_id, CAST(feature AS VARCHAR) AS feature, t,
       coalesce(value,
                last_value(value IGNORE NULLS) OVER (PARTITION BY visit_id, feature ORDER BY t
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (PARTITION BY visit_id, feature ORDER BY t
                                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                0.0) AS value
FROM dense"""

_HOSP_MED_BUCKETS = f"""
SELECT visit_id, feature, CAST(floor(start_hour / 24) AS INTEGER) AS t, max(least(stop_hour, 72)) / 24.0 AS stop,
       avg(dose) AS dose
FROM ({PRESCRIPTIONS}) WHERE visit_id IN ({HOSP_WINDOW_VISITS}) AND start_hour <= 72 AND floor(start_hour / 24) >= 0
GROUP BY visit_id, feature, CAST(floor(start_hour / 24) AS INTEGER)"""

_HOSP_PROC_DENSE = f"""
WITH b AS ({BUCKET_PRESENCE}),
grid AS (SELECT DISTINCT b.visit_id, b.feature, CAST(r.range AS INTEGER) AS t FROM b, range(3) r)
SELECT g.visit_id, g.feature, g.t, coalesce(CAST(b.signal AS DOUBLE), 0.0) AS value FROM grid g
LEFT JOIN b ON b.visit_id = g.visit_id AND b.feature = g.feature AND b.t = g.t"""

COLLAPSE_TIME = f"""
WITH s AS (
  SELECT visit_id, 'LAB' AS modality, feature, t, value FROM ({_HOSP_LAB_FILLED})
  UNION ALL SELECT visit_id, 'MEDS', feature, t, value FROM ({_exposure(_HOSP_MED_BUCKETS, 3, 'dose', None)})
  UNION ALL SELECT visit_id, 'PROC', feature, t, value FROM ({_HOSP_PROC_DENSE}))
SELECT visit_id, modality || '_' || feature AS name,
       CASE WHEN modality = 'PROC' THEN max(value) ELSE sum(coalesce(value, 0.0)) / 3.0 END AS value
FROM s GROUP BY visit_id, modality, feature"""

# ----------------------------------------------------------------------------
# Samples and metrics (fixed linear model w_i = 0.1 x (i mod 5) - 0.2, bias -1)

SCORES = """
SELECT *, 1.0 / (1.0 + exp(-z)) AS p FROM (
  SELECT *, -1.0 + list_sum(list_transform(features, lambda x, i:
              (CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE CAST(x AS DOUBLE) END) * (0.1 * ((i - 1) % 5) - 0.2))) AS z
  FROM site_samples)"""

SCORE_SAMPLES = f"SELECT row_id, z, p FROM ({SCORES})"


def _binary_metrics(rows: str) -> str:
    return f"""
WITH s AS ({rows}),
g AS (SELECT hospital_id AS g, label, z, p FROM s UNION ALL SELECT NULL AS g, label, z, p FROM s),
basic AS (SELECT g, count(*) AS n,
                 avg(greatest(z, 0) - z * label + ln(1 + exp(-abs(z)))) AS loss,
                 avg(CASE WHEN (p > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
                 sum(label) AS P, count(*) - sum(label) AS N
          FROM g GROUP BY g),
pairs AS (SELECT a.g, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
          FROM g a JOIN g b ON a.g IS NOT DISTINCT FROM b.g AND a.label = 1 AND b.label <> 1 GROUP BY a.g),
thr AS (SELECT g, p, sum(label) AS pos FROM g GROUP BY g, p),
ap AS (SELECT t.g, sum(t.pos * (SELECT sum(label) FROM g x WHERE x.g IS NOT DISTINCT FROM t.g AND x.p >= t.p)
                             / (SELECT count(*) FROM g x WHERE x.g IS NOT DISTINCT FROM t.g AND x.p >= t.p)) AS s
       FROM thr t GROUP BY t.g)
SELECT b.g AS hospital_id, b.n, b.loss, b.accuracy,
       CASE WHEN b.P > 0 AND b.N > 0 THEN pairs.wins / (b.P * b.N) END AS auroc,
       CASE WHEN b.P > 0 THEN ap.s / b.P END AS auprc
FROM basic b LEFT JOIN pairs ON pairs.g IS NOT DISTINCT FROM b.g LEFT JOIN ap ON ap.g IS NOT DISTINCT FROM b.g"""


BINARY_METRICS = _binary_metrics(f"SELECT * FROM ({SCORES}) WHERE split = 'test'")

AUROC = f"""
WITH s AS ({SCORES}),
c AS (SELECT hospital_id, sum(label) AS P, count(*) - sum(label) AS N FROM s GROUP BY hospital_id),
w AS (SELECT a.hospital_id, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
      FROM s a JOIN s b ON a.hospital_id = b.hospital_id AND a.label = 1 AND b.label <> 1 GROUP BY a.hospital_id)
SELECT c.hospital_id, CASE WHEN P > 0 AND N > 0 THEN w.wins / (P * N) END AS auroc
FROM c LEFT JOIN w ON w.hospital_id = c.hospital_id"""

AGGREGATE_SITE_METRICS = f"""
WITH m AS ({BINARY_METRICS}),
s AS (SELECT 'loss' AS metric, n, loss AS x FROM m WHERE hospital_id IS NOT NULL
      UNION ALL SELECT 'accuracy', n, accuracy FROM m WHERE hospital_id IS NOT NULL
      UNION ALL SELECT 'auroc', n, auroc FROM m WHERE hospital_id IS NOT NULL
      UNION ALL SELECT 'auprc', n, auprc FROM m WHERE hospital_id IS NOT NULL),
v AS (SELECT metric, x, CASE WHEN x IS NOT NULL THEN n END AS n FROM s),
mean AS (SELECT metric, sum(n * x) / sum(n) AS mean, min(x) AS min FROM v GROUP BY metric)
SELECT v.metric, mean.mean, sum(v.n * (v.x - mean.mean) ^ 2) / sum(v.n) AS var, mean.min
FROM v JOIN mean ON mean.metric = v.metric GROUP BY v.metric, mean.mean, mean.min"""

FIT_SCALER = """
SELECT CAST(pos - 1 AS INTEGER) AS position, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std
FROM (SELECT CAST(unnest(features) AS DOUBLE) AS x, unnest(generate_series(1, len(features))) AS pos
      FROM site_samples WHERE split = 'train')
WHERE NOT isnan(x) GROUP BY pos"""

SITE_LABEL_BALANCE = """
SELECT hospital_id, split, count(*) AS rows, sum(label) AS positives, sum(label) / count(*) AS positive_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM site_samples GROUP BY hospital_id, split"""

SCAN_SAMPLES = """
SELECT split, count(*) AS rows, sum(label) AS positives, CAST(max(len(features)) AS INTEGER) AS width
FROM site_samples GROUP BY split"""

AVERAGE_PARAMETERS = """
WITH cells AS (SELECT hospital_id, CAST(unnest(features) AS DOUBLE) AS x,
                      unnest(generate_series(0, len(features) - 1)) AS position
               FROM site_samples WHERE split = 'train'),
means AS (SELECT hospital_id, position, avg(x) FILTER (WHERE NOT isnan(x)) AS w FROM cells GROUP BY ALL),
sizes AS (SELECT hospital_id, count(*) AS n FROM site_samples WHERE split = 'train' GROUP BY hospital_id)
SELECT CAST(position AS INTEGER) AS position, sum(n * w) / sum(n) AS value
FROM means JOIN sizes USING (hospital_id) WHERE w IS NOT NULL GROUP BY position"""

REFERENCE_SQL.update({
    "filter_events_in_stay": FILTER_EVENTS_IN_STAY,
    "clip_intervals_to_stay": CLIP_INTERVALS_TO_STAY,
    "window_first_hours": WINDOW_FIRST_HOURS,
    "window_first_hours_with_gap": WINDOW_FIRST_HOURS_WITH_GAP,
    "window_last_hours": WINDOW_LAST_HOURS,
    "bucket_measurements": BUCKET_MEASUREMENTS,
    "bucket_medications": BUCKET_MEDICATIONS,
    "bucket_presence": BUCKET_PRESENCE,
    "densify_time_grid": DENSIFY_TIME_GRID,
    "impute_series": IMPUTE_SERIES,
    "observation_mask": OBSERVATION_MASK,
    "medication_exposure": MEDICATION_EXPOSURE,
    "sequence_size_stats": SEQUENCE_SIZE_STATS,
    "collapse_time": COLLAPSE_TIME,
    "score_samples": SCORE_SAMPLES,
    "binary_metrics": BINARY_METRICS,
    "auroc": AUROC,
    "aggregate_site_metrics": AGGREGATE_SITE_METRICS,
    "fit_scaler": FIT_SCALER,
    "site_label_balance": SITE_LABEL_BALANCE,
    "scan_samples": SCAN_SAMPLES,
    "average_parameters": AVERAGE_PARAMETERS,
})


# ----------------------------------------------------------------------------
# Cohort reports, profiles, vocabularies and dense features

def _readmission(visits: str) -> str:
    return f"""
WITH v AS ({visits})
SELECT v.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id
                               AND (w.admit_ts > v.admit_ts OR (w.admit_ts = v.admit_ts AND w.visit_id > v.visit_id)))
            THEN 0
            WHEN EXISTS (SELECT 1 FROM v w WHERE w.subject_id = v.subject_id AND w.visit_id <> v.visit_id
                           AND w.admit_ts > v.disch_ts AND w.admit_ts <= v.disch_ts + INTERVAL 30 DAY)
            THEN 1 ELSE 0 END AS label
FROM v"""


ICU_SURVIVORS = f"""
SELECT * EXCLUDE (label) FROM ({ICU_COHORT}) WHERE dod IS NULL OR CAST(dod AS TIMESTAMP) >= disch_ts"""

HOSP_SURVIVORS = f"""
SELECT c.* EXCLUDE (label) FROM ({HOSP_COHORT}) c JOIN admissions a ON a.hadm_id = c.visit_id
WHERE a.hospital_expire_flag = 0"""


def _summary(grain: str, task: str, cohort: str, label: str = "label") -> str:
    return (f"SELECT '{grain}' AS grain, '{task}' AS task, count(*) AS visits, count(DISTINCT subject_id) AS patients, "
            f"count(*) FILTER (WHERE {label} = 1) AS positives, count(*) FILTER (WHERE {label} = 0) AS negatives "
            f"FROM ({cohort})")


def _long_stay(cohort: str) -> str:
    return f"SELECT *, CASE WHEN los > 3 THEN 1 ELSE 0 END AS long_label FROM ({cohort}) WHERE los IS NOT NULL"


COHORT_SUMMARY = " UNION ALL ".join([
    _summary("icu", "mortality", ICU_COHORT),
    _summary("icu", "long_stay", _long_stay(ICU_COHORT), "long_label"),
    _summary("icu", "readmission", _readmission(ICU_SURVIVORS)),
    _summary("hosp", "mortality", HOSP_COHORT),
    _summary("hosp", "long_stay", _long_stay(HOSP_COHORT), "long_label"),
    _summary("hosp", "readmission", _readmission(HOSP_SURVIVORS)),
])

FLAG_CENSORED_VISITS = f"""
WITH c AS ({_readmission(HOSP_SURVIVORS)}),
y AS (SELECT subject_id, CAST(anchor_year + 2019 - TRY_CAST(NULLIF(regexp_extract(replace(anchor_year_group, ' ', ''),
             '-([0-9]+)', 1), '') AS INTEGER) AS INTEGER) AS min_valid_year FROM patients),
l AS (SELECT subject_id, year(max(dischtime)) AS last_year FROM admissions GROUP BY subject_id)
SELECT c.visit_id, c.subject_id, c.label, y.min_valid_year,
       coalesce(c.label = 0 AND year(c.disch_ts + INTERVAL 30 DAY) > l.last_year
                AND year(c.disch_ts + INTERVAL 30 DAY) > y.min_valid_year, FALSE) AS censored
FROM c LEFT JOIN y ON y.subject_id = c.subject_id LEFT JOIN l ON l.subject_id = c.subject_id"""

EVENT_PROFILE = f"""
WITH {ICD_LOOKUP},
diag AS (SELECT d.* FROM diagnoses_icd d WHERE d.hadm_id IN (SELECT hadm_id FROM ({ICU_COHORT}))),
conv AS (SELECT substr(CASE WHEN d.icd_version = 9 THEN l.icd10 ELSE d.icd_code END, 1, 3) AS root
         FROM diag d LEFT JOIN icd_lookup l ON d.icd_version = 9 AND l.diagnosis_code = substr(d.icd_code, 1, 3))
SELECT 'CHART' AS modality, count(*) AS rows, count(DISTINCT feature) AS features, count(DISTINCT visit_id) AS visits FROM ({CHART_EVENTS})
UNION ALL SELECT 'LAB', count(*), count(DISTINCT feature), count(DISTINCT visit_id) FROM ({LABS})
UNION ALL SELECT 'MEDS_ICU', count(*), count(DISTINCT feature), count(DISTINCT visit_id) FROM ({INFUSIONS})
UNION ALL SELECT 'MEDS', count(*), count(DISTINCT feature), count(DISTINCT visit_id) FROM ({PRESCRIPTIONS})
UNION ALL SELECT 'PROC', count(*), count(DISTINCT feature), count(DISTINCT visit_id) FROM ({HOSP_PROCEDURES})
UNION ALL SELECT 'DIAG', count(*), count(DISTINCT feature), count(DISTINCT visit_id) FROM ({ICU_DIAGNOSES})
UNION ALL SELECT 'DIAG_V9', NULL, count(DISTINCT icd_code), NULL FROM diag WHERE icd_version = 9
UNION ALL SELECT 'DIAG_V10', NULL, count(DISTINCT icd_code), NULL FROM diag WHERE icd_version = 10
UNION ALL SELECT 'DIAG_ROOT', NULL, count(DISTINCT root), NULL FROM conv WHERE root IS NOT NULL"""

ONE_HOT_ENCODE = f"""
WITH c AS ({HOSP_COHORT}),
levels AS (SELECT DISTINCT 'gender' AS col, gender AS level FROM c WHERE gender IS NOT NULL
           UNION SELECT DISTINCT 'ethnicity', ethnicity FROM c WHERE ethnicity IS NOT NULL
           UNION SELECT DISTINCT 'insurance', insurance FROM c WHERE insurance IS NOT NULL)
SELECT c.visit_id, l.col || '_' || l.level AS column,
       CASE WHEN (l.col = 'gender' AND c.gender = l.level) OR (l.col = 'ethnicity' AND c.ethnicity = l.level)
                 OR (l.col = 'insurance' AND c.insurance = l.level) THEN 1 ELSE 0 END AS flag
FROM c, levels l"""

DIAGNOSIS_MULTI_HOT = f"""
WITH d AS ({ICU_DIAGNOSES}), vocab AS (SELECT DISTINCT feature FROM d)
SELECT c.visit_id, v.feature,
       CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.visit_id = c.visit_id AND d.feature = v.feature) THEN 1 ELSE 0 END AS flag
FROM ({ICU_COHORT}) c, vocab v"""

BUILD_VOCABULARIES = f"""
WITH c AS ({ICU_COHORT}),
v AS (SELECT DISTINCT 'DIAG' AS vocab, feature AS value, NULL::DOUBLE AS num FROM ({ICU_DIAGNOSES})
      UNION SELECT DISTINCT 'CHART', CAST(feature AS VARCHAR), CAST(feature AS DOUBLE) FROM ({BUCKET_MEASUREMENTS})
      UNION SELECT DISTINCT 'MEDS', CAST(feature AS VARCHAR), CAST(feature AS DOUBLE) FROM ({BUCKET_MEDICATIONS})
      UNION SELECT DISTINCT 'ETHNICITY', ethnicity, NULL FROM c WHERE ethnicity IS NOT NULL
      UNION SELECT DISTINCT 'INSURANCE', insurance, NULL FROM c WHERE insurance IS NOT NULL
      UNION SELECT DISTINCT 'GENDER', gender, NULL FROM c WHERE gender IS NOT NULL
      UNION SELECT DISTINCT 'AGE', CAST(age AS VARCHAR), CAST(age AS DOUBLE) FROM c WHERE age IS NOT NULL
      UNION SELECT DISTINCT 'VISIT', CAST(visit_id AS VARCHAR), CAST(visit_id AS DOUBLE) FROM c)
SELECT vocab, value, CAST(row_number() OVER (PARTITION BY vocab ORDER BY num, value COLLATE C) - 1 AS INTEGER) AS idx
FROM v"""

_ICU_CELLS = f"""
SELECT visit_id, 'CHART_' || CAST(feature AS VARCHAR) AS name, t, value FROM ({IMPUTE_SERIES})
UNION ALL
SELECT visit_id, 'MEDS_' || CAST(feature AS VARCHAR) AS name, t, value FROM ({MEDICATION_EXPOSURE})"""

_ICU_NAMES = f"""
SELECT DISTINCT 'MEDS_' || CAST(feature AS VARCHAR) AS name FROM ({BUCKET_MEDICATIONS})
UNION SELECT DISTINCT 'CHART_' || CAST(feature AS VARCHAR) FROM ({BUCKET_MEASUREMENTS})"""

DYNAMIC_MATRIX = f"""
WITH cells AS ({_ICU_CELLS}), names AS ({_ICU_NAMES})
SELECT v.visit_id, CAST(r.range AS INTEGER) AS t, n.name, coalesce(c.value, 0.0) AS value
FROM ({ICU_WINDOW_VISITS}) v CROSS JOIN range(24) r CROSS JOIN names n
LEFT JOIN cells c ON c.visit_id = v.visit_id AND c.name = n.name AND c.t = r.range"""

FLATTEN_TIME = f"SELECT visit_id, name || '_' || CAST(t AS VARCHAR) AS column, value FROM ({DYNAMIC_MATRIX})"

PIVOT_EVENTS = f"""
SELECT c.subject_id, c.label, e.hour AS offset, 'LAB_' || CAST(e.feature AS VARCHAR) AS column, avg(e.value) AS value
FROM ({LABS}) e JOIN ({HOSP_COHORT}) c ON c.visit_id = e.visit_id
GROUP BY c.subject_id, c.label, e.hour, e.feature"""

PIVOT_MULTILABEL = """
WITH parts AS (SELECT productndc, trim(unnest(string_split(pharm_classes, ', '))) AS class FROM ndc_map),
listed AS (SELECT DISTINCT productndc, class FROM parts WHERE class <> ''),
classes AS (SELECT DISTINCT class FROM listed),
products AS (SELECT DISTINCT productndc FROM ndc_map)
SELECT p.productndc, c.class,
       CASE WHEN EXISTS (SELECT 1 FROM listed l WHERE l.productndc = p.productndc AND l.class = c.class) THEN 1 ELSE 0 END AS flag
FROM products p, classes c"""

FILTER_BY_FEATURE_LIST = f"""
WITH e AS ({LABS}), top AS (SELECT CAST(feature AS BIGINT) AS feature FROM ({TOP_K_FEATURES}) WHERE modality = 'LAB')
SELECT visit_id, feature, hour, value FROM e WHERE feature IN (SELECT feature FROM top)"""


def unit_hash_sql(seed_salt: str, key: str = "row_id") -> str:
    """The portable hash in [0, 1): first 8 hex digits of md5('<seed>:<key>') / 2^32."""
    return f"(('0x' || substr(md5('{seed_salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


SAMPLE_COHORT = f"SELECT row_id, hospital_id, label FROM site_samples WHERE {unit_hash_sql('42:sample')} < 0.1"

SPLIT_TRAIN_TEST = f"""
SELECT row_id, CASE WHEN row_number() OVER (ORDER BY {unit_hash_sql('42:split')}, row_id) - 1
                         < ceil(0.3 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split
FROM site_samples"""

PARTITION_IID = f"""
SELECT row_id, CAST(floor((row_number() OVER (ORDER BY {unit_hash_sql('42:iid')}, row_id) - 1) * 10
                          / count(*) OVER ()) AS INTEGER) AS site_id
FROM site_samples WHERE split = 'train'"""

SPLIT_SITE_VALIDATION = f"""
SELECT row_id, hospital_id AS site_id,
       CASE WHEN row_number() OVER (PARTITION BY hospital_id ORDER BY {unit_hash_sql('42:val')}, row_id) - 1
                 < ceil(0.2 * count(*) OVER (PARTITION BY hospital_id)) THEN 'val' ELSE 'fit' END AS role
FROM site_samples WHERE split = 'train'"""

PARTITION_NATURAL = """
WITH ids AS (SELECT hospital_id, CAST(row_number() OVER (ORDER BY hospital_id) - 1 AS INTEGER) AS site_id
             FROM (SELECT DISTINCT hospital_id FROM site_samples WHERE split = 'train'))
SELECT s.row_id, s.hospital_id, i.site_id FROM site_samples s JOIN ids i ON i.hospital_id = s.hospital_id
WHERE s.split = 'train' AND i.site_id < 3"""

REFERENCE_SQL.update({
    "cohort_summary": COHORT_SUMMARY,
    "flag_censored_visits": FLAG_CENSORED_VISITS,
    "event_profile": EVENT_PROFILE,
    "one_hot_encode": ONE_HOT_ENCODE,
    "diagnosis_multi_hot": DIAGNOSIS_MULTI_HOT,
    "build_vocabularies": BUILD_VOCABULARIES,
    "dynamic_matrix": DYNAMIC_MATRIX,
    "flatten_time": FLATTEN_TIME,
    "pivot_events": PIVOT_EVENTS,
    "pivot_multilabel": PIVOT_MULTILABEL,
    "filter_by_feature_list": FILTER_BY_FEATURE_LIST,
    "sample_cohort": SAMPLE_COHORT,
    "split_train_test": SPLIT_TRAIN_TEST,
    "partition_iid": PARTITION_IID,
    "split_site_validation": SPLIT_SITE_VALIDATION,
    "partition_natural": PARTITION_NATURAL,
})

# Hourly lab means: what the stream holds once every result has arrived.
HOURLY_LAB_MEANS = """
SELECT hadm_id, itemid, date_trunc('hour', charttime) AS hour_start, avg(valuenum) AS mean, count(*) AS n
FROM labevents WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL
GROUP BY hadm_id, itemid, date_trunc('hour', charttime)"""

REFERENCE_SQL.update({
    "lab_hourly_stream": HOURLY_LAB_MEANS,
})

# Rows returned by the X/Y export: the hospital mortality cohort numbered by visit id.
EXPORT_XY_IDS = f"""
SELECT CAST(row_number() OVER (ORDER BY visit_id) - 1 AS BIGINT) AS row_id, visit_id, CAST(label AS INTEGER) AS label
FROM ({HOSP_COHORT}) c"""

REFERENCE_SQL.update({
    "export_xy": EXPORT_XY_IDS,
})
