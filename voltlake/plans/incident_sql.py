"""Reference SQL (DuckDB dialect) of the incident jobs, restored tickets and group reports.

Like ``reference_sql``, each query states a job's result the plain way.
"""

from voltlake.plans.reference_sql import (ACCIDENT_LATEST_SQL, BATTERY_ABNORMAL_1D_SQL, DIM_USER_DAILY_SQL, FACT_BATTERY_CELL_SQL, FACT_BEHAVIOR_SQL,
                                          FACT_COMPLAINT_SQL, VEHICLE_RUNNING_1D_SQL)

FACT_BATTERY_ALERT_SQL = """
WITH r AS (
  SELECT vin, code AS fault_code, collect_time AS t, max(alarm_level) AS lv, max(max_temp_value) - 40 AS mt
  FROM (SELECT vin, collect_time, alarm_level, max_temp_value, unnest(fault_codes) AS code FROM vehicle_track)
  WHERE vin IS NOT NULL AND collect_time IS NOT NULL AND code IN (SELECT dtc_code FROM fault_codes WHERE system_module = 'BMS')
  GROUP BY ALL
),
s AS (SELECT *, CASE WHEN epoch_us(t) - epoch_us(lag(t) OVER w) <= 300000000 THEN 0 ELSE 1 END AS n FROM r WINDOW w AS (PARTITION BY vin, fault_code ORDER BY t)),
g AS (SELECT *, sum(n) OVER (PARTITION BY vin, fault_code ORDER BY t) AS k FROM s)
SELECT vin, fault_code, min(t) AS start_time, max(t) AS end_time, (epoch_us(max(t)) - epoch_us(min(t))) / 1000000 AS duration_sec,
  count(*) AS report_cnt, max(lv) AS max_level, max(mt) AS max_temp,
  (SELECT description FROM fault_codes WHERE dtc_code = fault_code) AS fault_name,
  strftime(timezone('UTC', min(t)), '%Y-%m-%d') AS dt
FROM g GROUP BY vin, fault_code, k"""

RESTORE_TICKETS_SQL = """
WITH e AS (
  SELECT "table" AS source_table, type, ts, data, CASE "table" WHEN 'alarm_workorder' THEN data->>'$.workorder_id'
    WHEN 'safety_complaint' THEN data->>'$.complaint_id' WHEN 'accident_report' THEN data->>'$.report_id'
    WHEN 'maintenance_order' THEN data->>'$.order_id' END AS record_id
  FROM biz_changes WHERE type IN ('insert', 'update', 'delete', 'bootstrap-insert') AND ts <= epoch_ms(TIMESTAMP '2026-03-08 00:00:00')
),
l AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, record_id ORDER BY ts DESC,
    CASE type WHEN 'delete' THEN 2 WHEN 'update' THEN 1 ELSE 0 END DESC, data DESC) AS rn
  FROM e WHERE record_id IS NOT NULL
)
SELECT source_table, record_id, data->>'$.vin' AS vin, data->>'$.status' AS status, epoch_ms(ts) AS changed_at, data
FROM l WHERE rn = 1 AND type <> 'delete'"""

_ACCIDENTS = "acc AS (" + ACCIDENT_LATEST_SQL + ")"

ACCIDENT_CONTEXT_SQL = "WITH " + _ACCIDENTS + """,
r AS (
  SELECT a.report_id, t.* FROM acc a JOIN vehicle_track t ON t.vin = a.vin
    AND t.collect_time BETWEEN a.accident_time - INTERVAL 24 HOUR AND a.accident_time
),
l AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY collect_time DESC, speed DESC NULLS LAST, soc DESC NULLS LAST,
  lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn FROM r)
SELECT a.report_id, a.accident_time, a.accident_level,
  (SELECT count(DISTINCT collect_time) FROM r WHERE r.report_id = a.report_id) AS report_cnt,
  l.collect_time AS last_report_time, l.speed, l.soc / 10 AS soc, l.lat / 1000000 AS lat, l.lon / 1000000 AS lon,
  (SELECT max(speed) FROM r WHERE r.report_id = a.report_id) AS max_speed,
  coalesce((SELECT list_sort(list(DISTINCT c)) FROM (SELECT report_id, unnest(fault_codes) AS c FROM r) x
            WHERE x.report_id = a.report_id AND c IS NOT NULL), []) AS fault_codes,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_events) e WHERE e.vin = a.vin
     AND e.event_time BETWEEN a.accident_time - INTERVAL 24 HOUR AND a.accident_time) AS risk_event_cnt
FROM acc a LEFT JOIN l ON l.report_id = a.report_id AND l.rn = 1"""

VEHICLE_TRIPS_SQL = """
WITH m AS (
  SELECT vin, collect_time AS t, coalesce(bool_or(vehicle_status = 1), false) AS on_, max(odometer) AS hi, min(odometer) AS lo, max(speed) AS sp,
    max({'lat': lat, 'lon': lon}) FILTER (WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90000000 AND abs(lon) <= 180000000
      AND coalesce(gps_status, 0) <> 1) AS spot
  FROM vehicle_track WHERE length(vin) = 17 AND collect_time IS NOT NULL GROUP BY ALL
),
s AS (SELECT *, CASE WHEN epoch_us(t) - epoch_us(lag(t) OVER w) <= 300000000 AND lag(on_) OVER w = on_ THEN 0 ELSE 1 END AS n
      FROM m WINDOW w AS (PARTITION BY vin ORDER BY t)),
g AS (SELECT *, sum(n) OVER (PARTITION BY vin ORDER BY t) AS k FROM s),
trip AS (
  SELECT vin, min(t) AS start_time, max(t) AS end_time, count(*) AS moment_cnt, (max(hi) - min(lo)) / 10 AS distance_km, max(sp) AS max_speed,
    coalesce(list({'lat': spot.lat / 1000000, 'lon': spot.lon / 1000000} ORDER BY t) FILTER (WHERE spot IS NOT NULL), []) AS route
  FROM g WHERE on_ GROUP BY vin, k
)
SELECT vin, start_time, end_time, moment_cnt, distance_km, max_speed, (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_events) e
  WHERE e.vin = trip.vin AND e.event_time BETWEEN trip.start_time AND trip.end_time) AS risk_event_cnt, route FROM trip"""

SAFETY_HEATMAP_SQL = "WITH " + _ACCIDENTS + """,
pos AS (SELECT vin, collect_time, lat, lon, coalesce(lat <> 0 AND lon <> 0 AND abs(lat) <= 90000000 AND abs(lon) <= 180000000
    AND coalesce(gps_status, 0) <> 1, false) AS ok FROM vehicle_track WHERE vin IS NOT NULL AND collect_time IS NOT NULL),
tr AS (SELECT CASE WHEN ok THEN floor(lat / 100000) END AS a, CASE WHEN ok THEN floor(lon / 100000) END AS b,
    count(DISTINCT (vin, collect_time)) AS r, count(DISTINCT vin) AS v, 0 AS e, 0 AS c FROM pos GROUP BY ALL),
ev AS (SELECT lat <> 0 AND lon <> 0 AND abs(lat) <= 90000000 AND abs(lon) <= 180000000 AS ok, lat, lon FROM (SELECT DISTINCT * FROM risk_events)),
ac AS (SELECT (SELECT {'lat': lat, 'lon': lon} FROM pos p WHERE ok AND p.vin = acc.vin AND p.collect_time <= acc.accident_time
    ORDER BY collect_time DESC, lat DESC, lon DESC LIMIT 1) AS s FROM acc)
SELECT CAST(a AS INT) AS lat_cell, CAST(b AS INT) AS lon_cell, CAST(sum(r) AS BIGINT) AS report_cnt, CAST(sum(v) AS BIGINT) AS vehicle_cnt,
  CAST(sum(e) AS BIGINT) AS risk_event_cnt, CAST(sum(c) AS BIGINT) AS accident_cnt
FROM (SELECT * FROM tr UNION ALL SELECT CASE WHEN ok THEN floor(lat / 100000) END, CASE WHEN ok THEN floor(lon / 100000) END, 0, 0, 1, 0 FROM ev
      UNION ALL SELECT floor(s.lat / 100000), floor(s.lon / 100000), 0, 0, 0, 1 FROM ac) GROUP BY ALL"""

REPAIR_RECURRENCE_SQL = """
WITH o AS (
  SELECT data->>'$.order_id' AS order_id, data->>'$.vin' AS vin, data->>'$.dealer_id' AS dealer_id,
    to_timestamp(CAST(data->>'$.repair_start_time' AS BIGINT)) AS repair_start_time,
    to_timestamp(CAST(data->>'$.repair_end_time' AS BIGINT)) AS repair_end_time
  FROM (SELECT *, row_number() OVER (PARTITION BY data->>'$.order_id' ORDER BY ts DESC, CASE type WHEN 'update' THEN 1 ELSE 0 END DESC, data DESC) AS rn
        FROM biz_changes WHERE "table" = 'maintenance_order' AND type IN ('insert', 'update')) WHERE rn = 1
),
f AS (
  SELECT r.vin, r.collect_time AS t, coalesce(d.system_module, 'Unknown') AS m
  FROM (SELECT vin, collect_time, unnest(fault_codes) AS c FROM vehicle_track) r LEFT JOIN fault_codes d ON d.dtc_code = r.c WHERE r.c IS NOT NULL
),
x AS (
  SELECT o.order_id, m, bool_or(t < repair_start_time) AS b, min(t) FILTER (WHERE t >= repair_end_time) AS a
  FROM o JOIN f ON f.vin = o.vin AND ((t >= repair_start_time - INTERVAL 30 DAY AND t < repair_start_time)
    OR (t >= repair_end_time AND t <= repair_end_time + INTERVAL 30 DAY))
  GROUP BY o.order_id, m
)
SELECT order_id, vin, dealer_id, repair_start_time, repair_end_time,
  coalesce((SELECT list_sort(list(m)) FROM x WHERE x.order_id = o.order_id AND b), []) AS modules_before,
  coalesce((SELECT list_sort(list(m)) FROM x WHERE x.order_id = o.order_id AND a IS NOT NULL), []) AS modules_after,
  coalesce((SELECT list_sort(list(m)) FROM x WHERE x.order_id = o.order_id AND b AND a IS NOT NULL), []) AS returned_modules,
  (SELECT min(a) FROM x WHERE x.order_id = o.order_id AND b) AS first_return_time
FROM o WHERE order_id IS NOT NULL AND vin IS NOT NULL AND repair_start_time IS NOT NULL AND repair_end_time IS NOT NULL"""


GROUP_PERIOD_TOTALS_SQL = "WITH d AS (" + VEHICLE_RUNNING_1D_SQL + """),
g AS (
  SELECT d.*, CAST(stat_date AS DATE) AS day, 'province' AS group_type, province_code AS v FROM d
  UNION ALL SELECT d.*, CAST(stat_date AS DATE), 'city', city_code FROM d
  UNION ALL SELECT d.*, CAST(stat_date AS DATE), 'model', model_name FROM d
),
e AS (SELECT CAST(max(stat_date) AS DATE) AS e FROM d),
p AS (
  SELECT *, 'week' AS period_type, date_trunc('week', day) AS s FROM g
  UNION ALL SELECT *, 'month', date_trunc('month', day) FROM g
  UNION ALL SELECT *, 'quarter', date_trunc('quarter', day) FROM g
  UNION ALL SELECT g.*, 'last_7d', CAST(e - INTERVAL 6 DAY AS DATE) FROM g, e WHERE day >= e - INTERVAL 6 DAY
  UNION ALL SELECT *, 'to_date', NULL FROM g
)
SELECT group_type, CASE WHEN v IS NULL OR v = '-1' THEN 'Unknown' ELSE v END AS group_value, period_type,
  coalesce(strftime(s, '%Y-%m-%d'), min(stat_date)) AS period_start, count(DISTINCT vin) AS vehicle_cnt, sum(coalesce(total_mileage, 0)) AS total_mileage,
  CAST(sum(coalesce(driving_duration_min, 0)) AS BIGINT) AS driving_duration_min, sum(coalesce(energy_consumption_kwh, 0)) AS energy_kwh
FROM p GROUP BY group_type, group_value, period_type, s"""

USER_GROUP_SAFETY_SQL = "WITH b AS (SELECT DISTINCT * FROM (" + FACT_BEHAVIOR_SQL + ")), c AS (" + FACT_COMPLAINT_SQL + "), u AS (" + DIM_USER_DAILY_SQL + """),
x AS (
  SELECT user_id, dt, 1 AS e, CAST(risk_type IN ('FATIGUE', 'UNBUCKLED') AS INT) AS w, 0 AS k FROM b WHERE dt IS NOT NULL
  UNION ALL SELECT user_id, dt, 0, 0, 1 FROM c WHERE dt IS NOT NULL
),
n AS (
  SELECT left(dt, 7) AS month, coalesce(gender, '未知') AS gender, coalesce(age_group, 'Unknown') AS age_group, sum(e) AS e, sum(w) AS w, sum(k) AS k
  FROM x LEFT JOIN u ON x.user_id = u.user_id AND CAST(dt AS DATE) BETWEEN start_date AND end_date GROUP BY ALL
),
m AS (SELECT DISTINCT month, least(last_day(CAST(month || '-01' AS DATE)), (SELECT CAST(max(dt) AS DATE) FROM app_users)) AS ref FROM n),
z AS (SELECT month, gender, age_group, count(DISTINCT user_id) AS user_cnt FROM m JOIN u ON ref BETWEEN start_date AND end_date GROUP BY ALL)
SELECT month, gender, age_group, coalesce(user_cnt, 0) AS user_cnt, CAST(coalesce(e, 0) AS BIGINT) AS risk_event_cnt, CAST(coalesce(w, 0) AS BIGINT) AS warning_cnt,
  CAST(coalesce(k, 0) AS BIGINT) AS complaint_cnt, coalesce(e, 0) / nullif(user_cnt, 0) * 100 AS events_per_100_users,
  coalesce(k, 0) / nullif(user_cnt, 0) * 100 AS complaints_per_100_users
FROM z FULL JOIN n USING (month, gender, age_group)"""

BATTERY_BATCH_QUALITY_SQL = "WITH a AS (" + BATTERY_ABNORMAL_1D_SQL + "), c AS (" + FACT_BATTERY_CELL_SQL + """),
h AS (SELECT vin, dt AS stat_date, avg(soh) AS avg_soh FROM c GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY vin, dt ORDER BY pack_code DESC) AS rn FROM battery_pack),
d AS (
  SELECT a.*, h.avg_soh, p.pack_code, p.supplier_id, p.production_batch
  FROM a LEFT JOIN h USING (vin, stat_date) JOIN p ON p.rn = 1 AND p.vin = a.vin AND p.dt = a.stat_date
)
SELECT supplier_id, production_batch,
  coalesce((SELECT arg_max({'n': supplier_name}, dt).n FROM supplier_info s WHERE s.supplier_id = d.supplier_id), 'Unknown') AS supplier_name,
  count(DISTINCT pack_code) AS pack_cnt, count(*) AS vehicle_day_cnt,
  count(*) FILTER (WHERE greatest(voltage_abnormal_cnt, temp_abnormal_cnt, thermal_risk_cnt, consistency_risk_cnt) > 0) AS abnormal_day_cnt,
  count(*) FILTER (WHERE is_alarm_triggered = 1) AS alarm_day_cnt,
  count(*) FILTER (WHERE greatest(voltage_abnormal_cnt, temp_abnormal_cnt, thermal_risk_cnt, consistency_risk_cnt) > 0) / count(*) * 100 AS abnormal_day_rate,
  avg(avg_soh) AS avg_soh
FROM d GROUP BY supplier_id, production_batch"""

VEHICLE_SIM_HISTORY_SQL = """
WITH c AS (
  SELECT vin, CAST(dt AS DATE) AS day, iccid, operator, row_number() OVER (PARTITION BY vin, dt ORDER BY active_date DESC NULLS LAST, iccid DESC) AS rn
  FROM sim_card WHERE vin IS NOT NULL
),
f AS (SELECT *, lag(iccid) OVER (PARTITION BY vin ORDER BY day) AS before FROM c WHERE rn = 1),
v AS (
  SELECT vin, iccid, operator AS sim_operator,
    CASE WHEN day = (SELECT CAST(min(dt) AS DATE) FROM sim_card) THEN DATE '2020-01-01' ELSE day END AS start_date,
    CAST(coalesce(lead(day) OVER (PARTITION BY vin ORDER BY day) - INTERVAL 1 DAY, DATE '9999-12-31') AS DATE) AS end_date
  FROM f WHERE before IS DISTINCT FROM iccid
),
l AS (SELECT DISTINCT vin, event_time, iccid FROM vehicle_sys WHERE event_type = 'LOGIN' AND vin IS NOT NULL AND event_time IS NOT NULL AND iccid IS NOT NULL)
SELECT v.*, count(l.vin) AS login_cnt, count(l.vin) FILTER (WHERE l.iccid <> v.iccid) AS other_card_cnt
FROM v LEFT JOIN l ON l.vin = v.vin AND CAST(timezone('UTC', event_time) AS DATE) BETWEEN start_date AND end_date GROUP BY ALL"""
