"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names.  The test suite runs them in DuckDB and compares
the result with the Spark job.  The queries are written the plain way - whole
windows per key, direct range joins - so they check the distributed plans
(split windows, bucketed range joins, pre-aggregation) against the obvious one.
Shared pieces are common table expressions joined into each query.
"""

# Vehicle versions: one denormalised row per (dt, vin), a version opens on the
# first day and whenever plate or owner changes from the previous present day.
VEHICLE_DIM_CTE = """
vm_day AS (
  SELECT DISTINCT ON (dt, vin) dt, vin, plate_no, model_id, region_code
  FROM vehicle_master
),
vm_owner AS (
  SELECT dt, vin, user_id AS owner_id FROM (
    SELECT dt, vin, user_id, row_number() OVER (
      PARTITION BY dt, vin ORDER BY bind_time DESC NULLS LAST, id DESC) AS rn
    FROM owner_links WHERE relation_type = 1 AND is_valid = 1) WHERE rn = 1
),
vm_today AS (
  SELECT d.dt, d.vin, d.plate_no, d.model_id, m.model_name, m.series_name,
         m.battery_type, m.battery_capacity, o.owner_id, d.region_code,
         CAST(d.dt AS DATE) AS snap
  FROM vm_day d LEFT JOIN vm_owner o ON d.dt = o.dt AND d.vin = o.vin
  LEFT JOIN vehicle_models m ON d.model_id = m.model_id
),
vm_flag AS (
  SELECT *, row_number() OVER w AS rn,
         lag(coalesce(plate_no, '')) OVER w AS pp,
         lag(coalesce(owner_id, '')) OVER w AS po
  FROM vm_today WINDOW w AS (PARTITION BY vin ORDER BY snap)
),
vm_ver AS (
  SELECT *,
    CASE WHEN rn = 1 AND snap = (SELECT CAST(min(dt) AS DATE) FROM vehicle_master)
         THEN DATE '2020-01-01' ELSE snap END AS start_date,
    CAST(coalesce(lead(snap) OVER (PARTITION BY vin ORDER BY snap) - INTERVAL 1 DAY,
                  DATE '9999-12-31') AS DATE) AS end_date
  FROM vm_flag
  WHERE rn = 1 OR pp <> coalesce(plate_no, '') OR po <> coalesce(owner_id, '')
),
vdim AS (
  SELECT md5(vin || strftime(start_date, '%Y-%m-%d')) AS vehicle_sk, vin, plate_no,
         model_id, model_name, series_name, battery_type, battery_capacity, owner_id,
         region_code, 'Passenger Car' AS vehicle_type, start_date, end_date
  FROM vm_ver
)"""

DIM_VEHICLE_REPLAY_SQL = "WITH " + VEHICLE_DIM_CTE + "\nSELECT * FROM vdim"

DIM_VEHICLE_INITIAL_SQL = "WITH " + VEHICLE_DIM_CTE + """
SELECT md5(vin || '2020-01-01') AS vehicle_sk, vin, plate_no, model_id, model_name,
       series_name, battery_type, battery_capacity, owner_id, region_code,
       'Passenger Car' AS vehicle_type, DATE '2020-01-01' AS start_date,
       DATE '9999-12-31' AS end_date
FROM vm_today WHERE snap = (SELECT CAST(min(dt) AS DATE) FROM vehicle_master)"""

DIM_VEHICLE_AS_OF_SQL = ("WITH " + VEHICLE_DIM_CTE
                         + "\nSELECT * FROM vdim WHERE end_date = DATE '9999-12-31'")

# Telemetry rows with a vin and a time, on their UTC event date and vehicle version.
TRACK_CTE = """
trk AS (
  SELECT t.*, CAST(timezone('UTC', t.collect_time) AS DATE) AS event_date,
         strftime(CAST(timezone('UTC', t.collect_time) AS DATE), '%Y-%m-%d') AS edt
  FROM vehicle_track t WHERE t.vin IS NOT NULL AND t.collect_time IS NOT NULL
),
trk_v AS (
  SELECT trk.*, coalesce(v.vehicle_sk, '-1') AS vsk
  FROM trk LEFT JOIN vdim v
    ON trk.vin = v.vin AND trk.event_date BETWEEN v.start_date AND v.end_date
)"""

FACT_RUNNING_CTE = """
fr AS (
  SELECT vin, collect_time, vsk AS vehicle_sk, vehicle_status, charge_status, run_mode,
    speed, odometer / 10 AS odometer_km, total_voltage / 10 AS total_voltage,
    (total_current - 10000) / 10 AS total_current, soc / 10 AS soc,
    motors[1].motor_speed AS motor_speed, motors[1].motor_temp AS motor_temp,
    lat / 1000000 AS lat, lon / 1000000 AS lon,
    CASE WHEN lat = 0 OR lon = 0 OR abs(lat) > 90000000 OR abs(lon) > 180000000
              OR gps_status = 1 THEN 0 ELSE 1 END AS is_valid_gps,
    CASE WHEN lat = 0 OR lon = 0 OR abs(lat) > 90000000 THEN 'GPS_DRIFT'
         WHEN total_voltage IS NULL OR soc IS NULL THEN 'CRITICAL_FIELD_NULL'
         ELSE 'NORMAL' END AS data_quality_flag,
    edt AS dt
  FROM trk_v WHERE length(vin) = 17
)"""

FACT_RUNNING_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + "," + FACT_RUNNING_CTE
                    + "\nSELECT * FROM fr")

FACT_BATTERY_CELL_CTE = """
fbc AS (
  SELECT vin, collect_time, vsk AS vehicle_sk,
    list_transform(cell_volt_list, lambda x: x / 1000) AS cell_voltages,
    list_transform(probe_temp_list, lambda x: CAST(x - 40 AS DOUBLE)) AS probe_temps,
    list_max(cell_volt_list) / 1000 AS max_cell_voltage,
    list_min(cell_volt_list) / 1000 AS min_cell_voltage,
    list_sum(cell_volt_list) / len(cell_volt_list) / 1000 AS avg_cell_voltage,
    list_max(cell_volt_list) - list_min(cell_volt_list) AS voltage_diff_mv,
    CAST(list_max(probe_temp_list) - 40 AS DOUBLE) AS max_temp,
    CAST(list_min(probe_temp_list) - 40 AS DOUBLE) AS min_temp,
    CASE WHEN len(probe_temp_list) > 0
         THEN list_sum(probe_temp_list) / len(probe_temp_list) - 40 END AS avg_temp,
    CAST(list_max(probe_temp_list) - list_min(probe_temp_list) AS DOUBLE) AS temp_diff,
    CASE WHEN list_max(cell_volt_list) - list_min(cell_volt_list) > 100 THEN 1 ELSE 0 END
      AS is_voltage_abnormal,
    CASE WHEN list_max(probe_temp_list) - 40 > 55
           OR list_max(probe_temp_list) - list_min(probe_temp_list) > 10 THEN 1 ELSE 0 END
      AS is_temp_abnormal,
    pack_voltage / 10 AS pack_voltage, (pack_current - 10000) / 10 AS pack_current,
    soc / 10 AS soc, soh / 10 AS soh, edt AS dt
  FROM trk_v WHERE len(cell_volt_list) > 0
)"""

FACT_BATTERY_CELL_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + ","
                         + FACT_BATTERY_CELL_CTE + "\nSELECT * FROM fbc")

VEHICLE_RUNNING_1D_CTE = """
fr_prev AS (
  SELECT *,
    lag(odometer_km) OVER w AS p_odo, lag(vehicle_status) OVER w AS p_status,
    lag(collect_time) OVER w AS p_time, row_number() OVER w AS rn
  FROM fr WINDOW w AS (PARTITION BY vin, dt
                       ORDER BY collect_time NULLS FIRST, odometer_km NULLS FIRST,
                                vehicle_status NULLS FIRST, speed NULLS FIRST,
                                run_mode NULLS FIRST)
),
fr_step AS (
  SELECT *, CASE WHEN rn = 1 THEN 0.0 ELSE odometer_km - p_odo END AS step,
    vehicle_status = 1 AND (rn = 1 OR p_status IS DISTINCT FROM 1
        OR epoch_us(collect_time) - epoch_us(p_time) > 300 * 1000000) AS trip_start
  FROM fr_prev
),
run_agg AS (
  SELECT vin, dt AS stat_date,
    coalesce(sum(CASE WHEN speed > 0 THEN step END), 0.0) AS total_mileage,
    coalesce(sum(CASE WHEN speed > 0 AND run_mode = 1 THEN step END), 0.0) AS pure_electric_mileage,
    coalesce(sum(CASE WHEN speed > 0 AND run_mode = 2 THEN step END), 0.0) AS hybrid_mileage,
    coalesce(sum(CASE WHEN speed > 0 AND run_mode = 3 THEN step END), 0.0) AS fuel_mileage,
    CAST(floor(count(*) FILTER (WHERE vehicle_status = 1) * 30 / 60) AS BIGINT) AS driving_duration_min,
    CAST(floor(count(*) * 30 / 60) AS BIGINT) AS online_duration_min,
    count(*) FILTER (WHERE trip_start) AS trip_count,
    avg(CASE WHEN speed > 0 THEN speed END) AS avg_speed,
    max(speed) AS max_speed,
    sum(abs(total_current) * total_voltage / 1000 * 30 / 3600) AS energy_consumption_kwh,
    avg(soc) AS avg_soc, max(soc) - min(soc) AS soc_consumption,
    avg(total_voltage) AS avg_voltage, avg(total_current) AS avg_current,
    max(motor_temp) AS max_motor_temp,
    count(*) AS valid_record_cnt,
    count(*) FILTER (WHERE is_valid_gps = 0) AS invalid_gps_cnt
  FROM fr_step GROUP BY vin, dt
),
cell_agg AS (
  SELECT vin, dt AS stat_date, max(max_temp) AS max_battery_temp,
         avg(avg_temp) AS avg_battery_temp
  FROM fbc GROUP BY vin, dt
),
vr1d AS (
  SELECT r.vin, r.stat_date, coalesce(v.vehicle_sk, '-1') AS vehicle_sk, v.model_name,
    v.battery_type, substr(v.region_code, 1, 2) AS province_code,
    substr(v.region_code, 1, 4) AS city_code,
    r.total_mileage, r.pure_electric_mileage, r.hybrid_mileage, r.fuel_mileage,
    r.driving_duration_min, r.online_duration_min, r.trip_count, r.avg_speed, r.max_speed,
    r.energy_consumption_kwh,
    CASE WHEN r.total_mileage <> 0 THEN r.energy_consumption_kwh / r.total_mileage * 100 END
      AS avg_energy_per_100km,
    r.avg_soc, r.soc_consumption, r.avg_voltage, r.avg_current,
    c.max_battery_temp, c.avg_battery_temp, r.max_motor_temp,
    r.valid_record_cnt, r.invalid_gps_cnt,
    (1 - r.invalid_gps_cnt / r.valid_record_cnt) * 100 AS data_quality_score
  FROM run_agg r
  LEFT JOIN cell_agg c ON r.vin = c.vin AND r.stat_date = c.stat_date
  LEFT JOIN vdim v ON r.vin = v.vin
    AND CAST(r.stat_date AS DATE) BETWEEN v.start_date AND v.end_date
)"""

VEHICLE_RUNNING_1D_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + ","
                          + FACT_RUNNING_CTE + "," + FACT_BATTERY_CELL_CTE + ","
                          + VEHICLE_RUNNING_1D_CTE + "\nSELECT * FROM vr1d")

USER_TODAY_CTE = """
u_day AS (SELECT DISTINCT ON (dt, user_id) * FROM app_users),
u_today AS (
  SELECT dt, user_id,
    CASE WHEN user_name IS NULL THEN 'Unknown'
         WHEN length(user_name) <= 1 THEN user_name || '*'
         ELSE substring(user_name, 1, 1) || '**' END AS user_name_mask,
    CASE WHEN gender = 1 THEN '男' WHEN gender = 2 THEN '女' ELSE '未知' END AS gender,
    coalesce(age, -1) AS age,
    CASE WHEN age IS NULL OR age < 0 THEN 'Unknown' WHEN age < 18 THEN '<18'
         WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
         WHEN age <= 60 THEN '46-60' ELSE '>60' END AS age_group,
    coalesce(license_level, 'Unknown') AS license_level,
    coalesce(register_city, 'Unknown') AS register_city,
    CAST(dt AS DATE) AS snap
  FROM u_day
)"""

DIM_USER_INITIAL_SQL = "WITH " + USER_TODAY_CTE + """
SELECT md5(user_id || dt) AS user_sk, user_id, user_name_mask, gender, age, age_group,
       license_level, register_city, snap AS start_date, DATE '9999-12-31' AS end_date
FROM u_today WHERE dt = (SELECT min(dt) FROM app_users)"""

DIM_USER_DAILY_SQL = "WITH " + USER_TODAY_CTE + """,
u_flag AS (
  SELECT *, row_number() OVER w AS rn, lag(gender) OVER w AS pg, lag(age) OVER w AS pa,
         lag(license_level) OVER w AS pl, lag(register_city) OVER w AS pc
  FROM u_today WINDOW w AS (PARTITION BY user_id ORDER BY snap)
),
u_ver AS (
  SELECT *, CAST(coalesce(lead(snap) OVER (PARTITION BY user_id ORDER BY snap)
                          - INTERVAL 1 DAY, DATE '9999-12-31') AS DATE) AS end_date
  FROM u_flag
  WHERE rn = 1 OR pg IS DISTINCT FROM gender OR pa IS DISTINCT FROM age
     OR pl IS DISTINCT FROM license_level OR pc IS DISTINCT FROM register_city
)
SELECT md5(user_id || strftime(snap, '%Y-%m-%d')) AS user_sk, user_id, user_name_mask, gender,
       age, age_group, license_level, register_city, snap AS start_date, end_date
FROM u_ver"""

DIM_FAULT_CODE_SQL = """
SELECT dtc_code AS fault_sk, dtc_code, description AS fault_name, risk_level,
  CASE risk_level WHEN 1 THEN '一般故障(L1)' WHEN 2 THEN '严重故障(L2)'
                  WHEN 3 THEN '致命故障(L3)' ELSE '未知' END AS fault_level_name,
  CASE system_module WHEN 'BMS' THEN '电池' WHEN 'MCU' THEN '电机' WHEN 'VCU' THEN '整车'
                     ELSE '其他' END AS category,
  CASE WHEN risk_level >= 2 THEN 1 ELSE 0 END AS is_safety_related
FROM fault_codes"""

DIM_CHARGING_PILE_SQL = """
SELECT p.pile_id, p.dt, p.pile_id AS pile_name, p.station_id, s.station_name,
  CASE s.operator_id WHEN '1001' THEN '特来电' WHEN '1002' THEN '国家电网' ELSE '其他' END
    AS operator_name,
  CASE p.connector_type WHEN 1 THEN 'DC' WHEN 2 THEN 'AC' ELSE 'Unknown' END AS connector,
  p.power_rating, p.status, substr(s.region_code, 1, 2) AS province_code,
  substr(s.region_code, 1, 4) AS city_code,
  CAST(s.lon AS VARCHAR) || ',' || CAST(s.lat AS VARCHAR) AS geo_location
FROM charge_piles p JOIN charge_stations s ON p.dt = s.dt AND p.station_id = s.station_id"""

DIM_REGION_SQL = """
WITH leaf AS (
  SELECT * FROM region_tree r
  WHERE NOT EXISTS (SELECT 1 FROM region_tree c WHERE c.parent_id = r.id)
),
chain AS (
  SELECT l.id, l.name, l.level, p1.id AS i1, p1.name AS n1, p1.level AS l1,
         p2.id AS i2, p2.name AS n2, p2.level AS l2
  FROM leaf l LEFT JOIN region_tree p1 ON l.parent_id = p1.id
  LEFT JOIN region_tree p2 ON p1.parent_id = p2.id
),
named AS (
  SELECT *,
    CASE WHEN level = 1 THEN id WHEN l1 = 1 THEN i1 WHEN l2 = 1 THEN i2 END AS pid,
    CASE WHEN level = 1 THEN name WHEN l1 = 1 THEN n1 WHEN l2 = 1 THEN n2 END AS pname,
    CASE WHEN level = 2 THEN id WHEN l1 = 2 THEN i1 WHEN l2 = 2 THEN i2 END AS cid,
    CASE WHEN level = 2 THEN name WHEN l1 = 2 THEN n1 WHEN l2 = 2 THEN n2 END AS cname,
    CASE WHEN level = 3 THEN id WHEN l1 = 3 THEN i1 WHEN l2 = 3 THEN i2 END AS did,
    CASE WHEN level = 3 THEN name WHEN l1 = 3 THEN n1 WHEN l2 = 3 THEN n2 END AS dname
  FROM chain
)
SELECT id AS region_id, name AS region_name, level AS region_level,
  coalesce(pid, '-1') AS province_id, coalesce(pname, 'N/A') AS province_name,
  coalesce(cid, '-1') AS city_id, coalesce(cname, 'N/A') AS city_name,
  coalesce(did, '-1') AS district_id, coalesce(dname, 'N/A') AS district_name,
  coalesce(pname, '') || coalesce(cname, '') || coalesce(dname, '') AS full_name
FROM named"""

FACT_BEHAVIOR_CTE = """
ev AS (
  SELECT r.*, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    CASE risk_type WHEN 'RAPID_ACCEL' THEN 'HARD_ACCEL' WHEN 'NO_SEATBELT' THEN 'UNBUCKLED'
                   ELSE risk_type END AS rtype
  FROM risk_events r WHERE vin IS NOT NULL AND event_time IS NOT NULL
),
fb AS (
SELECT md5(e.vin || strftime(timezone('UTC', e.event_time), '%Y-%m-%d %H:%M:%S.%g') || e.rtype)
    AS event_id,
  e.vin, e.user_id, coalesce(v.vehicle_sk, '-1') AS vehicle_sk, e.event_time,
  e.rtype AS risk_type,
  CASE e.rtype WHEN 'HARD_BRAKE' THEN '急刹车' WHEN 'HARD_ACCEL' THEN '急加速'
    WHEN 'SHARP_TURN' THEN '急转弯' WHEN 'SPEEDING' THEN '超速' WHEN 'FATIGUE' THEN '疲劳驾驶'
    WHEN 'UNBUCKLED' THEN '未系安全带' ELSE e.rtype END AS risk_label,
  CASE WHEN g_value >= 0.6 THEN 'HIGH' WHEN g_value >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END
    AS risk_level,
  g_value,
  CASE WHEN duration <> 0 THEN abs(end_speed - start_speed) / duration * 3.6 END
    AS acceleration_g,
  CASE WHEN duration <> 0 THEN abs(end_speed - start_speed) / 3.6 / duration END
    AS acceleration_mps2,
  duration, max_speed, strftime(e.event_date, '%Y-%m-%d') AS dt
FROM ev e LEFT JOIN vdim v ON e.vin = v.vin AND e.event_date BETWEEN v.start_date AND v.end_date
)"""

FACT_BEHAVIOR_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_BEHAVIOR_CTE + "\nSELECT * FROM fb"

FACT_BATTERY_EXTREME_SQL = "WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + """
SELECT vin, collect_time, vsk AS vehicle_sk, max_voltage_system_no, max_voltage_cell_no,
  max_voltage_value / 1000 AS max_voltage, min_voltage_system_no, min_voltage_cell_no,
  min_voltage_value / 1000 AS min_voltage,
  max_voltage_value - min_voltage_value AS voltage_diff_mv,
  CAST(max_temp_value - 40 AS DOUBLE) AS max_temp, CAST(min_temp_value - 40 AS DOUBLE) AS min_temp,
  CAST(max_temp_value - min_temp_value AS DOUBLE) AS temp_diff,
  CASE WHEN max_temp_value - 40 > 60 OR max_temp_value - min_temp_value > 15 THEN 1 ELSE 0 END
    AS is_thermal_risk,
  CASE WHEN max_voltage_value - min_voltage_value > 150 THEN 1 ELSE 0 END AS is_consistency_risk,
  edt AS dt
FROM trk_v WHERE max_voltage_value IS NOT NULL"""

FACT_CHARGE_MONITOR_CTE = """
fcm AS (
  SELECT vin, collect_time, vsk AS vehicle_sk, charger_id, station_id, charge_status,
    total_voltage / 10 AS voltage, (total_current - 10000) / 10 AS current,
    total_voltage / 10 * abs((total_current - 10000) / 10) / 1000 AS power_kw,
    soc / 10 AS soc,
    CAST(list_max(probe_temp_list) - 40 AS DOUBLE) AS max_probe_temp,
    CASE WHEN list_max(probe_temp_list) - 40 > 50 THEN 1 ELSE 0 END AS is_over_temp,
    CASE WHEN abs((total_current - 10000) / 10) > 200 THEN 1 ELSE 0 END AS is_over_current,
    edt AS dt
  FROM trk_v WHERE charge_status IN (1, 2) AND charger_id IS NOT NULL
)"""

FACT_CHARGE_MONITOR_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + ","
                           + FACT_CHARGE_MONITOR_CTE + "\nSELECT * FROM fcm")

FACT_ALARM_CTE = """
codes AS (SELECT *, unnest(fault_codes) AS fault_code FROM trk_v),
fa AS (
SELECT md5(c.vin || strftime(timezone('UTC', c.collect_time), '%Y-%m-%d %H:%M:%S.%f')
           || c.fault_code) AS alarm_record_id,
  c.vin, c.collect_time, c.vsk AS vehicle_sk, c.fault_code, c.alarm_level AS fault_level,
  f.description AS fault_name, f.system_module, f.risk_level AS dict_risk_level,
  CASE f.system_module WHEN 'BMS' THEN '电池' WHEN 'MCU' THEN '电机' WHEN 'VCU' THEN '整车'
                       ELSE '其他' END AS category,
  c.speed, c.soc / 10 AS soc, c.odometer / 10 AS odometer_km, c.edt AS dt
FROM codes c LEFT JOIN fault_codes f ON c.fault_code = f.dtc_code
)"""

FACT_ALARM_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + "," + FACT_ALARM_CTE
                  + "\nSELECT * FROM fa")

FACT_CHARGE_SESSION_CTE = """
cs_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY dt DESC,
      greatest(plug_in_time, start_charge_time, end_charge_time, pull_out_time) DESC NULLS LAST,
      session_status DESC NULLS LAST) AS rn
    FROM charge_sessions) WHERE rn = 1
),
fcs AS (
  SELECT s.session_id, s.vin, s.user_id, coalesce(v.vehicle_sk, '-1') AS vehicle_sk, s.pile_id,
    s.station_id, s.plug_in_time, s.start_charge_time, s.end_charge_time, s.pull_out_time,
    CAST(trunc((epoch_us(start_charge_time) - epoch_us(plug_in_time)) / 60000000) AS INT) AS wait_min,
    CAST(trunc((epoch_us(end_charge_time) - epoch_us(start_charge_time)) / 60000000) AS INT) AS charge_min,
    CAST(trunc((epoch_us(pull_out_time) - epoch_us(plug_in_time)) / 60000000) AS INT) AS total_min,
    start_soc / 10 AS start_soc, end_soc / 10 AS end_soc, end_soc / 10 - start_soc / 10 AS soc_gain,
    charged_energy / 100 AS energy_kwh, charged_amount / 100 AS amount,
    CASE WHEN epoch_us(end_charge_time) - epoch_us(start_charge_time) > 0
         THEN charged_energy / 100 / ((epoch_us(end_charge_time) - epoch_us(start_charge_time))
                                      / 1000000 / 3600) END AS avg_power_kw,
    CASE session_status WHEN 1 THEN 'CHARGING' WHEN 2 THEN 'COMPLETED' WHEN 3 THEN 'ABNORMAL'
                        WHEN 4 THEN 'PAID' ELSE 'UNKNOWN' END AS session_status,
    stop_reason, CASE WHEN session_status = 3 THEN 1 ELSE 0 END AS is_abnormal_stop,
    strftime(CAST(timezone('UTC', plug_in_time) AS DATE), '%Y-%m-%d') AS dt
  FROM cs_latest s LEFT JOIN vdim v ON s.vin = v.vin
    AND CAST(timezone('UTC', s.plug_in_time) AS DATE) BETWEEN v.start_date AND v.end_date
)"""

FACT_CHARGE_SESSION_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + FACT_CHARGE_SESSION_CTE
                           + "\nSELECT * FROM fcs")

FACT_WORKORDER_CTE = """
wo_env AS (
  SELECT DISTINCT database, "table", type, ts, data FROM biz_changes
  WHERE "table" = 'alarm_workorder' AND type IN ('insert', 'update')
),
wo_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY data->>'$.workorder_id'
      ORDER BY ts DESC, CASE type WHEN 'update' THEN 1 ELSE 0 END DESC, data DESC) AS rn
    FROM wo_env) WHERE rn = 1
),
wo_p AS (
  SELECT data->>'$.workorder_id' AS workorder_id, data->>'$.vin' AS vin,
    data->>'$.alarm_record_id' AS alarm_record_id, data->>'$.user_id' AS user_id,
    CAST(data->>'$.alarm_trigger_time' AS BIGINT) AS t_trig,
    CAST(data->>'$.create_time' AS BIGINT) AS t_create,
    CAST(data->>'$.assign_time' AS BIGINT) AS t_assign,
    CAST(data->>'$.contact_user_time' AS BIGINT) AS t_contact,
    CAST(data->>'$.rescue_arrive_time' AS BIGINT) AS t_arrive,
    CAST(data->>'$.close_time' AS BIGINT) AS t_close,
    data->>'$.status' AS workorder_status, data->>'$.priority' AS priority,
    data->>'$.handle_result' AS handle_result,
    CAST(data->>'$.feedback_score' AS INT) AS feedback_score,
    CAST(data->>'$.is_resolved' AS INT) AS is_resolved, data->>'$.operator_id' AS operator_id,
    data->>'$.rescue_team_id' AS rescue_team_id, CAST(data->>'$.lat' AS DOUBLE) AS lat,
    CAST(data->>'$.lon' AS DOUBLE) AS lon, epoch_ms(ts) AS update_time
  FROM wo_latest
),
fw AS (
SELECT p.workorder_id, p.vin, coalesce(v.vehicle_sk, '-1') AS vehicle_sk, p.alarm_record_id,
  p.user_id, to_timestamp(t_trig) AS alarm_trigger_time, to_timestamp(t_create) AS create_time,
  to_timestamp(t_assign) AS assign_time, to_timestamp(t_contact) AS contact_user_time,
  to_timestamp(t_arrive) AS rescue_arrive_time, to_timestamp(t_close) AS close_time,
  t_create - t_trig AS response_lag_sec, (t_close - t_create) / 3600 AS handle_duration_hour,
  workorder_status, priority, handle_result, feedback_score, is_resolved, operator_id,
  rescue_team_id, p.lat, p.lon, update_time,
  strftime(CAST(timezone('UTC', to_timestamp(t_create)) AS DATE), '%Y-%m-%d') AS dt
FROM wo_p p LEFT JOIN vdim v ON p.vin = v.vin
  AND CAST(timezone('UTC', to_timestamp(t_create)) AS DATE) BETWEEN v.start_date AND v.end_date
)"""

FACT_WORKORDER_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_WORKORDER_CTE + "\nSELECT * FROM fw"

TEAM_RESPONSE_QUARTERLY_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_WORKORDER_CTE + """,
tq AS (
  SELECT coalesce(rescue_team_id, 'Unknown') AS team_id,
    CAST(year(timezone('UTC', create_time)) AS VARCHAR) || '-Q'
      || CAST(quarter(timezone('UTC', create_time)) AS VARCHAR) AS quarter,
    response_lag_sec,
    (epoch_us(rescue_arrive_time) - epoch_us(create_time)) / 60000000.0 AS arrive_min
  FROM fw WHERE create_time IS NOT NULL
)
SELECT team_id, quarter, count(*) AS workorder_cnt, avg(response_lag_sec) AS avg_response_lag_sec,
  count(*) FILTER (WHERE response_lag_sec > 300) AS timeout_cnt,
  avg(arrive_min) AS avg_rescue_arrival_min,
  CASE WHEN count(arrive_min) <> 0
    THEN count(*) FILTER (WHERE arrive_min > 30) / count(arrive_min) * 100 END
    AS rescue_over_30min_share
FROM tq GROUP BY team_id, quarter"""

CHANGE_HISTORY_SQL = """
WITH env AS (
  SELECT DISTINCT database, "table", type, ts, data FROM biz_changes
  WHERE "table" IN ('alarm_workorder', 'safety_complaint', 'accident_report', 'maintenance_order')
),
keyed AS (
  SELECT *, CASE "table" WHEN 'alarm_workorder' THEN data->>'$.workorder_id'
    WHEN 'safety_complaint' THEN data->>'$.complaint_id'
    WHEN 'accident_report' THEN data->>'$.report_id'
    ELSE data->>'$.order_id' END AS record_id
  FROM env
),
ordered AS (
  SELECT *, lead(epoch_ms(ts)) OVER (PARTITION BY "table", record_id ORDER BY ts,
      CASE type WHEN 'delete' THEN 2 WHEN 'update' THEN 1 ELSE 0 END, data) AS valid_to
  FROM keyed
)
SELECT "table" AS source_table, record_id, type AS change_type, epoch_ms(ts) AS valid_from,
  valid_to, CASE WHEN valid_to IS NULL AND type <> 'delete' THEN 1 ELSE 0 END AS is_current,
  CASE WHEN type = 'delete' THEN 1 ELSE 0 END AS is_deleted, data
FROM ordered"""

TRIMMED_MEAN_ENERGY_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_CHARGE_SESSION_CTE + """
SELECT station_id, count(*) AS session_cnt,
  (sum(energy_kwh) - max(energy_kwh) - min(energy_kwh)) / (count(*) - 2) AS trimmed_mean_kwh
FROM fcs WHERE station_id IS NOT NULL AND energy_kwh IS NOT NULL
GROUP BY station_id HAVING count(*) > 2"""

LONGEST_ACTIVE_STREAK_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + ","
                             + FACT_RUNNING_CTE + """,
days AS (SELECT DISTINCT vin, CAST(dt AS DATE) AS d FROM fr),
brk AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR d - lag(d) OVER w > 2 THEN 1 ELSE 0 END AS b
  FROM days WINDOW w AS (PARTITION BY vin ORDER BY d)
),
spans AS (
  SELECT vin, sum(b) OVER (PARTITION BY vin ORDER BY d ROWS UNBOUNDED PRECEDING) AS span, d
  FROM brk
),
agg AS (
  SELECT vin, span, min(d) AS s, max(d) AS e, max(d) - min(d) + 1 AS len FROM spans
  GROUP BY vin, span
)
SELECT vin, CAST(len AS BIGINT) AS longest_span_days, strftime(s, '%Y-%m-%d') AS span_start,
       strftime(e, '%Y-%m-%d') AS span_end
FROM (SELECT *, row_number() OVER (PARTITION BY vin ORDER BY len DESC, s) AS rn FROM agg)
WHERE rn = 1""")

LINK_CTE = """
pairs AS (
  SELECT m.*, s.session_id, row_number() OVER (PARTITION BY m.vin, m.collect_time, m.power_kw,
      m.max_probe_temp, m.is_over_temp, m.is_over_current, m.soc, m.charger_id
      ORDER BY s.start_charge_time DESC, s.session_id DESC) AS rn
  FROM fcm m JOIN fcs s ON m.vin = s.vin AND s.start_charge_time <= m.collect_time
    AND (s.end_charge_time IS NULL OR m.collect_time < s.end_charge_time)
),
best AS (
  SELECT DISTINCT vin, collect_time, first(session_id ORDER BY rn) AS session_id
  FROM pairs GROUP BY vin, collect_time
),
per AS (
  SELECT b.session_id, count(*) AS sample_cnt, max(m.power_kw) AS max_power_kw,
         max(m.max_probe_temp) AS max_probe_temp, sum(m.is_over_temp) AS over_temp_cnt,
         sum(m.is_over_current) AS over_current_cnt
  FROM fcm m JOIN best b ON m.vin = b.vin AND m.collect_time = b.collect_time
  GROUP BY b.session_id
),
lss AS (
SELECT s.session_id, s.vin, coalesce(p.sample_cnt, 0) AS sample_cnt, p.max_power_kw,
  p.max_probe_temp, CAST(coalesce(p.over_temp_cnt, 0) AS BIGINT) AS over_temp_cnt,
  CAST(coalesce(p.over_current_cnt, 0) AS BIGINT) AS over_current_cnt
FROM fcs s LEFT JOIN per p ON s.session_id = p.session_id
)"""

LINK_SESSION_SAMPLES_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + ","
                            + FACT_CHARGE_MONITOR_CTE + "," + FACT_CHARGE_SESSION_CTE + ","
                            + LINK_CTE + "\nSELECT * FROM lss")

PEAK_STATION_CONCURRENCY_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_CHARGE_SESSION_CTE + """,
moves AS (
  SELECT station_id AS g, plug_in_time AS t, 1 AS d FROM fcs
  WHERE station_id IS NOT NULL AND plug_in_time IS NOT NULL
  UNION ALL
  SELECT station_id, pull_out_time, -1 FROM fcs
  WHERE station_id IS NOT NULL AND plug_in_time IS NOT NULL AND pull_out_time IS NOT NULL
),
net AS (SELECT g, t, sum(d) AS d FROM moves GROUP BY g, t HAVING sum(d) <> 0),
occ AS (
  SELECT g, t, sum(d) OVER (PARTITION BY g ORDER BY t ROWS UNBOUNDED PRECEDING) AS occ,
         lead(t) OVER (PARTITION BY g ORDER BY t) AS next_t
  FROM net
),
pk AS (SELECT *, max(occ) OVER (PARTITION BY g) AS peak FROM occ)
SELECT g AS station_id, CAST(peak AS BIGINT) AS peak_cnt, t AS peak_start, next_t AS peak_end,
  (epoch_us(next_t) - epoch_us(t)) / 60000000 AS peak_minutes
FROM pk WHERE occ = peak"""

FACT_COMPLAINT_CTE = """
co_env AS (
  SELECT DISTINCT database, "table", type, ts, data FROM biz_changes
  WHERE "table" = 'safety_complaint' AND type IN ('insert', 'update')
),
co_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY data->>'$.complaint_id'
      ORDER BY ts DESC, CASE type WHEN 'update' THEN 1 ELSE 0 END DESC, data DESC) AS rn
    FROM co_env) WHERE rn = 1
),
co_p AS (
  SELECT data->>'$.complaint_id' AS complaint_id, data->>'$.user_id' AS user_id,
    data->>'$.vin' AS vin, data->>'$.complaint_type' AS complaint_type,
    data->>'$.complaint_channel' AS complaint_channel,
    data->>'$.severity_level' AS severity_level,
    CAST(data->>'$.submit_time' AS BIGINT) AS t_submit,
    CAST(data->>'$.accept_time' AS BIGINT) AS t_accept,
    CAST(data->>'$.verify_time' AS BIGINT) AS t_verify,
    CAST(data->>'$.resolve_time' AS BIGINT) AS t_resolve,
    CAST(data->>'$.close_time' AS BIGINT) AS t_close,
    CAST(data->>'$.callback_time' AS BIGINT) AS t_callback,
    data->>'$.status' AS complaint_status,
    CAST(data->>'$.is_quality_issue' AS INT) AS is_quality_issue,
    data->>'$.resolution_type' AS resolution_type,
    CAST(data->>'$.compensation_amount' AS DOUBLE) / 100 AS compensation,
    CAST(data->>'$.user_satisfaction' AS INT) AS user_satisfaction,
    CAST(data->>'$.is_escalated' AS INT) AS is_escalated,
    data->>'$.province' AS province, data->>'$.city' AS city, epoch_ms(ts) AS update_time
  FROM co_latest
),
fco AS (
SELECT p.complaint_id, p.user_id, p.vin, coalesce(v.vehicle_sk, '-1') AS vehicle_sk,
  complaint_type, complaint_channel, severity_level, to_timestamp(t_submit) AS submit_time,
  to_timestamp(t_accept) AS accept_time, to_timestamp(t_verify) AS verify_time,
  to_timestamp(t_resolve) AS resolve_time, to_timestamp(t_close) AS close_time,
  to_timestamp(t_callback) AS callback_time,
  (t_accept - t_submit) / 3600 AS response_lag_hour,
  (t_close - t_submit) / 86400 AS handle_duration_day, complaint_status, is_quality_issue,
  resolution_type, compensation, user_satisfaction, is_escalated, province, city, update_time,
  strftime(CAST(timezone('UTC', to_timestamp(t_submit)) AS DATE), '%Y-%m-%d') AS dt
FROM co_p p LEFT JOIN vdim v ON p.vin = v.vin
  AND CAST(timezone('UTC', to_timestamp(t_submit)) AS DATE) BETWEEN v.start_date AND v.end_date
)"""

FACT_COMPLAINT_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_COMPLAINT_CTE + "\nSELECT * FROM fco"

ACCIDENT_LATEST_SQL = "WITH " + VEHICLE_DIM_CTE + """,
ac_env AS (
  SELECT DISTINCT database, "table", type, ts, data FROM biz_changes
  WHERE "table" = 'accident_report' AND type IN ('insert', 'update')
),
ac_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY data->>'$.report_id'
      ORDER BY ts DESC, CASE type WHEN 'update' THEN 1 ELSE 0 END DESC, data DESC) AS rn
    FROM ac_env) WHERE rn = 1
),
ac_p AS (
  SELECT data->>'$.report_id' AS report_id, data->>'$.vin' AS vin,
    to_timestamp(CAST(data->>'$.accident_time' AS BIGINT)) AS accident_time,
    data->>'$.accident_level' AS accident_level, data->>'$.road_condition' AS road_condition,
    data->>'$.weather' AS weather, CAST(data->>'$.is_fire' AS INT) AS is_fire,
    CAST(data->>'$.casualties' AS INT) AS casualties, epoch_ms(ts) AS update_time
  FROM ac_latest
)
SELECT p.report_id, p.vin, coalesce(v.vehicle_sk, '-1') AS vehicle_sk, accident_time,
  accident_level, road_condition, weather, is_fire, casualties, update_time,
  strftime(CAST(timezone('UTC', accident_time) AS DATE), '%Y-%m-%d') AS dt
FROM ac_p p LEFT JOIN vdim v ON p.vin = v.vin
  AND CAST(timezone('UTC', accident_time) AS DATE) BETWEEN v.start_date AND v.end_date"""

VEHICLE_BEHAVIOR_1D_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + "," + FACT_RUNNING_CTE
                           + "," + FACT_BATTERY_CELL_CTE + "," + VEHICLE_RUNNING_1D_CTE + ","
                           + FACT_BEHAVIOR_CTE + """,
b AS (
  SELECT vin, dt AS stat_date, max(vehicle_sk) AS vehicle_sk, count(*) AS total_risk_event_cnt,
    count(*) FILTER (WHERE risk_type = 'HARD_BRAKE') AS hard_brake_cnt,
    count(*) FILTER (WHERE risk_type = 'HARD_ACCEL') AS hard_accel_cnt,
    count(*) FILTER (WHERE risk_type = 'SHARP_TURN') AS sharp_turn_cnt,
    count(*) FILTER (WHERE risk_type = 'SPEEDING') AS speeding_cnt,
    count(*) FILTER (WHERE risk_type = 'FATIGUE') AS fatigue_driving_cnt,
    count(*) FILTER (WHERE risk_type = 'UNBUCKLED') AS unbuckled_cnt,
    count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_cnt,
    count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk_cnt,
    count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk_cnt,
    max(g_value) AS max_g_value, max(acceleration_g) AS max_acceleration,
    max(max_speed) AS max_speed_value
  FROM fb GROUP BY vin, dt
)
SELECT b.*, 100.0 - (2 * hard_brake_cnt + 1.5 * hard_accel_cnt + 3 * speeding_cnt
                     + 5 * fatigue_driving_cnt + 1 * unbuckled_cnt) AS driving_score,
  CASE WHEN r.total_mileage <> 0 THEN total_risk_event_cnt / r.total_mileage * 100 END
    AS risk_event_per_100km
FROM b LEFT JOIN vr1d r ON b.vin = r.vin AND b.stat_date = r.stat_date""")

FACT_BATTERY_EXTREME_CTE = """
fbe AS (
  SELECT vin, collect_time, edt AS dt,
    CASE WHEN max_temp_value - 40 > 60 OR max_temp_value - min_temp_value > 15 THEN 1 ELSE 0 END
      AS is_thermal_risk,
    CASE WHEN max_voltage_value - min_voltage_value > 150 THEN 1 ELSE 0 END AS is_consistency_risk
  FROM trk_v WHERE max_voltage_value IS NOT NULL
)"""

BATTERY_ABNORMAL_1D_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + ","
                           + FACT_BATTERY_CELL_CTE + "," + FACT_BATTERY_EXTREME_CTE + ","
                           + FACT_ALARM_CTE + """,
smp AS (
  SELECT vin, collect_time, dt, max(is_voltage_abnormal) AS fv, max(is_temp_abnormal) AS ft,
         max(voltage_diff_mv) AS diff_mv, max(max_temp) AS max_temp
  FROM fbc GROUP BY vin, collect_time, dt
),
ext AS (
  SELECT vin, collect_time, max(is_thermal_risk) AS th, max(is_consistency_risk) AS co
  FROM fbe GROUP BY vin, collect_time
),
s2 AS (
  SELECT s.*, coalesce(e.th, 0) AS fth, coalesce(e.co, 0) AS fco,
    CASE WHEN fv = 1 OR ft = 1 OR e.th = 1 OR e.co = 1 THEN 1 ELSE 0 END AS ab
  FROM smp s LEFT JOIN ext e ON s.vin = e.vin AND s.collect_time = e.collect_time
),
s3 AS (
  SELECT *, lag(ab) OVER w AS pab, lag(collect_time) OVER w AS pt
  FROM s2 WINDOW w AS (PARTITION BY vin, dt ORDER BY collect_time)
),
s4 AS (
  SELECT *, sum(CASE WHEN ab = 1 AND (pt IS NULL OR pab = 0
                     OR epoch_us(collect_time) - epoch_us(pt) > 300000000) THEN 1 ELSE 0 END)
    OVER (PARTITION BY vin, dt ORDER BY collect_time ROWS UNBOUNDED PRECEDING) AS run_id
  FROM s3
),
runs AS (
  SELECT vin, dt, max(n) AS longest FROM (
    SELECT vin, dt, run_id, count(*) AS n FROM s4 WHERE ab = 1 GROUP BY vin, dt, run_id)
  GROUP BY vin, dt
),
al AS (
  SELECT vin, dt, count(*) FILTER (WHERE fault_name LIKE '%绝缘%') AS ins,
    max(CASE WHEN category = '电池' THEN 1 ELSE 0 END) AS trig
  FROM fa GROUP BY vin, dt
),
g AS (
  SELECT vin, dt, count(*) FILTER (WHERE fv = 1) AS voltage_abnormal_cnt,
    count(*) FILTER (WHERE ft = 1) AS temp_abnormal_cnt,
    count(*) FILTER (WHERE fth = 1) AS thermal_risk_cnt,
    count(*) FILTER (WHERE fco = 1) AS consistency_risk_cnt,
    count(*) FILTER (WHERE ab = 1) AS abn,
    max(CASE WHEN ab = 1 THEN diff_mv END) AS max_voltage_diff_value,
    max(CASE WHEN ab = 1 THEN max_temp END) AS max_temp_value
  FROM s2 GROUP BY vin, dt
)
SELECT g.vin, g.dt AS stat_date, voltage_abnormal_cnt, temp_abnormal_cnt, thermal_risk_cnt,
  consistency_risk_cnt, CAST(coalesce(al.ins, 0) AS BIGINT) AS insulation_fault_cnt,
  CAST(floor(abn * 30 / 60) AS BIGINT) AS total_abnormal_duration_min,
  CAST(coalesce(floor(r.longest * 30 / 60), 0) AS BIGINT) AS max_continuous_abnormal_min,
  CAST(max_voltage_diff_value AS INT) AS max_voltage_diff_value, max_temp_value,
  coalesce(al.trig, 0) AS is_alarm_triggered
FROM g LEFT JOIN runs r ON g.vin = r.vin AND g.dt = r.dt
LEFT JOIN al ON g.vin = al.vin AND g.dt = al.dt""")

VEHICLE_CHARGING_1D_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + ","
                           + FACT_CHARGE_MONITOR_CTE + "," + FACT_CHARGE_SESSION_CTE + ","
                           + LINK_CTE + """,
j AS (SELECT s.*, l.max_power_kw, l.max_probe_temp, l.over_temp_cnt AS otc,
             l.over_current_cnt AS occ
      FROM fcs s LEFT JOIN lss l ON s.session_id = l.session_id)
SELECT vin, dt AS stat_date, max(vehicle_sk) AS vehicle_sk, count(*) AS charge_session_cnt,
  count(*) FILTER (WHERE session_status = 'COMPLETED') AS completed_session_cnt,
  CAST(sum(is_abnormal_stop) AS BIGINT) AS abnormal_session_cnt,
  sum(is_abnormal_stop) / count(*) * 100 AS abnormal_rate,
  sum(energy_kwh) AS total_charged_energy,
  CAST(sum(charge_min) AS BIGINT) AS total_charge_duration_min,
  avg(energy_kwh) AS avg_charged_energy, avg(charge_min) AS avg_charge_duration_min,
  avg(soc_gain) AS avg_soc_gain, avg(avg_power_kw) AS avg_charging_power,
  max(max_power_kw) AS max_charging_power, CAST(sum(otc) AS BIGINT) AS over_temp_cnt,
  CAST(sum(occ) AS BIGINT) AS over_current_cnt, max(max_probe_temp) AS max_temp_during_charge,
  count(*) FILTER (WHERE avg_power_kw > 50) AS fast_charge_cnt,
  count(*) FILTER (WHERE avg_power_kw <= 50) AS slow_charge_cnt,
  count(*) FILTER (WHERE avg_power_kw > 50) / count(*) * 100 AS fast_charge_ratio
FROM j GROUP BY vin, dt""")

VEHICLE_ALARM_1D_SQL = ("WITH " + VEHICLE_DIM_CTE + "," + TRACK_CTE + "," + FACT_ALARM_CTE + ","
                        + FACT_WORKORDER_CTE + """,
a AS (
  SELECT vin, dt AS stat_date, count(*) AS total_alarm_cnt,
    count(*) FILTER (WHERE fault_level = 1) AS level_1_alarm_cnt,
    count(*) FILTER (WHERE fault_level = 2) AS level_2_alarm_cnt,
    count(*) FILTER (WHERE fault_level = 3) AS level_3_alarm_cnt,
    count(*) FILTER (WHERE dict_risk_level >= 2) AS safety_related_alarm_cnt,
    count(*) FILTER (WHERE category = '电池') AS battery_fault_cnt,
    count(*) FILTER (WHERE category = '电机') AS motor_fault_cnt,
    count(*) FILTER (WHERE category = '整车') AS vehicle_fault_cnt,
    count(*) FILTER (WHERE category = '其他') AS other_fault_cnt,
    count(DISTINCT fault_code) AS unique_fault_code_cnt,
    count(DISTINCT collect_time) AS times, min(collect_time) AS first_alarm_time,
    max(collect_time) AS last_alarm_time
  FROM fa GROUP BY vin, dt
),
w AS (SELECT vin, dt AS stat_date, count(*) AS workorder_created_cnt FROM fw GROUP BY vin, dt),
j AS (
  SELECT coalesce(a.vin, w.vin) AS vin, coalesce(a.stat_date, w.stat_date) AS stat_date, a.*
    EXCLUDE (vin, stat_date), w.workorder_created_cnt
  FROM a FULL OUTER JOIN w ON a.vin = w.vin AND a.stat_date = w.stat_date
)
SELECT j.vin, j.stat_date, coalesce(v.vehicle_sk, '-1') AS vehicle_sk, v.model_name,
  coalesce(total_alarm_cnt, 0) AS total_alarm_cnt,
  coalesce(level_1_alarm_cnt, 0) AS level_1_alarm_cnt,
  coalesce(level_2_alarm_cnt, 0) AS level_2_alarm_cnt,
  coalesce(level_3_alarm_cnt, 0) AS level_3_alarm_cnt,
  coalesce(safety_related_alarm_cnt, 0) AS safety_related_alarm_cnt,
  coalesce(battery_fault_cnt, 0) AS battery_fault_cnt,
  coalesce(motor_fault_cnt, 0) AS motor_fault_cnt,
  coalesce(vehicle_fault_cnt, 0) AS vehicle_fault_cnt,
  coalesce(other_fault_cnt, 0) AS other_fault_cnt,
  coalesce(unique_fault_code_cnt, 0) AS unique_fault_code_cnt,
  CAST(coalesce(floor(times * 30 / 60), 0) AS BIGINT) AS alarm_duration_min,
  first_alarm_time, last_alarm_time,
  coalesce(workorder_created_cnt, 0) AS workorder_created_cnt
FROM j LEFT JOIN vdim v ON j.vin = v.vin
  AND CAST(j.stat_date AS DATE) BETWEEN v.start_date AND v.end_date""")

ALARM_RESPONSE_1D_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_WORKORDER_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-03-01',
                                                            DATE '2026-03-14', INTERVAL 1 DAY) t(d)),
t AS (
  SELECT d.day, w.*, CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP) AS eod,
    w.close_time IS NOT NULL AND timezone('UTC', w.close_time) < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP)
      AS closed_by
  FROM days d JOIN fw w ON timezone('UTC', w.create_time) < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP)
    AND (w.close_time IS NULL OR timezone('UTC', w.close_time) >= CAST(d.day AS TIMESTAMP))
),
g AS (
  SELECT day, count(*) AS total,
    count(*) FILTER (WHERE CAST(timezone('UTC', create_time) AS DATE) = day) AS new_cnt,
    count(*) FILTER (WHERE closed_by AND CAST(timezone('UTC', close_time) AS DATE) = day) AS closed_cnt,
    count(*) FILTER (WHERE NOT closed_by) AS pending_cnt,
    count(*) FILTER (WHERE priority = 'HIGH') AS high_cnt,
    avg(response_lag_sec) AS avg_lag, median(response_lag_sec) AS med_lag,
    count(*) FILTER (WHERE response_lag_sec <= 300) AS rsla,
    avg(CASE WHEN closed_by THEN handle_duration_hour END) AS avg_handle,
    count(*) FILTER (WHERE closed_by AND handle_duration_hour < 24) AS hsla,
    count(*) FILTER (WHERE epoch_us(CASE WHEN closed_by THEN timezone('UTC', close_time) ELSE eod END)
                           - epoch_us(timezone('UTC', create_time)) >= 86400000000) AS timeouts,
    count(*) FILTER (WHERE closed_by AND is_resolved = 1) AS resolved,
    count(*) FILTER (WHERE closed_by AND handle_result = '误报') AS false_alarm,
    count(*) FILTER (WHERE closed_by AND handle_result = '远程指导') AS remote,
    count(*) FILTER (WHERE closed_by AND handle_result = '现场救援') AS onsite,
    avg(CASE WHEN closed_by THEN feedback_score END) AS avg_score,
    count(*) FILTER (WHERE closed_by AND feedback_score >= 4) AS high_score,
    count(*) FILTER (WHERE closed_by AND feedback_score IS NOT NULL) AS rated
  FROM t GROUP BY day
)
SELECT strftime(d.day, '%Y-%m-%d') AS stat_date, coalesce(total, 0) AS total_workorder_cnt,
  coalesce(new_cnt, 0) AS new_workorder_cnt, coalesce(closed_cnt, 0) AS closed_workorder_cnt,
  coalesce(pending_cnt, 0) AS pending_workorder_cnt, coalesce(high_cnt, 0) AS high_priority_cnt,
  avg_lag AS avg_response_lag_sec, CAST(med_lag AS DOUBLE) AS median_response_lag_sec,
  coalesce(rsla, 0) AS response_sla_compliance_cnt,
  CASE WHEN total > 0 THEN rsla / total * 100 END AS response_sla_rate,
  avg_handle AS avg_handle_duration_hour, coalesce(hsla, 0) AS handle_sla_compliance_cnt,
  CASE WHEN total > 0 THEN hsla / total * 100 END AS handle_sla_rate,
  coalesce(timeouts, 0) AS timeout_cnt, coalesce(resolved, 0) AS resolved_cnt,
  CASE WHEN total > 0 THEN resolved / total * 100 END AS resolve_rate,
  coalesce(false_alarm, 0) AS false_alarm_cnt,
  CASE WHEN total > 0 THEN false_alarm / total * 100 END AS false_alarm_rate,
  coalesce(remote, 0) AS remote_guide_cnt, coalesce(onsite, 0) AS onsite_rescue_cnt,
  avg_score AS avg_feedback_score, coalesce(high_score, 0) AS high_score_cnt,
  CASE WHEN rated > 0 THEN high_score / rated * 100 END AS satisfaction_rate
FROM days d LEFT JOIN g ON d.day = g.day"""

STATION_OPERATION_1D_SQL = "WITH " + VEHICLE_DIM_CTE + "," + FACT_CHARGE_SESSION_CTE + """,
g AS (
  SELECT station_id, dt AS stat_date, count(DISTINCT vin) AS service_vehicle_cnt,
    count(*) AS total_session_cnt,
    count(*) FILTER (WHERE session_status = 'COMPLETED') AS completed_session_cnt,
    CAST(sum(is_abnormal_stop) AS BIGINT) AS abnormal_session_cnt,
    sum(energy_kwh) AS total_charged_energy, sum(amount) AS total_revenue,
    sum(charge_min) / 60 AS total_charge_duration_hour, avg(avg_power_kw) AS avg_charging_power
  FROM fcs GROUP BY station_id, dt
),
hours AS (
  SELECT station_id, dt, h,
    greatest(least(epoch_us(end_charge_time), epoch_us(CAST(dt AS TIMESTAMP)) + (h + 1) * CAST(3600000000 AS BIGINT))
             - greatest(epoch_us(start_charge_time), epoch_us(CAST(dt AS TIMESTAMP)) + h * CAST(3600000000 AS BIGINT)), 0)
      / 1000000 AS sec
  FROM fcs, range(24) r(h)
  WHERE start_charge_time IS NOT NULL AND end_charge_time IS NOT NULL AND dt IS NOT NULL
),
pk AS (
  SELECT station_id, dt AS stat_date, max(sec) AS peak_sec FROM (
    SELECT station_id, dt, h, sum(sec) AS sec FROM hours GROUP BY station_id, dt, h)
  GROUP BY station_id, dt
),
pl AS (
  SELECT station_id, dt AS stat_date, count(DISTINCT pile_id) AS pile_count,
    count(DISTINCT CASE WHEN status = 3 THEN pile_id END) AS fault_pile_cnt
  FROM charge_piles GROUP BY station_id, dt
)
SELECT g.station_id, g.stat_date, s.station_name, substr(s.region_code, 1, 2) AS province,
  substr(s.region_code, 1, 4) AS city, service_vehicle_cnt, total_session_cnt,
  completed_session_cnt, abnormal_session_cnt, total_charged_energy, total_revenue,
  total_revenue / total_session_cnt AS avg_revenue_per_session,
  coalesce(pl.pile_count, 0) AS pile_count, total_charge_duration_hour,
  CASE WHEN coalesce(pl.pile_count, 0) <> 0
       THEN total_charge_duration_hour / (24 * pl.pile_count) * 100 END AS avg_pile_utilization,
  CASE WHEN coalesce(pl.pile_count, 0) <> 0
       THEN coalesce(pk.peak_sec, 0) / (3600 * pl.pile_count) * 100 END AS peak_hour_utilization,
  abnormal_session_cnt / total_session_cnt * 100 AS abnormal_rate,
  coalesce(pl.fault_pile_cnt, 0) AS fault_pile_cnt, avg_charging_power
FROM g LEFT JOIN charge_stations s ON g.station_id = s.station_id AND g.stat_date = s.dt
LEFT JOIN pl ON g.station_id = pl.station_id AND g.stat_date = pl.stat_date
LEFT JOIN pk ON g.station_id = pk.station_id AND g.stat_date = pk.stat_date"""
