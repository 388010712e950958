"""Business constants: sampling interval, thresholds, service levels and weights.

Each job takes these as keyword arguments, so a deployment can change a limit
without touching the job code.
"""

from __future__ import annotations

import datetime as _dt

# Telemetry reports are assumed to arrive once every 30 seconds, so a sample
# stands for 30 s of time; gaps longer than 300 s break a trip or a run.
INTERVAL_SEC = 30
MAX_GAP_SEC = 300

# First validity date of the initial vehicle load and the open end date.
VEHICLE_INITIAL_START = _dt.date(2020, 1, 1)
OPEN_END = _dt.date(9999, 12, 31)
UNKNOWN_SK = "-1"

# Battery thresholds.
CELL_VOLTAGE_SPREAD_MV = 100        # cell spread above this is abnormal
CELL_TEMP_MAX = 55.0                # probe maximum above this is abnormal
CELL_TEMP_SPREAD = 10.0
THERMAL_TEMP_MAX = 60.0             # extreme probe above this is a thermal risk
THERMAL_TEMP_SPREAD = 15.0
CONSISTENCY_SPREAD_MV = 150         # extreme cell spread above this
CHARGE_OVER_TEMP = 50.0             # charging probe above this
CHARGE_OVER_CURRENT = 200.0         # charging current above this (A)
FAST_CHARGE_KW = 50.0

# Risk-event levels by g value (inclusive lower bounds).
RISK_HIGH_G = 0.6
RISK_MEDIUM_G = 0.4

# Driving score penalties per event type.
SCORE_WEIGHTS = {
    "HARD_BRAKE": 2.0,
    "HARD_ACCEL": 1.5,
    "SPEEDING": 3.0,
    "FATIGUE": 5.0,
    "UNBUCKLED": 1.0,
}

# Work-order and complaint service levels.
ALARM_RESPONSE_SLA_SEC = 300
ALARM_HANDLE_SLA_HOUR = 24.0
COMPLAINT_RESPONSE_SLA_HOUR = 2.0
COMPLAINT_HANDLE_SLA_DAY = 7.0
HIGH_SCORE = 4

# Report window defaults and score bands.
REPORT_START = "2026-03-01"
REPORT_END = "2026-03-14"
RISK_HIGH_BELOW = 60.0
RISK_MEDIUM_BELOW = 80.0
