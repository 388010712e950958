"""Code-to-label mappings used across dimensions and facts.

The label texts are output values that downstream reports filter on, so they
are kept exactly as the warehouse defines them (Chinese where it uses Chinese).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes: 1 male, 2 female, anything else unknown.
GENDER_LABELS = {1: "男", 2: "女"}
GENDER_UNKNOWN = "未知"

# Fault severity by dictionary risk level 1-3; anything else unknown.
FAULT_LEVEL_LABELS = {1: "一般故障(L1)", 2: "严重故障(L2)", 3: "致命故障(L3)"}
FAULT_LEVEL_UNKNOWN = "未知"

# Fault category by system module: BMS battery, MCU motor, VCU whole vehicle.
CATEGORY_LABELS = {"BMS": "电池", "MCU": "电机", "VCU": "整车"}
CATEGORY_OTHER = "其他"

# Charging operators by id; anything else is "other".
OPERATOR_LABELS = {"1001": "特来电", "1002": "国家电网"}
OPERATOR_OTHER = "其他"

# Connector types: 1 DC, 2 AC.
CONNECTOR_LABELS = {1: "DC", 2: "AC"}

# Risky-driving events: raw aliases, then the label of each normalised type.
RISK_TYPE_ALIASES = {"RAPID_ACCEL": "HARD_ACCEL", "NO_SEATBELT": "UNBUCKLED"}
RISK_LABELS = {
    "HARD_BRAKE": "急刹车",
    "HARD_ACCEL": "急加速",
    "SHARP_TURN": "急转弯",
    "SPEEDING": "超速",
    "FATIGUE": "疲劳驾驶",
    "UNBUCKLED": "未系安全带",
}

# Charging session status codes.
SESSION_STATUS_LABELS = {1: "CHARGING", 2: "COMPLETED", 3: "ABNORMAL", 4: "PAID"}
SESSION_STATUS_UNKNOWN = "UNKNOWN"

# Work-order handling results and complaint types as stored in the feed.
RESULT_FALSE_ALARM = "误报"
RESULT_REMOTE_GUIDE = "远程指导"
RESULT_ONSITE_RESCUE = "现场救援"
RESULT_TOW = "拖车"
COMPLAINT_TYPES = {
    "brake_fail": "刹车失灵",
    "fire": "自燃",
    "noise": "异响",
    "battery_decay": "电池衰减",
}
INSULATION_WORD = "绝缘"


def lookup(col: Column, mapping: dict, default) -> Column:
    """A CASE expression over ``mapping``; ``default`` may be a Column or literal."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == F.lit(key), F.lit(value)) if expr is None
                else expr.when(col == F.lit(key), F.lit(value)))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback) if expr is not None else fallback


def gender_label(col: Column) -> Column:
    return lookup(col, GENDER_LABELS, GENDER_UNKNOWN)


def fault_level_label(col: Column) -> Column:
    return lookup(col, FAULT_LEVEL_LABELS, FAULT_LEVEL_UNKNOWN)


def category_label(col: Column) -> Column:
    return lookup(col, CATEGORY_LABELS, CATEGORY_OTHER)


def normalise_risk_type(col: Column) -> Column:
    return lookup(col, RISK_TYPE_ALIASES, col)


def risk_label(col: Column) -> Column:
    return lookup(col, RISK_LABELS, col)


def session_status_label(col: Column) -> Column:
    return lookup(col, SESSION_STATUS_LABELS, SESSION_STATUS_UNKNOWN)


def age_group(age: Column) -> Column:
    """Age bands of the user dimension; null or negative ages are unknown."""
    return (F.when(age.isNull() | (age < 0), "Unknown")
            .when(age < 18, "<18")
            .when(age <= 25, "18-25")
            .when(age <= 35, "26-35")
            .when(age <= 45, "36-45")
            .when(age <= 60, "46-60")
            .otherwise(">60"))


def age_group_first_load(age: Column) -> Column:
    """The coarser bands of the original first load, offered as an option."""
    return (F.when(age.isNull(), "Unknown")
            .when(age < 20, "<20")
            .when(age <= 30, "20-30")
            .when(age <= 40, "31-40")
            .otherwise(">40"))
