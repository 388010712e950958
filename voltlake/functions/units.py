"""Decoding integer-coded sensor values into physical units.

Vehicles send integers: odometer, voltages, SOC and SOH in tenths; current in
tenths of an ampere offset by 10000; cell voltage in mV; probe temperature
offset by 40 degrees; coordinates in millionths of a degree; money and energy
in hundredths.  Each value is decoded exactly once, at the fact boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths(c: Column | str) -> Column:
    """Odometer (km), total and pack voltage (V), SOC and SOH (%)."""
    return F.col(c) / 10 if isinstance(c, str) else c / 10


def current_amps(c: Column | str) -> Column:
    """Total and pack current: (x - 10000) / 10 amperes."""
    col = F.col(c) if isinstance(c, str) else c
    return (col - 10000) / 10


def cell_volts(c: Column | str) -> Column:
    """Cell voltage from mV to V."""
    col = F.col(c) if isinstance(c, str) else c
    return col / 1000


def probe_celsius(c: Column | str) -> Column:
    """Probe, motor and controller temperature: x - 40 degrees Celsius."""
    col = F.col(c) if isinstance(c, str) else c
    return (col - 40).cast("double")


def degrees(c: Column | str) -> Column:
    """Latitude or longitude in millionths of a degree."""
    col = F.col(c) if isinstance(c, str) else c
    return col / 1000000


def hundredths(c: Column | str) -> Column:
    """Energy (kWh) and money amounts."""
    col = F.col(c) if isinstance(c, str) else c
    return col / 100


def cell_volts_list(c: str) -> Column:
    """Each element of a mV array as volts, order kept."""
    return F.transform(F.col(c), lambda x: x / 1000)


def probe_list(c: str) -> Column:
    """Each element of a coded probe array in degrees Celsius."""
    return F.transform(F.col(c), lambda x: (x - 40).cast("double"))
