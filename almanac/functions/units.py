"""Unit labels of the archive and conversions to hectopascals.

Values are stored in the unit their era used; these factors convert them
for comparison across eras.  No temperature reduction is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit labels exactly as the layouts table and the published tables hold them.
HPA = "hPa"
MM_HG = "mm Hg"
SWEDISH_INCH = "Swedish inches (29.69 mm)"
DEG_C_BAROMETER = "degC"
# Label used for temperature readings in long (one row per reading) output.
DEG_C = "deg C"

# Hectopascals per millimetre of mercury, and millimetres per Swedish inch.
HPA_PER_MM_HG = 1.333224
MM_PER_SWEDISH_INCH = 29.69


def to_hpa(value: Column, unit: Column) -> Column:
    """Convert a pressure reading to hPa by its unit label; NULL for other units."""
    return (
        F.when(unit == F.lit(HPA), value)
        .when(unit == F.lit(MM_HG), value * F.lit(HPA_PER_MM_HG))
        .when(unit == F.lit(SWEDISH_INCH), value * F.lit(MM_PER_SWEDISH_INCH) * F.lit(HPA_PER_MM_HG))
    )
