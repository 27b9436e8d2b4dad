"""Labelled readings and the discrete sensor states of the overheat network."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_labels(readings: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each clean reading's resolved overheat label on (machine_id, ts).

    Both sides are already unique on the key, so the join cannot multiply rows.
    """
    return readings.join(labels.select("machine_id", "ts", "overheat"), ["machine_id", "ts"], how)


@dataclass(frozen=True)
class Cut:
    """A two-state bin of one sensor: ``below`` when value < threshold, else ``above``."""

    sensor: str
    state_column: str
    threshold: float
    below: str
    above: str


# The network's sensor bins (left-closed): vibration high from 1.5 mm/s,
# coolant flow low below 9.0 L/min, spindle temperature high from 80 degrees C.
DEFAULT_CUTS = (
    Cut("vibration_rms", "vibration_state", 1.5, "normal", "high"),
    Cut("coolant_flow", "coolant_state", 9.0, "low", "normal"),
    Cut("spindle_temp", "temp_state", 80.0, "normal", "high"),
)

STATE_COLUMNS = [c.state_column for c in DEFAULT_CUTS]


def state_of(cut: Cut, value: Column | None = None) -> Column:
    """Binned state of a sensor value; NULL or NaN gives a NULL state."""
    v = F.col(cut.sensor) if value is None else value
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string"))
        .when(v < F.lit(cut.threshold), F.lit(cut.below))
        .otherwise(F.lit(cut.above))
    )


def state_number(value: Column, cuts: list[float]) -> Column:
    """State of a value between sorted ``cuts``, from 1 for the lowest; a value equal
    to a cut is above it. NULL and NaN have none. Between equal cuts there is a
    state that no value has."""
    above = sum(((value >= F.lit(float(cut))).cast("int") for cut in cuts), F.lit(1))
    return F.when(~F.isnan(value), above)


def discretize(df: DataFrame, cuts: tuple[Cut, ...] = DEFAULT_CUTS) -> DataFrame:
    """Add one state column per cut."""
    return df.withColumns({c.state_column: state_of(c) for c in cuts})
