"""Road-crash burden analytics on Spark: from raw downloads to a shortlist of areas to investigate."""

from kerbline.config import (
    DEFAULTS,
    Bounds,
    Period,
    PopulationSource,
    Settings,
    SeverityWeights,
)

__all__ = [
    "DEFAULTS",
    "Bounds",
    "Period",
    "PopulationSource",
    "Settings",
    "SeverityWeights",
]
