"""Column expressions shared by the jobs: seeded hashing, geometry and text rules."""

from pointclust.functions.geometry import distance, is_finite, nearest_centre, usable_xy
from pointclust.functions.hashing import hashed_label, unit_hash
from pointclust.functions.text import (
    KNOWN_ROLES,
    default_legend,
    known_role,
    norm_site,
    role_or_unknown,
)

__all__ = [
    "KNOWN_ROLES",
    "default_legend",
    "distance",
    "hashed_label",
    "is_finite",
    "known_role",
    "nearest_centre",
    "norm_site",
    "role_or_unknown",
    "unit_hash",
    "usable_xy",
]
