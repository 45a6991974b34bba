"""Text rules for site codes, roles and chart legends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three roles people are recorded with, in the order used to break ties.
KNOWN_ROLES = ("Teacher", "Girl", "Boy")

# Default legend names of the clustered chart: id 1 or less, id 2, and ids above 2.
LEGEND_LOW, LEGEND_TWO, LEGEND_HIGH = "Teachers", "Girls", "Boys"


WHITE_SPACE = " \t\n\u000b\f\r"


def trimmed(c: Column) -> Column:
    """The text without white space at its ends, tabs and line breaks included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def norm_site(c: Column) -> Column:
    """Site code trimmed and upper-cased, the form sites are matched in."""
    return F.upper(trimmed(c))


def known_role(c: Column) -> Column:
    """'Teacher', 'Girl' or 'Boy' whatever the case and surrounding space; NULL otherwise."""
    t = F.lower(trimmed(c))
    expr = F.lit(None).cast("string")
    for role in reversed(KNOWN_ROLES):
        expr = F.when(t == role.lower(), F.lit(role)).otherwise(expr)
    return expr


def role_or_unknown(c: Column) -> Column:
    return F.coalesce(known_role(c), F.lit("unknown"))


def default_legend(clust_id: Column) -> Column:
    """Legend of a cluster id as the clustered chart names it by default."""
    return (
        F.when(clust_id <= 1, F.lit(LEGEND_LOW))
        .when(clust_id == 2, F.lit(LEGEND_TWO))
        .when(clust_id > 2, F.lit(LEGEND_HIGH))
    )


def title_case_role(c: Column) -> Column:
    """Role cell with its first letter upper case and the rest lower; NULL when empty."""
    t = trimmed(c)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    )
