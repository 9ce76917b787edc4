"""Column expressions for ZIP codes, state codes and system sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquatally.vocabulary import MEDIUM_SYSTEM_POPULATION, SMALL_SYSTEM_POPULATION


def zip3(col_name: str = "zipcode") -> Column:
    """Extract the first three characters of a ZIP code without trimming, padding or validation."""
    return F.substring(col_name, 1, 3)


def zip5(col_name: str = "zipcode") -> Column:
    """Extract the five leading digits of a ZIP code, or null if they are absent or ``00000``."""
    return F.when(
        F.col(col_name).rlike(r"\A(?!00000)[0-9]{5}"), F.substring(col_name, 1, 5)
    )


def is_region_code(col_name: str = "state") -> Column:
    """Check whether a state is a numeric region code, as tribal systems report. Propagates null."""
    return F.col(col_name).rlike(r"\A\p{Nd}+\z")


def size_class(col_name: str = "population_served") -> Column:
    """Classify a system as small, medium or large by population served."""
    population = F.col(col_name)
    return (
        F.when(population <= SMALL_SYSTEM_POPULATION, "small")
        .when(population <= MEDIUM_SYSTEM_POPULATION, "medium")
        .when(population.isNotNull(), "large")
    )


def explode_rollup_levels(col_name: str = "state") -> Column:
    """Generate ``rollup_level`` and ``state``: a national row, plus a row for a non-null state."""
    nation_sql = "named_struct('rollup_level', 'nation', 'state', 'ALL')"
    state_sql = f"named_struct('rollup_level', 'state', 'state', {col_name})"
    return F.expr(
        f"inline(IF({col_name} IS NULL, array({nation_sql}), array({state_sql}, {nation_sql})))"
    )
