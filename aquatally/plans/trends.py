"""Query plans for contamination trends over time."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.operators import trends
from aquatally.plans.inputs import Inputs


def quarterly_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's quarterly weighted mean, with prior-quarter and prior-year values."""
    inputs = Inputs(spark, data_dir)
    return trends.compute_area_trend(
        inputs.readings, inputs.prefixes, inputs.populations
    )


def running_annual_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's rolling four-calendar-quarter average with the screening level."""
    inputs = Inputs(spark, data_dir)
    return trends.compute_rolling_annual_averages(
        inputs.screened_readings, inputs.contaminants
    )


def detection_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive sampling days with a detection to identify persistent contamination."""
    return trends.find_detection_streaks(Inputs(spark, data_dir).readings)


def concentration_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual growth or decay factor of each repeatedly detected contaminant."""
    return trends.fit_trends(Inputs(spark, data_dir).readings)


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay statistics, which indicate when a period's figures are final."""
    return trends.compute_reporting_delays(Inputs(spark, data_dir).readings)


def treatment_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's concentrations before and after it first reported treatment."""
    inputs = Inputs(spark, data_dir)
    return trends.compare_before_after_treatment(inputs.readings, inputs.answers)


def exposure_as_of_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly national means weighted by the populations as of each quarter."""
    inputs = Inputs(spark, data_dir)
    return trends.weight_by_historical_populations(
        inputs.readings, inputs.table("registry_filings")
    )
