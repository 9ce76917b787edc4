"""Graph queries over water systems with overlapping service areas."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.operators import networks
from aquatally.plans.inputs import Inputs


def service_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of systems sharing ZIP codes; their areas are not independent."""
    inputs = Inputs(spark, data_dir)
    return networks.find_networks(inputs.zips, inputs.populations)


def propagate_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate states to unresolved ZIP prefixes through systems that serve multiple prefixes."""
    inputs = Inputs(spark, data_dir)
    return networks.propagate_states(inputs.summary, inputs.prefixes)


def spread_detection_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate detection rates from sampled to unsampled systems through shared ZIP codes."""
    inputs = Inputs(spark, data_dir)
    return networks.propagate_detection_rates(inputs.readings, inputs.zips)
