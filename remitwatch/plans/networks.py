"""Graph analysis of known fraud in the transfer network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.operators.inputs import LABEL
from remitwatch.operators.network import find_rings, hops_from_fraud, propagate_risk
from remitwatch.sources.schemas import TRANSFERS
from remitwatch.sources.tables import read_clean


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into fraud rings (connected components of fraudulent transfers) for joint investigation."""
    return find_rings(read_clean(spark, data_dir, TRANSFERS).where(F.col(LABEL) == 1))


def hops_from_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest directed path length from any fraud recipient to each account, or null if unreachable."""
    return hops_from_fraud(read_clean(spark, data_dir, TRANSFERS))


def fraud_risk_propagation(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each account's exposure to known fraud by propagating risk along edges weighted by transfer count."""
    return propagate_risk(read_clean(spark, data_dir, TRANSFERS), iterations, damping)
