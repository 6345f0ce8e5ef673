"""Identity resolution: link customer ids that may belong to the same person or fraud ring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.text import parse_key
from riskmart.operators.components import connected_components
from riskmart.sources.feeds import SSN_PATTERN

PLACEHOLDER_SSN = "000-00-0000"


def link_identities(bronze_attributes: DataFrame) -> DataFrame:
    """Find connected components of customers linked by shared social security numbers.

    Returns each customer with their component's smallest id and size. The output contains no SSNs.
    """
    ssn = F.col("ssn")
    edges = bronze_attributes.filter(
        ssn.rlike(SSN_PATTERN) & (ssn != PLACEHOLDER_SSN)
    ).select(parse_key(F.col("customer_id")).alias("customer_id"), "ssn")
    return connected_components(edges, member="customer_id", hub="ssn")
