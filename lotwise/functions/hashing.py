"""Row-set fingerprints for change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def fingerprint(*columns: str) -> Column:
    """Aggregate rows into an order-independent hash of ``columns``, as a short hex string."""
    checksum = F.sum(xxhash64(*columns).cast("decimal(20,0)"))
    return F.hex(xxhash64(count("*"), checksum))
