"""Spark session configuration shared across tests."""

# Disable partition coalescing and auto-broadcast joins so small inputs shuffle like large ones.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
