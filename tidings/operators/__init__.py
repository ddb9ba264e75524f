"""DataFrame -> DataFrame steps. Each is a lazy plan built from built-in Spark
operators (joins, aggregates, generators); none collects data to the driver."""
