"""DataFrame -> DataFrame building blocks. Each is a declarative Spark plan."""
