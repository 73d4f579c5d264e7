"""Table operators: DataFrame -> DataFrame steps built from Spark built-ins."""
