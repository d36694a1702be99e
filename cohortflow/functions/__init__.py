"""Column-expression helpers built on ``pyspark.sql.functions``; all stay inside codegen."""
