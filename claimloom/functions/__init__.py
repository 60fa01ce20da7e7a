"""Column expressions built from native Spark functions, with no Python UDFs.

Functions whose names end in `_sql` take and return Spark SQL strings. Feature definitions use
these so that lineage can record them as executable queries.
"""
