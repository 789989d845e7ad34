"""Entry points for every batch job: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` holds the input tables. Queries write any output to a new scratch folder. Each
``*_sql`` module reimplements the matching query module in DuckDB SQL, as an independent check.
"""
