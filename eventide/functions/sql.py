"""The scalar functions as SQL functions, for jobs written in Spark SQL.

``register_functions`` defines session-scoped SQL functions, so SQL text can
truncate times and render results exactly as the DataFrame operators do.
They are SQL expressions (not Python), so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "floor_minute": (
        "CREATE OR REPLACE TEMPORARY FUNCTION floor_minute(t TIMESTAMP) RETURNS TIMESTAMP "
        "RETURN timestamp_micros(unix_micros(t) - pmod(unix_micros(t), 60000000))"),
    "format_result": (
        "CREATE OR REPLACE TEMPORARY FUNCTION format_result(k STRING, total BIGINT) RETURNS STRING "
        "RETURN concat(k, ': ', CAST(total AS STRING))"),
}

# The minute report over the declared ``transactions`` view, as SQL text.
DECLARED_REPORT_SQL = """
SELECT account_id, window(transaction_time, '1 minute').start AS window_time,
       count(amount) AS total_number,
       CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) / count(amount) AS average_amount
FROM transactions
WHERE transaction_time IS NOT NULL
GROUP BY account_id, window(transaction_time, '1 minute')
"""


def register_functions(spark: SparkSession) -> None:
    for statement in FUNCTIONS.values():
        spark.sql(statement)
