"""Read and parse the CSV files exported by station loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve.functions.barrier import computed_once
from sunsieve.schemas import STATION_HISTORY, STATION_MEASURES, to_ddl

CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

HEADER = ",".join(STATION_HISTORY)
# One regex per field: the station ID, the UTC timestamp, then each measure.
_FIELD_PATTERNS = (
    "[0-9]{1,18}",
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    *[r"(?:-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN)?"] * len(STATION_MEASURES),
)
_VALID_LINE_PATTERN = (
    r"\A" + ",".join(f'(?:"{field}"|{field})' for field in _FIELD_PATTERNS) + r"\z"
)


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read station history, capturing the raw text of malformed lines in ``bad_line``.

    Timestamps are ISO 8601 and default to UTC. A file with an unexpected header fails the read.
    """
    return (
        spark.read.schema(to_ddl({**STATION_HISTORY, "bad_line": "string"}))
        .options(**CSV_OPTIONS)
        .csv(
            path,
            enforceSchema=False,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord="bad_line",
        )
    )


def parse_station_lines(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse ``line`` into the columns of :func:`read_station_csv`, after ``passthrough_columns``.

    Lines are parsed independently, so an unclosed quote cannot corrupt other records. Parsing is
    strict: seven fields, optionally double-quoted, with no padding. Empty lines and headers are
    skipped.
    """
    fields = F.when(
        F.col("line").rlike(_VALID_LINE_PATTERN),
        F.expr("""split(replace(line, '"'), ',')"""),
    )
    column_exprs = {"station_id": "bigint(fields[0])", "date_time": "time"}
    for index, name in enumerate(STATION_MEASURES, len(column_exprs)):
        column_exprs[name] = f"double(nullif(fields[{index}], ''))"
    return (
        lines_df.filter(~F.col("line").isin("", HEADER))
        .withColumn("fields", fields)
        .withColumn("time", F.expr("try_cast(fields[1] || 'Z' AS timestamp)"))
        .transform(computed_once, "fields", "time")
        .selectExpr(
            *passthrough_columns,
            *(
                f"nvl2(time, {expr}, NULL) AS {name}"
                for name, expr in column_exprs.items()
            ),
            "nvl2(time, NULL, line) AS bad_line",
        )
    )
