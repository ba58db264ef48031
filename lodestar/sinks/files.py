"""Write place and indicator outputs as files.

Every writer produces a folder of part files written in parallel, one per
partition.  ``mode`` is Spark's save mode: the default refuses to touch an
existing folder, and a caller that owns the folder passes ``"overwrite"`` to
replace its earlier contents.  Each CSV part is a
complete file: header first (after the byte-order mark when one is asked
for), then rows.  A sorted DataFrame keeps its order across parts, so the
parts in name order are the sorted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def csv_write_options(line_sep: str = "\n") -> dict[str, str]:
    """Options for the place CSV dialect: quotes doubled, outer spaces kept.

    An empty text is a quoted empty field and NULL a bare one.
    """
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": '""',
        "nullValue": "",
        "encoding": "UTF-8",
        "lineSep": line_sep,
    }


def sink_csv(df: DataFrame, path: str, bom: bool = True, line_sep: str = "\n",
             mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write a headed UTF-8 CSV folder, or one for each value of ``partition_by``.

    Arrays are rendered before this call (see ``types_as_text``).  With ``bom``
    each part starts with U+FEFF, which readers drop from the first column name.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).options(**csv_write_options(line_sep)).partitionBy(*[partition_by] if partition_by else []).csv(path)


def sink_csv_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report CSV with CRLF line ends and no byte-order mark."""
    sink_csv(df, path, bom=False, line_sep="\r\n", mode=mode)


def sink_raw_json(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write nested records as JSON Lines.

    Every line holds every key, NULLs written as null; text is not escaped to
    ASCII.
    """
    df.write.mode(mode).option("ignoreNullFields", "false").partitionBy(*[partition_by] if partition_by else []).json(path)


def sink_jsonl_text(records: DataFrame, path: str, column: str = "record",
                    mode: str = "errorifexists") -> None:
    """Write a column of JSON object text unchanged, one object per line."""
    records.select(F.col(column).alias("value")).write.mode(mode).text(path)
