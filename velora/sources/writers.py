"""Writers for reports and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False, mode: str = "errorifexists") -> None:
    """CSV with quotes doubled and whitespace kept as is, so text survives a round trip.

    ``single_file`` is for small reports (a top-k list) that readers expect as one file; it moves
    the rows to one task, so never set it for data that grows with the input. By default an
    existing ``path`` is an error rather than being replaced.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", str(header).lower())
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Parquet table. By default an existing ``path`` is an error. With ``partition_by`` and
    ``mode='overwrite'``, dynamic partition overwrite replaces only the partitions present in
    ``df`` (used by incremental loads that rebuild exactly those partitions)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
