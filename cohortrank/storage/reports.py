"""Write sorted CSV reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from cohortrank.functions.columns import named_columns, quote_identifier
from cohortrank.sources.csv_files import CSV_DIALECT
from cohortrank.storage.files import FileSystem


def write_csv_report(
    df: DataFrame,
    path: str,
    *,
    header: Mapping[str, str],
    order: Sequence[Column | str],
    single_file: bool = True,
) -> None:
    """Write a DataFrame as sorted CSV. ``header`` maps each output column to its title.

    Rows are sorted and formatted in parallel. For single-file output, the header and part files
    are then concatenated and renamed into place, so a failed run leaves the previous report intact
    and an empty result still has a header.

    Use ``single_file=False`` for reports too large for one file. ``path`` is then a new directory
    of part files, each with a header, whose names sort in report order.
    """
    output_columns = named_columns(
        **{title: quote_identifier(column) for column, title in header.items()}
    )
    writer = df.orderBy(*order).select(*output_columns).write.options(**CSV_DIALECT)
    if not single_file:
        writer.csv(path, header=True)
        return

    fs = FileSystem(df.sparkSession, path)
    if fs.is_folder(path):
        raise IsADirectoryError(f"a report cannot replace the folder {path}")
    with fs.staging_folder(beside=path) as staging:
        writer.csv(staging, mode="append", header=False)
        parts = [name for name in fs.names(staging) if name.startswith("part-")]
        parts.sort(key=lambda name: int(name.split("-")[1]))
        fs.write_text(f"{staging}/header", ",".join(header.values()) + "\n")
        fs.concatenate(
            [f"{staging}/{name}" for name in ("header", *parts)], f"{staging}/report"
        )
        fs.replace_file(f"{staging}/report", path)
