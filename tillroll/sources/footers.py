"""What Parquet files say about themselves, without reading their rows.

Every file ends in a footer with its number of rows and, per row group, the
least and greatest value of each column. Spark skips row groups by these values;
here tasks read them to tell how much a filter can skip.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Footers that one task reads.
FILES_A_TASK = 64


def _bounds(path: str, columns: list[str]) -> dict:
    """Rows and bounds of one file. Folder names give the value of a partition
    column; columns whose bounds a row group lacks have none."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        meta = pq.ParquetFile(file).metadata
    found = {"file_path": path, "rows": meta.num_rows}
    folders = dict(part.split("=", 1) for part in unquote(path).split("/")[:-1] if "=" in part)
    places = {meta.schema.column(i).path: i for i in range(meta.num_columns)}
    for column in columns:
        low = high = None
        if column in places:
            groups = [meta.row_group(g).column(places[column]).statistics for g in range(meta.num_row_groups)]
            if groups and all(g is not None and (g.has_min_max or not g.num_values) for g in groups):
                known = [g for g in groups if g.has_min_max]
                low, high = min((g.min for g in known), default=None), max((g.max for g in known), default=None)
        elif column in folders:
            low = high = None if folders[column] == "__HIVE_DEFAULT_PARTITION__" else folders[column]
        found[f"min_{column}"], found[f"max_{column}"] = low, high
    return found


def file_bounds(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per stored file of ``table``: ``file_path``, ``rows``, and ``min_`` and
    ``max_`` of the given columns. ``table`` is a plain read of Parquet files, in
    storage that pyarrow can open from the workers."""
    spark = table.sparkSession
    files = table.inputFiles()
    kinds = {column: table.schema[column].dataType for column in columns}
    names = [f"{side}_{column}" for column in columns for side in ("min", "max")]
    schema = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("rows", T.LongType()), *(T.StructField(n, kinds[n[4:]]) for n in names)])
    whole = {c for c, kind in kinds.items() if isinstance(kind, T.IntegralType)}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_bounds(path, columns) for path in batch["path"]]
            for row in rows:
                row.update({n: int(row[n]) for n in names if n[4:] in whole and row[n] is not None})
            yield pd.DataFrame({field.name: pd.Series([row[field.name] for row in rows], dtype=object) for field in schema})

    tasks = max(1, -(-len(files) // FILES_A_TASK))
    return spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks).mapInPandas(read, schema)
