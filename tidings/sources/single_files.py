"""One file for each name, for tools that read files rather than folders of parts."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAGING = "_staging"


def _file_system(uri: str):
    """The pyarrow file system and the path in it; Spark writes local folders as ``file:/``."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri[len("file:") :])


def write_named_files(df: DataFrame, folder: str, name: str, line: Column, order: Sequence[str], head: str = "") -> None:
    """Write the text ``line`` of each row to the file ``name`` in ``folder``, in ``order``, replacing earlier output.

    ``head`` is the first line of every file. A line may hold line breaks, as
    quoted CSV values do. Names must be valid file names; rows without one are left out.

    Rows are sorted in parallel and written in parts, which are then appended to
    each other, one file per task; no task sorts or holds a whole file. ``folder``
    must lie where every executor can write.
    """
    part = F.xxhash64(name)
    rows = df.where(F.col(name).isNotNull()).select(F.lit(1).alias(STAGING), part.alias("part"), F.col(name).alias("name"), *order, line.alias("line"))
    rows = rows.repartitionByRange("part", *order).sortWithinPartitions(STAGING, "part", *order)
    rows.select(STAGING, "part", "line").write.mode("overwrite").partitionBy(STAGING, "part").option("lineSep", "\n").text(folder)
    names = df.where(F.col(name).isNotNull()).select(F.col(name).alias("name"), part.alias("part")).distinct()

    def join_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        system, path = _file_system(folder)
        for batch in batches:
            for file_name, number in zip(batch["name"], batch["part"]):
                parts = system.get_file_info(fs.FileSelector(f"{path}/{STAGING}=1/part={number}"))
                with system.open_output_stream(f"{path}/{file_name}") as out:
                    out.write(f"{head}\n".encode() if head else b"")
                    for piece in sorted((p.path for p in parts if p.base_name.startswith("part-"))):
                        with system.open_input_stream(piece) as source:
                            shutil.copyfileobj(source, out, 1 << 20)
            yield batch[["name"]]

    names.mapInPandas(join_parts, "name string").count()
    from pyarrow import fs

    system, path = _file_system(folder)
    if system.get_file_info(f"{path}/{STAGING}=1").type != fs.FileType.NotFound:  # no rows, no parts
        system.delete_dir(f"{path}/{STAGING}=1")
