"""Reading folders of exported files, whatever the files are called."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

FILES = "file_name string, modified_at timestamp_ntz, content string"


def read_text_folder(spark: SparkSession, folder: str, files_per_task: int = 1000) -> DataFrame:
    """One row per file in ``folder``: its name, modification time and whole text.

    Spark's own readers skip names that begin with ``.`` or ``_``; here every
    file counts, empty ones too. The driver lists the names only, and each
    task opens its share of the files. ``folder`` is a path or URI that Arrow
    can open on every executor. Texts are UTF-8, kept to the last character;
    bytes that aren't UTF-8 become replacement characters.
    """
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    names = [(info.base_name,) for info in store.get_file_info(fs.FileSelector(path)) if info.is_file]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file_name"]:  # one row at a time: a file may be large
                info = store.get_file_info(f"{path}/{name}")
                with store.open_input_stream(info.path, compression=None) as file:
                    text = file.read().decode("utf-8", errors="replace")
                modified = pd.Timestamp(info.mtime).tz_convert(None).floor("us")
                yield pd.DataFrame({"file_name": [name], "modified_at": [modified], "content": [text]})

    listed = spark.createDataFrame(names, "file_name string").repartition(-(-len(names) // files_per_task) or 1)
    return listed.mapInPandas(read, FILES)
