"""Text files of fixed names, for readers outside Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_text_files(lines: DataFrame, folder: str) -> list[str]:
    """Write ``lines`` (``file_name, line_no, line``) as one text file for each name; return the files' paths.

    Each file is written by one task, as a text file has one end to write to; its lines are sorted on disk where they do not fit in memory.
    Files are complete before they get their names, and then replace those of an earlier run at once, so a reader never sees
    half a file, and a run that dies leaves the earlier files.
    """
    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    # A limit on rows in the session would cut a file into several.
    ordered.select("file_name", "line").write.option("maxRecordsPerFile", "0").partitionBy("file_name").text(staging)

    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(staging)
    files = hadoop.FileContext.getFileContext(path.toUri(), spark._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    written = []
    for part in files.util().listStatus(path):  # one for each file written
        name = part.getPath().getName()
        if name.startswith("file_name="):
            (text,) = [f.getPath() for f in files.util().listStatus(part.getPath()) if f.getPath().getName().startswith("part-")]
            target = hadoop.Path(folder, name.removeprefix("file_name="))
            files.rename(text, target, replace)
            written.append(target.toString())
    files.delete(path, True)
    return sorted(written)
