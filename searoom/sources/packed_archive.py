"""Unpack a CSV archive stored as two tables (files and lines) into a folder of files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.operators.joins import lookup_join
from searoom.sources.folders import Folder
from searoom.workspace import materialize, new_scratch_folder

LINES_PER_PART = 500_000


class PackedArchive:
    """Stages an archive's files in the shared scratch folder until they are delivered.

    A file with more than ``lines_per_part`` lines is written by multiple tasks. It becomes a folder of the same name
    whose part files each repeat the header and preserve the line order.
    """

    def __init__(
        self, files: DataFrame, lines: DataFrame, lines_per_part: int = LINES_PER_PART
    ) -> None:
        self._spark = files.sparkSession
        self._staging = Folder(self._spark, new_scratch_folder(self._spark, "unpacked"))
        file_stats = lines.groupBy("file_id").agg(
            F.ceil(F.count("*") / lines_per_part).alias("n_parts"),
            F.min("line_id").alias("first_id"),
            F.max("line_id").alias("last_id"),
        )
        files = materialize(
            files.join(file_stats, "file_id", "left").fillna(1, ["n_parts"])
        )
        self._waiting = sorted(
            files.select(
                F.unix_seconds("delivered_at").alias("second"),
                "file_id",
                "file_path",
                "n_parts",
            ).collect()
        )
        for file in self._waiting:
            if file.file_path.startswith("/") or ".." in file.file_path.split("/"):
                raise ValueError(
                    f"the path {file.file_path!r} leads out of the archive folder"
                )
        self._write(files, lines)

    def _write(self, files: DataFrame, lines: DataFrame) -> None:
        headers = files.selectExpr(
            "file_id",
            "explode(sequence(0, n_parts - 1)) AS part",
            "header_line AS line_text",
        )
        relative_offset_sql = (
            "(double(line_id) - first_id) / (double(last_id) - first_id + 1)"
        )
        data_lines = lookup_join(lines, files, ["file_id"]).selectExpr(
            "file_id",
            f"least(floor({relative_offset_sql} * n_parts), n_parts - 1) AS part",
            "line_text",
            "line_id",
        )
        (
            headers.unionByName(data_lines, allowMissingColumns=True)
            .withColumn("piece", F.concat_ws("_", "file_id", "part"))
            .repartition("piece")
            .sortWithinPartitions("piece", F.asc_nulls_first("line_id"))
            .select("piece", "line_text")
            .write.partitionBy("piece")
            .text(self._staging.path, compression="none")
        )

    def deliver(self, archive_dir: str, before: datetime | None = None) -> None:
        """Move pending files to ``archive_dir`` in delivery order, with ``before`` as an optional exclusive cutoff."""
        archive = Folder(self._spark, archive_dir)
        archive.create()
        while self._waiting and (
            before is None or self._waiting[0].second < before.timestamp()
        ):
            file = self._waiting.pop(0)
            for part in range(file.n_parts):
                partition_dir = f"piece={file.file_id}_{part}"
                (staged_file,) = self._staging.names(partition_dir)
                name = file.file_path
                if file.n_parts > 1:
                    name += (
                        f"/part-{part:05}.{'csv' if name.endswith('.csv') else 'txt'}"
                    )
                archive.move_in(self._staging / f"{partition_dir}/{staged_file}", name)
