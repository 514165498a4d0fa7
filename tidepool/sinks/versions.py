"""Tables in versions that share the parts in which they agree.

A table is cut into parts.  A new version writes only the parts that change;
its entry, written last in one file, names for every part the load that wrote
it.  Readers follow one entry, so they see a version whole or not at all, and
every saved version stays readable.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.loads import LoadLogs

ENTRY_SCHEMA = "label string, parts map<string, long>"


class VersionedTable:
    """A table in ``folder`` whose rows have a column ``part`` (text) beside those of ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark, self.folder = spark, folder
        self.logs = LoadLogs(spark, folder, {"rows": f"{schema}, part string", "loads": ENTRY_SCHEMA}, {"rows": "part"})
        self.written: set[tuple[str, int]] = set()

    def create(self) -> VersionedTable:
        """Lay out a new table without any version."""
        self.logs.create()
        return self

    def parts(self, label: str | None = None) -> dict[str, int]:
        """Part and load of the last version whose label is not above ``label``, or of the last version at all."""
        entries = self.logs.read("loads")
        if label is not None:
            entries = entries.where(F.col("label") <= label)
        last = entries.agg(F.max_by("parts", "load")).first()[0]
        return last or {}

    def read_parts(self, parts: dict[str, int]) -> DataFrame:
        """The rows of ``parts``, as :meth:`parts` gives them; no other folder is listed or read."""
        schema = f"{self.logs.schemas['rows']}, load long"
        folders = [self._part_folder(part, load) for part, load in parts.items()]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("load")
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/rows").parquet(*folders).drop("load")

    def read(self, label: str | None = None) -> DataFrame:
        """The rows of a whole version."""
        return self.read_parts(self.parts(label))

    def save(self, rows: DataFrame, replaced: Iterable[str], label: str = "", before: dict[str, int] | None = None) -> None:
        """Save a version: the last one with the parts ``replaced`` made up of ``rows`` alone.

        Labels must not fall from one version to the next.  A part that is left
        without rows takes no room.  ``before`` spares reading the last version's
        parts where the caller has them.
        """
        load, replaced, before = self.logs.new_load(), set(replaced), self.parts() if before is None else before
        # Large parts are written by several tasks, small ones by one.
        self.logs.append("rows", load, rows.hint("rebalance", "part"))
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/rows/load={load}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        new = [f.getPath().getName().removeprefix("part=") for f in found if f.isDirectory()]
        self.written |= {(part, load) for part in new}
        parts = {**{part: written for part, written in before.items() if part not in replaced}, **dict.fromkeys(new, load)}
        self.logs.finish(load, label=label, parts=F.from_json(F.lit(json.dumps(parts)), "map<string, long>"))

    def drop_replaced(self) -> list[str]:
        """Delete the parts that this object wrote and that the last version no longer holds.

        Versions that shared them can no longer be read.  Returns the folders
        of replaced parts that other runs wrote, for their owner to delete.
        """
        held = set(self.parts().items())
        entries = self.logs.read("loads").select(F.explode("parts").alias("part", "written")).distinct().collect()
        old = {(r.part, r.written) for r in entries} - held
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        for part, load in old & self.written:
            target = path(self._part_folder(part, load))
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        return sorted(self._part_folder(part, load) for part, load in old - self.written)

    def _part_folder(self, part: str, load: int) -> str:
        return f"{self.folder}/rows/load={load}/part={part}"
