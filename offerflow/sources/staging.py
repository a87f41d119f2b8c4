"""Stage and swap directories that other jobs read, without deleting any data."""

from uuid import uuid4

from pyspark.sql import SparkSession

from offerflow.sources import filesystem

# Directory for staged output and backups of replaced data. Readers ignore it, and it is safe to clean up
# whenever no job is running.
WORK_FOLDER = ".offerflow-work"


class Staging:
    """Provides a new staging directory, ``folder``, whose subdirectories are swapped in for those under ``root``."""

    def __init__(self, spark: SparkSession, root: str, label: str) -> None:
        self._spark, self._root = spark, root
        work_dir = f"{root}/{WORK_FOLDER}/{label}/{uuid4().hex}"
        self.folder = f"{work_dir}/staged"
        self._replaced = f"{work_dir}/replaced"

    def swap(self, name: str) -> None:
        """Back up ``root/name`` and move the staged version, if any, into its place. Roll back on failure."""
        spark = self._spark
        target_path, staged_path, backup_path = (
            f"{folder}/{name}" for folder in (self._root, self.folder, self._replaced)
        )
        if target_existed := filesystem.exists(spark, target_path):
            filesystem.move(spark, target_path, backup_path)
        try:
            if filesystem.exists(spark, staged_path):
                filesystem.move(spark, staged_path, target_path)
        except BaseException:
            if target_existed:
                filesystem.move(spark, backup_path, target_path)
            raise
