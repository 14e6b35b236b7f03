"""A keyed table exposed as a catalog view for dashboards and SQL clients."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pithead.sinks.keyed_table import DELETED_COLUMN, KeyedTable, Progress, TableVersion


class PublishedTable(KeyedTable):
    """A keyed table whose latest commit is exposed as the view `name`, with the columns and types in `view_schema`.

    Each commit updates the view atomically, so readers never see a partial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        name: str,
        view_schema: str,
    ):
        super().__init__(spark, folder, schema, keys)
        self.name = name
        self.shown = StructType.fromDDL(view_schema)

    def commit(self, version: TableVersion, progress: Progress | None = None) -> None:
        super().commit(version, progress)
        self.publish()

    def publish(self) -> None:
        """Point the view at the latest commit. Also restores a view that is missing or was left stale by a crash."""
        action = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        view_name = ".".join(map(_quote_identifier, self.name.split(".")))
        self.spark.sql(
            f"{action} VIEW {view_name} AS {self._statement(self.version())}"
        )

    def _statement(self, version: TableVersion) -> str:
        columns = ", ".join(
            f"CAST({_quote_identifier(field.name) if version.base else 'NULL'} AS {field.dataType.simpleString()}) "
            f"AS {_quote_identifier(field.name)}"
            for field in self.shown
        )
        if not version.base:
            return f"SELECT {columns} WHERE false"
        base_sql = f"SELECT {columns} FROM {self._files(version.base)}"
        if not version.changes:
            return base_sql
        changes = self._files(version.changes)
        keys = ", ".join(map(_quote_identifier, self.keys))
        ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _version DESC) AS _age FROM {changes}"
        return (
            f"{base_sql} LEFT ANTI JOIN {changes} USING ({keys}) "
            f"UNION ALL SELECT {columns} FROM ({ranked_sql}) WHERE _age = 1 AND NOT {DELETED_COLUMN}"
        )

    def _files(self, dir_names: Sequence[str]) -> str:
        return "parquet." + _quote_identifier(
            f"{self.folder}/data/{{{','.join(dir_names)}}}"
        )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
