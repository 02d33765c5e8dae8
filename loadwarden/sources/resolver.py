"""Find and read a configured load source: a local table, or a table behind a named link."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from loadwarden.operators.loads import conform
from loadwarden.plans.storage import TableStore


class UnknownLink(KeyError):
    pass


class SourceResolver:
    """Reads ``OWNER.NAME`` sources.

    Local sources come from a :class:`TableStore` or a function of (owner, name) when
    one is given, else from the session catalog. A link names either another store or JDBC options; JDBC reads can
    carry ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` so a
    large remote table is read by many tasks in parallel.
    """

    def __init__(self, spark: SparkSession, local: TableStore | Callable[[str, str], DataFrame] | None = None,
                 links: Mapping[str, TableStore | Mapping[str, str]] | None = None):
        self.spark = spark
        self.local = local
        self.links = {k.upper(): v for k, v in (links or {}).items()}

    def read(self, owner: str, name: str, link: str | None = None) -> DataFrame:
        qualified = f"{owner}.{name}"
        if link is None:
            if isinstance(self.local, TableStore):
                return self.local.read(qualified.lower())
            if self.local is not None:
                return self.local(owner, name)
            return self.spark.table(qualified)
        spec = self.links.get(link.upper())
        if spec is None:
            # A link matches by prefix, as the catalog check does.
            matches = [v for k, v in self.links.items() if k.startswith(link.upper())]
            if not matches:
                raise UnknownLink(link)
            if len(matches) > 1:
                raise ValueError(f"link {link} fits {len(matches)} configured links")
            spec = matches[0]
        if isinstance(spec, TableStore):
            return spec.read(qualified.lower())
        return self.spark.read.format("jdbc").options(**dict(spec)).option("dbtable", qualified).load()

    def read_configured(self, row: Row, target_schema: T.StructType) -> DataFrame:
        """The rows of the source that a configuration row names, in the target's schema."""
        return conform(self.read(row.source_own, row.source_obj, row.source_db), target_schema)
