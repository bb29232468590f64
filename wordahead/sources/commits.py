"""Parquet table storage with atomic, numbered commits.

Each write attempt uses its own data directory and becomes visible once its record is added to the
``_commits`` log. Readers resolve data through the log, so they never see partial output, and a
restarted job can tell which steps have completed. Data is never overwritten or deleted. Each store
assumes a single writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordahead.runtime import run_concurrently
from wordahead.sources.filesystem import Location


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write. If ``replaces`` is set, it supersedes all earlier commits."""

    number: int
    data_id: str
    replaces: bool
    schemas: Mapping[str, Any]
    details: Mapping[str, Any]


class TransactionalTableStore:
    """Reads and atomically writes named tables under a root directory."""

    write_options: ClassVar[Mapping[str, str | int | bool]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self._records = self._root / "_commits"

    def __str__(self) -> str:
        return str(self._root)

    def __contains__(self, number: int) -> bool:
        return self._record(number).exists()

    def latest(self) -> Commit | None:
        commit_numbers = self._numbers()
        return self._load(commit_numbers[-1]) if commit_numbers else None

    def live_commits(self) -> list[Commit]:
        """Return the commits that have not been superseded, oldest first."""
        commits = []
        for number in reversed(self._numbers()):
            commits.append(self._load(number))
            if commits[-1].replaces:
                break
        return commits[::-1]

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        *,
        number: int | None = None,
        replaces: bool = False,
        partition_by: Sequence[str] = (),
        details: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Write ``tables`` and publish them in a single atomic commit.

        If ``number`` is already committed, the write is skipped, which makes retries idempotent.
        """
        if number is not None and number in self:
            return self._load(number)
        data_id = uuid.uuid4().hex

        def write_table(name: str) -> None:
            writer = (
                tables[name]
                .write.options(**self.write_options)
                .partitionBy(*partition_by)
            )
            writer.parquet(self.data_path(data_id, name))

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))
        schemas = {name: df.schema for name, df in tables.items()}
        return self.publish(
            data_id, schemas, number=number, replaces=replaces, details=details
        )

    def publish(
        self,
        data_id: str,
        schemas: Mapping[str, StructType],
        *,
        number: int | None = None,
        replaces: bool = False,
        details: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Add a commit record for tables already written to their ``data_path``."""
        if number is None:
            number = max(self._numbers(), default=-1) + 1
        json_schemas = {name: schema.jsonValue() for name, schema in schemas.items()}
        commit = Commit(number, data_id, replaces, json_schemas, details or {})
        temp_file = self._records / f"{data_id}.draft"
        temp_file.write_bytes(json.dumps(asdict(commit)).encode())
        temp_file.move_to(self._record(number))
        return commit

    def read(self, table: str, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read a table from ``commits`` (default: all live commits) using the recorded schema."""
        commits = self.live_commits() if commits is None else commits
        commits = [commit for commit in commits if table in commit.schemas]
        if not commits:
            raise FileNotFoundError(f"no {table} have been committed to {self}")
        paths = [self.data_path(commit.data_id, table) for commit in commits]
        schema = StructType.fromJson(commits[-1].schemas[table])
        return self.spark.read.schema(schema).parquet(*paths)

    def data_path(self, data_id: str, table: str) -> str:
        return f"{self}/data={data_id}/table={table}"

    def _record(self, number: int) -> Location:
        return self._records / f"{number:010d}.json"

    def _numbers(self) -> list[int]:
        names = self._records.names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _load(self, number: int) -> Commit:
        return Commit(**json.loads(self._record(number).read_bytes()))
