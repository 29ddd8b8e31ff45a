"""The files and figures that a job hands to its users."""

import logging
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from coldledger.runtime import scratch_folder, stage
from coldledger.sinks.versions import VersionedFolder, draft_version
from coldledger.sources.csv_files import write_csv

log = logging.getLogger(__name__)


class Outputs(VersionedFolder):
    """Named outputs of one run, which replace those of earlier runs when the run succeeds.

    Use it as a context manager: leaving the block without an error commits all outputs together.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.figures: dict[str, object] = {}
        self._draft = self.new_draft()
        self._written: set[str] = set()
        self._retired: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, job: str, output_dir: str | None) -> Self:
        """Outputs in ``output_dir``, or in the shared scratch space if none is given."""
        return cls(spark, output_dir or scratch_folder(spark, job))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, *_) -> None:
        if error_type is None:
            self.publish(self.pending())

    def pending(self) -> dict:
        """All that is needed to commit this run's outputs, in a form that can be stored."""
        names = {"written": sorted(self._written), "retired": sorted(self._retired)}
        return {
            "folder": self.folder.uri,
            "draft": self._draft,
            **names,
            "figures": self.figures,
        }

    def awaits(self, run: dict) -> bool:
        """Whether a :meth:`pending` run belongs here, and neither it nor a later one is in."""
        drafts = {self.entries[name] for name in self.entries.keys() & run["written"]}
        is_outrun = any(
            draft_version(draft) > draft_version(run["draft"]) for draft in drafts
        )
        return (
            run["folder"] == self.folder.uri
            and run["draft"] not in drafts
            and not is_outrun
        )

    def publish(self, run: dict) -> None:
        """Commit the outputs of a :meth:`pending` run."""
        kept = {
            name: draft
            for name, draft in self.entries.items()
            if name not in run["retired"]
        }
        self.commit(
            kept | dict.fromkeys(run["written"], run["draft"]), **run["figures"]
        )
        for name in run["written"]:
            log.info("%s: %s", name, self.current(name))

    def new(self, name: str, replacing: Iterable[str] = ()) -> str:
        """Where this run is to write its version of an output, which may have had other names."""
        self._written.add(name)
        self._retired.update(replacing)
        return f"{self.draft_folder(self._draft)}/{name}"

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write an output as Parquet, and return it as read back."""
        return stage(rows, self.new(name))

    def write_csv(self, name: str, rows: DataFrame) -> str:
        """Write an output as CSV with a header, even without rows, and return its path."""
        path = self.new(name)
        write_csv(rows, path)
        return path

    def report(self, **figures) -> None:
        """Log figures about the run and keep them with its commit."""
        self.figures.update(figures)
        for name, value in figures.items():
            log.info("%s: %s", name, value)
