"""Versioned folders that replace data atomically instead of overwriting it in place.

Spark reads lazily, so it cannot overwrite its own input, and a job that fails during an overwrite
loses both the old and the new data. Instead, every write goes to its own draft folder, and a small
numbered JSON commit file then records which folders are current. Nothing is deleted.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from coldledger.sources.storage import Folder


class VersionedFolder:
    """A folder as of its latest commit: ``entries`` maps each name to the draft that holds it."""

    DRAFT_PREFIX = ""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.version = self._latest_version()
        text = (
            self.folder.read_text(_commit_file_path(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(text)
        self.entries: dict[str, str] = manifest.get("entries", {})
        self.notes: dict = manifest.get("notes", {})

    def current(self, name: str) -> str:
        """Return the path of the committed version of an entry."""
        return f"{self.draft_folder(self.entries[name])}/{name}"

    def draft_folder(self, draft: str) -> str:
        return f"{self.folder.uri}/{self.DRAFT_PREFIX}{draft}"

    def new_draft(self) -> str:
        """Generate a unique draft name. Readers cannot see a draft until a commit references it."""
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, entries: dict[str, str], **notes) -> None:
        """Commit ``entries`` as the next version. Fails if a concurrent writer committed first."""
        version = self.version + 1
        manifest = {"version": version, "notes": notes, "entries": entries}
        self.folder.add_text(
            _commit_file_path(version), json.dumps(manifest, indent=1, default=str)
        )
        self.version, self.entries, self.notes = version, entries, notes

    def all_notes(self, fields_ddl: str) -> DataFrame:
        """Read the fields declared in ``fields_ddl`` from the ``notes`` metadata of every commit."""
        reader = self.spark.read.schema(f"notes struct<{fields_ddl}>").options(
            multiLine=True
        )
        paths = [f"{self.folder.uri}/_commits/*.json"] if self.version else []
        return reader.format("json").load(paths).select("notes.*")

    def superseded(self) -> list[str]:
        """List superseded and orphaned paths for a retention policy to expire.

        These are whole drafts, and the replaced entries of drafts that still contain current ones.
        """
        depths = {draft: name.count("/") + 1 for name, draft in self.entries.items()}
        unused = []
        for folder in self.folder.find(f"{self.DRAFT_PREFIX}v[0-9]*-*"):
            draft = folder.removeprefix(self.DRAFT_PREFIX)
            if draft in depths:
                entry_paths = self.folder.find(folder + "/[!_.]*" * depths[draft])
                names = (path.removeprefix(f"{folder}/") for path in entry_paths)
                unused += [
                    f"{folder}/{name}"
                    for name in names
                    if self.entries.get(name) != draft
                ]
            elif draft_version(draft) <= self.version:
                unused.append(folder)
        return [f"{self.folder.uri}/{path}" for path in unused]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def draft_version(draft: str) -> int:
    """Parse the target version from a draft name."""
    return int(draft[1:].partition("-")[0])


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
