"""Atomic publishing of Spark output folders.

Spark's overwrite mode deletes the old files before the new ones exist, so a job that fails
midway leaves nothing to read. Here every write goes to a new folder, and a small versioned
manifest, written last, lists the active folders. Nothing is deleted unless a writer is asked
to remove folders that it created itself.

Concurrent writes are detected on a best-effort basis only: local disks and object stores have no
atomic create-if-absent operation for the manifest.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lotwatch.files import FileSystem


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version after this one opened the output."""


class VersionedOutput:
    """A snapshot of an output, based on its latest manifest when opened.

    Attributes:
        version: The manifest's version number, or 0 if nothing has been published.
        parts: Mapping from each part name to its folders, relative to ``path``.
        notes: Metadata that writers recorded with the data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)
        manifests = [
            n for n in self.files.names(f"{self.path}/_versions") if n.endswith(".json")
        ]
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        latest = (
            json.loads(self.files.read_text(self._manifest(self.version)))
            if manifests
            else {}
        )
        self.parts: dict[str, list[str]] = latest.get("parts", {})
        self.notes: dict = latest.get("notes", {})
        self._made: list[str] = []

    def fresh_folder(self) -> str:
        """Generate a unique folder name for the next version's files."""
        self._made.append(f"v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}")
        return self._made[-1]

    def folders(self, part: str) -> list[str]:
        """Return the full paths of the published folders for ``part``."""
        if part not in self.parts:
            raise FileNotFoundError(f"nothing is published as {part} in {self.path}")
        return [f"{self.path}/{folder}" for folder in self.parts[part]]

    def publish(
        self, parts: Mapping[str, list[str]], notes: Mapping | None = None
    ) -> None:
        """Commit ``parts`` as the next version and merge ``notes`` into the existing metadata."""
        manifest = {"parts": dict(parts), "notes": {**self.notes, **(notes or {})}}
        try:
            self.files.create_text(
                self._manifest(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has moved past version {self.version}"
            ) from error
        self.version += 1
        self.parts, self.notes = manifest["parts"], manifest["notes"]

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from old or aborted writes that a retention policy may expire."""
        unreferenced = set(self.files.names(self.path)) - self._used_folders()
        versions = {
            name: name.partition("-")[0].removeprefix("v") for name in unreferenced
        }
        return sorted(
            f"{self.path}/{name}"
            for name, version in versions.items()
            if name.startswith("v")
            and version.isdigit()
            and int(version) <= self.version
        )

    def withdraw_own(self) -> None:
        """Publish an empty version if all of the current data was written by this instance."""
        latest = VersionedOutput(self.spark, self.path)
        if latest.parts and latest._used_folders() <= set(self._made):
            latest.publish({})

    def remove_own_superseded(self) -> None:
        """Delete folders created by this instance that the latest version has superseded.

        Readers still using an older version will fail afterwards.
        """
        superseded = set(VersionedOutput(self.spark, self.path).superseded_folders())
        for name in [
            name for name in self._made if f"{self.path}/{name}" in superseded
        ]:
            self.files.remove(f"{self.path}/{name}")
            self._made.remove(name)

    def _used_folders(self) -> set[str]:
        return {
            folder.split("/")[0]
            for folders in self.parts.values()
            for folder in folders
        }

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_versions/{version:012d}.json"


class StoredFolder(VersionedOutput):
    """A single-folder output that is replaced as a whole, such as an export, snapshot or model."""

    @property
    def current(self) -> str:
        """The path of the published folder."""
        return self.folders("all")[0]

    @contextmanager
    def replacing(self, notes: Mapping | None = None) -> Iterator[str]:
        """Yield a new folder path that replaces the current one only if the block succeeds."""
        folder = self.fresh_folder()
        yield f"{self.path}/{folder}"
        self.publish({"all": [folder]}, notes)
