"""Atomic commits for tables and bookmarks, using numbered version directories."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from luxfield.sources.files import Folder

MANIFEST = "_manifest.json"


def version_name(number: int) -> str:
    """Return a version's directory name, zero-padded so that names sort in numeric order."""
    return f"v{number:08d}"


def get_later_version_globs(number: int) -> list[str]:
    """Return glob patterns for all versions after ``number``, each matching a greater digit at one position."""
    name = version_name(number)
    positions = (i for i, digit in enumerate(name) if "0" <= digit < "9")
    return [f"{name[:i]}[{int(name[i]) + 1}-9]*" for i in positions]


def generate_staging_name() -> str:
    """Return a unique staging directory name that readers ignore."""
    return f"_draft-{uuid.uuid4().hex}"


class VersionStore:
    """A directory of versions ``v00000001``, ``v00000002`` and so on, each with a JSON manifest.

    A version is written to a staging directory and committed with a single rename, so the file system
    must support atomic directory renames, as it must for Spark's own streaming checkpoints.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._newest_seen: int | None = None

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its manifest, or ``(0, {})`` if there are no versions."""
        number = self._newest_seen
        if number is None:
            names = (
                name for name in self.folder.children() if re.fullmatch(r"v\d{8}", name)
            )
            number = max((int(name[1:]) for name in names), default=0)
        while self.folder.exists(version_name(number + 1)):
            number += 1
        self._newest_seen = number
        return number, (
            self.folder.read_json(f"{version_name(number)}/{MANIFEST}")
            if number
            else {}
        )

    def publish(
        self, number: int, manifest: dict, staging_dir: str | None = None
    ) -> None:
        """Commit ``staging_dir`` as version ``number``. Fails if another writer has already committed that version."""
        staging_dir = staging_dir or generate_staging_name()
        self.folder.create_json(f"{staging_dir}/{MANIFEST}", manifest)
        self.folder.publish(staging_dir, version_name(number))
