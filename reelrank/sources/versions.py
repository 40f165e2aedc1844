"""Versioned output folders with atomic commits.

Every write goes to a new subfolder, ``<number>.<label>.<token>``, and is committed by an empty
marker file. Readers ignore subfolders without the marker. Nothing is renamed, overwritten or
deleted, so this is safe on object stores and while an earlier version is being read.

A label is an idempotency key for a unit of work, such as a delivery or a micro-batch. If a replay
or a concurrent writer commits the same label twice, only the first version is visible.

A job that writes labelled stages to sibling folders ends with ``set_current_versions``, which
commits a manifest of their labels. Readers follow it, so all stages come from one completed run.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from reelrank.sources.files import read_text, subfolders_with, write_text

COMPLETION_MARKER = "_COMPLETE"
RUNS_FOLDER = "_runs"


class Version(NamedTuple):
    """A committed version, stored as a subfolder of an output folder."""

    number: int
    label: str
    path: str


def derive_label(*inputs: object) -> str:
    """Hash the inputs that determine a result, such as fingerprints and settings, into a label."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the committed versions, oldest first, deduplicated by label."""
    names = subfolders_with(spark, folder, COMPLETION_MARKER)
    versions = [
        _parse_version(folder, name)
        for name in names
        if name.partition(".")[0].isdigit()
    ]
    by_label: dict[str, Version] = {}
    for version in sorted(versions):
        by_label.setdefault(version.label or version.path, version)
    return list(by_label.values())


def find_version(spark: SparkSession, folder: str, label: str) -> Version | None:
    """Return the committed version with this label, or None."""
    return next((v for v in list_versions(spark, folder) if v.label == label), None)


def version_path(spark: SparkSession, folder: str, label: str = "") -> str:
    """Return the path of the version with this label, defaulting to the current version.

    The latest version is current, unless it is labelled and the latest run manifest names another.
    """
    versions = list_versions(spark, folder)
    if not label and versions and versions[-1].label:
        out_dir, _, stage = folder.rstrip("/").rpartition("/")
        label = current_labels(spark, out_dir or ".").get(stage, "")
    matching = [version for version in versions if label in ("", version.label)]
    if not matching:
        raise FileNotFoundError(f"{folder} holds no complete version {label}".rstrip())
    return matching[-1].path


def set_current_versions(
    spark: SparkSession, out_dir: str, labels: Mapping[str, str]
) -> None:
    """Atomically set the current version of each stage in ``out_dir`` listed in ``labels``."""
    with new_version(spark, f"{out_dir}/{RUNS_FOLDER}") as folder:
        write_text(spark, f"{folder}/stages.json", json.dumps(dict(labels)))


def current_labels(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Return the stage-to-label mapping of the latest completed run, or an empty dict if none."""
    runs = list_versions(spark, f"{out_dir}/{RUNS_FOLDER}")
    return json.loads(read_text(spark, f"{runs[-1].path}/stages.json")) if runs else {}


@contextmanager
def new_version(spark: SparkSession, folder: str, label: str = "") -> Iterator[str]:
    """Yield the path of a new version, which is committed only if the block succeeds."""
    number = 1 + max(
        (version.number for version in list_versions(spark, folder)), default=0
    )
    path = f"{folder}/{number:08d}.{quote(label, safe='')}.{uuid.uuid4().hex[:12]}"
    yield path
    write_text(spark, f"{path}/{COMPLETION_MARKER}", "")


def _parse_version(folder: str, name: str) -> Version:
    number, _, rest = name.partition(".")
    return Version(int(number), unquote(rest.rpartition(".")[0]), f"{folder}/{name}")
