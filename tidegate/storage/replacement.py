"""Retire published files or replace them with staged files.

Files written by the current run are deleted. All others are archived in the table's hidden
`_retired` folder, where the owner can restore them or expire them with a lifecycle rule.

A one-for-one replacement, such as merging late rows into a partition, is atomic: the new file is
renamed over the old one, so readers always see either the old rows or the new. Multi-file
replacements are not atomic, and the replaced rows are briefly missing between two storage requests.
`VersionedTable` does not have this limitation.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from tidegate.storage.files import run_concurrently, is_visible
from tidegate.storage.scratch import ScratchSpace, get_scratch_id, unique_id

RETIRED_FOLDER = "_retired"


def retire(scratch: ScratchSpace, root: str, paths: Iterable[str]) -> None:
    """Delete or archive files or folders under `root` so that readers no longer see them."""
    operation_id = unique_id()
    run_concurrently(lambda path: _retire(scratch, root, path, operation_id), paths)


def replace_folders(
    scratch: ScratchSpace, staging_folder: str, root: str, folders: Iterable[str]
) -> None:
    """Replace folders under `root` with the matching folders under `staging_folder`.

    Safe to retry after a crash: staged file names include the staging folder's ID, so a target
    that contains one has already had its old files retired.
    """
    change_id = get_scratch_id(staging_folder)

    def replace_folder(folder: str) -> None:
        source = f"{staging_folder}/{folder}"
        if scratch.exists(source):
            existing_files = list(filter(is_visible, scratch.names(f"{root}/{folder}")))
            old_files = (
                []
                if any(change_id in name for name in existing_files)
                else existing_files
            )
            replace_files(scratch, source, root, folder, old_files, are_all=True)

    run_concurrently(replace_folder, folders)


def replace_files(
    scratch: ScratchSpace,
    source: str,
    root: str,
    folder: str,
    old_files: Collection[str],
    are_all: bool = False,
) -> None:
    """Replace `old_files` in a folder under `root` with the files in `source`, if any."""
    target = f"{root}/{folder}"
    operation_id = unique_id()
    new_files = list(filter(is_visible, scratch.names(source)))
    old_paths = [f"{folder}/{name}" for name in old_files]
    if len(new_files) == len(old_paths) == 1 and scratch.is_file(
        f"{root}/{old_paths[0]}"
    ):
        # Name the backup after the new file so that a retry after a crash does not duplicate it.
        backup_path = f"{root}/{RETIRED_FOLDER}/before-{new_files[0].partition('.')[0]}/{old_paths[0]}"
        scratch.give_way(f"{root}/{old_paths[0]}", new_files[0], keeping_at=backup_path)
    else:
        for path in [folder] if old_paths and are_all else old_paths:
            _retire(scratch, root, path, operation_id)
    if new_files:
        scratch.move_data(source, target)


def _retire(scratch: ScratchSpace, root: str, path: str, operation_id: str) -> None:
    source = f"{root}/{path}"
    if not scratch.discard_published(source) and scratch.exists(source):
        scratch.move_data(source, f"{root}/{RETIRED_FOLDER}/{operation_id}/{path}")
