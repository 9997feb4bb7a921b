"""Small file-system helpers that work on local paths and on object-store URIs.

They run on the driver for metadata checks (does a finished staging folder exist?) and
inside executor tasks for object moves and content hashing, so they rely on
``pyarrow.fs`` rather than on the JVM.
"""

from __future__ import annotations

import hashlib

import pyarrow.fs as pafs

_CHUNK = 8 * 1024 * 1024


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and in-system path for a local path or a URI."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    for scheme in ("s3a://", "s3n://"):  # Hadoop's names for the same store
        if path.startswith(scheme):
            path = "s3://" + path[len(scheme):]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_files(root: str) -> list[tuple[str, str, int, int]]:
    """(path, path relative to ``root``, size, modification time in microseconds) of every file
    under ``root``, whatever its name or size; folder markers are left out."""
    fs, base = resolve(root.rstrip("/"))
    found = fs.get_file_info(pafs.FileSelector(base, recursive=True))
    return [
        (info.path, info.path[len(base):].lstrip("/"), int(info.size), int((info.mtime_ns or 0) // 1000))
        for info in found
        if info.type == pafs.FileType.File
    ]


def list_folders(root: str) -> list[str]:
    """Names of the folders right under ``root``; none if it does not exist."""
    fs, base = resolve(root.rstrip("/"))
    found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return [info.base_name for info in found if info.type == pafs.FileType.Directory]


def is_committed(folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(f"{folder.rstrip('/')}/_SUCCESS")


def md5_of(path: str) -> str:
    """Hex MD5 of a file's bytes, read in chunks so any file size fits in memory."""
    fs, p = resolve(path)
    digest = hashlib.md5()
    with fs.open_input_stream(p) as stream:
        while True:
            chunk = stream.read(_CHUNK)
            if not chunk:
                break
            digest.update(chunk)
    return digest.hexdigest()


def fingerprint(path: str) -> tuple[str, int]:
    """(MD5 hex of the bytes, modification time in microseconds since the epoch)."""
    fs_, p = resolve(path)
    info = fs_.get_file_info(p)
    return md5_of(path), int(info.mtime_ns // 1000)


def copy(source: str, target: str) -> None:
    """Copy ``source`` to ``target``, in whatever file systems they lie."""
    (source_fs, src), (target_fs, dst) = resolve(source), resolve(target)
    target_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    pafs.copy_files(src, dst, source_filesystem=source_fs, destination_filesystem=target_fs)


def move(source: str, target: str) -> tuple[str, int]:
    """Copy ``source`` to ``target`` then delete the source.

    Repeatable: when the source is gone and the target exists (an earlier attempt
    finished), the move counts as done. Returns the outcome and the byte size.
    """
    fs, src = resolve(source)
    _, dst = resolve(target)
    src_info = fs.get_file_info(src)
    if src_info.type == pafs.FileType.NotFound:
        dst_info = fs.get_file_info(dst)
        if dst_info.type == pafs.FileType.File:
            return "already_moved", int(dst_info.size)
        raise FileNotFoundError(f"{source} is neither in place nor at {target}")
    parent = dst.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    fs.copy_file(src, dst)
    size = int(fs.get_file_info(dst).size)
    if size != int(src_info.size):
        raise OSError(f"copy of {source} to {target} is incomplete")
    fs.delete_file(src)
    return "moved", size
