"""Binary file I/O from within Spark tasks, on any file system that Arrow supports.

Each task attempt writes to unique file names and returns metadata rows for its files. Spark
commits those rows as an index table, and readers only open files listed in the index. A failed or
speculative attempt can therefore leave an orphan file, but never a partial or duplicate record.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def create_part_file(dir_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a part file and return its name and output stream. Names sort in partition order."""
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return name, create_file(dir_uri, name)


def create_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open an uncompressed output stream, creating the directory if needed."""
    file_system, dir_path = FileSystem.from_uri(dir_uri)
    file_system.create_dir(dir_path)
    return file_system.open_output_stream(f"{dir_path}/{name}", compression=None)


def open_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, dir_path = FileSystem.from_uri(dir_uri)
    return file_system.open_input_file(f"{dir_path}/{name}")
