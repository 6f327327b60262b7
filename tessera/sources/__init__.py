"""Reading raw tables, writing run outputs, load audits and file manifests."""

from tessera.sources.manifest import file_manifest, verify_manifest
from tessera.sources.tables import (
    MARKETPLACE_TABLES,
    output_root,
    shared_folder,
    stored,
    read_table,
    table_path,
    write_new,
)

__all__ = [
    "MARKETPLACE_TABLES",
    "file_manifest",
    "output_root",
    "shared_folder",
    "stored",
    "read_table",
    "table_path",
    "write_new",
]
