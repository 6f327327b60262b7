"""The folder of the generated test tables."""

from __future__ import annotations

import os


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under the TEST_DATA_DIR folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
