"""Where the test tables live: ``$TEST_DATA_DIR`` holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os
from pathlib import Path

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


def tables_dir(name: str) -> str:
    """Folder of one test-table set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return str(DATA_ROOT / name)
