"""Where the tests find the service-desk tables."""

from __future__ import annotations

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
