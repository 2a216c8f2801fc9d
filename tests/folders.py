"""Where the tables for the tests are."""

from __future__ import annotations

import os


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
