"""Where the tests find the feed's tables."""

import os
from pathlib import Path


def data_root() -> Path:
    """The folder that holds the tables of every size."""
    return Path(os.environ["TEST_DATA_DIR"])
