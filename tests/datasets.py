"""The folder with the test tables."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
