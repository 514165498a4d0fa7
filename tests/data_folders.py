"""Where the test tables lie: the folder named by TEST_DATA_DIR."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)
