"""Many small files are worked off in a few triggers, and every record counts. All records are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from tidepool.plans import events
from tidepool.streaming import runner as R

FILES = 10
AT = "2024-08-01 00:00:{:02d}"
KEYS = "api_key string, account_id long, plan string, valid_from timestamp"


def test_share_of_files():
    assert [R.share_of_files(n) for n in (0, 1, 4, 5, 80, 10**6)] == [1, 1, 1, 2, 20, R.MOST_FILES]
