"""A session in which tiny tables take the paths meant for huge ones."""

import pytest

from matchprint.llm.jaccard import BLOCK_SHINGLES_CONF
from matchprint.llm.repeats import BUCKET_RECORDS_CONF, MAX_FAN_OUT_CONF


@pytest.fixture
def tight(cramped):
    for name, value in {
        BLOCK_SHINGLES_CONF: "400",
        BUCKET_RECORDS_CONF: "200",
        MAX_FAN_OUT_CONF: "3",
    }.items():
        cramped.conf.set(name, value)
    return cramped
