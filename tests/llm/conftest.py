from __future__ import annotations

import pytest

from halocline.llm._blocks import BLOCK_BYTES_CONFIG_KEY
from tests.conftest import CLUSTER_LIKE_SETTINGS


@pytest.fixture
def tiny_blocks(configure):
    """Split small data into many blocks and shards, and force large-scale join strategies."""
    configure(CLUSTER_LIKE_SETTINGS | {BLOCK_BYTES_CONFIG_KEY: "8192"})
