from __future__ import annotations

import pytest

from fitmill.llm import parcels
from fitmill.session import create_local_dataframe

# Column names the operators use internally, added to the input to catch name collisions.
CONFLICTING_COLUMNS = "id digest salt content score spans kept component rank row text_hash address".split()


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (id, text) rows plus conflicting columns."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return lambda rows: create_local_dataframe(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).coalesce(2)


@pytest.fixture
def tiny_parcels(monkeypatch):
    """Lower the limits so that small inputs are split into many blocks and routed via relays."""
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(parcels, "FAN_OUT", 6)
    monkeypatch.setattr(parcels, "RELAY_RECORDS", 100)
