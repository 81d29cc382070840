import pytest

from glyphmill.llm import components, workspace
from glyphmill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from glyphmill.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture
def large_scale_plans(spark, monkeypatch):
    """Force the large-corpus code paths on small data by disabling broadcasts and triggering graph contraction."""
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(components, "MAX_LOCAL_EDGES", 40)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
