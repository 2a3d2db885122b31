"""Fixtures for the reference tokenizer and a Spark session that exposes data skew."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kerbline.llm.jobs import get_default_tokenizer_path
from kerbline.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def definition():
    return Path(get_default_tokenizer_path()).read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def vocabulary(definition):
    return Vocabulary(definition)


@pytest.fixture(scope="session")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def unaided_spark(spark):
    """Return a session with automatic broadcast joins and AQE (including its skew handling) disabled."""
    session = spark.newSession()
    conf = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
    }
    for key, value in conf.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session
