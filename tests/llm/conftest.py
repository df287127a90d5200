"""Folders and the tokenizer files that the tests of the text operators need."""

from __future__ import annotations

import os
import uuid

import pytest


@pytest.fixture
def folder(tmp_path) -> str:
    return f"file://{tmp_path}/{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
