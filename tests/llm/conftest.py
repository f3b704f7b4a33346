from __future__ import annotations

import os
from contextlib import suppress

import pytest
import sentencepiece

from changetide.llm import word_runs
from changetide.llm.queries import load_piece_model
from changetide.workspace import ScratchSpace, get_shared_folder
from tests.support import read_stored_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model()


@pytest.fixture(scope="session")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture
def sliced(monkeypatch):
    """Lower the thresholds so that a small corpus is sliced and sampled like a large one."""
    monkeypatch.setattr(word_runs, "_SMALLEST_SLICE", 1)
    monkeypatch.setattr(word_runs, "_SAMPLED_RUNS", 3000)


@pytest.fixture
def disk_use(spark, monkeypatch) -> list[int]:
    """Record the total bytes in new shuffle and shared files after each intermediate table is stored."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    roots = [
        get_shared_folder(spark),
        *(folder.getPath() for folder in block_manager.localDirs()),
    ]

    def list_files() -> set[str]:
        return {
            os.path.join(folder, name)
            for root in roots
            for folder, _, names in os.walk(root)
            for name in names
        }

    def store_and_measure(scratch, df):
        table = original_store(scratch, df)
        byte_totals.append(0)
        for file in list_files() - existing_files:
            with suppress(FileNotFoundError):
                byte_totals[-1] += os.path.getsize(file)
        return table

    byte_totals = []
    existing_files = list_files()
    original_store = ScratchSpace.store
    monkeypatch.setattr(ScratchSpace, "store", store_and_measure)
    return byte_totals
