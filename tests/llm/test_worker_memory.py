"""Tests that a reused Spark Python worker releases memory between pipeline steps."""

from __future__ import annotations

import mmap
import platform
import weakref
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from beaconry.llm.packing import pack_documents
from beaconry.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from beaconry.llm.tasks import map_batches
from beaconry.llm.token_counts import count_tokens
from beaconry.llm.tokenizing import Tokenizer
from tests.llm.corpus import documents

FIRST_TASK = SimpleNamespace(partitionId=lambda: 0)


@pytest.fixture
def run_task(spark, monkeypatch) -> Callable[[], None]:
    """Return a callable that runs the most recently planned ``mapInArrow`` function in the test process."""
    df_class = type(spark.range(0))
    captured_funcs = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    def run() -> None:
        assert list(
            captured_funcs[-1](
                iter(
                    [
                        pa.record_batch(
                            {"doc_id": [1], "digest": [b"1"], "text": ["a few words"]}
                        )
                    ]
                )
            )
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(
        "beaconry.llm.packing.TaskContext", SimpleNamespace(get=lambda: FIRST_TASK)
    )
    return run


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_encoder_is_reused_within_step_and_released_on_next_step(
    spark, run_task, tmp_path, name
):
    docs = documents(spark, [(1, "a few words")])
    tokenizer = Tokenizer.from_file(name)
    if name == PACKING_TOKENIZER:
        pack_documents(docs, tokenizer)
    else:
        count_tokens(docs, tokenizer, str(tmp_path))
    run_task()
    encoder_ref = weakref.ref(tokenizer.encoder())
    run_task()
    assert encoder_ref() is tokenizer.encoder()

    map_batches(
        docs, lambda batches: ([batch["doc_id"]] for batch in batches), "doc_id long"
    )
    run_task()
    assert encoder_ref() is None


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="concerns the allocator of the GNU C library",
)
def test_task_releases_freed_memory_to_os(spark, run_task):
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_blocks(batches):
        # Allocate 128 MB and keep a few blocks alive after the task so the heap cannot simply shrink.
        blocks = [np.ones(1 << 16, np.uint8) for _ in range(2048)]
        retained_blocks.extend(blocks[::-64])
        rss_peaks.append(get_rss_bytes())
        yield [[len(blocks)]]

    retained_blocks, rss_peaks = [], []
    map_batches(spark.range(1), allocate_blocks, "n long")
    run_task()
    assert rss_peaks[0] - get_rss_bytes() > 96 << 20
