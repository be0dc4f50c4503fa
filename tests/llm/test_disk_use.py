"""Corpus jobs of many steps leave no shuffle files and no used-up intermediate results behind."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path
from strata.llm.text_probability import text_probabilities
from strata.session import checkpoint_root


def shuffle_files() -> set[Path]:
    return set(Path(tempfile.gettempdir()).glob("blockmgr-*/*/shuffle_*.data"))


def test_text_probabilities_free_their_disk(spark):
    texts = [(i, " ".join(f"w{(i * j) % 97}" for j in range(40))) for i in range(60)]
    before, folders = shuffle_files(), set(Path(checkpoint_root(spark).removeprefix("file:")).glob("strata/*"))
    text_probabilities(spark.createDataFrame(texts, "doc_id long, text string"))
    ends = time.monotonic() + 10  # Spark deletes the files in the background
    while shuffle_files() - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not shuffle_files() - before
    made = {p.name.rsplit("-", 1)[0] for p in set(Path(checkpoint_root(spark).removeprefix("file:")).glob("strata/*")) - folders}
    assert "word-pairs" not in made and "pair-costs" in made
