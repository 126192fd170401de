"""Properties of the library source itself: paths come from callers, lineage is
cut only with reliable checkpoints, and existing data is never replaced."""

from pathlib import Path

import pytest

SOURCES = sorted((Path(__file__).resolve().parents[1] / "logtide").rglob("*.py"))


@pytest.mark.parametrize("path", SOURCES, ids=lambda p: p.name)
def test_source_rules(path):
    text = path.read_text(encoding="utf-8")
    assert "/root/" not in text and "tempfile" not in text
    assert "localCheckpoint" not in text
    assert 'mode("overwrite")' not in text and "\"overwrite\"" not in text
