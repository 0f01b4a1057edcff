"""Check that every job and query is documented."""

import re
from pathlib import Path

from promolake.jobs import JOBS
from promolake.queries import all_queries

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_query_guide_lists_every_query_and_its_inputs():
    guide = (ROOT / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in guide] == []
    assert len(re.findall(r"- Reads \w", guide)) == len(all_queries())
