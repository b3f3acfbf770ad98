"""Merged peer summaries against exact counts, families of titles, and crawled videos with their matches."""

import os

from tiny import build, match, ts
from vigilo.plans import rankings


def test_seasons_share_the_row_of_their_title(spark, data_root):
    names = ["Name", "NAME: Season 2", "The Name!", "Rename", "season 2", "2", None, "?!", "Other name, other"]
    t = build(spark, data_root, {"matches": [match(i, title=v, title_id=99, notice_count=1, removed_at=ts("2024-06-11") if i % 2 else None) for i, v in enumerate(names)]})
    found = {r["family"]: (r["names"], r["noticed"], r["removed"]) for r in rankings.title_families(t).collect()}
    assert found == {"name": (4, 4, 1), "rename": (1, 1, 1), "2": (2, 2, 1)}
