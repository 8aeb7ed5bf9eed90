"""The leaderboard job also writes every report to a text folder."""

import os

from clickstrand.plans import behavior


def test_report_text_folder_holds_every_report(spark, sf0001, tmp_path):
    reports = [r.report for r in behavior.hot_items_report(spark, sf0001, str(tmp_path)).collect()]
    folder = tmp_path / "hot_items_report_text"
    text = "".join(open(folder / name, encoding="utf-8").read()
                   for name in sorted(os.listdir(folder)) if name.startswith("part-"))
    assert text.count("时间：") == len(reports)
    assert len(text) == sum(len(r) + 1 for r in reports)
    for r in reports[:50]:
        assert r + "\n" in text
