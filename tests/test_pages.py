"""Extraction from stored pages. The pages below are made up for the tests."""

from datetime import datetime

import pytest
from panelkit.plans.page_profiles import profiles_from_pages
from panelkit.schema import WEB_PAGES_SCHEMA

SCORES = """<table id="scores">
<tr><th colspan="3">Group heading</th></tr>
<tr><th>Rk</th><th>Name</th><th>Score</th></tr>
<tr><th>1</th><td><a href="/a">Ann Lee</a>*</td><td>.5</td></tr>
<tr><th>Rk</th><th>Name</th><th>Score</th></tr>
<tr><th>2</th><td>Bo &amp; Co</td><td></td></tr>
</table>
<!-- <table><tr><td>hidden</td></tr></table> -->"""

HEAD = ["Player", "Pos", "Age", "Tm", "G", "MP", "PER", "TS%", "3PAr", "FTr", "ORB%", "DRB%", "TRB%",
        "AST%", "STL%", "BLK%", "TOV%", "USG%", "", "OWS", "DWS", "WS", "WS/48", "", "OBPM", "DBPM", "BPM", "VORP"]


def season_page(rows, cut=False, commented=False):
    head = "<tr><th>Rk</th>" + "".join(f"<th>{h}</th>" for h in HEAD) + "</tr>"
    body = "".join("<tr><th>%d</th>%s</tr>\n" % (i, "".join(f"<td>{c}</td>" for c in r)) for i, r in enumerate(rows))
    table = f'<table id="advanced_stats"><thead>{head}</thead><tbody>\n{body}{head}</tbody></table>'
    if commented:
        table = f"<!-- {table} -->"
    doc = f"<html><head><script>var t='<table><tr><td>x</td></tr></table>';</script></head><body>{table}</body></html>"
    return doc[: doc.index("</tr>", doc.index("<tbody>")) - 5] if cut else doc


def line(name, g, per="10.0"):
    cells = [name, "SG", "25", "TMA", str(g), "1000", per] + ["1.0"] * 11 + [""] + ["0.5"] * 4 + [""] + ["0.1"] * 4
    return cells


def _pages(spark, items):
    rows = [(i + 1, url, datetime(2020, 1, 1 + i), status, html) for i, (url, status, html) in enumerate(items)]
    return spark.createDataFrame(rows, WEB_PAGES_SCHEMA)


def test_profiles_from_pages(spark):
    base = "https://archive.example/leagues/ABL_{}_advanced.html?div=D1"
    seasons = [(base.format(2001 + i), 200, season_page([line("Ann Lée*", 50, str(10 + i)), *([line("Bo", 9)] if i else [])])) for i in range(6)]
    award = "<html><table id='{}_summary'><tr><th>Player</th><th>n</th></tr>{}</table></html>"
    ann = "<tr><td>Ann  Lée* (Tie)</td><td> 2 </td></tr>"
    hof = ("<html><table><tr><th>x</th></tr><tr><th>Year</th></tr>"
           "<tr><th>1999</th><td>Ann Lée Player</td><td>Player</td><td></td></tr>"
           "<tr><th>1999</th><td>Bo Coach</td><td>Coach</td><td></td></tr></table></html>")
    site = "https://archive.example/awards/"
    found = _pages(spark, seasons + [
        (site + "mvp.html?div=D1", 200, award.format("mvp", ann.replace("2", "7"))),  # replaced by the next capture
        (site + "mvp.html?div=D1", 200, award.format("mvp", ann)),
        (site + "mvp.html?div=D2", 200, award.format("mvp", ann + "<tr><td>Bo</td><td>none</td></tr>")),
        (site + "roy.html?div=D1", 200, award.format("roy", ann)),
        (site + "hof.html", 200, hof)])
    rows = {r.player: r for r in profiles_from_pages(found.union(found.where("page_id = 9"))).collect()}
    assert sorted(rows) == ["Ann Lée", "Bo"]
    ann, bo = rows["Ann Lée"], rows["Bo"]
    assert (ann.pos, ann.per, ann.hof, ann.mvp_count, ann.roy_count, ann.smoy_count, ann.total_awards) == ("SG", 12.0, 1, 4, 2, 0, 6)
    assert (bo.per, bo.hof, bo.total_awards) == (10.0, 0, 0)
