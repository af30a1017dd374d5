"""Tables by position, nested tables and places in the standings. Pages are made up for the test."""

import pandas as pd

from tablewright.plans.schedules import home_advantage_by_team_job, home_edge_by_place_job
from tablewright.sources import html_tables
from tablewright.sources.html_tables import parse_tables

PAGE = """<table><tr><th>Rk</th><th>Tm</th></tr>
<tr><td>4<table id="inner"><tr><td>9</td></tr><tr><td>8</table></td><td> A &amp; B </td></tr></table>
<table id="last"><tr><td>x<table><tr><td>y</td></tr></table>z</td></tr><tr></tr><tr><td>open"""


def test_tables_by_position_count_nested_ones_apart():
    found = parse_tables(PAGE, ["#1", "#2", "#3", "#4", "#5", "inner", "last"])
    assert found == {
        "#1": [["Rk", "Tm"], ["4", "A & B"]],
        "#2": [["9"], ["8"]], "inner": [["9"], ["8"]],
        "#3": [["xz"], ["open"]], "last": [["xyz"], ["open"]],
        "#4": [["y"]]}
    assert parse_tables("<p>no table</p>", ["#1"]) == {}


def test_rows_leave_a_task_in_small_pieces():
    table = "<table id='t'>" + "<tr><td>cell</td></tr>" * 10_000 + "</table>"
    pages = pd.DataFrame({
        "page_id": range(40), "team": ["A", None] * 20, "http_status": [200] * 38 + [404, None],
        "html": [None, *[table] * 39], "wanted": [["t", "u"]] * 40})
    pieces = list(html_tables._extractor(["team"])(iter([pages])))
    assert max(map(len, pieces)) < 60_000
    rows = pd.concat(pieces, ignore_index=True)
    assert len(rows) == 37 * 10_001 + 3 * 2
    assert rows["page_id"].is_monotonic_increasing
    assert rows.groupby("page_id").size().tolist() == [2, *[10_001] * 37, 2, 2]
    assert rows["error"].dropna().tolist() == [
        "no_html", "no_html", *["no_table"] * 37, "http_404", "http_404", "http_none", "http_none"]


def test_home_edge_by_place(spark, tmp_path, sf001):
    game = "<tr>" + "<td></td>" * 5 + "<td>{}</td>" + "<td></td><td>{}</td>" + "<td></td>" * 7 + "</tr>"

    def page(first, *games):
        rows = "".join(game.format(venue, result) for venue, result in games)
        return f'{first}<table id="games"><tr><th>G</th></tr>{rows}</table>'

    rank = "<table id='any'><tr><th>Tm</th><th>Rk</th></tr><tr><td>n<table><tr><td>Rk</td></tr>" \
           "</table></td><td> {} </td></tr></table>"
    rows = [(1, "AAA", 200, page(rank.format(2), ("", "W"), ("@", "L"))),
            (2, "AAA", 200, page(rank.format(7))), (3, "BBB", 200, page(rank.format(2), ("", "L"))),
            (4, "CCC", 200, page("", ("@", "W"))), (5, "DDD", 404, page(rank.format(1), ("", "W")))]
    spark.createDataFrame(
        [(i, "NBA", team, 2020, "u", status, html) for i, team, status, html in rows],
        "page_id long, league string, team string, season int, url string, http_status int, "
        "html string").write.parquet(str(tmp_path / "schedule_pages.parquet"))
    got = {r.place: (r.teams, r.home_win_pct, r.away_win_pct, r.mean_advantage)
           for r in home_edge_by_place_job(spark, str(tmp_path)).collect()}
    assert {p: (n, home, away) for p, (n, home, away, _) in got.items()} == {
        2: (2, 0.5, 0.0), None: (1, None, 1.0)}
    places = home_edge_by_place_job(spark, sf001).collect()
    assert sum(r.teams for r in places) == home_advantage_by_team_job(spark, sf001).count()
    assert sum(r.place is not None for r in places) > len(places) / 2
