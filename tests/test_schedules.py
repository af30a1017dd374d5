"""HTML table extraction and home-advantage jobs on hand-made schedule pages."""

import datetime as dt

import pytest

from tablewright.plans import schedules
from tablewright.sources.html_tables import parse_tables

PAGES = ("page_id bigint, league string, team string, season int, url string, "
         "fetched_at timestamp_ntz, http_status int, html string")

# Invented teams, venues and results for the test.
MLB_PAGE = """<html><body>
<table id="standings"><tr><th>Rk</th></tr><tr><td>1</td></tr></table>
<table id="venue_info"><tr><th>Team name</th><td>Rock &amp; Roll</td></tr>
<tr><th>Capacity</th><td> 40,000 </td></tr><tr><th>Elevation (ft)</th><td>n/a</td></tr></table>
<table id="team_schedule"><thead><tr><th>Gm#</th><th>Date</th><th></th><th>Tm</th><th></th>
<th>Opp</th><th>W/L</th><th>R</th><th>RA</th><th>W-L</th><th>Attendance</th></tr></thead><tbody>
<tr><td>1</td><td>d</td><td>b</td><td>AAA</td><td></td><td>BBB</td><td>W-wo</td><td>1</td><td>0</td><td>1-0</td><td>30,000</td></tr>
<tr><td>2</td><td>d</td><td>b</td><td>AAA</td><td>@</td><td>BBB</td><td>W-wo</td><td>1</td><td>0</td><td>2-0</td><td></td></tr>
<tr class="thead"><td>Gm#</td><td>Date</td><td></td><td>Tm</td><td></td><td>Opp</td><td>W/L</td><td>R</td><td>RA</td><td>W-L</td><td>Attendance</td></tr>
<tr><td>3</td><td>d</td><td>b</td><td>AAA</td><td></td><td>BBB</td><td>L</td><td>0</td><td>1</td><td>2-1</td><td>10,000</td></tr>
<tr><td>4</td><td>d</td><td>b</td><td>AAA</td><td>@</td><td>BBB</td><td>L-wo</td><td>0</td><td>1</td><td>2-2</td><td>5,000</td></tr>
<tr></tr>
</tbody></table></body></html>"""


def page(pid, league, team, html, status=200, season=2022):
    return (pid, league, team, season, f"https://example.invalid/{pid}",
            dt.datetime(2024, 1, 1), status, html)


def test_parser_picks_the_first_table_with_the_id():
    html = ('<table id="t"><tr><th></th><th>A &amp; B</th></tr><tr><td> x </td><td>y</td></tr>'
            '</table><table id="t"><tr><td>other</td></tr></table>')
    assert parse_tables(html, ["t", "u"]) == {"t": [["", "A & B"], ["x", "y"]]}


def test_raw_extract_reports_failed_pages(spark):
    pages = spark.createDataFrame([
        page(1, "MLB", "AAA", MLB_PAGE), page(1, "MLB", "AAA", MLB_PAGE),
        page(2, "NBA", "CCC", "<html><p>moved</p></html>"),
        page(3, "NBA", "DDD", None), page(4, "NHL", "EEE", "<p>err</p>", status=404),
    ], PAGES)
    rows = schedules.raw_schedule_rows(pages).collect()
    errors = {r.page_id: r.error for r in rows if r.row_no == -1}
    assert errors == {2: "no_table", 3: "no_html", 4: "http_404"}
    mlb = sorted((r.row_no, r.cells) for r in rows if r.page_id == 1)
    assert [n for n, _ in mlb] == [0, 1, 2, 3, 4, 5]
    assert mlb[0][1][:4] == ["Gm#", "Date", "", "Tm"]


def test_games_records_and_venue_facts(spark):
    pages = spark.createDataFrame([page(1, "MLB", "AAA", MLB_PAGE)], PAGES)
    tables = schedules._team_tables(pages)
    games = schedules.clean_games(tables)
    got = [(r.game_no, r.home, r.result, r.attendance) for r in games.orderBy("game_no").collect()]
    assert got == [(1, True, "W-wo", 30000), (2, False, "W-wo", None), (3, True, "L", 10000),
                   (4, False, "L-wo", 5000)]
    rec = schedules.home_advantage_by_team(games).collect()[0]
    # Home: W-wo is a win, L a loss; away: W-wo and L-wo count as neither.
    assert (rec.home_wins, rec.home_losses, rec.away_wins, rec.away_losses) == (1, 1, 0, 0)
    assert rec.home_win_pct == 0.5 and rec.away_win_pct is None and rec.advantage is None
    venue = schedules.venue_facts(tables).collect()[0]
    assert (venue.team_name, venue.capacity, venue.elevation_ft) == ("Rock & Roll", 40000, None)
    fill = schedules.stadium_fill_rate(games, schedules.venue_facts(tables)).collect()[0]
    assert fill.fill_pct == pytest.approx((30000 / 40000 * 100 + 10000 / 40000 * 100) / 2)


def test_advantage_example(spark):
    games = spark.createDataFrame(
        [("NBA", "T", 2022, True, "L"), ("NBA", "T", 2022, True, "L"),
         ("NBA", "T", 2022, False, "W"), ("NBA", "T", 2022, False, "L")],
        "league string, team string, season int, home boolean, result string")
    rec = schedules.team_records(games).collect()[0]
    assert rec.advantage == -0.5
    summary = schedules.league_home_win_summary(games).collect()[0]
    assert (summary.teams, summary.teams_better_at_home) == (1, 0)


NFL_TEAM = """<table id="venue_info"><tr><th>Team name</th><td>Gulls</td></tr></table>
<table id="games"><thead><tr><th></th><th></th><th></th><th></th><th></th><th></th><th></th>
<th></th><th></th><th></th></tr></thead><tbody>
<tr><td>Week</td><td>Day</td><td>Date</td><td></td><td></td><td></td><td>OT</td><td>Rec</td><td></td><td>Opp</td></tr>
<tr><td>1</td><td>Thu</td><td>S</td><td></td><td>b</td><td>W</td><td></td><td>1-0</td><td></td><td>Foxes</td></tr>
<tr><td>2</td><td>Thu</td><td>S</td><td></td><td>b</td><td>L</td><td></td><td>1-1</td><td>@</td><td>Foxes</td></tr>
<tr><td>3</td><td></td><td></td><td></td><td></td><td></td><td></td><td></td><td></td><td>Bye Week</td></tr>
<tr><td>Wild Card</td><td>Sun</td><td>J</td><td></td><td>b</td><td>W</td><td></td><td></td><td></td><td>Foxes</td></tr>
</tbody></table>"""
NFL_SEASON = """<table id="attendance"><thead><tr><th>Tm</th><th>Total</th><th>Week 1</th>
<th>Week 2</th><th>Week 3</th></tr></thead><tbody>
<tr><td>Gulls</td><td>9</td><td>63,697</td><td></td><td>Bye</td></tr></tbody></table>"""


def test_nfl_weeks_and_attendance(spark):
    pages = spark.createDataFrame([page(1, "NFL", "GUL", NFL_TEAM),
                                   page(2, "NFL", None, NFL_SEASON)], PAGES)
    tables = schedules._team_tables(pages)
    out = schedules.nfl_games_with_attendance(
        schedules.clean_games(tables), schedules.venue_facts(tables),
        schedules.weekly_attendance(pages))
    got = sorted((r.week, r.home, r.result, r.opponent, r.attendance) for r in out.collect())
    assert got == [(1, True, "W", "Foxes", 63697), (2, False, "L", "Foxes", None)]
    weeks = {r.week: r.attendance for r in schedules.weekly_attendance(pages).collect()}
    assert weeks == {1: 63697, 2: None, 3: 0}


def test_a_page_with_an_empty_table_gives_no_rows(spark):
    pages = spark.createDataFrame(
        [(1, "MLB", "AAA", 2020, 200, '<table id="team_schedule"></table>'),
         (2, "XFL", "BBB", 2020, 200, '<table id="games"><tr><td>1</td></tr></table>')],
        "page_id long, league string, team string, season int, http_status int, html string")
    rows = schedules.raw_schedule_rows(pages.repartition(2, "page_id")).collect()
    assert [(r.page_id, r.cells, r.error) for r in rows] == [(2, ["1"], None)]


RAW = ("page_id bigint, league string, team string, season int, row_no int, cells array<string>, "
       "error string")
GAMES = ("league string, team string, season int, home boolean, result string, opponent string, "
         "week int, attendance bigint")
VENUES = ("page_id bigint, league string, team string, season int, team_name string, "
          "capacity bigint, elevation_ft bigint")


def test_every_attendance_cell_has_one_outcome(spark):
    # Invented team and figures for the test.
    raw = spark.createDataFrame([
        (1, "NFL", None, 2022, 0, ["Tm", "Total", *[f"Week {n}" for n in range(1, 6)]], None),
        (1, "NFL", None, 2022, 1, ["Owls", "9", "60,000", "", "Bye", "n/a", "7", "extra"], None),
        (2, "NFL", None, 2021, -1, None, "http_404")], RAW)
    games = spark.createDataFrame([("NFL", "OWL", 2022, True, "W", "Elks", 1, None)], GAMES)
    venues = spark.createDataFrame([(5, "NFL", "OWL", 2022, "Owls", None, None)], VENUES)
    out = schedules.attendance_cell_audit(raw, games, venues).orderBy("position").collect()
    assert [(r.position, r.week, r.outcome, r.attendance) for r in out] == [
        (2, 1, "game", 60000), (3, 2, "blank", None), (4, 3, "bye", None),
        (5, 4, "unreadable", None), (6, 5, "no_game", 7), (7, None, "surplus", None)]


def test_headings_get_clean_names_and_collisions_show(spark):
    raw = spark.createDataFrame([
        (1, "NBA", "AAA", 2022, 0, ["Start (ET)", "", "start et", "W,L"], None),
        (1, "NBA", "AAA", 2022, 1, ["8p", "", "x"], None),
        (2, "NFL", "BBB", 2022, 0, ["over", "over"], None),
        (2, "NFL", "BBB", 2022, 1, ["Week"], None)], RAW)
    out = schedules.schedule_column_profile(raw).orderBy("league", "position").collect()
    assert [(r.column_name, r.collides, r.pages, r.filled) for r in out] == [
        ("start_et", True, 1, 1), ("unnamed:_1", False, 1, 0), ("start_et", True, 1, 1),
        ("wl", False, 1, 0), ("week", False, 1, 0)]


def test_matchups_resolve_names_that_one_team_has(spark):
    games = spark.createDataFrame([
        ("NBA", "AAA", 2022, True, "W", "Elks", None, None),
        ("NBA", "AAA", 2022, False, "L", "Elks", None, None),
        ("NBA", "AAA", 2022, True, "L", "Twins", None, None),
        ("MLB", "CCC", 2022, False, "W", "DDD", None, None)], GAMES)
    venues = spark.createDataFrame([
        (1, "NBA", "ELK", 2022, "Elks", None, None), (2, "NBA", "TW1", 2022, "Twins", None, None),
        (3, "NBA", "TW2", 2022, "Twins", None, None)], VENUES)
    out = schedules.matchup_home_edge(games, venues).orderBy("team", "opponent").collect()
    assert [tuple(r)[3:] for r in out] == [
        ("Elks", "ELK", 1, 0, 0, 1, 1.0), ("Twins", None, 0, 1, 0, 0, None),
        ("DDD", "DDD", 0, 0, 1, 0, None)]


def test_advantage_stands_beside_its_drivers(spark):
    # Teams that win more at home play in higher and fuller venues.
    games, venues = [], []
    for n, (team, results) in enumerate({"AAA": "LL", "BBB": "WL", "CCC": "WW"}.items(), 1):
        games += [("NBA", team, 2022, True, r, "x", None, n * 100) for r in results]
        games.append(("NBA", team, 2022, False, "L", "x", None, None))
        venues.append((n, "NBA", team, 2022, team, 1000, n * 10))
    games, venues = spark.createDataFrame(games, GAMES), spark.createDataFrame(venues, VENUES)
    out = schedules.advantage_by_elevation(games, venues).orderBy("team").collect()
    assert [(r.advantage, r.elevation_ft) for r in out] == [(0.0, 10), (0.5, 20), (1.0, 30)]
    drivers = schedules.home_advantage_drivers(games, venues).collect()
    assert [tuple(r) for r in drivers] == [
        ("NBA", 2022, 3, pytest.approx(1.0), 3, pytest.approx(1.0))]
