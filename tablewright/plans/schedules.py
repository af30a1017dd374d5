"""Home advantage: stored team schedule pages of four leagues turned into one tidy row per game,
then per-team, per-league, attendance and elevation views of whether home teams win more.

The four leagues differ only in configuration: which table holds the games, how header rows
repeated inside the body are recognised, and which cells hold venue, result, opponent and
attendance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import clean_name, count_from_text, int_from_text
from tablewright.operators.stats import correlation
from tablewright.sources.csv_files import write_csv
from tablewright.sources.html_tables import cell_after, extract_tables
from tablewright.sources.tables import read_table

# Table id of the game table on a team page, per league; 'attendance' on season-wide pages.
GAME_TABLE = {"MLB": "team_schedule"}
OTHER_GAME_TABLE = "games"
ATTENDANCE_TABLE = "attendance"
VENUE_TABLE = "venue_info"
FIRST_TABLE = "#1"  # the standings, whatever id a page gives them
# Cells (from 0) holding venue, result, opponent and attendance in each league's game table.
GAME_CELLS = {
    "MLB": (4, 6, 5, 10),
    "NBA": (5, 7, 6, 14),
    "NHL": (2, 6, 3, 12),
    "NFL": (8, 5, 9, None),
}
PAGE_COLUMNS = ["league", "team", "season"]


def once_per_page(rows: DataFrame) -> DataFrame:
    """A page stored twice counts once: copies share their page id and give identical rows.

    Pages are parsed where they are read (no shuffle of raw HTML) and the extracted rows of
    copies are dropped afterwards.
    """
    return rows.dropDuplicates(["page_id", "table_id", "row_no"])


def _game_table_id() -> Column:
    table = F.lit(OTHER_GAME_TABLE)
    for league, table_id in GAME_TABLE.items():
        table = F.when(F.col("league") == league, table_id).otherwise(table)
    return table


def raw_schedule_rows(pages: DataFrame) -> DataFrame:
    """Every page's chosen table as positional rows, with failed pages reported.

    Team pages give their game table, season pages (no team) their attendance table.
    """
    chosen = F.when(F.col("team").isNull(), F.lit(ATTENDANCE_TABLE)).otherwise(_game_table_id())
    rows = once_per_page(extract_tables(pages, F.array(chosen), keep=PAGE_COLUMNS))
    return rows.select("page_id", "league", "team", "season", "row_no", "cells", "error")


def save_raw_rows(rows: DataFrame, path: str) -> None:
    """Save extracted rows as CSV with a header; cells are written as a JSON array."""
    write_csv(rows.withColumn("cells", F.to_json("cells")), path)


def _team_tables(pages: DataFrame, *others: str) -> DataFrame:
    """Rows of the game, venue and ``others`` tables of every status-200 team page, parsed in one
    pass."""
    team_pages = pages.where(F.col("team").isNotNull() & (F.col("http_status") == 200))
    wanted = F.array(_game_table_id(), F.lit(VENUE_TABLE), *[F.lit(name) for name in others])
    rows = extract_tables(team_pages, wanted, keep=PAGE_COLUMNS)
    return once_per_page(rows.where(F.col("error").isNull() | F.col("table_id").isin(*others)))


def _cell(i: int | None) -> Column:
    if i is None:
        return F.lit(None).cast("string")
    return F.get(F.col("cells"), i)


def _per_league(values: dict[str, Column], default: Column | None = None) -> Column:
    out = default if default is not None else F.lit(None)
    for league, value in values.items():
        out = F.when(F.col("league") == league, value).otherwise(out)
    return out


def clean_games(table_rows: DataFrame) -> DataFrame:
    """One row per game from team pages' game-table rows."""
    games = table_rows.where(F.col("table_id") == _game_table_id())
    c0, c3, c9 = _cell(0), _cell(3), _cell(9)

    def is_not(c: Column, text: str) -> Column:
        return ~F.coalesce(c == text, F.lit(False))

    keep = _per_league({
        "MLB": (F.col("row_no") > 0) & is_not(c3, "Tm"),
        "NBA": (F.col("row_no") > 0) & is_not(c0, "G"),
        "NHL": (F.col("row_no") > 0) & is_not(c0, "GP"),
        "NFL": (F.col("row_no") > 1) & F.coalesce(c0.rlike("^[0-9]+$"), F.lit(False))
        & is_not(c9, "Bye Week"),
    }, F.lit(False))
    kept = games.where(keep)
    venue = _per_league({lg: _cell(c[0]) for lg, c in GAME_CELLS.items()})
    result = _per_league({lg: _cell(c[1]) for lg, c in GAME_CELLS.items()})
    opponent = _per_league({lg: _cell(c[2]) for lg, c in GAME_CELLS.items()})
    attendance = _per_league({lg: _cell(c[3]) for lg, c in GAME_CELLS.items()})
    # Game numbers follow row order within each page; one page is one team-season.
    game_no = F.row_number().over(Window.partitionBy("page_id").orderBy("row_no"))
    return kept.select(
        "page_id", "league", "team", "season", game_no.cast("int").alias("game_no"),
        (~F.coalesce(venue == "@", F.lit(False))).alias("home"),
        F.when(result != "", result).alias("result"),
        opponent.alias("opponent"),
        F.when(F.col("league") == "NFL", c0.try_cast("int")).alias("week"),
        count_from_text(attendance).alias("attendance"))


def venue_facts(table_rows: DataFrame) -> DataFrame:
    """Per team page: team name, capacity and elevation from its venue table."""
    venue = table_rows.where(F.col("table_id") == VENUE_TABLE)

    def first_value(label: str) -> Column:
        v = cell_after(F.col("cells"), label)
        return F.min(F.when(v.isNotNull(), F.struct(F.col("row_no"), v.alias("v"))))["v"]

    facts = venue.groupBy("page_id", *PAGE_COLUMNS).agg(
        first_value("Team name").alias("team_name"),
        first_value("Capacity").alias("_capacity"),
        first_value("Elevation (ft)").alias("_elevation"))
    return facts.select("page_id", *PAGE_COLUMNS, "team_name",
                        count_from_text("_capacity").alias("capacity"),
                        F.trim("_elevation").try_cast("bigint").alias("elevation_ft"))


def win_loss(games: DataFrame) -> DataFrame:
    """Add ``win`` and ``loss``: MLB home wins are W and W-wo, away wins W; losses are L; other
    leagues W and L; any other code is neither."""
    r = F.col("result")
    mlb_win = F.when(F.col("home"), r.isin("W", "W-wo")).otherwise(r == "W")
    win = F.when(F.col("league") == "MLB", mlb_win).otherwise(r == "W")
    return games.withColumns({"win": F.coalesce(win, F.lit(False)),
                              "loss": F.coalesce(r == "L", F.lit(False))})


def _share(wins: Column, losses: Column) -> Column:
    return F.when(wins + losses > 0, wins / (wins + losses))


def team_records(games: DataFrame) -> DataFrame:
    """Per league, team and season: home and away wins and losses, shares and advantage."""
    g = win_loss(games)
    home, away = F.col("home"), ~F.col("home")
    rec = g.groupBy("league", "team", "season").agg(
        F.count_if(home & F.col("win")).alias("home_wins"),
        F.count_if(home & F.col("loss")).alias("home_losses"),
        F.count_if(away & F.col("win")).alias("away_wins"),
        F.count_if(away & F.col("loss")).alias("away_losses"))
    rec = rec.withColumns({
        "home_win_pct": _share(F.col("home_wins"), F.col("home_losses")),
        "away_win_pct": _share(F.col("away_wins"), F.col("away_losses"))})
    return rec.withColumn("advantage", F.col("home_win_pct") - F.col("away_win_pct"))


def home_advantage_by_team(games: DataFrame) -> DataFrame:
    """Team records ranked by advantage within league and season (nulls last, ties by team)."""
    w = Window.partitionBy("league", "season").orderBy(
        F.col("advantage").desc_nulls_last(), F.col("team"))
    return team_records(games).withColumn("rank", F.row_number().over(w).cast("bigint"))


def standings_places(first_tables: DataFrame) -> DataFrame:
    """Each team's place: the number under ``Rk`` in the first table of its first page.

    Pages without such a table or number give a null place.
    """
    def row(number: int) -> Column:
        return F.max(F.when(F.col("row_no") == number, F.col("cells")))

    pages = first_tables.groupBy("page_id", *PAGE_COLUMNS).agg(row(0).alias("headings"),
                                                                row(1).alias("below"))
    cell = F.get("below", (F.array_position("headings", F.lit("Rk")) - 1).cast("int"))
    return pages.groupBy(*PAGE_COLUMNS).agg(
        F.min_by(int_from_text(cell).cast("int"), "page_id").alias("place"))


def home_edge_by_place(games: DataFrame, places: DataFrame) -> DataFrame:
    """Home and away win shares and the mean advantage of the teams at each place in the standings."""
    placed = team_records(games).join(places, PAGE_COLUMNS, "left")
    total = placed.groupBy("league", "season", "place").agg(
        F.count(F.lit(1)).alias("teams"), F.avg("advantage").alias("mean_advantage"),
        *[F.sum(c).alias(c) for c in ("home_wins", "home_losses", "away_wins", "away_losses")])
    return total.select("league", "season", "place", "teams",
                        _share(F.col("home_wins"), F.col("home_losses")).alias("home_win_pct"),
                        _share(F.col("away_wins"), F.col("away_losses")).alias("away_win_pct"),
                        "mean_advantage")


def league_home_win_summary(games: DataFrame) -> DataFrame:
    """Per league and season: overall home and away win shares, mean team advantage, and how many
    teams won more at home. Each game counts from both teams' pages."""
    rec = team_records(games)
    s = rec.groupBy("league", "season").agg(
        F.sum("home_wins").alias("hw"), F.sum("home_losses").alias("hl"),
        F.sum("away_wins").alias("aw"), F.sum("away_losses").alias("al"),
        F.avg("advantage").alias("mean_team_advantage"),
        F.count(F.lit(1)).alias("teams"),
        F.count_if(F.col("advantage") > 0).alias("teams_better_at_home"))
    return s.select("league", "season",
                    _share(F.col("hw"), F.col("hl")).alias("home_win_pct"),
                    _share(F.col("aw"), F.col("al")).alias("away_win_pct"),
                    "mean_team_advantage", "teams", "teams_better_at_home")


def stadium_fill_rate(games: DataFrame, venues: DataFrame,
                      leagues: tuple[str, ...] = ("MLB", "NBA", "NHL")) -> DataFrame:
    """Mean home attendance as a percentage of capacity per team and season, beside its home
    advantage and the mean over its league and season."""
    g = games.where(F.col("league").isin(*leagues))
    cap = venues.groupBy(*PAGE_COLUMNS).agg(F.min_by("capacity", "page_id").alias("capacity"))
    with_cap = g.join(cap, PAGE_COLUMNS, "left")
    usable = F.col("home") & F.col("attendance").isNotNull() & (F.col("capacity") > 0)
    fill = with_cap.groupBy(*PAGE_COLUMNS).agg(
        F.first("capacity").alias("capacity"),
        F.avg(F.when(usable, F.col("attendance") / F.col("capacity") * 100.0)).alias("fill_pct"))
    rec = team_records(g).select(*PAGE_COLUMNS, "advantage")
    out = fill.join(rec, PAGE_COLUMNS)
    return out.withColumn(
        "league_mean_fill", F.avg("fill_pct").over(Window.partitionBy("league", "season"))
    ).select("league", "team", "season", "capacity", "fill_pct", "advantage",
             "league_mean_fill")


def advantage_by_elevation(games: DataFrame, venues: DataFrame,
                           leagues: tuple[str, ...] = ("NBA", "NHL")) -> DataFrame:
    """Home advantage per team and season beside the elevation of its venue."""
    rec = team_records(games.where(F.col("league").isin(*leagues)))
    elev = venues.groupBy(*PAGE_COLUMNS).agg(
        F.min_by("elevation_ft", "page_id").alias("elevation_ft"))
    return rec.join(elev, PAGE_COLUMNS, "left").select(
        "league", "team", "season", "advantage", "elevation_ft")


def matchup_home_edge(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Each team's home and away results against every opponent, and the difference in win share.

    Opponents written as team names get the code of the one team with that name in the season.
    """
    g = win_loss(games)
    home, away = F.col("home"), ~F.col("home")
    record = g.groupBy("league", "season", "team", "opponent").agg(
        F.count_if(home & F.col("win")).alias("home_wins"),
        F.count_if(home & F.col("loss")).alias("home_losses"),
        F.count_if(away & F.col("win")).alias("away_wins"),
        F.count_if(away & F.col("loss")).alias("away_losses"))
    codes = venues.groupBy("league", "season", F.col("team_name").alias("opponent")).agg(
        F.when(F.min("team") == F.max("team"), F.min("team")).alias("code"))
    edge = (_share(F.col("home_wins"), F.col("home_losses"))
            - _share(F.col("away_wins"), F.col("away_losses")))
    return record.join(codes, ["league", "season", "opponent"], "left").select(
        "league", "season", "team", "opponent",
        F.when(F.col("league") == "MLB", F.col("opponent")).otherwise(F.col("code")).alias(
            "opponent_team"),
        "home_wins", "home_losses", "away_wins", "away_losses", edge.alias("edge"))


def home_advantage_drivers(games: DataFrame, venues: DataFrame) -> DataFrame:
    """Per league and season, how home advantage goes with full stadiums and with high venues."""
    leagues = ("MLB", "NBA", "NHL")
    teams = stadium_fill_rate(games, venues, leagues).join(
        advantage_by_elevation(games, venues, leagues).drop("advantage"), PAGE_COLUMNS)
    fill_teams, fill = correlation("advantage", "fill_pct")
    elevation_teams, elevation = correlation("advantage", "elevation_ft")
    return teams.groupBy("league", "season").agg(
        fill_teams.alias("fill_teams"), fill.alias("fill_correlation"),
        elevation_teams.alias("elevation_teams"), elevation.alias("elevation_correlation"))


def schedule_column_profile(raw_rows: DataFrame) -> DataFrame:
    """Headings of the stored tables per league, season and position, under clean column names.

    ``raw_rows`` are those of :func:`raw_schedule_rows`. ``collides`` tells whether another position
    of the same page has the same clean name, ``filled`` counts non-empty cells below the heading.
    """
    on_team_page = F.col("team").isNotNull()
    rows = raw_rows.where(F.col("error").isNull()).withColumns({
        "page_table": F.when(on_team_page, _game_table_id()).otherwise(ATTENDANCE_TABLE),
        "heading_row": F.when(on_team_page & (F.col("league") == "NFL"), 1).otherwise(0)})
    names = F.transform("cells", lambda heading, i: clean_name(heading, i))
    headings = rows.where(F.col("row_no") == F.col("heading_row")).select(
        "page_id", "league", "season", "page_table", names.alias("names"),
        F.posexplode("cells").alias("position", "heading"))
    headings = headings.withColumn("column_name", F.get("names", "position"))
    headings = headings.withColumn("collides", F.expr(
        "size(filter(names, name -> name = column_name)) > 1")).drop("names")
    filled = (rows.where(F.col("row_no") > F.col("heading_row"))
              .select("page_id", F.posexplode("cells").alias("position", "cell"))
              .groupBy("page_id", "position").agg(F.count_if(F.col("cell") != "").alias("filled")))
    return headings.join(filled, ["page_id", "position"], "left").groupBy(
        "league", "season", "page_table", "position", "heading", "column_name").agg(
        F.max("collides").alias("collides"), F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("filled"), F.lit(0)).alias("filled")).select(
        "league", "season", "page_table", "position", "heading", "column_name", "collides",
        "pages", "filled")


def attendance_cell_audit(raw_rows: DataFrame, games: DataFrame, venues: DataFrame) -> DataFrame:
    """What became of every weekly attendance cell: the first outcome that fits of 'surplus' (beyond
    the headings), 'blank', 'bye', 'unreadable', 'game' and 'no_game'."""
    rows = raw_rows.where(F.col("error").isNull() & (F.col("league") == "NFL")
                          & F.col("team").isNull())
    heads = rows.where(F.col("row_no") == 0).select("page_id", F.col("cells").alias("names"))
    name_at = F.array_position("names", F.lit("Tm")).cast("int")
    cells = rows.where(F.col("row_no") > 0).join(heads, "page_id").select(
        "page_id", "season", "row_no", "names",
        F.when(name_at > 0, F.get("cells", name_at - 1)).alias("team_name"),
        F.posexplode("cells").alias("position", "cell"))
    heading = F.get("names", "position")
    surplus = F.col("position") >= F.size("names")
    cells = cells.where(surplus | heading.rlike("^Week [0-9]+$")).withColumns({
        "surplus": surplus,
        "week": F.regexp_extract(heading, "([0-9]+)$", 1).try_cast("int")}).drop("names")
    played = nfl_team_names(games, venues).where("name is not null and week is not null").select(
        F.col("name").alias("team_name"), "season", "week", F.lit(True).alias("played")).distinct()
    digits = F.regexp_replace("cell", ",", "")
    outcome = (F.when(F.col("surplus"), "surplus").when(F.col("cell") == "", "blank")
               .when(F.col("cell") == "Bye", "bye").when(~digits.rlike("^[0-9]+$"), "unreadable")
               .when(F.col("played"), "game").otherwise("no_game"))
    return cells.join(played, ["team_name", "season", "week"], "left").select(
        "page_id", "season", "row_no", "position", "team_name", "week", "cell",
        outcome.alias("outcome"),
        F.when(outcome.isin("game", "no_game"), digits.try_cast("bigint")).alias("attendance"))


def weekly_attendance(pages: DataFrame) -> DataFrame:
    """Season attendance pages unpivoted to (team name, season, week, attendance).

    Row 0 names the columns; 'Bye' counts as 0 and a blank cell as null.
    """
    season_pages = pages.where(
        (F.col("league") == "NFL") & F.col("team").isNull() & (F.col("http_status") == 200))
    rows = once_per_page(extract_tables(season_pages,
                                        F.array(F.lit(ATTENDANCE_TABLE)), keep=["season"])
                         .where(F.col("error").isNull()))
    header = rows.where(F.col("row_no") == 0).select("page_id", F.col("cells").alias("names"))
    body = rows.where(F.col("row_no") > 0).join(header, "page_id")
    name_pos = F.array_position(F.col("names"), F.lit("Tm"))
    cells = body.select(
        "page_id", "season",
        F.when(name_pos > 0, F.try_element_at("cells", name_pos.cast("int"))).alias("name"),
        F.explode(F.arrays_zip(F.col("names").alias("col"), F.col("cells").alias("val"))).alias(
            "c"))
    weeks = cells.where(F.col("c.col").rlike("^Week [0-9]+$")).select(
        "page_id", "name", "season",
        F.regexp_extract(F.col("c.col"), "([0-9]+)$", 1).cast("int").alias("week"),
        F.when(F.trim(F.col("c.val")) == "Bye", F.lit(0).cast("bigint"))
        .otherwise(count_from_text(F.col("c.val"))).alias("attendance"))
    return weeks.groupBy("name", "season", "week").agg(
        F.min_by("attendance", "page_id").alias("attendance"))


def nfl_team_names(games: DataFrame, venues: DataFrame) -> DataFrame:
    """NFL games with ``name``, the team's name on its page."""
    nfl = games.where(F.col("league") == "NFL").drop("attendance")
    names = venues.where(F.col("league") == "NFL").groupBy("team", "season").agg(
        F.min_by("team_name", "page_id").alias("name"))
    return nfl.join(names, ["team", "season"], "left")


def nfl_games_with_attendance(games: DataFrame, venues: DataFrame,
                              attendance: DataFrame) -> DataFrame:
    """NFL games with the week's attendance, matched through the team's name on its page."""
    out = nfl_team_names(games, venues).join(attendance, ["name", "season", "week"], "left")
    return out.select("team", "season", "week", "home", "result", "opponent", "attendance")


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (schedule_pages)
# ---------------------------------------------------------------------------------------------

def _pages(spark, folder: str) -> DataFrame:
    return read_table(spark, folder, "schedule_pages")


def _games_and_venues(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    # Games and venue facts both come from one parse of the team pages; keep it for both.
    tables = _team_tables(_pages(spark, folder)).persist()
    return clean_games(tables), venue_facts(tables)


def schedule_raw_extract_job(spark, folder: str) -> DataFrame:
    from tablewright.session import scratch_path
    # Pages are parsed once; the CSV copy and the result both come from the written rows.
    path = scratch_path(spark, "schedule_raw")
    raw_schedule_rows(_pages(spark, folder)).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    save_raw_rows(rows, f"{path}/csv")
    return rows


def schedule_games_clean_job(spark, folder: str) -> DataFrame:
    from tablewright.session import scratch_path
    games, _ = _games_and_venues(spark, folder)
    out = games.drop("page_id")
    write_csv(out, scratch_path(spark, "schedule_games"), partition_by=["league"])
    return out


def home_advantage_by_team_job(spark, folder: str) -> DataFrame:
    games, _ = _games_and_venues(spark, folder)
    return home_advantage_by_team(games)


def league_home_win_summary_job(spark, folder: str) -> DataFrame:
    games, _ = _games_and_venues(spark, folder)
    return league_home_win_summary(games)


def stadium_fill_rate_job(spark, folder: str) -> DataFrame:
    games, venues = _games_and_venues(spark, folder)
    return stadium_fill_rate(games, venues)


def advantage_by_elevation_job(spark, folder: str) -> DataFrame:
    games, venues = _games_and_venues(spark, folder)
    return advantage_by_elevation(games, venues)


def home_edge_by_place_job(spark, folder: str) -> DataFrame:
    tables = _team_tables(_pages(spark, folder), FIRST_TABLE).persist()
    places = standings_places(tables.where(F.col("table_id") == FIRST_TABLE))
    return home_edge_by_place(clean_games(tables), places)


def matchup_home_edge_job(spark, folder: str) -> DataFrame:
    games, venues = _games_and_venues(spark, folder)
    return matchup_home_edge(games, venues)


def home_advantage_drivers_job(spark, folder: str) -> DataFrame:
    games, venues = _games_and_venues(spark, folder)
    return home_advantage_drivers(games, venues)


def schedule_column_profile_job(spark, folder: str) -> DataFrame:
    return schedule_column_profile(raw_schedule_rows(_pages(spark, folder)).persist())


def attendance_cell_audit_job(spark, folder: str) -> DataFrame:
    season_pages = _pages(spark, folder).where((F.col("league") == "NFL") & F.col("team").isNull())
    games, venues = _games_and_venues(spark, folder)
    return attendance_cell_audit(raw_schedule_rows(season_pages).persist(), games, venues)


def nfl_games_with_attendance_job(spark, folder: str) -> DataFrame:
    pages = _pages(spark, folder)
    tables = _team_tables(pages).persist()
    return nfl_games_with_attendance(clean_games(tables), venue_facts(tables),
                                     weekly_attendance(pages))
