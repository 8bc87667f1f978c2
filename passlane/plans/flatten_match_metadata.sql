SELECT match_id, match_date, competition.competition_name AS competition, season.season_name AS season,
       home_team.home_team_name AS home_team, away_team.away_team_name AS away_team,
       coalesce(home_team.managers, []) AS home_team_managers,
       coalesce(away_team.managers, []) AS away_team_managers
FROM raw_matches
