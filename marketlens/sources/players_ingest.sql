-- Every player with the name of their race, NULL for a missing or unknown race.
SELECT p.id, p.payer, p.race_id, r.race, r.race IS NOT NULL AS known_race
FROM players p LEFT JOIN races r ON p.race_id = r.race_id
