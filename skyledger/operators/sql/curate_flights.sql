SELECT * EXCLUDE (landed_at, planned_departure) FROM curated
