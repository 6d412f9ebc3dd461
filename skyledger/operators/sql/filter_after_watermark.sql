SELECT * EXCLUDE (landed_at, planned_departure) FROM curated WHERE event_date > DATE '2015-09-30'
